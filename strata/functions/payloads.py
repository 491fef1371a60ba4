"""JSON payloads: parse once into a VARIANT and read typed members from it.

``try_parse_json`` keeps JSON types, so "member is a string", "member is an
integer" and "payload is an object" are exact tests rather than casts that
accept look-alikes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is NULL or not valid JSON.

    The parser stops after the first value, so the text is read as the first of
    two list items: anything after it then breaks the list or moves the second
    item.  An object that repeats a member counts as invalid.
    """
    def first(both: Column) -> Column:
        alone = (F.try_variant_get(both, "$[1]", "string") == "end") & F.try_variant_get(both, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))

    # A function of the parsed value, so that the text is parsed once and not for each use.
    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))), first)[0]


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the VARIANT of a JSON text as a column that is computed once.

    Spark copies a plain column's expression into every filter and member that
    uses it; the output of ``explode`` is a value that it keeps.
    """
    return df.select("*", F.explode(F.array(parse(text))).alias(name))


def utf8_text(payload: Column) -> Column:
    """Binary payload as text, NULL when its bytes are not valid UTF-8."""
    text = payload.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_object(v: Column) -> Column:
    """Whether a VARIANT holds a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def member(v: Column, name: str) -> Column:
    """The member as a VARIANT (JSON null stays a VARIANT null); NULL when absent."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def member_type(v: Column, name: str) -> Column:
    """The JSON type of a member, as Spark's type name."""
    return F.schema_of_variant(member(v, name))


def has_member(v: Column, name: str) -> Column:
    """Whether the object has the member (JSON null counts)."""
    return member(v, name).isNotNull()


def string_member(v: Column, name: str) -> Column:
    """Member value when it is a JSON string, else NULL."""
    return F.when(member_type(v, name) == "STRING", F.try_variant_get(v, f"$['{name}']", "string"))


def text_member(v: Column, name: str) -> Column:
    """Member as text: strings as they are, other scalars in their JSON spelling; NULL if absent or null."""
    return F.try_variant_get(v, f"$['{name}']", "string")


def integer_member(v: Column, name: str, sql_type: str) -> Column:
    """Member when it is a JSON integer that fits ``sql_type``, else NULL."""
    return F.when(
        member_type(v, name).isin(*INTEGER_TYPES), F.try_variant_get(v, f"$['{name}']", sql_type)
    )


def number_member(v: Column, name: str) -> Column:
    """Member when it is a JSON number, as a double, else NULL."""
    return F.when(
        member_type(v, name).rlike(NUMBER_PATTERN), F.try_variant_get(v, f"$['{name}']", "double")
    )


def row_to_json(cols: list[str]) -> Column:
    """One JSON object per row holding every listed column, NULLs as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
