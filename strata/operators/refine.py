"""Bronze to silver typing: required columns, amount as double, event date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parsing

REQUIRED_COLUMNS = ("customer_id", "event_ts", "amount")
ON_ERROR = ("fail", "null")


def _check_mode(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def require_columns(df: DataFrame, names=REQUIRED_COLUMNS) -> DataFrame:
    """Raise ValueError naming the first missing column (case-sensitive); reads no rows."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"Missing required column: {name}")
    return df


def cast_amount(df: DataFrame, column: str = "amount", on_error: str = "fail") -> DataFrame:
    """Turn a text column into a double in place.

    Text is trimmed, then read as a decimal number with optional sign, fraction
    and exponent, or NaN/Infinity in any letter case.  Anything else (thousands
    separators, underscores, currency signs, empty text) stops the job, or
    becomes NULL with ``on_error="null"``.
    """
    _check_mode(on_error)
    c = F.col(column)
    typed = parsing.lenient_double(c) if on_error == "null" else parsing.strict_double(c, column)
    return df.withColumn(column, typed)


def derive_event_date(df: DataFrame, source: str = "event_ts", on_error: str = "fail",
                      target: str = "event_date") -> DataFrame:
    """Add the calendar date written at the start of a timestamp text.

    The date is taken as written, never through a timestamp, so an offset such
    as ``-05:00`` does not move it to another day.  The source text is kept.
    """
    _check_mode(on_error)
    c = F.col(source)
    typed = parsing.leading_date(c) if on_error == "null" else parsing.strict_leading_date(c, source)
    return df.withColumn(target, typed)


def refine_bronze(df: DataFrame, on_error: str = "fail") -> DataFrame:
    """Bronze rows to silver rows: checks names, types amount, adds event_date.

    Drops no rows or columns; repeats stay.
    """
    return (df.transform(require_columns)
              .transform(cast_amount, "amount", on_error)
              .transform(derive_event_date, "event_ts", on_error))
