"""Tokenization in bulk: request validation, token vault upserts, lookups and audits.

The vault is a table of (token, value) rows, unique by token.  Upserts are
anti-joins, so replaying a batch adds nothing; lookups are joins, so millions of
lookups cost one shuffle instead of millions of point reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import payloads
from strata.functions.tokens import token_of

OK, MISSING, INVALID = "ok", "missing_value", "invalid_value"


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Label each request body and extract its value.

    ``missing_value``: body NULL, JSON that is not an object, or an object
    without a member named exactly ``value``.  ``invalid_value``: body that is
    not valid JSON (empty text included) or a ``value`` that is not a string.
    Otherwise ``ok`` with the decoded string (escapes resolved, white space kept).
    """
    v = F.col("_json")
    value_type = payloads.member_type(v, "value")
    status = (F.when(F.col(body).isNull(), MISSING)
               .when(v.isNull(), INVALID)
               .when(~payloads.is_object(v) | ~payloads.has_member(v, "value"), MISSING)
               .when(value_type != "STRING", INVALID)
               .otherwise(OK))
    return (payloads.with_parsed(requests, F.col(body), "_json").withColumn("status", status)
                    .withColumn("value", F.when(F.col("status") == OK,
                                                payloads.string_member(v, "value"))).drop("_json"))


def issue_tokens(checked: DataFrame, key: str) -> DataFrame:
    """Add ``token`` for ok requests (NULL otherwise)."""
    return checked.withColumn("token", F.when(F.col("status") == OK, token_of(F.col("value"), key)))


def tokenize(df: DataFrame, columns: list[str] | tuple[str, ...], key: str) -> DataFrame:
    """Replace each listed column by its keyed token (NULL stays NULL)."""
    return df.withColumns({c: token_of(F.col(c), key) for c in columns})


def vault_additions(vault: DataFrame, pairs: DataFrame) -> DataFrame:
    """(token, value) pairs whose token the vault does not hold yet, one row per token.

    Existing vault rows always win, so repeating a value changes nothing.
    """
    fresh = pairs.where(F.col("token").isNotNull()).dropDuplicates(["token"])
    return fresh.join(vault.select("token"), "token", "left_anti").select("token", "value")


def vault_upsert(vault: DataFrame, pairs: DataFrame) -> DataFrame:
    """The vault with new tokens added; existing rows are kept unchanged."""
    return vault.select("token", "value").unionByName(vault_additions(vault, pairs))


def detokenize(df: DataFrame, column: str, vault: DataFrame, value_name: str = "value") -> DataFrame:
    """Look tokens up in the vault: adds ``found`` and the original value.

    Tokens match as exact text.  A hot token on the lookup side is split by
    adaptive execution's skew-join handling.
    """
    v = vault.select(F.col("token").alias("_vault_token"), F.col("value").alias(value_name))
    joined = df.join(v, F.col(column) == F.col("_vault_token"), "left")
    return joined.withColumn("found", F.col("_vault_token").isNotNull()).drop("_vault_token")


def request_audit(checked: DataFrame, id_col: str = "request_id", at_col: str = "received_at") -> DataFrame:
    """Audit rows for requests: INFO per token issued, WARNING per rejected request."""
    st = F.col("status")
    return checked.select(
        F.lit("request").alias("source"), F.col(id_col).alias("ref_id"), F.col(at_col).alias("at"),
        F.when(st == OK, "INFO").otherwise("WARNING").alias("level"),
        F.when(st == OK, "token_issued").otherwise(st).alias("event"),
        F.when(st == OK, F.col("token")).alias("token"),
    )


def lookup_audit(resolved: DataFrame, id_col: str = "lookup_id", at_col: str = "requested_at") -> DataFrame:
    """WARNING rows for lookups that found nothing; found lookups write nothing."""
    return resolved.where(~F.col("found")).select(
        F.lit("lookup").alias("source"), F.col(id_col).alias("ref_id"), F.col(at_col).alias("at"),
        F.lit("WARNING").alias("level"), F.lit("token_not_found").alias("event"),
        F.col("token").alias("token"),
    )


def vault_problems(vault: DataFrame, key: str) -> DataFrame:
    """Vault rows with a NULL value, or whose token is not the value's token under ``key``."""
    problem = (F.when(F.col("value").isNull(), "null_value")
                .when(F.col("token") != token_of(F.col("value"), key), "key_mismatch"))
    return vault.select("token", problem.alias("problem")).where(F.col("problem").isNotNull())


def rekey(vault: DataFrame, new_key: str) -> DataFrame:
    """Old token to new token for every vault value, whatever key made the old token."""
    return vault.where(F.col("value").isNotNull()).select(
        F.col("token").alias("old_token"), token_of(F.col("value"), new_key).alias("new_token"), "value")


def token_audit(checked_requests: DataFrame, resolved_lookups: DataFrame) -> DataFrame:
    """The audit trail: one row per request, one per failed lookup; tokens, never plaintext."""
    return request_audit(checked_requests).unionByName(lookup_audit(resolved_lookups))
