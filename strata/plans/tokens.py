"""Token service jobs: issue tokens in bulk, resolve lookups, audit, metrics and key rotation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parsing
from strata.functions.tokens import token_of
from strata.operators import aggregate
from strata.operators import tokens as tok
from strata.plans.customer_events import silver_rows
from strata.session import run_folder
from strata.sources import files
from strata.sources.tables import read_table

# Key the bundled sample tables were tokenized with; real jobs pass their own key.
SAMPLE_KEY = "fixture-key"
# Key the sample rotation moves to.
SAMPLE_NEW_KEY = "fixture-key-2"


# --- jobs ----------------------------------------------------------------------------

def issue(spark: SparkSession, requests: DataFrame, vault: DataFrame, key: str, folder: str) -> DataFrame:
    """Validate requests, issue tokens, grow the vault and write the audit trail.

    The checked requests are written once (``issued``) and everything else is
    derived from that table, so the hashing runs once and a lost executor
    recomputes only its own part.  Writes ``vault`` (old rows plus new
    tokens), ``audit`` (no plaintext) and ``issued`` under ``folder``; returns
    (request_id, status, token).
    """
    checked = tok.issue_tokens(tok.validate_requests(requests), key)
    checked.select("request_id", "received_at", "latency_seconds", "status", "token", "value") \
        .write.parquet(f"{folder}/issued")
    issued = spark.read.parquet(f"{folder}/issued")
    tok.vault_upsert(vault, issued.where(F.col("status") == tok.OK)).write.parquet(f"{folder}/vault")
    tok.request_audit(issued).write.parquet(f"{folder}/audit")
    return issued.select("request_id", "status", "token")


def current_vault(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """The stored vault plus a token for every valid requested value it lacks."""
    vault = read_table(spark, tables_dir, "token_vault").select("token", "value")
    checked = tok.issue_tokens(tok.validate_requests(read_table(spark, tables_dir, "token_requests")), key)
    return tok.vault_upsert(vault, checked.where(F.col("status") == tok.OK).select("token", "value"))


def _resolved(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    lookups = read_table(spark, tables_dir, "token_lookups")
    return tok.detokenize(lookups, "token", current_vault(spark, tables_dir, key))


# --- named jobs -----------------------------------------------------------------------

def issued_tokens(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Validate requests, issue tokens, grow the vault and write the audit; returns request statuses."""
    folder = run_folder(spark, "token-issue")
    return issue(spark, read_table(spark, tables_dir, "token_requests"),
                 read_table(spark, tables_dir, "token_vault").select("token", "value"), key, folder)


def resolved_lookups(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Every lookup with whether its token is in the vault and the original value."""
    folder = run_folder(spark, "token-lookup")
    resolved = _resolved(spark, tables_dir, key)
    resolved.write.parquet(f"{folder}/resolved")
    back = spark.read.parquet(f"{folder}/resolved")
    tok.lookup_audit(back).write.parquet(f"{folder}/audit")
    return back.select("lookup_id", "found", "value")


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative latency histogram over every request and lookup answer."""
    lat = (read_table(spark, tables_dir, "token_requests").select("latency_seconds")
           .unionByName(read_table(spark, tables_dir, "token_lookups").select("latency_seconds")))
    return aggregate.latency_histogram(lat, "latency_seconds")


def audit_trail(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Audit rows for every request and every failed lookup, with tokens and never plaintext."""
    checked = tok.issue_tokens(tok.validate_requests(read_table(spark, tables_dir, "token_requests")), key)
    return tok.token_audit(checked, _resolved(spark, tables_dir, key))


def vault_problems(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Vault rows with a missing value or a token that does not match the current key."""
    return tok.vault_problems(read_table(spark, tables_dir, "token_vault"), key)


def token_reuse(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """How often each issued token was requested, first and last request time."""
    checked = tok.issue_tokens(tok.validate_requests(read_table(spark, tables_dir, "token_requests")), key)
    return (checked.where(F.col("status") == tok.OK).groupBy("token")
                   .agg(F.count("*").alias("requests"), F.min("received_at").alias("first_at"),
                        F.max("received_at").alias("last_at")))


def lookup_misses_daily(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Daily lookups, misses and miss rate."""
    resolved = _resolved(spark, tables_dir, key).withColumn("day", parsing.utc_date(F.col("requested_at")))
    g = resolved.groupBy("day").agg(F.count("*").alias("lookups"), F.count_if(~F.col("found")).alias("misses"))
    return g.withColumn("miss_rate", F.col("misses") / F.col("lookups"))


def request_statuses_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily token requests by validation status."""
    checked = tok.validate_requests(read_table(spark, tables_dir, "token_requests"))
    return (checked.withColumn("day", parsing.utc_date(F.col("received_at")))
                   .groupBy("day", "status").agg(F.count("*").alias("requests")))


def rekeyed_vault(spark: SparkSession, tables_dir: str, new_key: str = SAMPLE_NEW_KEY) -> DataFrame:
    """Rotate the key: writes the new vault (by new token) and the old-to-new mapping."""
    folder = run_folder(spark, "rekey")
    mapping = tok.rekey(read_table(spark, tables_dir, "token_vault"), new_key)
    mapping.write.parquet(f"{folder}/mapping")
    back = spark.read.parquet(f"{folder}/mapping")
    # A value stored under several older keys has one new token.
    back.select(F.col("new_token").alias("token"), "value").dropDuplicates(["token"]).write.parquet(f"{folder}/vault")
    return back


def tokenize_silver(silver: DataFrame, key: str) -> DataFrame:
    """Silver with ``customer_token`` in place of ``customer_id``."""
    cols = [c for c in silver.columns if c != "customer_id"]
    return silver.select(token_of(F.col("customer_id"), key).alias("customer_token"), *cols)


def customer_vault_pairs(silver: DataFrame, key: str) -> DataFrame:
    """(token, customer_id) for every distinct customer id, for the vault."""
    ids = silver.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("value")).distinct()
    return ids.select(token_of(F.col("value"), key).alias("token"), "value")


def tokenized_totals(tokenized: DataFrame) -> DataFrame:
    """Daily totals per customer token."""
    return tokenized.groupBy("customer_token", "event_date").agg(F.sum("amount").alias("total_amount"))


def read_tokenized(spark: SparkSession, path: str) -> DataFrame:
    """A tokenized silver table; event_date is a date even if no row has one."""
    return spark.read.parquet(path).withColumn("event_date", F.col("event_date").cast("date"))


def finish_rekey(spark: SparkSession, silver_path: str, vault_path: str, new_key: str, target_path: str) -> None:
    """Give every row of tokenized silver its customer's token under ``new_key``, whatever key made the present one.

    Old tokens are resolved through the vault, so no plaintext table is read.
    Writes ``silver``, ``gold`` and ``vault`` below ``target_path``; readers move
    there once all three are complete.  A token that the vault lacks stops the
    job, as its customer would no longer join.
    """
    known = spark.read.parquet(vault_path).where("value IS NOT NULL").dropDuplicates(["token"])
    renewed = tok.rekey(known, new_key).withColumn("old_token", _packed("old_token"))
    silver = _with_token(read_tokenized(spark, silver_path), _packed)
    unknown = F.raise_error(F.concat(F.lit("The vault lacks token "), _unpacked("customer_token"))).cast("binary")
    token = F.when(F.col("customer_token").isNotNull(), F.coalesce(_packed("new_token"), unknown)).alias("customer_token")
    joined = silver.join(renewed, silver["customer_token"] == renewed["old_token"], "left")
    moved = joined.select(*[token if c == "customer_token" else f"`{c}`" for c in silver.columns])
    files.partitioned_append(moved, f"{target_path}/silver", then=lambda rows: _with_token(rows, _unpacked), compression="zstd")
    totals = tokenized_totals(_with_token(read_tokenized(spark, f"{target_path}/silver"), _packed))
    files.partitioned_append(totals, f"{target_path}/gold", then=lambda rows: _with_token(rows, _unpacked), compression="zstd")
    vault = renewed.select(F.col("new_token").alias("token"), "value").dropDuplicates(["token"])
    vault.write.mode("errorifexists").parquet(f"{target_path}/vault")


def _with_token(rows: DataFrame, spelling: Callable[[str], Column]) -> DataFrame:
    return rows.withColumn("customer_token", spelling("customer_token"))


def _packed(name: str) -> Column:
    """A token as bytes, which take half the room between tasks if it is made of hex digits; the first byte tells."""
    token = F.col(name)
    return (F.when(token.rlike(r"^([0-9a-f]{2})+\z"), F.concat(F.unhex(F.lit("00")), F.unhex(token)))
             .otherwise(F.concat(F.unhex(F.lit("01")), F.encode(token, "UTF-8"))))


def _unpacked(name: str) -> Column:
    """The text of a packed token."""
    rest = F.substring(name, 2, 1 << 30)
    return F.when(F.substring(name, 1, 1) == F.unhex(F.lit("00")), F.lower(F.hex(rest))).otherwise(F.decode(rest, "UTF-8"))


def tokenized_silver(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Pseudonymise silver and record each customer's token in the vault."""
    folder = run_folder(spark, "tokenized-silver")
    silver = silver_rows(spark, tables_dir)
    vault = spark.createDataFrame([], "token string, value string")
    tok.vault_upsert(vault, customer_vault_pairs(silver, key)).write.parquet(f"{folder}/vault")
    files.partitioned_append(tokenize_silver(silver, key), f"{folder}/silver")
    return spark.read.parquet(f"{folder}/silver").select(tokenize_silver(silver, key).columns)


def tokenized_gold(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Daily totals keyed by customer token, from tokenized silver."""
    return tokenized_totals(tokenize_silver(silver_rows(spark, tables_dir), key))


def detokenized_gold(spark: SparkSession, tables_dir: str, key: str = SAMPLE_KEY) -> DataFrame:
    """Tokenized daily totals re-identified through the customer vault."""
    gold = tokenized_gold(spark, tables_dir, key)
    vault = customer_vault_pairs(silver_rows(spark, tables_dir), key)
    back = tok.detokenize(gold, "customer_token", vault, "customer_id")
    return back.select("customer_id", "event_date", "total_amount", "found")


def latency_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 answer latency per UTC day, for requests and lookups separately."""
    from strata.operators import approx

    req = read_table(spark, tables_dir, "token_requests").select(
        F.lit("request").alias("source"), parsing.utc_date(F.col("received_at")).alias("day"), "latency_seconds")
    look = read_table(spark, tables_dir, "token_lookups").select(
        F.lit("lookup").alias("source"), parsing.utc_date(F.col("requested_at")).alias("day"), "latency_seconds")
    return approx.quantile_estimates(req.unionByName(look), ["day", "source"], "latency_seconds")
