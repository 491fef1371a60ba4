"""Always-on tokenization: requests arrive as a stream and grow the vault table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import tokens as tok
from strata.streaming import sinks

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string, latency_seconds double"
VAULT_SCHEMA = "token string, value string, shard string"


def _shard(token):
    """Vault partition of a token: its first two characters (256 shards for hex tokens)."""
    return F.substring(token, 1, 2)


def seed_vault(vault: DataFrame, vault_path: str) -> None:
    """Start a vault table from existing (token, value) rows, partitioned by token shard."""
    (vault.select("token", "value").withColumn("shard", _shard(F.col("token")))
          .write.mode("errorifexists").partitionBy("shard").parquet(vault_path))


def read_vault(spark: SparkSession, vault_path: str) -> DataFrame:
    """The vault as (token, value) rows."""
    return spark.read.schema(VAULT_SCHEMA).parquet(vault_path).select("token", "value")


def compact_vault(spark: SparkSession, vault_path: str, target_path: str) -> None:
    """Rewrite a vault grown by many small appends into few files per shard, at a new location.

    No row changes.  Readers and the token stream move to the new location once
    it is complete; until then, or after a stop midway, the old one holds every row.
    Run it while no stream adds tokens.
    """
    vault = read_vault(spark, vault_path).withColumn("shard", _shard(F.col("token")))
    vault.hint("rebalance", "shard").write.mode("errorifexists").partitionBy("shard").parquet(target_path)


def stream_issue_tokens(spark: SparkSession, requests_path: str, vault_path: str, audit_path: str,
                        checkpoint: str, key: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Tokenize requests as they arrive and add unseen tokens to the vault.

    Each micro-batch anti-joins its new tokens against the vault shards they
    fall in (the vault is partitioned by the tokens' first two characters) and
    appends the rest, so replaying a batch after a restart adds nothing, no row
    is ever evicted (the vault is a table, not watermarked state), and a batch
    reads only the part of the vault it can collide with.  Audit
    rows, which never hold plaintext, are written per batch idempotently.
    Assumes one writer per vault.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = tok.issue_tokens(tok.validate_requests(batch), key).persist()
        fresh = checked.where(F.col("status") == tok.OK).select("token", "value")
        # Only the shards this batch touches are read (at most 256 values).
        shards = [r[0] for r in fresh.select(_shard(F.col("token"))).distinct().collect()]
        if shards:
            vault = spark.read.schema(VAULT_SCHEMA).parquet(vault_path).where(F.col("shard").isin(shards))
            additions = tok.vault_additions(vault, fresh)
            (additions.withColumn("shard", _shard(F.col("token")))
                      .write.mode("append").partitionBy("shard").parquet(vault_path))
        sinks.write_batch(tok.request_audit(checked), batch_id, audit_path)
        checked.unpersist()

    writer = reader.parquet(requests_path).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
