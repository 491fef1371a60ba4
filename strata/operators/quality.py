"""Landing data quality: quarantine reasons, file manifests, repeats and late files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import parsing
from strata.session import run_folder

BRONZE_COLUMNS = ("customer_id", "event_ts", "amount", "currency", "channel",
                  "event_type", "event_id", "note", "file_name")


def quarantine_reasons(bronze: DataFrame) -> DataFrame:
    """One row per (landing row, problem) for rows that silver cannot type cleanly.

    A row with two problems gives two rows; rows without a problem give none.
    Empty text is invalid, not missing.
    """
    cid, ts, amt = F.col("customer_id"), F.col("event_ts"), F.col("amount")
    null_text = F.lit(None).cast("string")

    def problem(cond, reason, raw):
        return F.when(cond, F.struct(F.lit(reason).alias("reason"), raw.alias("raw_value")))

    problems = F.array(
        problem(cid.isNull(), "customer_id_missing", null_text),
        problem(amt.isNull(), "amount_missing", null_text),
        problem(amt.isNotNull() & parsing.lenient_double(amt).isNull(), "amount_invalid", amt),
        problem(ts.isNull(), "event_ts_missing", null_text),
        problem(ts.isNotNull() & parsing.leading_date(ts).isNull(), "event_ts_invalid", ts),
    )
    return (bronze.select("event_id", "file_name",
                          F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
                  .select("event_id", "file_name", "p.reason", "p.raw_value"))


def file_manifest(bronze: DataFrame) -> DataFrame:
    """Per landing file: rows, unusable amounts and dates, and the event dates it carries."""
    amt, ts = F.col("amount"), F.col("event_ts")
    typed = bronze.select("file_name", amt, ts,
                          parsing.lenient_double(amt).alias("_amount"),
                          parsing.leading_date(ts).alias("_date"))
    return typed.groupBy("file_name").agg(
        F.count("*").alias("rows"),
        F.count_if(amt.isNotNull() & F.col("_amount").isNull()).alias("bad_amount"),
        F.count_if(ts.isNotNull() & F.col("_date").isNull()).alias("bad_date"),
        F.min("_date").alias("min_event_date"),
        F.max("_date").alias("max_event_date"),
    )


def exact_duplicates(bronze: DataFrame, columns=BRONZE_COLUMNS) -> DataFrame:
    """Sets of rows equal in every column (NULL equals NULL) with more than one member.

    Row hashes that occur more than once are stored first, and only rows with
    such a hash are compared as a whole, so tasks needn't hold all rows' texts.
    """
    spark, path = bronze.sparkSession, f"{run_folder(bronze.sparkSession, 'repeated')}/hashes"
    row = F.xxhash64(*columns)
    bronze.groupBy(row.alias("_hash")).agg(F.count("*").alias("n")).where("n > 1").select("_hash").write.parquet(path)
    repeated = spark.read.parquet(path)
    return (bronze.join(repeated, row == repeated["_hash"], "left_semi").groupBy(*columns).agg(F.count("*").alias("copies"))
                  .where(F.col("copies") > 1))


def resent_events(bronze: DataFrame) -> DataFrame:
    """Events delivered in more than one landing file."""
    return (bronze.where(F.col("event_id").isNotNull())
                  .groupBy("event_id")
                  .agg(F.count_distinct("file_name").alias("files"),
                       F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"),
                       F.count("*").alias("rows"))
                  .where(F.col("files") >= 2))


def late_arrivals(silver: DataFrame) -> DataFrame:
    """Rows that landed in a file dated after the event's own date, by (ingest, event) date."""
    dated = silver.select(parsing.ingest_date(F.col("file_name")).alias("ingest_date"), "event_date")
    return (dated.where(F.col("ingest_date") > F.col("event_date"))
                 .groupBy("ingest_date", "event_date").agg(F.count("*").alias("rows"))
                 .select("ingest_date", "event_date",
                         F.datediff("ingest_date", "event_date").alias("lag_days"), "rows"))


def hourly_histogram(bronze: DataFrame) -> DataFrame:
    """Events by written hour of day and event type."""
    return (bronze.select(parsing.written_hour(F.col("event_ts")).alias("hour"), "event_type")
                  .where(F.col("hour").isNotNull())
                  .groupBy("hour", "event_type").agg(F.count("*").alias("events")))
