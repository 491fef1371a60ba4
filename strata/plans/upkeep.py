"""Keeping the customer tables right: repairs, erasure, history, and the whole chain for one delivery.

Jobs that change a table write the result to a new location; readers move there
once it is complete, and a stop midway leaves the old table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import utc_date
from strata.operators import summaries
from strata.plans import customer_events as ce
from strata.session import run_folder, session_setting
from strata.sources import files, sync
from strata.sources.tables import read_table

# Parquet bytes that a task reads where it has to hold its rows; in memory they can take twenty times as much.
READ_PIECE = "32m"


def without_copies(silver: DataFrame) -> DataFrame:
    """One row for every set of rows that differ in file_name at most; it keeps the smallest file_name.

    NULLs are equal to each other, and so are NaNs.  Copies are combined before
    the shuffle, so an event that was sent very often is no burden.
    """
    keys = [c for c in silver.columns if c != "file_name"]
    return silver.groupBy(*[f"`{k}`" for k in keys]).agg(F.min("file_name").alias("file_name")).select(*[f"`{c}`" for c in silver.columns])


def repair_silver(spark: SparkSession, silver_path: str, target_path: str) -> None:
    """Rewrite silver so that events count once, after an ingest ran twice or files were sent again.

    Every reading task sorts its rows to combine copies, so silver is read in small pieces.
    """
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", READ_PIECE):
        ce.append_silver(without_copies(ce.read_silver(spark, silver_path)), target_path)


def erase_customers(spark: SparkSession, requests: DataFrame, silver_path: str, gold_path: str, vault_path: str,
                    target_path: str) -> None:
    """Write silver, gold and the token vault without the customers in ``requests`` (customer_id) below ``target_path``.

    Ids match as exact text and rows without an id stay.  The old tables still
    hold the customers until they are deleted.
    """
    ids = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    silver, gold = ce.read_silver(spark, silver_path), files.parquet_scan(spark, gold_path, schema=ce.GOLD_SCHEMA)
    ce.append_silver(silver.join(ids, "customer_id", "left_anti").select(*[f"`{c}`" for c in silver.columns]), f"{target_path}/silver")
    files.partitioned_append(gold.join(ids, "customer_id", "left_anti"), f"{target_path}/gold")
    vault = spark.read.parquet(vault_path)
    vault.join(ids, vault["value"] == ids["customer_id"], "left_anti").write.mode("errorifexists").parquet(f"{target_path}/vault")


def deliver(spark: SparkSession, landing_path: str, silver_path: str, mirror_path: str, gold_path: str, warehouse_table: str,
            warehouse_setting: str | None = "false", warehouse_format: str = "parquet", on_error: str = "fail") -> None:
    """The whole chain for newly landed files: silver, its mirror in the second store, gold from there, the warehouse.

    Each store's endpoint and credentials are set with ``files.set_up_bucket``.
    Without the mirror's completion marker the job fails and gold stays as it was.
    """
    ce.bronze_to_silver(spark, landing_path, silver_path, on_error)
    sync.incremental_sync(spark, silver_path, mirror_path, schema=ce.silver_schema(spark, silver_path))
    ce.silver_to_gold(spark, mirror_path, gold_path, warehouse_table, warehouse_setting, warehouse_format, gated=True)


def gold_versions(silver: DataFrame) -> DataFrame:
    """What gold said after each day's landing files: daily totals with the days from and to which they held.

    Files are dated by the folder below ``customer/`` in file_name; rows without
    a valid date count as the earliest.  Totals of one day are summed first, so
    a customer's history has one row per day with new files.
    """
    folder = F.regexp_extract("file_name", "customer/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    arrived = silver.groupBy("customer_id", "event_date", folder.try_cast("date").alias("valid_from")).agg(F.sum("amount").alias("_added"))
    versions = Window.partitionBy("customer_id", "event_date").orderBy(F.asc_nulls_first("valid_from"))
    return arrived.select("customer_id", "event_date", "valid_from", F.lead("valid_from").over(versions).alias("valid_to"),
                          F.sum("_added").over(versions).alias("total_amount"))


def gold_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the daily totals, so that a report can be repeated as of any day."""
    return gold_versions(ce.silver_rows(spark, tables_dir))


def summarise_days(silver: DataFrame, latencies: DataFrame, summaries_path: str) -> None:
    """Store a small summary of each day in the given rows; summaries of other days stay as they are.

    Pass all rows of the days to be summarised: a day that has a summary gets a new one.
    """
    files.partitions_overwrite(summaries.daily_summaries(silver, latencies), summaries_path, "day")


def answer_latencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, latency_seconds) of every answer of the token service, by UTC date."""
    requests, lookups = read_table(spark, tables_dir, "token_requests"), read_table(spark, tables_dir, "token_lookups")
    return (requests.select(utc_date(F.col("received_at")).alias("day"), "latency_seconds")
                    .unionByName(lookups.select(utc_date(F.col("requested_at")).alias("day"), "latency_seconds")))


def period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, active customers, spend and token latency per week and month, from stored daily summaries."""
    path = f"{run_folder(spark, 'periods')}/days"
    summarise_days(ce.silver_rows(spark, tables_dir), answer_latencies(spark, tables_dir), path)
    return summaries.period_report(files.parquet_scan(spark, path, schema=summaries.SCHEMA))
