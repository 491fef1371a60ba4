"""Customer events: landing rows to silver, gold and the reports built on them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from strata.functions import parsing
from strata.operators import aggregate, approx, customers, documents, quality
from strata.operators.refine import REQUIRED_COLUMNS, refine_bronze
from strata.session import run_folder
from strata.sources import feed, files, jdbc, warehouse
from strata.sources.tables import read_table

LENIENT = "null"
SILVER_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("customer_id", "event_ts")]
    + [StructField("amount", DoubleType())]
    + [StructField(c, StringType()) for c in ("currency", "channel", "event_type", "event_id", "note",
                                              "file_name")]
    + [StructField("event_date", DateType())]
)
#: Second partition column of silver tables that a stream writes, and the marker such a table carries.
LOAD, BY_LOAD = "load_id", "_BY_LOAD"
GOLD_SCHEMA = StructType([StructField("customer_id", StringType()), StructField("total_amount", DoubleType()),
                          StructField("event_date", DateType())])


# --- jobs over paths -------------------------------------------------------------------

def ingest(bronze: DataFrame, silver_path: str, on_error: str = "fail",
           observation: Observation | None = None) -> None:
    """Type landing rows and append them to silver, partitioned by event date.

    Column names are checked before any row is read; the writer's commit
    leaves the completion marker.  Rerunning appends the same rows again.
    With ``observation``, row and NULL counts are gathered by the write itself.
    """
    silver = refine_bronze(bronze, on_error)
    if observation is not None:
        silver = silver.observe(observation, F.count(F.lit(1)).alias("rows"),
                                *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in silver.columns])
    append_silver(silver, silver_path)


def append_silver(silver: DataFrame, silver_path: str) -> None:
    """Append typed rows to silver in the folders the table has: by event date, and by load if a stream writes it too."""
    note_columns(silver, silver_path)
    if files.marker_exists(silver.sparkSession, silver_path, BY_LOAD):
        files.partitioned_append(silver.withColumn(LOAD, F.lit("batch")), silver_path, ["event_date", LOAD])
    else:
        files.partitioned_append(silver, silver_path)


def open_for_streams(spark: SparkSession, silver_path: str) -> None:
    """Make a new silver table one that streams can write, or check that it is.

    A stream repeats its last batch after a stop, and replaces what the first
    attempt wrote; so its rows need folders of their own.
    """
    if files.marker_exists(spark, silver_path, BY_LOAD):
        return
    if files.path_exists(spark, silver_path):
        raise ValueError(f"{silver_path} has no folders by load; compact it with for_streams=True and stream into the result")
    files.write_marker(spark, silver_path, BY_LOAD)


def replace_load(silver: DataFrame, silver_path: str, load_id: str) -> None:
    """Write one load into silver; writing the same load again replaces it."""
    note_columns(silver, silver_path)
    files.partitions_overwrite(silver.withColumn(LOAD, F.lit(load_id)), silver_path, ["event_date", LOAD])
    files.write_marker(silver.sparkSession, silver_path)


def bronze_to_silver(spark: SparkSession, bronze_path: str, silver_path: str, on_error: str = "fail",
                     **csv_options) -> None:
    """Headed landing CSV under ``bronze_path`` to silver Parquet under ``silver_path``."""
    ingest(files.csv_scan(spark, bronze_path, **csv_options), silver_path, on_error)


def ingest_feed(spark: SparkSession, landing_path: str, silver_path: str, on_error: str = "fail") -> None:
    """Landing CSV whose columns change from file to file, to silver; large files are read by many tasks.

    Nothing is written if any file lacks a required column.
    """
    ingest(feed.feed_scan(spark, landing_path, REQUIRED_COLUMNS), silver_path, on_error)


def note_columns(silver: DataFrame, silver_path: str) -> None:
    """Record the columns of rows that are about to be written, so that readers needn't open files to find them."""
    spark = silver.sparkSession
    if not files.recorded_columns(spark, silver_path) and files.path_exists(spark, silver_path):
        files.record_columns(spark, silver_path, silver_schema(spark, silver_path))
    files.record_columns(spark, silver_path, silver.schema)


def silver_schema(spark: SparkSession, silver_path: str) -> StructType:
    """Silver's known columns, then whatever else was written to it, then event_date.

    Added columns come from the table's own record.  A table without one has the
    schemas of all its files merged.  event_date is a date even when the only
    partition is the NULL one.  A table without files has the known columns.
    """
    there = files.recorded_columns(spark, silver_path)
    if not there:
        try:
            there = files.parquet_scan(spark, silver_path, merge_schema=True).schema.fields
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
    added = [f for f in there if f.name not in (*SILVER_SCHEMA.names, LOAD)]
    return StructType([*SILVER_SCHEMA.fields[:-1], *added, SILVER_SCHEMA.fields[-1]])


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver read back with every column of its files; event_date comes from the folder names.

    Columns missing from older files read as NULL.
    """
    return files.parquet_scan(spark, silver_path, schema=silver_schema(spark, silver_path))


def silver_to_gold(spark: SparkSession, silver_path: str, gold_path: str, warehouse_table: str | None = None,
                   warehouse_setting: str | None = "false", warehouse_format: str = "parquet",
                   gated: bool = False) -> None:
    """Sum silver per customer and date and replace the whole gold table.

    With ``gated`` the job first requires silver's completion marker and raises,
    writing nothing, when it is missing.  When the warehouse switch is on, gold
    is appended to the warehouse table from the written gold files, so the
    aggregate is computed once.
    """
    silver = (files.gated_scan(spark, silver_path, schema=SILVER_SCHEMA) if gated
              else read_silver(spark, silver_path))
    files.partitioned_overwrite(aggregate.daily_customer_total(silver), gold_path)
    if warehouse_table is not None:
        gold = files.parquet_scan(spark, gold_path, schema=GOLD_SCHEMA)
        warehouse.warehouse_append(gold, warehouse_table, warehouse_format, warehouse_setting)


def refresh_gold_dates(spark: SparkSession, silver_path: str, gold_path: str, new_rows: DataFrame) -> list:
    """Recompute gold only for the event dates present in ``new_rows`` (NULL included).

    Silver is read with a partition filter on those dates, and only their gold
    partitions are replaced (dynamic partition overwrite); other gold
    partitions keep their files.  The touched dates are a distinct list of
    calendar days, small by nature.  Returns them.
    """
    touched = [r[0] for r in new_rows.select("event_date").distinct().collect()]
    dates = [d for d in touched if d is not None]
    cond = F.col("event_date").isin(dates) if dates else F.lit(False)
    if len(dates) < len(touched):
        cond = cond | F.col("event_date").isNull()
    silver = read_silver(spark, silver_path).where(cond)
    files.partitions_overwrite(aggregate.daily_customer_total(silver), gold_path)
    return touched


def compact(spark: SparkSession, silver_path: str, target_path: str, for_streams: bool = False) -> None:
    """Rewrite silver into fewer, larger files per date partition, at a new location.

    Rows are rebalanced on event_date, so each date gets few right-sized files
    and a hot date is split over several tasks.  Writing to a new location and
    switching readers to it means no reader sees a half-written partition.  With
    ``for_streams``, streams can write into the result.
    """
    if for_streams:
        open_for_streams(spark, target_path)
    append_silver(read_silver(spark, silver_path), target_path)


def quarantine(spark: SparkSession, bronze: DataFrame, silver_path: str, quarantine_path: str) -> None:
    """Write every problem of every landing row to a quarantine table; silver still gets every row."""
    quality.quarantine_reasons(bronze).write.mode("append").parquet(quarantine_path)
    ingest(bronze, silver_path, LENIENT)


# --- the tables the reports start from ----------------------------------------------

def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows: every column text, exactly as a headed CSV read gives them."""
    return read_table(spark, tables_dir, "bronze_events")


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows as the ingest job makes them (lenient typing), without writing them."""
    return refine_bronze(bronze_rows(spark, tables_dir), LENIENT)


def gold_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold (daily totals per customer) computed from the landing rows, without writing."""
    return aggregate.daily_customer_total(silver_rows(spark, tables_dir))


def _written_silver(spark: SparkSession, tables_dir: str, folder: str) -> str:
    path = f"{folder}/silver"
    ingest(bronze_rows(spark, tables_dir), path, LENIENT)
    return path


# --- named jobs --------------------------------------------------------------------------

def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine every landing row into silver, append it, and read silver back."""
    folder = run_folder(spark, "silver")
    return read_silver(spark, _written_silver(spark, tables_dir, folder))


def gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver to gold: replace the whole gold table and read it back."""
    folder = run_folder(spark, "gold")
    silver = _written_silver(spark, tables_dir, folder)
    silver_to_gold(spark, silver, f"{folder}/gold")
    return files.parquet_scan(spark, f"{folder}/gold", schema=GOLD_SCHEMA)


def gated_gold_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold built only after checking silver's completion marker."""
    folder = run_folder(spark, "gated-gold")
    silver = _written_silver(spark, tables_dir, folder)
    silver_to_gold(spark, silver, f"{folder}/gold", gated=True)
    return files.parquet_scan(spark, f"{folder}/gold", schema=GOLD_SCHEMA)


def warehouse_after_two_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run silver-to-gold twice with the warehouse switch on; the warehouse holds gold twice."""
    folder = run_folder(spark, "warehouse")
    silver = _written_silver(spark, tables_dir, folder)
    for setting in ("true", "TRUE"):
        silver_to_gold(spark, silver, f"{folder}/gold", warehouse_table=f"{folder}/warehouse",
                       warehouse_setting=setting)
    return spark.read.schema(GOLD_SCHEMA).parquet(f"{folder}/warehouse")


def silver_date_range(spark: SparkSession, tables_dir: str, first: str = "2024-02-01",
                      last: str = "2024-02-07") -> DataFrame:
    """Only the silver partitions of a date range; the filter prunes partition folders."""
    folder = run_folder(spark, "silver-range")
    silver = read_silver(spark, _written_silver(spark, tables_dir, folder))
    return silver.where(F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def load_quality_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures of every day's landing files per silver column, to spot a broken feed."""
    silver = silver_table(spark, tables_dir)
    return aggregate.dataset_profile(silver, ingest_date=parsing.ingest_date(F.col("file_name")))


def purchases_with_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchase with the time and channel of the customer's last view or cart action before it."""
    return customers.last_touch(silver_rows(spark, tables_dir))


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-column profile of silver: rows, NULLs and exact distinct values.

    Row and NULL counts are recorded by the silver write itself (an
    observation, no second pass); they are kept with the file count and bytes
    of the written table in ``<run folder>/write_metrics``.
    """
    folder = run_folder(spark, "profile")
    silver_path = f"{folder}/silver"
    seen = Observation("silver_write")
    ingest(bronze_rows(spark, tables_dir), silver_path, LENIENT, observation=seen)
    metrics = seen.get
    stats = files.file_stats(spark, silver_path).first()
    written = {**metrics, "files": stats["files"], "bytes": stats["bytes"]}
    spark.createDataFrame([written]).write.parquet(f"{folder}/write_metrics")
    return aggregate.dataset_profile(read_silver(spark, silver_path)).select("column_name", "rows", "nulls", "distinct_values")


def quarantined_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every landing row, written to a quarantine table while silver gets every row."""
    folder = run_folder(spark, "quarantine")
    quarantine(spark, bronze_rows(spark, tables_dir), f"{folder}/silver", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def gold_through_jdbc(spark: SparkSession, tables_dir: str, url: str | None = None,
                      partitions: int = 8) -> DataFrame:
    """Append gold to a relational table, then read it back in parallel date ranges.

    Without ``url`` an in-memory Derby database inside this JVM is used; it is
    visible to this process only, so that default suits local sessions.  Derby's
    DOUBLE cannot hold NaN or infinities, so there the total is stored as its
    exact text spelling and read back as a double.
    """
    folder = run_folder(spark, "jdbc")
    table = "GOLD_DAILY"
    url = url or f"jdbc:derby:memory:{folder.rsplit('/', 1)[-1].replace('-', '_')};create=true"
    derby = url.startswith("jdbc:derby")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if derby else {}
    gold = gold_rows(spark, tables_dir).select("customer_id", "event_date", "total_amount")
    if derby:
        gold = gold.withColumn("total_amount", F.col("total_amount").cast("string"))
    jdbc.jdbc_append(gold, url, table, **props)
    back = jdbc.jdbc_read_ranges(spark, url, table, "event_date", partitions, **props)
    return back.select(F.col("customer_id").cast("string").alias("customer_id"),
                       F.col("event_date").cast("date").alias("event_date"),
                       F.col("total_amount").cast("double").alias("total_amount"))


# --- reports over silver and gold ------------------------------------------------------

def landing_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, unreadable amounts and dates, and the event dates it carries."""
    return quality.file_manifest(bronze_rows(spark, tables_dir))


def duplicate_landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that occur more than once with every column equal."""
    return quality.exact_duplicates(bronze_rows(spark, tables_dir))


def resent_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events delivered in more than one landing file."""
    return quality.resent_events(bronze_rows(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that landed in a file dated after the event date, by ingest and event date."""
    return quality.late_arrivals(silver_rows(spark, tables_dir))


def hourly_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events by the hour of day written in the event time, and by event type."""
    return quality.hourly_histogram(bronze_rows(spark, tables_dir))


def refund_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases against refunds per customer, by count and amount."""
    return customers.refund_ratio(silver_rows(spark, tables_dir))


def spend_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer days more than three standard deviations from the customer's mean daily spend."""
    return customers.daily_outliers(gold_rows(spark, tables_dir))


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer sessions: events separated by no more than thirty minutes."""
    return customers.sessions(silver_rows(spark, tables_dir))


def activity_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime first and last day, active days, events and spend per customer."""
    return customers.activity_summary(silver_rows(spark, tables_dir))


def channel_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts and amounts per day and channel, per day, and overall."""
    return aggregate.channel_rollup(silver_rows(spark, tables_dir))


def top_spenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-spending customers of each day."""
    return customers.top_per_day(gold_rows(spark, tables_dir))


def spend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's daily spend against their previous active day."""
    return customers.day_over_day(gold_rows(spark, tables_dir))


def running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative spend per customer up to each active day."""
    return customers.running_total(gold_rows(spark, tables_dir))


def rolling_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing spend and active days per customer and active day."""
    return customers.rolling_total(gold_rows(spark, tables_dir), 7)


def gold_in_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals per customer in US dollars, converting each event by its own currency."""
    silver = silver_rows(spark, tables_dir).withColumn("_code", F.coalesce(F.col("currency"), F.lit("USD")))
    rates = read_table(spark, tables_dir, "currency_rates")
    conv = documents.convert(silver, "amount", "_code", rates, "USD", "usd")
    return conv.groupBy("customer_id", "event_date").agg(
        F.sum("usd").alias("total_usd"),
        F.count_if(F.col("amount").isNotNull() & F.col("usd").isNull()).alias("unconverted_rows"))


def distinct_customers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per event date (HyperLogLog++)."""
    return approx.distinct_estimate(silver_rows(spark, tables_dir), ["event_date"], "customer_id",
                                    out="est_customers")


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per event date."""
    silver = silver_rows(spark, tables_dir).where(F.col("event_date").isNotNull())
    return approx.quantile_estimates(silver, ["event_date"], "amount")


def heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with a large share of all events, found in one bounded-memory pass."""
    items, total = approx.heavy_hitters(silver_rows(spark, tables_dir), "customer_id")
    return items.select(F.col("item").alias("customer_id"), F.col("est").cast("double").alias("est_events"),
                        (F.col("est") / F.lit(total)).alias("share"))


def silver_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A seeded one-percent Bernoulli sample of silver, the same rate on every date."""
    place = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    rows = refine_bronze(bronze_rows(spark, tables_dir).withColumns(place), LENIENT)
    return approx.bernoulli_sample(rows, fraction, seed, list(place)).drop(*place)


def silver_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes of each silver date partition, to spot small files and skewed dates.

    Computed from the written table's file metadata: one scan, grouped by
    partition, with file sizes summed over distinct files.
    """
    folder = run_folder(spark, "partition-stats")
    path = _written_silver(spark, tables_dir, folder)
    rows = read_silver(spark, path).select("event_date", F.col("_metadata.file_path").alias("f"),
                                           F.col("_metadata.file_size").alias("size"))
    per_file = rows.groupBy("event_date", "f").agg(F.count("*").alias("n"), F.first("size").alias("size"))
    return per_file.groupBy("event_date").agg(F.sum("n").alias("rows"), F.count("*").alias("files"),
                                               F.sum("size").alias("bytes"))


def gold_balance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date, silver against the written gold: rows, groups and amounts must balance.

    ``difference`` is gold's total minus silver's; a non-zero value (beyond
    rounding) means gold was built from other silver rows than those present.
    """
    folder = run_folder(spark, "balance")
    silver_path = _written_silver(spark, tables_dir, folder)
    silver_to_gold(spark, silver_path, f"{folder}/gold")
    s = (read_silver(spark, silver_path).groupBy("event_date")
         .agg(F.count("*").alias("silver_rows"), F.sum("amount").alias("silver_amount"),
              F.count_distinct("customer_id").alias("_ids"),
              F.max(F.col("customer_id").isNull().cast("int")).alias("_null_id")))
    g = (files.parquet_scan(spark, f"{folder}/gold", schema=GOLD_SCHEMA).groupBy("event_date")
         .agg(F.count("*").alias("gold_groups"), F.sum("total_amount").alias("gold_amount")))
    j = s.join(g, s["event_date"].eqNullSafe(g["event_date"]), "full")
    return j.select(F.coalesce(s["event_date"], g["event_date"]).alias("event_date"), "silver_rows",
                    "silver_amount", (F.col("_ids") + F.col("_null_id")).alias("expected_groups"),
                    "gold_groups", "gold_amount",
                    (F.col("gold_amount") - F.col("silver_amount")).alias("difference"))


def weekly_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the week of their first event and how many are active each later week."""
    return customers.weekly_cohorts(silver_rows(spark, tables_dir))


def channel_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts and purchases per day and channel, with rates relative to views."""
    return customers.channel_funnel(silver_rows(spark, tables_dir))
