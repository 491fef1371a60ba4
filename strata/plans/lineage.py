"""Lineage jobs: run durations and outcomes, dataset freshness, and graph reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import lineage
from strata.sources.tables import read_table

# The shared customer silver dataset whose downstream impact is reported.
CUSTOMER_SILVER = "s3a://refined/customer_events/"


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lineage events table."""
    return read_table(spark, tables_dir, "lineage_events")


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end, final state and duration of every finished run."""
    return lineage.run_durations(events(spark, tables_dir))


def job_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: runs completed, failed, aborted or unfinished, and the failure rate."""
    return lineage.job_outcomes(events(spark, tables_dir))


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each dataset was last written by a completed run, by how many jobs and runs."""
    return lineage.dataset_writers(events(spark, tables_dir))


def upstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (dataset, upstream) pair joined by a path in the dataset graph, with shortest hops."""
    closure = lineage.upstream_closure(lineage.dataset_edges(events(spark, tables_dir)))
    return closure.select("dataset", "upstream", F.col("hops").cast("int"))


def downstream_impact(spark: SparkSession, tables_dir: str, source: str = CUSTOMER_SILVER) -> DataFrame:
    """Datasets reachable from ``source`` in the dataset graph, with hops and writer jobs."""
    ev = events(spark, tables_dir)
    reach = lineage.downstream_of(lineage.dataset_edges(ev), source)
    writers = lineage.dataset_writers(ev).select("dataset", F.col("writer_jobs").alias("jobs"))
    return (reach.join(writers, "dataset", "left")
                 .select("dataset", F.col("hops").cast("int"), F.coalesce("jobs", F.lit(0)).alias("jobs")))


def source_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets read by completed runs but never written by one."""
    return lineage.source_datasets(events(spark, tables_dir))


def rebuild_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage in which each job must rerun to rebuild all datasets, with circles marked."""
    return lineage.rebuild_order(events(spark, tables_dir))


def correction_arrival(spark: SparkSession, tables_dir: str, source: str = CUSTOMER_SILVER,
                       corrected_at: str = "2024-02-01T00:00:00Z") -> DataFrame:
    """When a correction of ``source`` reached each dataset made from it; NULL for those that still lack it."""
    ev = events(spark, tables_dir)
    derived = lineage.downstream_of(lineage.dataset_edges(ev), source).select("dataset").where(F.col("dataset") != source)
    return derived.join(lineage.correction_arrivals(ev, source, corrected_at), "dataset", "left")
