"""One-way sync of a partitioned dataset to a second store.

Partitions are compared by content.  Every data file has a fingerprint: its row
count and two order-free sums of 64-bit row hashes, taken as decimals so that
they cannot overflow and repeated rows do not cancel.  A partition's fingerprint
is the sum over its files.  Fingerprints are recorded beside the copy together
with each file's name, size and time, so a later sync reads only files that it
hasn't seen; the rest is a listing of both stores.  New and changed partitions
are rewritten with a dynamic partition overwrite, and what was written is read
back and compared.  Partitions found only at the destination are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources import files

STATUSES = ("copied_new", "copied_changed", "unchanged", "kept_extra")
#: The folder below the destination that records the fingerprints of both stores' files.
RECORDS = "_fingerprints"
FILE_KEY = ["file", "size", "modified"]


def row_hash(columns: list[str], salt: str = "") -> Column:
    """64-bit hash of a whole row.

    A NULL adds nothing, so files written before a column was added keep their fingerprint.
    """
    parts = [F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.lit(salt + c), F.col(f"`{c}`"))).otherwise(F.lit(0)) for c in columns]
    return F.xxhash64(reduce(Column.bitwiseXOR, parts, F.lit(0).cast("long")))


def fingerprints(df: DataFrame, *by: str) -> DataFrame:
    """(rows, hash sum, second hash sum) for every group of rows with equal ``by`` columns."""
    cols = [c for c in df.columns if c not in by]
    return df.groupBy(*by).agg(F.count("*").alias("rows"), *(
        F.sum(row_hash(cols, salt).cast("decimal(38,0)")).alias(name) for name, salt in (("h1", ""), ("h2", "second "))))


def _within(df: DataFrame, by: str, since, until) -> DataFrame:
    if since is not None:
        df = df.where(F.col(by) >= F.lit(since))
    return df if until is None else df.where(F.col(by) <= F.lit(until))


def recorded_fingerprints(spark: SparkSession, path: str, schema: StructType, by: str, records: str, since=None, until=None) -> DataFrame:
    """Fingerprints of the partitions of the dataset at ``path``.

    Only files that ``records`` doesn't know by name, size and time are read, and
    recorded.
    """
    kind = schema[by].dataType
    record = StructType.fromDDL("file string, size long, modified timestamp").add(by, kind)
    record = record.add("rows", "long").add("h1", "decimal(38,0)").add("h2", "decimal(38,0)")

    def known() -> DataFrame:
        there = files.path_exists(spark, records)
        return spark.read.schema(record).parquet(records).dropDuplicates(FILE_KEY) if there else spark.createDataFrame([], record)

    listed = _within(files.data_files(spark, path, by, kind), by, since, until).drop(by)
    fresh = listed.join(known(), FILE_KEY, "left_anti").checkpoint(eager=True)
    if not fresh.isEmpty():
        # A reader is given the names of new files; if all are new, the folder says the same.
        partly = fresh.count() < listed.count()
        paths = [r.path for r in fresh.select("path").toLocalIterator()] if partly else [path]
        rows = spark.read.schema(schema).option("basePath", path).parquet(*paths)
        made = fingerprints(_within(rows, by, since, until).select(*[f"`{c}`" for c in schema.names], F.col("_metadata.file_path").alias("file")), by, "file")
        # Files without rows are recorded too, so that they aren't read again.
        (fresh.drop("path").join(made, "file", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
              .select(*record.names).write.mode("append").parquet(records))
    sums = [F.sum(c).alias(c) for c in ("rows", "h1", "h2")]
    # Settled here, as Spark takes two readings of the records for the same one even if rows were added between them.
    return listed.join(known(), FILE_KEY).where("rows > 0").groupBy(by).agg(*sums).checkpoint(eager=True)


def compare(source: DataFrame, destination: DataFrame, by: str) -> DataFrame:
    """Status of every partition in either side, with row counts, from the fingerprints of both."""
    s, d = source.alias("s"), destination.alias("d")
    j = s.join(d, F.col(f"s.{by}").eqNullSafe(F.col(f"d.{by}")), "full")
    same = F.lit(True)
    for c in ("rows", "h1", "h2"):
        same = same & (F.col(f"s.{c}") == F.col(f"d.{c}"))
    status = (F.when(F.col("d.rows").isNull(), "copied_new").when(F.col("s.rows").isNull(), "kept_extra")
               .when(same, "unchanged").otherwise("copied_changed"))
    return j.select(F.coalesce(F.col(f"s.{by}"), F.col(f"d.{by}")).alias(by), status.alias("status"),
                    F.col("s.rows").alias("source_rows"), F.col("d.rows").alias("_dest_rows"))


def compare_totals(source: DataFrame, destination: DataFrame, by: str, key: str = "customer_id",
                   total: str = "total_amount", tolerance: float = 0.005) -> DataFrame:
    """Like :func:`compare` for tables with one row per key and partition, allowing for rounding.

    A full rebuild adds amounts in another order, so totals less than
    ``tolerance`` apart are equal, as are two NULLs or two NaNs.
    """
    s = source.select(by, key, total, F.lit(True).alias("here")).alias("s")
    d = destination.select(by, key, total, F.lit(True).alias("here")).alias("d")
    j = s.join(d, F.col(f"s.{by}").eqNullSafe(F.col(f"d.{by}")) & F.col(f"s.{key}").eqNullSafe(F.col(f"d.{key}")), "full")
    ours, theirs = F.col(f"s.{total}"), F.col(f"d.{total}")
    close = ours.eqNullSafe(theirs) | F.coalesce(F.abs(ours - theirs) < tolerance, F.lit(False))
    both = F.col("s.here").isNotNull() & F.col("d.here").isNotNull()
    g = j.groupBy(F.coalesce(f"s.{by}", f"d.{by}").alias(by)).agg(
        F.count("s.here").alias("_source_rows"), F.count("d.here").alias("_dest_rows"), F.every(both & close).alias("_equal"))
    status = (F.when(F.col("_dest_rows") == 0, "copied_new").when(F.col("_source_rows") == 0, "kept_extra")
               .when(F.col("_equal"), "unchanged").otherwise("copied_changed"))
    return g.select(by, status.alias("status"), F.when(F.col("_source_rows") > 0, F.col("_source_rows")).alias("source_rows"),
                    "_dest_rows")


def incremental_sync(spark: SparkSession, src: str, dst: str, by: str = "event_date",
                     schema=None, since=None, until=None, comparison=None) -> DataFrame:
    """Copy new and changed partitions of ``src`` to ``dst``; returns the per-partition report.

    While partitions are being copied, the destination's completion marker says
    so and gated readers refuse the dataset; a sync that stops midway leaves it
    that way until the next one is through.  A second run finds every source
    partition unchanged and reads and writes no data.  ``since`` / ``until``
    (inclusive) limit the sync to a range of partition values; the NULL partition
    is then left out.

    Partitions are compared by recorded fingerprints, or by ``comparison``, a
    function of both datasets and ``by`` such as :func:`compare_totals`, which
    reads both.  Pass a ``schema`` with all columns if files differ in theirs.
    """
    source = files.parquet_scan(spark, src, schema=schema)
    schema = source.schema
    records = f"{dst.rstrip('/')}/{RECORDS}"
    there = files.path_exists(spark, dst)

    def recorded(path: str) -> DataFrame:
        return recorded_fingerprints(spark, path, schema, by, records, since, until)

    if comparison is None:
        theirs = recorded(dst) if there else fingerprints(spark.createDataFrame([], schema), by)
        report = compare(recorded(src), theirs, by)
    else:  # a first sync starts from an empty destination
        theirs = files.parquet_scan(spark, dst, schema=schema) if there else spark.createDataFrame([], schema)
        report = comparison(_within(source, by, since, until), _within(theirs, by, since, until), by)
    # Settle the comparison before anything is written: it must describe the
    # destination as it was, not as the copy leaves it.
    report = report.checkpoint(eager=True)
    to_copy = report.where(F.col("status").isin("copied_new", "copied_changed")).select(by)
    if not to_copy.isEmpty():
        files.write_marker(spark, dst, finished=False)
        # The list has one row per partition; sent to every task, it spares the rows a shuffle.
        changed = source.join(F.broadcast(to_copy), source[by].eqNullSafe(to_copy[by]), "left_semi")
        files.copy_partitions(changed.select(*source.columns), dst, by)
        if comparison is None:
            unlike = compare(recorded(src), recorded(dst), by).where("status LIKE 'copied%'")
            if not unlike.isEmpty():
                raise RuntimeError(f"{dst} differs from {src} after the copy; one of them was written to meanwhile")
    files.write_marker(spark, dst)
    return report.select(by, "status", "source_rows",
                         F.when(F.col("status") == "kept_extra", F.col("_dest_rows"))
                          .otherwise(F.col("source_rows")).alias("destination_rows"))
