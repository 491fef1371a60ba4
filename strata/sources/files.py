"""File datasets: headed landing CSV, date-partitioned Parquet, markers and copies.

Paths are Hadoop URIs (``s3a://``, ``gs://``, ``file:``); store settings such as
``fs.s3a.endpoint`` belong in the session's Hadoop configuration, in the
``options`` passed to a reader or writer, or in :func:`set_up_bucket`.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from strata.session import session_setting

MARKER = "_SUCCESS"
#: What a marker holds while its dataset is being changed.
UNFINISHED = b"being written"
#: Folder below a table with one small file for every set of columns that was written to it.
COLUMNS = "_columns"

# CSV settings that keep text exactly: RFC 4180 quoting, no trimming, and a
# NULL spelling ('\u0000') that never occurs, so an unquoted empty field reads
# as NULL and a quoted empty field as the empty string.
CSV_READ = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Headed CSV, every column a string; columns are matched to the header by position.

    Quoted fields may hold line breaks, so files are read whole (``multiLine``)
    and one file is one scan task; pass ``multiLine="false"`` for landing data
    known to be single-line to let large files split.
    """
    reader = spark.read.options(**CSV_READ).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_write(df: DataFrame, path: str, mode: str = "append", **options) -> None:
    """Write headed CSV that keeps text exactly (no trimming, RFC 4180 quoting)."""
    df.write.options(**CSV_WRITE).options(**options).mode(mode).csv(path)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 merge_schema: bool = False, **options) -> DataFrame:
    """Partitioned Parquet; partition columns come back from folder names.

    Pass ``schema`` when the partition column's type must not depend on which
    folders exist (a table whose only partition is the NULL one, or an empty
    table), and ``merge_schema`` when later appends added columns.  Only the
    columns of ``schema`` come back, whatever else the folder names hold.
    """
    reader = spark.read.options(**options)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    if schema is not None:
        names = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names
        return reader.schema(schema).parquet(path).select(*[f"`{n}`" for n in names])
    return reader.parquet(path)


def partitioned_append(df: DataFrame, path: str, by: str | list[str] = "event_date",
                       then: Callable[[DataFrame], DataFrame] = lambda rows: rows, **options) -> None:
    """Add files under one folder per partition value, keeping existing rows.

    Rows are rebalanced on the partition column first so that each folder gets a
    few right-sized files instead of one small file per task, and a hot date is
    split over several tasks by adaptive execution.  ``then`` is applied after
    that, for columns that are shorter before it.
    """
    cols = [by] if isinstance(by, str) else list(by)
    then(df.hint("rebalance", *cols)).write.options(**options).mode("append").partitionBy(*cols).parquet(path)


def partitioned_overwrite(df: DataFrame, path: str, by: str | list[str] = "event_date", **options) -> None:
    """Replace the whole table, including partitions absent from ``df``."""
    cols = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *cols).write.options(**options).mode("overwrite")
       .option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path))


def partitions_overwrite(df: DataFrame, path: str, by: str | list[str] = "event_date", **options) -> None:
    """Replace only the partitions present in ``df``; all others keep their files."""
    cols = [by] if isinstance(by, str) else list(by)
    _replace_partitions(df.hint("rebalance", *cols), path, cols, **options)


def copy_partitions(df: DataFrame, path: str, by: str = "event_date") -> None:
    """Like :func:`partitions_overwrite`, for rows read from files that are partitioned by ``by`` already.

    Each of those files belongs to one partition, so rows are written by the task
    that reads them, without a shuffle.  A task keeps the files of all its
    partitions open instead of sorting its rows.
    """
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "32"):
        _replace_partitions(df, path, [by])


def _replace_partitions(df: DataFrame, path: str, cols: list[str], **options) -> None:
    (df.write.options(**options).mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def set_up_bucket(spark: SparkSession, bucket: str, **settings: str) -> None:
    """Give one S3 bucket its own endpoint and credentials, so that a job can use several stores.

    Settings are named as in ``fs.s3a``, with ``_`` for ``.``: endpoint, access_key,
    secret_key, path_style_access and so on.  Call it before the bucket is first used.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for name, value in settings.items():
        conf.set(f"fs.s3a.bucket.{bucket}.{name.replace('_', '.')}", value)


# --- markers through the Hadoop file system API ---------------------------------

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system API."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_file(spark: SparkSession, path: str) -> bytes:
    """The contents of one small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or replace one small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(content))
    stream.close()


def marker_exists(spark: SparkSession, folder: str, marker: str = MARKER) -> bool:
    """Whether a dataset carries its completion marker (not how old it is) and isn't being changed."""
    path = f"{folder.rstrip('/')}/{marker}"
    return path_exists(spark, path) and read_file(spark, path) != UNFINISHED


def write_marker(spark: SparkSession, folder: str, marker: str = MARKER, finished: bool = True) -> None:
    """Create or refresh a completion marker: an empty file, or one that says that the dataset is being changed."""
    write_file(spark, f"{folder.rstrip('/')}/{marker}", b"" if finished else UNFINISHED)


def record_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Note below the table at ``path`` that rows with these columns are written to it.

    Every set of columns has a file of its own, so writers don't disturb each other.
    """
    text = schema.json().encode()
    name = f"{path.rstrip('/')}/{COLUMNS}/{hashlib.sha256(text).hexdigest()[:16]}.json"
    if not path_exists(spark, name):
        write_file(spark, name, text)


def recorded_columns(spark: SparkSession, path: str) -> list[StructField]:
    """All columns that were noted for the table at ``path``, each once, in order of their names."""
    folder = f"{path.rstrip('/')}/{COLUMNS}"
    if not path_exists(spark, folder):
        return []
    fs, p = _fs_path(spark, folder)
    noted = [StructType.fromJson(json.loads(read_file(spark, f.getPath().toString()))) for f in fs.listStatus(p)]
    return sorted({f.name: f for schema in noted for f in schema.fields}.values(), key=lambda f: f.name)


def data_files(spark: SparkSession, path: str, by: str, kind: DataType) -> DataFrame:
    """(path, file, size, modified, partition value) of every data file below ``path``, without opening any.

    ``file`` is spelled as in the readers' ``_metadata.file_path``.
    """
    listed = spark.read.format("binaryFile").load(path)
    value = F.col(by).cast(kind) if by in listed.columns else F.lit(None).cast(kind)
    return listed.select("path", F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"),
                         F.col("modificationTime").alias("modified"), value.alias(by))


def gated_scan(spark: SparkSession, path: str, marker: str = MARKER, **read) -> DataFrame:
    """Read a dataset only if it carries its completion marker; raise otherwise.

    Waiting and retrying are the caller's job.  Spark's file readers hide the
    marker, so it is tested through the Hadoop API before anything is read.
    """
    if not marker_exists(spark, path, marker):
        raise FileNotFoundError(f"{path} has no {marker} marker; it is not ready to be read")
    return parquet_scan(spark, path, **read)


def dataset_copy(spark: SparkSession, src: str, dst: str, fmt: str = "csv",
                 schema: StructType | str | None = None, **options) -> DataFrame:
    """Copy every file under ``src`` to ``dst`` so that the rows read back unchanged.

    The copy preserves rows, not file bytes: the source is read recursively by
    all executors and rewritten in the same format; the writer's commit leaves
    the completion marker as its last step.  Returns the copy read back.
    """
    if fmt == "csv":
        src_df = csv_scan(spark, src, schema=schema, recursiveFileLookup="true", **options)
        csv_write(src_df, dst, mode="errorifexists")
        return csv_scan(spark, dst, schema=schema)
    # Columns that only folder names hold are lost by a recursive read; the copy is partitioned by them again.
    src_df = spark.read.format(fmt).options(**options).load(src)
    inside = spark.read.format(fmt).option("recursiveFileLookup", "true").options(**options).load(src).columns
    src_df.write.format(fmt).mode("errorifexists").partitionBy(*[c for c in src_df.columns if c not in inside]).save(dst)
    return spark.read.format(fmt).load(dst)


def file_stats(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Number of data files and their total bytes, from the scan's file metadata."""
    df = spark.read.format(fmt).load(path)
    per_file = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    return per_file.agg(F.count("*").alias("files"), F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes"))


def landing_headers(spark: SparkSession, landing_path: str, expected: list[str] | tuple[str, ...]) -> DataFrame:
    """Per landing file under ``landing_path``: whether its header is exactly ``expected``, and its rows.

    One pass: every file is parsed as headerless CSV (quoted line breaks stay
    inside their record), each file's first record is its header and the rest
    are its data rows.  A file's records are read in order within one task, so
    the record with the smallest generated id of a file is its first.  One
    extra column catches headers with more names than expected.
    """
    n = len(expected)
    cols = [f"c{i}" for i in range(n + 1)]
    records = (csv_scan(spark, landing_path, schema=", ".join(f"{c} string" for c in cols),
                        header="false", recursiveFileLookup="true")
               .select(F.struct(*cols).alias("rec"), F.col("_metadata.file_path").alias("file_path"))
               .withColumn("_i", F.monotonically_increasing_id()))
    per_file = records.groupBy("file_path").agg(F.min_by("rec", "_i").alias("head"),
                                                 (F.count("*") - 1).alias("rows"))
    ok = F.lit(True)
    for i, name in enumerate(expected):
        ok = ok & F.coalesce(F.col(f"head.c{i}") == name, F.lit(False))
    ok = ok & F.col(f"head.c{n}").isNull()
    return per_file.select("file_path", ok.alias("header_ok"), "rows")


def checked_landing_rows(spark: SparkSession, landing_path: str, report: DataFrame, schema) -> DataFrame:
    """Rows of the landing files whose header matched; other files are not read into silver."""
    ok = report.where("header_ok").select("file_path")
    rows = csv_scan(spark, landing_path, schema=schema, recursiveFileLookup="true") \
        .withColumn("file_path", F.col("_metadata.file_path"))
    return rows.join(ok, "file_path", "left_semi").drop("file_path")
