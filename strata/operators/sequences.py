"""Order-dependent operators (previous value, gaps, sessions) that survive hot keys.

A window partitioned by a key alone puts a whole key into one task, and one
customer, client or topic partition can hold a large share of all rows.  These
operators therefore partition by (key, time bucket): each bucket is ordered
locally, and the value that precedes a bucket's first row is carried in from a
small per-bucket table (one row per key and non-empty bucket).  Only that small
table is windowed per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_of(ts: Column, zone_less: bool) -> Column:
    """Microseconds since the epoch: instants directly, zone-less times as written."""
    if zone_less:
        return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)
    return F.unix_micros(ts)


def local_time_of(micros: Column) -> Column:
    """The zone-less time that many microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(EPOCH_NTZ))


def with_previous(df: DataFrame, keys: list[str], order: str, bucket: str, out: str) -> DataFrame:
    """Add ``out``: the ``order`` value of the preceding row of the same key (NULL for the first).

    Keys must be non-NULL.  Rows with equal ``order`` values follow each other
    in some order, so a repeat sees its twin as the previous row.
    """
    inner = Window.partitionBy(*keys, bucket).orderBy(order)
    rows = df.withColumn("_prev_in_bucket", F.lag(order).over(inner))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(order).alias("_bucket_last"))
    carry = per_bucket.withColumn(
        "_prev_bucket_last", F.lag("_bucket_last").over(Window.partitionBy(*keys).orderBy(bucket))
    ).drop("_bucket_last")
    return (rows.join(carry, [*keys, bucket], "left")
                .withColumn(out, F.coalesce("_prev_in_bucket", "_prev_bucket_last"))
                .drop("_prev_in_bucket", "_prev_bucket_last"))


def with_latest(df: DataFrame, keys: list[str], t: str, bucket_size: int, event: Column, out: str) -> DataFrame:
    """Add ``out``: the event with the greatest time so far in the row's key, NULL if there is none yet.

    ``event`` is a struct that starts with the time ``t``, or NULL in rows that
    are none; events at the row's own time count, and of several at one time the
    greatest is taken.  Keys must be non-NULL.
    """
    rows = df.withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket_size))).withColumn("_event", event)
    so_far = F.max("_event").over(Window.partitionBy(*keys, "_bucket").orderBy(t))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, "_bucket").agg(F.max("_event").alias("_last")).withColumn("_carried", F.max("_last").over(before)).drop("_last")
    return (rows.withColumn("_inside", so_far).join(carried, [*keys, "_bucket"], "left")
                .withColumn(out, F.coalesce("_inside", "_carried")).drop("_bucket", "_event", "_inside", "_carried"))


def sessions(df: DataFrame, keys: list[str], t: str, gap: int, bucket_size: int, sums: dict[str, Column]) -> DataFrame:
    """One row per session: the keys, ``first_t`` and ``last_t``, and a sum over its rows for each of ``sums``.

    ``t`` is a numeric time; a session ends where a key is silent for more than
    ``gap`` (equal times stay together).  Sessions are first built inside every
    (key, bucket), so a hot key is spread over its buckets.  What is left to
    stitch per key are those pieces: at most one for every ``gap`` and every
    bucket of the time covered, however many rows there are.
    """
    inside = Window.partitionBy(*keys, "_bucket").orderBy(t)
    rows = df.withColumn("_bucket", F.floor(F.col(t) / F.lit(bucket_size)))
    rows = rows.withColumn("_new", _after_silence(F.col(t), F.lag(t).over(inside), gap))
    pieces = (rows.withColumn("_piece", F.sum("_new").over(inside)).groupBy(*keys, "_bucket", "_piece")
                  .agg(F.min(t).alias("first_t"), F.max(t).alias("last_t"), *[F.sum(c).alias(n) for n, c in sums.items()]))
    along = Window.partitionBy(*keys).orderBy("first_t")
    pieces = pieces.withColumn("_new", _after_silence(F.col("first_t"), F.lag("last_t").over(along), gap))
    return (pieces.withColumn("_session", F.sum("_new").over(along)).groupBy(*keys, "_session")
                  .agg(F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), *[F.sum(n).alias(n) for n in sums])
                  .drop("_session"))


def _after_silence(t: Column, previous: Column, gap: int) -> Column:
    return F.coalesce(t - previous > gap, F.lit(True)).cast("int")


def value_gaps(df: DataFrame, keys: list[str], value: str, min_gap, bucket_size) -> DataFrame:
    """Consecutive distinct values of a key further apart than ``min_gap``.

    Returns keys, ``gap_start`` (earlier value) and ``gap_end`` (later value).
    Repeated values are collapsed first, so they never form a gap.
    """
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    b = "_bucket"
    with_b = distinct.withColumn(b, F.floor(F.col(value) / F.lit(bucket_size)))
    prev = with_previous(with_b, keys, value, b, "_prev")
    return (prev.where((F.col(value) - F.col("_prev")) > min_gap)
                .select(*keys, F.col("_prev").alias("gap_start"), F.col(value).alias("gap_end")))
