"""Grouped aggregates over silver and service tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

# Upper bounds of the token service's latency histogram, in seconds, as written.
LATENCY_BOUNDS = ("0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2", "5")


def daily_customer_total(silver: DataFrame) -> DataFrame:
    """Total amount per customer and event date (gold).

    Keys are exact text, NULL keys form their own groups, repeats count, an
    all-NULL group sums to NULL.  Spark plans a partial aggregate before the
    shuffle, so a hot customer is combined map-side.
    """
    return (silver.groupBy("customer_id", "event_date")
                  .agg(F.sum("amount").alias("total_amount"))
                  .select("customer_id", "total_amount", "event_date"))


def rename_measure(df: DataFrame, old: str, new: str = "total_amount") -> DataFrame:
    """Name the aggregate; a no-op when ``old`` is absent."""
    return df.withColumnRenamed(old, new)


def latency_histogram(df: DataFrame, column: str = "latency_seconds", bounds=LATENCY_BOUNDS,
                      by: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Cumulative histogram: count of values <= each bound and '+Inf', with total count and sum.

    One pass: a single aggregate (per ``by`` group, if any) with one
    conditional count per bound, then unpivoted into one row per bound.  NULL
    values are ignored.
    """
    x = F.col(column)
    counts = [F.count_if(x <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    grouped = df.groupBy(*by) if by else df
    agg = grouped.agg(*counts, F.count(x).alias("inf"), F.count(x).alias("total_count"),
                      F.sum(x).alias("total_sum"))
    stack = ", ".join(f"'{b}', b{i}" for i, b in enumerate(bounds)) + ", '+Inf', inf"
    return agg.select(
        *by,
        F.expr(f"stack({len(bounds) + 1}, {stack}) as (le, cumulative_count)"),
        "total_count",
        F.coalesce(F.col("total_sum"), F.lit(0.0)).alias("total_sum"),
    )


def channel_rollup(silver: DataFrame) -> DataFrame:
    """Events and amounts per (date, channel), per date, and overall, labelled by level."""
    g = (silver.rollup("event_date", "channel")
               .agg(F.grouping_id().alias("gid"), F.count("*").alias("events"),
                    F.sum("amount").alias("total_amount")))
    level = (F.when(F.col("gid") == 0, "date_channel")
              .when(F.col("gid") == 1, "date").otherwise("all"))
    return g.select(level.alias("level"), "event_date", "channel", "events", "total_amount")


def dataset_profile(df: DataFrame, **by: Column) -> DataFrame:
    """Per column: row count, NULLs, distinct non-NULL values, and the smallest and largest of them.

    With ``by`` (name=expression) there is one row per group and column.  Each
    column is grouped by its own values, which reads that column alone, combines
    repeats before the shuffle and gives all figures at once.  Distinct counts are
    exact; grouping normalises NaN and -0.0, so all NaNs are one value and -0.0
    equals 0.0.  Doubles have their extremes in ``min_amount`` and ``max_amount``,
    NaN above every number; other columns have theirs as text in ``min_value`` and
    ``max_value``, text in code-point order.
    """
    def profile(field: StructField) -> DataFrame:
        number = isinstance(field.dataType, FractionalType)
        values = df.select(*[c.alias(n) for n, c in by.items()], F.col(f"`{field.name}`").alias("v")).groupBy(*by, "v").agg(F.count("*").alias("n"))

        def extreme(of, wanted: bool, kind: str, name: str) -> Column:
            return (of("v").cast(kind) if wanted else F.lit(None).cast(kind)).alias(name)

        return values.groupBy(*by).agg(
            F.lit(field.name).alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("v").alias("distinct_values"),
            extreme(F.min, not number, "string", "min_value"), extreme(F.max, not number, "string", "max_value"),
            extreme(F.min, number, "double", "min_amount"), extreme(F.max, number, "double", "max_amount"))

    return reduce(DataFrame.unionAll, map(profile, df.schema.fields))
