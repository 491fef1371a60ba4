"""Per-customer analytics over silver and gold.

Window operators here run over gold, which holds at most one row per customer
and day, so a window partitioned by customer is bounded by the number of days
even for the busiest customer.  Operators over silver use grouped aggregates
(partial aggregation before the shuffle) or the bucketed sequence operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import parsing
from strata.operators import sequences

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _keyed_gold(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())


def running_total(gold: DataFrame) -> DataFrame:
    """Cumulative spend of each customer up to and including each gold date."""
    w = (Window.partitionBy("customer_id").orderBy("event_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _keyed_gold(gold).select("customer_id", "event_date",
                                    F.sum("total_amount").over(w).alias("running_total"))


def rolling_total(gold: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day spend and active-day count for each gold date (calendar days)."""
    day = F.unix_date("event_date")
    w = Window.partitionBy("customer_id").orderBy(day).rangeBetween(-(days - 1), 0)
    return _keyed_gold(gold).select(
        "customer_id", "event_date",
        F.sum("total_amount").over(w).alias(f"rolling_{days}d_total"),
        F.count("*").over(w).alias(f"active_days_{days}d"),
    )


def day_over_day(gold: DataFrame) -> DataFrame:
    """Each gold row against the customer's previous active day."""
    w = Window.partitionBy("customer_id").orderBy("event_date")
    return (_keyed_gold(gold)
            .select("customer_id", "event_date", "total_amount",
                    F.lag("event_date").over(w).alias("previous_date"),
                    F.lag("total_amount").over(w).alias("previous_total"))
            .withColumn("change", F.col("total_amount") - F.col("previous_total")))


def top_per_day(gold: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest totals of each day, ties by customer id in code point order.

    The rank filter lets Spark cut each day to ``k`` rows inside every task
    before the shuffle (a partial window group limit).
    """
    valid = (_keyed_gold(gold).where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount")))
    w = Window.partitionBy("event_date").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    return (valid.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                 .select("event_date", "rank", "customer_id", "total_amount"))


def daily_outliers(gold: DataFrame, min_days: int = 5, threshold: float = 3.0) -> DataFrame:
    """Customer days more than ``threshold`` population standard deviations from the customer's mean."""
    t = F.col("total_amount")
    finite = _keyed_gold(gold).where(t.isNotNull() & ~F.isnan(t) & (F.abs(t) != float("inf")))
    w = Window.partitionBy("customer_id")
    stats = finite.select("customer_id", "event_date", "total_amount",
                          F.count("*").over(w).alias("_n"),
                          F.avg(t).over(w).alias("mean"),
                          F.stddev_pop(t).over(w).alias("stddev"))
    return (stats.where((F.col("_n") >= min_days) & (F.col("stddev") > 0)
                        & (F.abs(t - F.col("mean")) > threshold * F.col("stddev")))
                 .select("customer_id", "event_date", "total_amount", "mean", "stddev",
                         ((t - F.col("mean")) / F.col("stddev")).alias("z")))


def activity_summary(silver: DataFrame) -> DataFrame:
    """Lifetime first/last day, active days, events and spend per customer."""
    return (silver.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
                       F.count_distinct("event_date").alias("active_days"),
                       F.count("*").alias("events"), F.sum("amount").alias("total_amount")))


def refund_ratio(silver: DataFrame) -> DataFrame:
    """Purchases against refunds per customer, by count and by amount."""
    et, amt = F.col("event_type"), F.col("amount")
    rows = silver.where(F.col("customer_id").isNotNull() & et.isin("purchase", "refund"))
    g = rows.groupBy("customer_id").agg(
        F.count_if(et == "purchase").alias("purchases"),
        F.count_if(et == "refund").alias("refunds"),
        F.coalesce(F.sum(F.when(et == "purchase", amt)), F.lit(0.0)).alias("purchase_amount"),
        F.coalesce(F.sum(F.when(et == "refund", F.abs(amt))), F.lit(0.0)).alias("refund_amount"),
    )
    return g.withColumn("refund_ratio", F.when(F.col("purchase_amount") != 0,
                                               F.col("refund_amount") / F.col("purchase_amount")))


def sessions(silver: DataFrame, gap_minutes: int = 30, bucket_hours: int = 1) -> DataFrame:
    """Visits: runs of a customer's events with no silence longer than ``gap_minutes``.

    Event time is the plain 'yyyy-MM-dd HH:mm:ss' text as written, without a zone.
    """
    ts = parsing.plain_local_time(F.col("event_ts"))
    rows = (silver.where(F.col("customer_id").isNotNull())
                  .select("customer_id", "amount", ts.alias("ts"))
                  .where(F.col("ts").isNotNull())
                  .withColumn("_t", sequences.micros_of(F.col("ts"), zone_less=True)))
    found = sequences.sessions(rows, ["customer_id"], "_t", gap_minutes * MICROS_PER_MINUTE, bucket_hours * MICROS_PER_HOUR,
                               {"events": F.lit(1), "total_amount": F.col("amount")})
    return found.select("customer_id", sequences.local_time_of(F.col("first_t")).alias("session_start"),
                        sequences.local_time_of(F.col("last_t")).alias("session_end"), "events", "total_amount")


def last_touch(silver: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Credit each purchase to the channel of the customer's last view or cart action at or before it.

    Event time is the plain 'yyyy-MM-dd HH:mm:ss' text as written, without a zone;
    rows without it or without a customer take no part.  Of several touches at the
    same time the smallest channel counts.  A purchase without a touch has NULLs.
    """
    kind = F.col("event_type")
    rows = (silver.where(F.col("customer_id").isNotNull() & kind.isin("purchase", "view", "add_to_cart"))
                  .select("customer_id", "event_id", "amount", "channel", (kind == "purchase").alias("bought"),
                          parsing.plain_local_time(F.col("event_ts")).alias("purchase_time"))
                  .where(F.col("purchase_time").isNotNull())
                  .withColumn("_t", sequences.micros_of(F.col("purchase_time"), zone_less=True)))
    # One touch for each time, so that the latest is also the right one of several.
    touches = rows.where(~F.col("bought")).groupBy("customer_id", "_t").agg(F.min("channel").alias("channel"))
    purchases = rows.where("bought").drop("channel")
    both = purchases.unionByName(touches.withColumn("bought", F.lit(False)), allowMissingColumns=True)
    touch = F.when(~F.col("bought"), F.struct("_t", "channel"))
    found = sequences.with_latest(both, ["customer_id"], "_t", bucket_hours * MICROS_PER_HOUR, touch, "touch").where("bought")
    return found.select("customer_id", "event_id", "purchase_time", "amount",
                        sequences.local_time_of(F.col("touch._t")).alias("touch_time"), F.col("touch.channel").alias("touch_channel"))


def weekly_cohorts(silver: DataFrame) -> DataFrame:
    """Customers by the week of their first event, and how many are active N weeks later.

    Weeks start on Monday.  The per-customer first week comes from a grouped
    minimum and the activity from distinct (customer, week) pairs, so the join
    between them is at most one row per customer and week on each side.
    """
    rows = silver.where(F.col("customer_id").isNotNull() & F.col("event_date").isNotNull())
    weeks = rows.select("customer_id", F.date_trunc("week", "event_date").cast("date").alias("week")).distinct()
    first = weeks.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(first, "customer_id")
    return (joined.withColumn("weeks_since", (F.datediff("week", "cohort_week") / 7).cast("int"))
                  .groupBy("cohort_week", "weeks_since").agg(F.count("*").alias("customers")))


def channel_funnel(silver: DataFrame) -> DataFrame:
    """Views, carts and purchases per day and channel, with rates relative to views."""
    et = F.col("event_type")
    g = silver.groupBy("event_date", "channel").agg(
        F.count_if(et == "view").alias("views"),
        F.count_if(et == "add_to_cart").alias("carts"),
        F.count_if(et == "purchase").alias("purchases"))
    views = F.col("views")
    return (g.withColumn("cart_rate", F.when(views > 0, F.col("carts") / views))
             .withColumn("purchase_rate", F.when(views > 0, F.col("purchases") / views)))
