"""Small daily summaries that merge: weeks and months are reported from them, without the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.approx import SKETCH_BITS

#: Size of a quantile sketch: ranks are off by about 0.2 percent, and a day takes some ten kilobytes.
QUANTILE_SIZE = 2000
SCHEMA = "day date, events bigint, customers binary, amounts binary, latencies binary"


def _quantile_sketch(column: str) -> Column:
    """Sketch of a column's values; NULL and NaN take no part."""
    return F.kll_sketch_agg_double(F.when(~F.isnan(column), F.col(column)), QUANTILE_SIZE)


def daily_summaries(silver: DataFrame, latencies: DataFrame) -> DataFrame:
    """One row per day with its number of events and sketches of its customers, amounts and latencies.

    ``silver`` gives event_date, customer_id and amount; rows without a date are
    left out.  ``latencies`` gives day and latency_seconds.
    """
    events = silver.select(F.col("event_date").alias("day"), F.lit(1).alias("events"), "customer_id", "amount")
    answers = latencies.select("day", F.lit(0).alias("events"), "latency_seconds")
    rows = events.unionByName(answers, allowMissingColumns=True).where("day IS NOT NULL")
    return rows.groupBy("day").agg(F.sum("events").alias("events"), F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
                                   _quantile_sketch("amount").alias("amounts"), _quantile_sketch("latency_seconds").alias("latencies"))


def _quantile(sketch: str, share: float) -> Column:
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(share)))


def period_report(summaries: DataFrame) -> DataFrame:
    """Events, distinct customers, and amount and latency quantiles per week (from Monday) and month.

    Customers who are active on several days count once.  A quantile is NULL in a
    period without values.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("week", "month")])
    merged = (summaries.select("*", F.inline(periods)).groupBy("period", "period_start")
                       .agg(F.sum("events").alias("events"), F.hll_union_agg("customers").alias("customers"),
                            F.kll_merge_agg_double("amounts").alias("amounts"), F.kll_merge_agg_double("latencies").alias("latencies")))
    return merged.select("period", "period_start", "events", F.hll_sketch_estimate("customers").cast("double").alias("est_customers"),
                         _quantile("amounts", 0.5).alias("amount_p50"), _quantile("amounts", 0.99).alias("amount_p99"),
                         _quantile("latencies", 0.5).alias("latency_p50"), _quantile("latencies", 0.99).alias("latency_p99"))
