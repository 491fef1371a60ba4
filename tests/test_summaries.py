"""Weekly and monthly figures from daily summaries, against the rows themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import summaries
from strata.plans import customer_events as ce
from strata.plans import upkeep
from strata.session import run_folder
from strata.sources import files
from tests.conftest import tables_dir


def _near_rank(values, estimate, share):
    """Whether the estimate is one of the values and its rank is off by one percent and one row at most."""
    if not values:
        return estimate is None
    slack = 0.01 * len(values) + 1
    return (estimate in values and sum(v <= estimate for v in values) >= share * len(values) - slack
            and sum(v < estimate for v in values) <= share * len(values) + slack)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_periods_match_their_rows(spark, scale):
    silver = ce.silver_rows(spark, tables_dir(scale)).where("event_date IS NOT NULL").select("event_date", "customer_id", "amount").toPandas()
    answers = upkeep.answer_latencies(spark, tables_dir(scale)).where("day IS NOT NULL").toPandas()
    report = upkeep.period_summaries(spark, tables_dir(scale)).collect()
    first = {"week": lambda d: d - dt.timedelta(d.weekday()), "month": lambda d: d.replace(day=1)}
    expected = {(p, f(d)) for p, f in first.items() for d in [*silver.event_date, *answers.day]}
    assert sorted((r.period, r.period_start) for r in report) == sorted(expected)
    for r in report:
        rows = silver[[first[r.period](d) == r.period_start for d in silver.event_date]]
        waits = answers[[first[r.period](d) == r.period_start for d in answers.day]].latency_seconds.dropna().tolist()
        assert r.events == len(rows)
        assert r.est_customers == pytest.approx(rows.customer_id.nunique(), rel=0.05)
        amounts = rows.amount.dropna().tolist()
        assert _near_rank(amounts, r.amount_p50, 0.5) and _near_rank(amounts, r.amount_p99, 0.99)
        assert _near_rank(waits, r.latency_p50, 0.5) and _near_rank(waits, r.latency_p99, 0.99)


def test_a_new_day_leaves_other_summaries_alone(spark):
    path = f"{run_folder(spark, 'summary-test')}/days"
    none = spark.createDataFrame([], "day date, latency_seconds double")

    def day(date, customers):
        return spark.createDataFrame([(c, 1.0) for c in customers], "customer_id string, amount double").withColumn("event_date", F.lit(date).cast("date"))

    upkeep.summarise_days(day("2024-01-30", "ab"), none, path)
    before = {r.path for r in files.data_files(spark, path, "day", ce.DateType()).collect()}
    upkeep.summarise_days(day("2024-01-31", "bc"), none, path)
    assert before < {r.path for r in files.data_files(spark, path, "day", ce.DateType()).collect()}
    report = summaries.period_report(spark.read.parquet(path)).collect()
    assert sorted((r.period, r.events, round(r.est_customers), r.latency_p50) for r in report) == [("month", 4, 3, None), ("week", 4, 3, None)]
