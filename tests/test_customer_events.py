"""Customer-event jobs against their reference SQL on the sf0.01 tables."""

import pytest

from strata.operators import aggregate, customers, quality
from strata.plans import customer_events as ce
from strata.plans import customer_events_sql as sql
from strata.sources import sync
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (ce.silver_table, sql.SILVER),
    (ce.gold_table, sql.GOLD),
    (ce.gated_gold_table, sql.GOLD),
    (ce.warehouse_after_two_runs, sql.GOLD_TWICE),
    (ce.gold_through_jdbc, sql.GOLD_BY_DATE_FIRST),
    (ce.silver_date_range, sql.SILVER_FIRST_FEBRUARY_WEEK),
    (ce.silver_profile, sql.SILVER_PROFILE),
    (ce.quarantined_rows, sql.QUARANTINE),
    (ce.landing_file_manifest, sql.FILE_MANIFEST),
    (ce.duplicate_landing_rows, sql.DUPLICATE_ROWS),
    (ce.resent_events, sql.RESENT_EVENTS),
    (ce.late_events, sql.LATE_EVENTS),
    (ce.hourly_events, sql.HOURLY_EVENTS),
    (ce.refund_ratios, sql.REFUND_RATIOS),
    (ce.spend_outliers, sql.SPEND_OUTLIERS),
    (ce.visits, sql.VISITS),
    (ce.activity_summaries, sql.ACTIVITY),
    (ce.channel_rollup, sql.CHANNEL_ROLLUP),
    (ce.top_spenders, sql.TOP_SPENDERS),
    (ce.spend_change, sql.SPEND_CHANGE),
    (ce.running_spend, sql.RUNNING_SPEND),
    (ce.rolling_spend, sql.ROLLING_SPEND),
    (ce.gold_in_usd, sql.GOLD_USD),
    (ce.purchases_with_touch, sql.LAST_TOUCH),
    (ce.load_quality_history, sql.LOAD_QUALITY),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, statement):
    assert_same_rows(job(spark, tables_dir()), statement)


@pytest.mark.parametrize("scale", ["odd"])
def test_gold_on_odd_rows(spark, scale):
    assert_same_rows(ce.gold_table(spark, tables_dir(scale)), sql.GOLD, scale)
    assert_same_rows(ce.visits(spark, tables_dir(scale)), sql.VISITS, scale)
    assert_same_rows(ce.quarantined_rows(spark, tables_dir(scale)), sql.QUARANTINE, scale)


def test_partition_stats_rows_match(spark):
    assert_same_rows(ce.silver_partition_stats(spark, tables_dir()).select("event_date", "rows"),
                     sql.SILVER_PARTITION_ROWS)


def test_gold_balances_silver(spark):
    assert_same_rows(ce.gold_balance_check(spark, tables_dir()), sql.GOLD_BALANCE)


def test_weekly_cohorts(spark):
    assert_same_rows(ce.weekly_cohorts(spark, tables_dir()), sql.WEEKLY_COHORTS)


def test_channel_funnel(spark):
    assert_same_rows(ce.channel_funnel(spark, tables_dir()), sql.CHANNEL_FUNNEL)


def test_added_columns_survive_every_step(spark, tmp_path):
    """A landing column that silver did not have before reaches reads, compaction and copies."""
    from strata.sources import files

    first = spark.createDataFrame([("1", "2024-01-01 10:00:00", "1.5")], "customer_id string, event_ts string, amount string")
    later = first.selectExpr("*", "'gold' AS tier")
    silver = str(tmp_path / "silver")
    ce.ingest(first, silver)
    ce.ingest(later, silver)
    ce.compact(spark, silver, str(tmp_path / "compacted"))
    copied = files.dataset_copy(spark, silver, str(tmp_path / "copied"), "parquet", mergeSchema="true")
    for rows in (ce.read_silver(spark, silver), ce.read_silver(spark, str(tmp_path / "compacted")),
                 ce.read_silver(spark, str(tmp_path / "copied"))):
        assert sorted(r["tier"] or "" for r in rows.collect()) == ["", "gold"]
        assert {str(r["event_date"]) for r in rows.collect()} == {"2024-01-01"}
    assert "event_date" in copied.columns


def test_totals_are_compared_with_rounding(spark):
    """Made-up totals: a rounding difference is none, a changed, missing or NULL total is one."""
    schema = "customer_id string, total_amount double, event_date string"
    ours = [("a", 1.0, "1"), (None, None, "1"), ("a", 2.0, "2"), ("a", 3.0, "3"), ("n", float("nan"), None), ("a", 1.0, "5")]
    theirs = [("a", 1.001, "1"), (None, None, "1"), ("a", 2.01, "2"), ("b", 3.0, "3"), ("n", float("nan"), None), ("a", 1.0, "4")]
    got = sync.compare_totals(spark.createDataFrame(ours, schema), spark.createDataFrame(theirs, schema), "event_date")
    assert {r.event_date: (r.status, r.source_rows) for r in got.collect()} == {
        "1": ("unchanged", 2), "2": ("copied_changed", 1), "3": ("copied_changed", 1), None: ("unchanged", 1),
        "5": ("copied_new", 1), "4": ("kept_extra", None)}


def test_renaming_the_total_leaves_other_columns(spark):
    sums = spark.createDataFrame([("a", 1.0)], "customer_id string, sum double")
    assert aggregate.rename_measure(sums, "sum").columns == ["customer_id", "total_amount"]
    assert aggregate.rename_measure(sums, "absent").columns == sums.columns


@pytest.mark.parametrize("job,statement", [(ce.purchases_with_touch, sql.LAST_TOUCH), (ce.load_quality_history, sql.LOAD_QUALITY)])
def test_odd_rows_match_reference_sql(spark, job, statement):
    assert_same_rows(job(spark, tables_dir("odd")), statement, "odd")


def test_last_touch_carries_over_days_and_breaks_ties(spark):
    # Made-up events: (type, time, channel) of one customer.
    events = [("view", "2024-01-01 10:00:00", "web"), ("purchase", "2024-01-01 09:59:59", "x"), ("purchase", "2024-01-05 08:00:00", "x"),
              ("add_to_cart", "2024-01-05 09:00:00", None), ("view", "2024-01-05 09:00:00", "store"), ("view", "2024-01-05 09:00:00", "app"),
              ("purchase", "2024-01-05 09:00:00", "x"), ("view", "2024-01-06 00:00:00", None), ("purchase", "2024-01-06 00:00:00", "x"),
              ("refund", "2024-01-06 01:00:00", "app"), ("purchase", "2024-02-30 00:00:00", "x"), ("purchase", "2024-01-07", "x")]
    rows = [("c", "e", 1.0, kind, at, channel) for kind, at, channel in events]
    silver = spark.createDataFrame(rows, "customer_id string, event_id string, amount double, event_type string, event_ts string, channel string")
    found = sorted((str(r.purchase_time), str(r.touch_time), r.touch_channel) for r in customers.last_touch(silver, bucket_hours=1).collect())
    assert found == [("2024-01-01 09:59:59", "None", None), ("2024-01-05 08:00:00", "2024-01-01 10:00:00", "web"),
                     ("2024-01-05 09:00:00", "2024-01-05 09:00:00", "app"), ("2024-01-06 00:00:00", "2024-01-06 00:00:00", None)]


def test_only_rows_with_a_repeated_hash_are_compared_as_a_whole(spark):
    """Made-up rows; NULLs are equal, and a value in another column makes another row."""
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "c"), ("d", "e")], "x string, y string")
    found = quality.exact_duplicates(rows, ["x", "y"])
    assert {tuple(r) for r in found.collect()} == {("a", None, 2), ("b", "c", 3)}
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
