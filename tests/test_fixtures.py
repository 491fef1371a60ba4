"""Edge cases of the landing-to-gold jobs on small hand-made landing files."""

import os
import uuid

import pytest

from strata.operators import aggregate
from strata.operators.refine import cast_amount, derive_event_date, refine_bronze, require_columns
from strata.plans import customer_events as ce
from strata.session import run_folder
from strata.sources import files, warehouse

# Made-up landing rows: repeats, an ISO offset, exponent notation, NULL keys and dates.
DIRTY_CSV = """customer_id,event_ts,amount,channel
007,2024-01-01 08:00:00,10.5,web
007,2024-01-01 08:00:00,10.5,web
007,2024-01-01T23:30:00-05:00,-1,app
7,2024-01-01,1e2,web
7,2024-01-02 09:00:00,,web
,2024-01-02 10:00:00,4,store
8,,2.25,store
"""


def _landing(spark, text, name="part-0.csv"):
    folder = run_folder(spark, "fixture").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_dirty_landing_to_gold(spark):
    landing = _landing(spark, DIRTY_CSV)
    out = run_folder(spark, "fixture-out")
    ce.bronze_to_silver(spark, landing, f"{out}/silver")
    silver = ce.read_silver(spark, f"{out}/silver")
    assert silver.count() == 7
    assert silver.select("event_date").distinct().count() == 3
    ce.silver_to_gold(spark, f"{out}/silver", f"{out}/gold")
    gold = {(r.customer_id, str(r.event_date) if r.event_date else None): r.total_amount
            for r in spark.read.parquet(f"{out}/gold").collect()}
    assert gold == {("007", "2024-01-01"): 20.0, ("7", "2024-01-01"): 100.0, ("7", "2024-01-02"): None,
                    (None, "2024-01-02"): 4.0, ("8", None): 2.25}


def test_rerun_appends_again_and_doubles_totals(spark):
    landing = _landing(spark, DIRTY_CSV)
    out = run_folder(spark, "fixture-twice")
    ce.bronze_to_silver(spark, landing, f"{out}/silver")
    ce.bronze_to_silver(spark, landing, f"{out}/silver")
    assert ce.read_silver(spark, f"{out}/silver").count() == 14
    ce.silver_to_gold(spark, f"{out}/silver", f"{out}/gold", warehouse_table=f"{out}/wh", warehouse_setting="True")
    ce.silver_to_gold(spark, f"{out}/silver", f"{out}/gold", warehouse_table=f"{out}/wh", warehouse_setting="true")
    assert spark.read.parquet(f"{out}/gold").count() == 5
    assert spark.read.parquet(f"{out}/wh").count() == 10
    t = spark.read.parquet(f"{out}/gold").where("customer_id = '007'").first().total_amount
    assert t == 40.0


@pytest.mark.parametrize("setting,on", [("true", True), ("TRUE", True), ("false", False), (" true", False),
                                        (None, False), ("yes", False)])
def test_warehouse_switch(setting, on):
    assert warehouse.warehouse_enabled(setting) is on


@pytest.mark.parametrize("columns", [["customer_id", "event_ts"], ["customer_id", "event_ts", "Amount"]])
def test_missing_required_column_is_named(spark, columns):
    df = spark.createDataFrame([tuple("x" for _ in columns)], ", ".join(f"`{c}` string" for c in columns))
    with pytest.raises(ValueError, match="amount"):
        require_columns(df)


@pytest.mark.parametrize("text", ["abc", "1,000.00", "$5", "1_000", " "])
def test_bad_amount_fails_by_default_and_is_null_when_lenient(spark, text):
    df = spark.createDataFrame([(text,)], "amount string")
    assert cast_amount(df, "amount", "null").first().amount is None
    with pytest.raises(Exception):
        cast_amount(df, "amount", "fail").collect()


@pytest.mark.parametrize("text,value", [(" 12.5 ", 12.5), ("1e2", 100.0), ("-0", -0.0), ("+.5", 0.5),
                                        ("nan", "nan"), ("-Infinity", float("-inf")), ("INFINITY", float("inf"))])
def test_lenient_amounts(spark, text, value):
    got = cast_amount(spark.createDataFrame([(text,)], "amount string"), "amount", "null").first().amount
    if value == "nan":
        assert got != got
    else:
        assert got == value


@pytest.mark.parametrize("text", ["01/02/2024", "2024-02-30", "1704067200", "yesterday", "2024-01-01X"])
def test_bad_dates(spark, text):
    df = spark.createDataFrame([(text,)], "event_ts string")
    assert derive_event_date(df, "event_ts", "null").first().event_date is None
    with pytest.raises(Exception):
        derive_event_date(df, "event_ts", "fail").collect()


def test_offset_does_not_move_the_date(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00-05:00",), (" 2024-03-05 ",)], "event_ts string")
    got = [str(r.event_date) for r in derive_event_date(df, "event_ts", "null").collect()]
    assert got == ["2024-01-01", "2024-03-05"]


def test_reordered_header_swaps_values_unless_enforced(spark):
    landing = _landing(spark, "customer_id,event_ts,amount\n1,2024-01-01,5\n")
    with open(os.path.join(landing, "part-1.csv"), "w") as fh:
        fh.write("amount,customer_id,event_ts\n6,2,2024-01-02\n")
    df = files.csv_scan(spark, landing)
    # Columns are matched by position, so one of the two files lands in the wrong columns.
    assert sorted(r.amount for r in df.collect()) != ["5", "6"]
    with pytest.raises(Exception):
        files.csv_scan(spark, landing, schema="customer_id string, event_ts string, amount string",
                       enforceSchema="false").collect()


def test_gate_raises_without_marker_and_writes_nothing(spark):
    out = run_folder(spark, "gate")
    df = refine_bronze(spark.createDataFrame([("1", "2024-01-01", "5")], "customer_id string, event_ts string, amount string"), "null")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("event_date").parquet(f"{out}/silver")
    assert not files.marker_exists(spark, f"{out}/silver")
    with pytest.raises(FileNotFoundError):
        ce.silver_to_gold(spark, f"{out}/silver", f"{out}/gold", gated=True)
    assert not files.path_exists(spark, f"{out}/gold")
    files.write_marker(spark, f"{out}/silver")
    ce.silver_to_gold(spark, f"{out}/silver", f"{out}/gold", gated=True)
    assert spark.read.parquet(f"{out}/gold").count() == 1


def test_csv_copy_keeps_text_exactly(spark):
    # Made-up text with quotes, commas, line breaks, padding and empty-versus-NULL values.
    rows = [(' a ', 'q"x', "l1\nl2"), ("", "c,d", None), (None, "ünï", "\\\"z")]
    src_df = spark.createDataFrame(rows, "x string, y string, z string")
    out = run_folder(spark, "copy")
    files.csv_write(src_df, f"{out}/src")
    copy = files.dataset_copy(spark, f"{out}/src", f"{out}/dst", "csv", schema="x string, y string, z string")
    assert sorted(copy.collect(), key=str) == sorted([tuple(r) for r in rows], key=str)
    assert files.marker_exists(spark, f"{out}/dst")


def test_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (None,)], "a double")
    r = aggregate.dataset_profile(df).first()
    assert (r.rows, r.nulls, r.distinct_values) == (5, 1, 2)


def test_latency_histogram_fixture(spark):
    df = spark.createDataFrame([(x,) for x in [0.005, 0.02, 0.1, 0.7, 6.0]], "seconds double")
    rows = aggregate.latency_histogram(df, "seconds").collect()
    assert [r.le for r in rows] == ["0.005", "0.01", "0.025", "0.05", "0.1", "0.25", "0.5", "1", "2", "5", "+Inf"]
    assert [r.cumulative_count for r in rows] == [1, 1, 2, 2, 3, 3, 3, 4, 4, 4, 5]
    assert {(r.total_count, round(r.total_sum, 6)) for r in rows} == {(5, 6.825)}


def test_uuid_folders_are_unique(spark):
    assert run_folder(spark, "x") != run_folder(spark, "x")
    assert uuid.UUID(int=0)


def test_warehouse_merge_is_idempotent_and_null_safe(spark):
    cur = spark.createDataFrame([("a", None, 1.0), (None, "2024-01-01", 2.0), ("keep", "2024-01-02", 3.0)],
                                "customer_id string, event_date string, total_amount double")
    new = spark.createDataFrame([("a", None, 10.0), (None, "2024-01-01", 20.0), ("b", "2024-01-03", 4.0)],
                                "customer_id string, event_date string, total_amount double")
    keys, vals = ["customer_id", "event_date"], ["total_amount"]
    once = warehouse.merge_by_key(cur, new, keys, vals)
    twice = warehouse.merge_by_key(once, new, keys, vals)
    expected = [("a", None, 10.0), (None, "2024-01-01", 20.0), ("keep", "2024-01-02", 3.0),
                ("b", "2024-01-03", 4.0)]
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str) == sorted(expected, key=str)


def test_schema_merge_reads_null_only_partition_as_date(spark):
    out = run_folder(spark, "merge-null")
    rows = spark.createDataFrame([("1", "bad-date", "5")], "customer_id string, event_ts string, amount string")
    ce.ingest(rows, f"{out}/silver", "null")
    df = ce.read_silver(spark, f"{out}/silver")
    assert dict(df.dtypes)["event_date"] == "date"
    assert df.first().event_date is None and df.first().note is None


def test_profile_records_write_metrics(spark):
    from tests.conftest import tables_dir
    df = ce.silver_profile(spark, tables_dir("odd"))
    assert {r.column_name for r in df.collect()} >= {"customer_id", "amount", "event_date"}


def test_command_line_runs_landing_to_gold(spark):
    from strata import cli

    landing = _landing(spark, DIRTY_CSV)
    out = run_folder(spark, "cli")
    assert cli.main(["bronze-to-silver", "--bronze", landing, "--silver", f"{out}/silver"]) == 0
    assert cli.main(["silver-to-gold", "--silver", f"{out}/silver", "--gold", f"{out}/gold", "--gated",
                     "--warehouse-table", f"{out}/wh", "--warehouse", "TRUE"]) == 0
    assert spark.read.parquet(f"{out}/gold").count() == 5
    assert spark.read.parquet(f"{out}/wh").count() == 5
