"""Repairs, erasure and the delivery chain on small made-up tables."""

import pytest

from strata.plans import customer_events as ce
from strata.plans import upkeep, upkeep_sql
from strata.session import run_folder
from strata.sources import files
from tests.conftest import assert_same_rows, tables_dir

LANDED = "customer_id string, event_ts string, amount string, event_id string, note string, file_name string"
# Made-up landing rows: copies in a later file, NULLs, signed zeros, NaN, and ids that differ in writing only.
ROWS = [("7", "2024-01-01 10:00:00", "5", "e1", None, "b"), ("7", "2024-01-01 10:00:00", "5", "e1", None, "a"),
        ("7", "2024-01-01 10:00:00", "5", "e1", "", "a"), ("007", "2024-01-01 10:00:00", "NaN", None, None, "a"),
        ("007", "2024-01-01 10:00:00", "nan", None, None, "c"), (None, "bad", "-0.0", None, None, "a"),
        (None, "bad", "0", None, None, None), (" 7", "2024-01-02", "1", "e1", None, "a")]


def _rows(df):
    return sorted((tuple(map(str, r)) for r in df.select("customer_id", "note", "file_name", "event_date").collect()))


def test_repair_keeps_one_row_of_each_set_of_copies(spark):
    base = run_folder(spark, "repair-test")
    for _ in range(2):
        ce.ingest(spark.createDataFrame(ROWS, LANDED), f"{base}/silver", "null")
    upkeep.repair_silver(spark, f"{base}/silver", f"{base}/once")
    upkeep.repair_silver(spark, f"{base}/once", f"{base}/twice")
    expected = sorted([("7", "None", "a", "2024-01-01"), ("7", "", "a", "2024-01-01"), ("007", "None", "a", "2024-01-01"),
                       ("None", "None", "a", "None"), (" 7", "None", "a", "2024-01-02")])
    assert _rows(ce.read_silver(spark, f"{base}/once")) == _rows(ce.read_silver(spark, f"{base}/twice")) == expected


def test_erasure_reaches_silver_gold_and_vault(spark):
    base = run_folder(spark, "erasure-test")
    ce.ingest(spark.createDataFrame(ROWS, LANDED), f"{base}/silver", "null")
    ce.silver_to_gold(spark, f"{base}/silver", f"{base}/gold")
    spark.createDataFrame([("t1", "7"), ("t2", "007"), ("t3", None)], "token string, value string").write.parquet(f"{base}/vault")
    requests = spark.createDataFrame([("7",), ("7",), (None,), ("unknown",)], "customer_id string")
    upkeep.erase_customers(spark, requests, f"{base}/silver", f"{base}/gold", f"{base}/vault", f"{base}/after")
    silver = ce.read_silver(spark, f"{base}/after/silver")
    assert sorted(str(r.customer_id) for r in silver.collect()) == [" 7", "007", "007", "None", "None"]
    gold = files.parquet_scan(spark, f"{base}/after/gold", schema=ce.GOLD_SCHEMA)
    assert sorted(str(r.customer_id) for r in gold.collect()) == [" 7", "007", "None"]
    assert {r.token for r in spark.read.parquet(f"{base}/after/vault").collect()} == {"t2", "t3"}


def test_gold_stays_when_the_mirror_is_not_complete(spark, monkeypatch):
    base = run_folder(spark, "delivery-test")
    files.csv_write(spark.createDataFrame(ROWS, LANDED), f"{base}/landing")
    places = [f"{base}/{n}" for n in ("silver", "mirror", "gold", "warehouse")]
    upkeep.deliver(spark, f"{base}/landing", *places, "true", on_error="null")
    before = spark.read.parquet(f"{base}/gold").inputFiles()
    monkeypatch.setattr(files, "marker_exists", lambda *_: False)
    with pytest.raises(FileNotFoundError):
        upkeep.deliver(spark, f"{base}/landing", *places, "true", on_error="null")
    assert spark.read.parquet(f"{base}/gold").inputFiles() == before


def test_buckets_have_their_own_settings(spark):
    files.set_up_bucket(spark, "mirror", endpoint="https://store.example", path_style_access="true")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.bucket.mirror.endpoint") == "https://store.example"
    assert conf.get("fs.s3a.bucket.mirror.path.style.access") == "true"


def test_newest_versions_are_gold(spark):
    history = upkeep.gold_history(spark, tables_dir())
    assert_same_rows(history, upkeep_sql.GOLD_HISTORY)


def test_repair_reads_silver_in_small_pieces(spark, monkeypatch, tmp_path):
    ce.ingest(spark.createDataFrame([("a", "2024-01-01", "1", "f")] * 2, "customer_id string, event_ts string, amount string, file_name string"),
              str(tmp_path / "silver"))
    key, seen = "spark.sql.files.maxPartitionBytes", []
    before, append = spark.conf.get(key), ce.append_silver
    monkeypatch.setattr(ce, "append_silver", lambda *args: (seen.append(spark.conf.get(key)), append(*args)))
    upkeep.repair_silver(spark, str(tmp_path / "silver"), str(tmp_path / "repaired"))
    assert seen == ["32m"] and spark.conf.get(key) == before
    assert ce.read_silver(spark, str(tmp_path / "repaired")).count() == 1
