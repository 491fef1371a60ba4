"""Syncs by recorded fingerprints, completion markers and the record of silver's columns, on small made-up tables."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import customer_events as ce
from strata.session import run_folder
from strata.sources import files, sync

DAYS = [None, *(dt.date(2024, 1, d) for d in range(1, 6))]


def silver(spark, days=DAYS, amount=1.0):
    rows = [(f"c{i % 3}", "2024-01-01", amount * i, "USD", "web", "view", f"e{i}", None, "f.csv", day) for day in days for i in range(4)]
    return spark.createDataFrame(rows, ce.SILVER_SCHEMA)


def spoil(folder: str) -> None:
    """Make every data file unreadable without changing its size and time."""
    for name in glob.glob(f"{folder.removeprefix('file:')}/**/part-*.parquet", recursive=True):
        there = os.stat(name)
        with open(name, "wb") as f:
            f.write(b"\0" * there.st_size)
        os.utime(name, ns=(there.st_atime_ns, there.st_mtime_ns))


def statuses(report) -> dict:
    return {r.event_date: r.status for r in report.collect()}


def test_an_unchanged_table_is_not_read_again(spark):
    folder = run_folder(spark, "sync-test")
    src, dst = f"{folder}/src", f"{folder}/dst"
    ce.append_silver(silver(spark), src)
    assert statuses(sync.incremental_sync(spark, src, dst)) == dict.fromkeys(DAYS, "copied_new")
    copied = sorted(tuple(r) for r in ce.read_silver(spark, dst).where("event_date IS NOT NULL").select("event_id", "amount", "event_date").collect())
    assert copied == sorted((r.event_id, r.amount, r.event_date) for r in silver(spark, DAYS[1:]).collect())
    for day in DAYS[1:]:
        spoil(f"{src}/event_date={day}")
        spoil(f"{dst}/event_date={day}")
    with pytest.raises(Exception):
        ce.read_silver(spark, src).agg(F.sum("amount")).collect()
    assert statuses(sync.incremental_sync(spark, src, dst, schema=ce.SILVER_SCHEMA)) == dict.fromkeys(DAYS, "unchanged")


def test_changes_are_found_by_content(spark):
    folder = run_folder(spark, "sync-test")
    src, dst = f"{folder}/src", f"{folder}/dst"
    ce.append_silver(silver(spark), src)
    sync.incremental_sync(spark, src, dst)
    # One day is rewritten with the same rows, one with others, one gets more rows, and one is only at the destination.
    files.partitions_overwrite(silver(spark, DAYS[1:2]).orderBy(F.desc("amount")), src)
    files.partitions_overwrite(silver(spark, DAYS[2:3], amount=2.0), src)
    files.partitioned_append(silver(spark, DAYS[3:4]), src)
    files.partitioned_append(silver(spark, [dt.date(2023, 12, 31)]), dst)
    expected = dict.fromkeys(DAYS, "unchanged") | {DAYS[2]: "copied_changed", DAYS[3]: "copied_changed", dt.date(2023, 12, 31): "kept_extra"}
    report = sync.incremental_sync(spark, src, dst)
    assert statuses(report) == expected
    assert {r.event_date: r.destination_rows for r in report.collect()} == dict.fromkeys(expected, 4) | {DAYS[3]: 8}
    assert ce.read_silver(spark, dst).where("event_date = '2024-01-03'").count() == 8


def test_a_date_range_opens_only_its_own_files(spark):
    path = f"{run_folder(spark, 'columns')}/silver"
    ce.append_silver(silver(spark), path)
    ce.append_silver(silver(spark, DAYS[1:2]).withColumn("tier", F.lit("gold")), path)
    for day in DAYS[2:]:
        spoil(f"{path}/event_date={day}")
    rows = ce.read_silver(spark, path).where("event_date = '2024-01-01'").collect()
    assert sorted(str(r.tier) for r in rows) == ["None"] * 4 + ["gold"] * 4


def test_columns_of_tables_without_a_record_are_merged_once(spark):
    path = f"{run_folder(spark, 'columns')}/silver"
    files.partitioned_append(silver(spark).withColumn("tier", F.lit("gold")), path)
    assert "tier" in ce.read_silver(spark, path).columns
    ce.append_silver(silver(spark), path)
    assert {f.name for f in files.recorded_columns(spark, path)} == {*ce.SILVER_SCHEMA.names, "tier"}
    assert ce.read_silver(spark, path).where("tier = 'gold'").count() == silver(spark).count()


def test_partitions_are_copied_without_a_shuffle(spark, monkeypatch):
    folder, plans, copy = run_folder(spark, "sync-test"), [], files._replace_partitions

    def seen(df, *args, **options):
        plans.append(df._jdf.queryExecution().toString())
        copy(df, *args, **options)

    ce.append_silver(silver(spark), f"{folder}/src")
    monkeypatch.setattr(files, "_replace_partitions", seen)
    assert statuses(sync.incremental_sync(spark, f"{folder}/src", f"{folder}/dst")) == dict.fromkeys(DAYS, "copied_new")
    assert len(plans) == 1 and "BroadcastExchange" in plans[0]
    assert "Exchange hashpartitioning" not in plans[0] and "Rebalance" not in plans[0]
    assert ce.read_silver(spark, f"{folder}/dst").exceptAll(ce.read_silver(spark, f"{folder}/src")).isEmpty()
