"""Landing feeds: records across pieces of a file, and columns that change from file to file."""

import random
import re

import pytest

from strata.plans import customer_events as ce
from strata.session import run_folder
from strata.sources import files


def _text(value):
    if value is None:
        return ""
    return '"' + value.replace('"', '""') + '"' if value == "" or set(value) & set('",\r\n') else value


def _write(spark, path, header, rows, end="\n"):
    lines = [",".join(map(_text, row)) for row in [header, *rows]]
    files.write_file(spark, path, (end.join(lines) + end).encode())


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_values_follow_their_own_header(spark):
    folder = run_folder(spark, "feed-test")
    _write(spark, f"{folder}/day=1/a.csv", ["\ufeffcustomer_id", "event_ts", "amount"], [("7", "2024-01-01", "1")], end="\r\n")
    _write(spark, f"{folder}/day=2/b.csv", ["tier", "amount", "event_ts", "customer_id"], [("gold", "2", "2024-01-02", None), ("", "3", None, "8")])
    _write(spark, f"{folder}/day=3/c.csv", ["customer_id", "event_ts", "amount"], [])
    ce.ingest_feed(spark, folder, f"{folder}-silver")
    got = ce.read_silver(spark, f"{folder}-silver").selectExpr("customer_id", "amount", "tier", "string(event_date)")
    assert _rows(got) == sorted([("7", 1.0, None, "2024-01-01"), (None, 2.0, "gold", "2024-01-02"), ("8", 3.0, "", None)], key=repr)


def test_a_file_without_a_required_column_stops_the_job(spark):
    folder = run_folder(spark, "feed-test")
    _write(spark, f"{folder}/a.csv", ["customer_id", "event_ts", "amount"], [("7", "2024-01-01", "1")])
    _write(spark, f"{folder}/b.csv", ["customer_id", "event_ts", "Amount"], [("7", "2024-01-01", "1")])
    with pytest.raises(ValueError, match="amount"):
        ce.ingest_feed(spark, folder, f"{folder}-silver")
    assert not files.path_exists(spark, f"{folder}-silver")
