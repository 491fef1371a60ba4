"""Bucketed sessions and gaps against a plain Python walk, with buckets much smaller than the gap."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators import sequences

events = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 400)), min_size=1, max_size=80)


def python_sessions(rows, gap):
    out = {}
    for key in {k for k, _ in rows}:
        ts = sorted(t for k, t in rows if k == key)
        start, prev = None, None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((key, start), []).append(t)
            prev = t
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}


@settings(max_examples=6, deadline=None)
@given(events, st.sampled_from([1, 7, 50]))
def test_sessions_match_python(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, t long")
    found = sequences.sessions(df, ["k"], "t", 30, bucket, {"n": F.lit(1)})
    got = {(r.k, r.first_t): (r.first_t, r.last_t, r.n) for r in found.collect()}
    assert got == python_sessions(rows, 30)


@settings(max_examples=6, deadline=None)
@given(events, st.sampled_from([1, 7, 50]))
def test_gaps_match_python(spark, rows, bucket):
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.gap_start, r.gap_end) for r in sequences.value_gaps(df, ["k"], "t", 20, bucket).collect()}
    expected = set()
    for key in {k for k, _ in rows}:
        vals = sorted({t for k, t in rows if k == key})
        expected |= {(key, a, b) for a, b in zip(vals, vals[1:]) if b - a > 20}
    assert got == expected
