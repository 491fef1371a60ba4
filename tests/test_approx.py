"""Approximate jobs against exact answers computed in DuckDB, with their stated error bounds."""

import math

from strata.plans import customer_events as ce
from strata.plans.customer_events_sql import SILVER
from tests.conftest import duck, tables_dir


def test_distinct_customers_per_day(spark):
    _, exact = duck(f"SELECT event_date, COUNT(DISTINCT customer_id) FROM ({SILVER}) GROUP BY 1")
    got = {r.event_date: r.est_customers for r in ce.distinct_customers_per_day(spark, tables_dir()).collect()}
    assert len(got) == len(exact)
    for d, n in exact:
        tol = 0.02 if n < 1000 else 0.05
        assert abs(got[d] - n) <= tol * n, (d, got[d], n)


def test_quantiles_obey_the_rank_rule(spark):
    _, rows = duck(f"""SELECT event_date, list(amount ORDER BY amount) FROM ({SILVER})
                       WHERE amount IS NOT NULL AND NOT isnan(amount) AND event_date IS NOT NULL GROUP BY 1""")
    values = dict(rows)
    for r in ce.amount_quantiles(spark, tables_dir()).collect():
        xs = values[r.event_date]
        n = len(xs)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (r.event_date, v)
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.event_date, q, v)


def test_heavy_hitters(spark):
    _, total = duck(f"SELECT COUNT(*) FROM ({SILVER})")
    n = total[0][0]
    _, counts = duck(f"SELECT customer_id, COUNT(*) FROM ({SILVER}) WHERE customer_id IS NOT NULL GROUP BY 1")
    exact = dict(counts)
    got = {r.customer_id: r for r in ce.heavy_hitter_customers(spark, tables_dir()).collect()}
    for cid, c in exact.items():
        if c > 0.01 * n:
            assert cid in got
        if c < 0.005 * n:
            assert cid not in got
    for cid, r in got.items():
        assert abs(r.est_events - exact[cid]) <= 0.001 * n
        assert math.isclose(r.share, r.est_events / n)


def test_sample_bound_and_repeatability(spark):
    _, per_date = duck(f"SELECT event_date, COUNT(*) FROM ({SILVER}) GROUP BY 1")
    sample = ce.silver_sample(spark, tables_dir(), seed=7)
    kept = {}
    for r in sample.groupBy("event_date").count().collect():
        kept[r.event_date] = r["count"]
    for d, n in per_date:
        c = kept.get(d, 0)
        assert abs(c - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    again = ce.silver_sample(spark, tables_dir(), seed=7)
    assert sorted(map(tuple, sample.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_latency_quantiles_rank_rule(spark):
    from strata.plans import tokens as tp
    _, rows = duck("""SELECT day, source, list(x ORDER BY x) FROM (
        SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, 'request' AS source, latency_seconds AS x
        FROM token_requests UNION ALL
        SELECT CAST(timezone('UTC', requested_at) AS DATE), 'lookup', latency_seconds FROM token_lookups)
        WHERE x IS NOT NULL GROUP BY 1, 2""")
    values = {(d, s): xs for d, s, xs in rows}
    got = tp.latency_quantiles_daily(spark, tables_dir()).collect()
    assert len(got) == len(values)
    for r in got:
        xs = values[(r.day, r.source)]
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)
