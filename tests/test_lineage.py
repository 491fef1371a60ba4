"""Lineage jobs against reference SQL, and graph walks on small hand-made graphs."""

import pytest
from pyspark.sql import functions as F

from strata.operators import lineage
from strata.plans import lineage as lp
from strata.plans import lineage_sql as sql
from tests.conftest import assert_same_rows, tables_dir

CASES = [
    (lp.run_durations, sql.RUN_DURATIONS),
    (lp.job_failure_rates, sql.JOB_FAILURE_RATES),
    (lp.dataset_freshness, sql.DATASET_FRESHNESS),
    (lp.upstream_closure, sql.UPSTREAM_CLOSURE),
    (lp.downstream_impact, sql.DOWNSTREAM_IMPACT),
    (lp.rebuild_stages, sql.REBUILD_ORDER),
    (lp.correction_arrival, sql.CORRECTION_ARRIVAL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, statement, scale):
    assert_same_rows(job(spark, tables_dir(scale)), statement, scale)


def _closure_by_brute_force(edges):
    nodes = {n for e in edges for n in e}
    out = {}
    for start in nodes:
        frontier, seen, hops = {start}, {}, 0
        while frontier:
            hops += 1
            nxt = {d for s, d in edges if s in frontier}
            for d in nxt:
                seen.setdefault(d, hops)
            frontier = {d for d in nxt if seen[d] == hops}
        for d, h in seen.items():
            out[(d, start)] = h
    return out


def test_closure_with_cycle_matches_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "d"), ("d", "e")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.dataset, r.upstream): r.hops for r in lineage.upstream_closure(df).collect()}
    assert got == _closure_by_brute_force(edges)
    assert got[("a", "a")] == 3


def test_downstream_includes_source_only_on_cycle(spark):
    df = spark.createDataFrame([("s", "t"), ("t", "u")], "src string, dst string")
    assert {r.dataset for r in lineage.downstream_of(df, "s").collect()} == {"t", "u"}
    df2 = spark.createDataFrame([("s", "t"), ("t", "s")], "src string, dst string")
    assert {(r.dataset, r.hops) for r in lineage.downstream_of(df2, "s").collect()} == {("t", 1), ("s", 2)}


def test_source_datasets(spark):
    assert_same_rows(lp.source_datasets(spark, tables_dir()), sql.SOURCE_DATASETS)


def test_rebuild_order_of_a_long_chain_and_circles(spark):
    # Job i reads what job i - 1 writes; jobs 20 to 24 and jobs 30 and 31 also feed each other back.
    jobs = [(f"j{i:03}", [f"d{i - 1}", None], [f"d{i}"]) for i in range(70)]
    jobs += [("j020", ["d24"], []), ("j030", ["d31"], None), ("alone", ["own"], ["own"]), ("alone", None, None), (None, ["d1"], ["d0"])]
    events = spark.createDataFrame([("COMPLETE", *j) for j in jobs] + [("FAIL", "j000", ["d69"], ["x"])],
                                   "event_type string, job_name string, inputs array<string>, outputs array<string>")
    found = {r.job_name: (r.stage, r.cycle) for r in lineage.rebuild_order(events).collect()}
    expected, stage = {"alone": (1, None)}, 0
    for i in range(70):
        stage += i not in (21, 22, 23, 24, 31)
        expected[f"j{i:03}"] = (stage, "j020" if 20 <= i <= 24 else "j030" if i in (30, 31) else None)
    assert found == expected
    assert lineage.rebuild_order(events.limit(0)).count() == 0


def test_a_correction_spreads_only_through_later_runs(spark):
    def run(name, job, begin, end, inputs, outputs):
        day = "2024-02-01 {:02}:00:00"
        return [(name, job, "START", day.format(begin), None, None), (name, job, "COMPLETE", day.format(end), inputs, outputs)]

    # Made-up runs: one began too early, one reads a dataset before the correction came, and two end at once.
    rows = (run("r1", "old", 1, 6, ["s"], ["a"]) + run("r2", "b-job", 3, 5, ["s", None], ["a", "b"]) + run("r3", "a-job", 2, 5, ["s"], ["a"])
            + run("r4", "c-job", 4, 8, ["b"], ["c"]) + run("r5", "c-job", 5, 9, ["b"], ["c", "s"]) + run("r6", None, 9, 9, ["c"], ["d"])
            + run("r7", "x", 9, 7, ["s"], ["e"]))
    events = spark.createDataFrame(rows, "run_id string, job_name string, event_type string, event_time string, inputs array<string>, outputs array<string>")
    got = lineage.correction_arrivals(events.withColumn("event_time", F.to_timestamp("event_time")), "s", "2024-02-01 02:00:00")
    assert {r.dataset: (r.corrected_at.hour, r.job_name) for r in got.collect()} == {
        "a": (5, "a-job"), "b": (5, "b-job"), "c": (9, "c-job"), "d": (9, None), "s": (9, "c-job")}
