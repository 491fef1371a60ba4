"""Physical plan properties: shuffles, pruning and where Python runs."""

import re

from strata.operators import aggregate, customers
from strata.operators.refine import refine_bronze
from strata.operators.tokens import validate_requests
from strata.plans import customer_events as ce
from strata.plans import tokens as tp
from strata.sources.tables import read_table
from tests.conftest import tables_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _silver(spark):
    return refine_bronze(read_table(spark, tables_dir(), "bronze_events"), "null")


def test_gold_has_one_shuffle_and_partial_aggregation(spark):
    plan = _plan(aggregate.daily_customer_total(_silver(spark)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan


def test_gold_reads_three_columns(spark):
    df = aggregate.daily_customer_total(_silver(spark))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:string,event_ts:string,amount:string>" in plan


def test_date_range_prunes_partitions(spark):
    df = ce.silver_date_range(spark, tables_dir())
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "PushedFilters" in plan


def test_top_k_is_cut_before_the_shuffle(spark):
    plan = _plan(customers.top_per_day(aggregate.daily_customer_total(_silver(spark))))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_token_plans_have_no_python(spark):
    for df in (tp.issued_tokens(spark, tables_dir()), tp.tokenized_gold(spark, tables_dir())):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_sessions_never_window_by_customer_alone(spark):
    plan = _plan(customers.sessions(_silver(spark)))
    # Windows over rows (column _t) are partitioned by customer and time bucket; only pieces of sessions are not.
    over_rows = [line for line in plan.splitlines() if "Window [" in line and re.search(r"(?<!\w)_t#", line)]
    assert over_rows and all("_bucket" in line for line in over_rows)
