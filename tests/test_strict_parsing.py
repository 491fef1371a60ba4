"""Text that nearly looks right is refused."""

import pytest
from pyspark.sql import functions as F

from strata.functions import payloads


def test_json_must_end_after_its_value(spark):
    # Payloads made up for the test.
    cases = {'{"value":"a"}': True, ' {"value":"a"} ': True, '{"value":"a"} junk': False, '{"value":"a"}, {}': False,
             '1, "end"': False, "{bad": False, "": False, '[1,2]': True}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.ok for r in rows.select("t", payloads.parse(F.col("t")).isNotNull().alias("ok")).collect()} == cases
