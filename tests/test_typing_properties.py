"""Landing typing rules against an independent Python version on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import parsing

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPACE = " \t\n\r\f\v"


def expected_amount(text):
    if text is None:
        return None
    t = text.strip(_SPACE)
    if _DECIMAL.fullmatch(t):
        return float(t)
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return "nan"
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    return None


def expected_date(text):
    if text is None:
        return None
    t = text.strip(_SPACE)
    head, rest = t[:10], t[10:11]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) or rest not in ("", " ", "T"):
        return None
    try:
        return dt.date(int(head[:4]), int(head[5:7]), int(head[8:10]))
    except ValueError:
        return None


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eE ,_$\tNnaIifty", max_size=12),
    st.floats(allow_nan=True).map(repr),
    st.sampled_from(["NaN", "-Infinity", "inf", "1d", "0x1p3", "1_000", " 7 ", ""]),
)
date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
              st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 10:00:00", "T23:30:00-05:00", "Z", "x", "  "])),
    st.text(alphabet="0123456789-T :/", max_size=14),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(amount_text, min_size=1, max_size=60))
def test_lenient_amount_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, a string")
    got = {r.i: r.x for r in df.select("i", parsing.lenient_double(F.col("a")).alias("x")).collect()}
    for i, t in enumerate(texts):
        want = expected_amount(t)
        if want == "nan":
            assert got[i] is not None and math.isnan(got[i]), t
        else:
            assert got[i] == want, (t, got[i], want)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=60))
def test_leading_date_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parsing.leading_date(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected_date(t), (t, got[i])
