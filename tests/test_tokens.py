"""Token jobs against reference SQL, plus the keyed-token digests and laws."""

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from strata.functions.tokens import token_of
from strata.operators import tokens as tok
from strata.plans import tokens as tp
from strata.plans import tokens_sql as sql
from strata.session import run_folder
from strata.sources import files
from tests.conftest import assert_same_rows, tables_dir

# Made-up values and their digests under the sample key, checked independently with Python's hmac.
DIGESTS = {
    "hello-world": "2a3542a6a32980567e759dfb3200c178b18c6118ada0435c605d1632c0c8aca2",
    "abc": "21c2d43e1a2389af0b35ceebd28e42d9ac1664269544e94a12df93ac515f6f41",
    "val-0": "0650167ec0e74e6e60836bf68e7aa78ff2ae2d7b510bd3502251f82dfa2cbd16",
    "": "ff9f281c7f015ca089158f2a2f159fbe1d917a7ac22de976b6f5c5c313d6fe3d",
    "Nguyễn": "250130b887a94adc4da1b6c5dc7e0378f80be2f26ae2fa532ce8ca093cd310fc",
}


def test_token_digests(spark):
    df = spark.createDataFrame([(v,) for v in DIGESTS] + [(None,)], "v string")
    got = dict(df.select("v", token_of(F.col("v"), "fixture-key").alias("t")).collect())
    assert got.pop(None) is None
    assert got == DIGESTS
    for v, t in DIGESTS.items():
        assert hmac.new(b"fixture-key", v.encode(), hashlib.sha256).hexdigest() == t


def test_long_key_is_hashed_first(spark):
    key = "ab" * 64
    t = spark.createDataFrame([("hello-world",)], "v string").select(token_of(F.col("v"), key)).first()[0]
    assert t == "9bdef64e8b13e8e0f63d6d6e30d509e8b4c99db9172ebd5e74575c0efb825e7e"


def test_no_python_in_token_plan(spark):
    df = spark.createDataFrame([("a",)], "v string").select(token_of(F.col("v"), "k"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_request_statuses(spark):
    # Made-up request bodies, well-formed and broken.
    bodies = ['{"value":"abc"}', '{"value":""}', "{}", '{"other":1}', "null", '{"value":null}',
              '{"value":5}', "{bad", "", None, '{"Value":"x"}', '{"value":"a\\u00e9 ","x":1}']
    expected = ["ok", "ok", "missing_value", "missing_value", "missing_value", "invalid_value",
                "invalid_value", "invalid_value", "invalid_value", "missing_value", "missing_value", "ok"]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    rows = tok.validate_requests(df).orderBy("i").collect()
    assert [r.status for r in rows] == expected
    assert rows[-1].value == "aé "


def test_vault_upsert_is_idempotent(spark):
    vault = spark.createDataFrame([("t1", "a")], "token string, value string")
    pairs = spark.createDataFrame([("t1", "changed"), ("t2", "b"), ("t2", "b")], "token string, value string")
    once = tok.vault_upsert(vault, pairs)
    twice = tok.vault_upsert(once, pairs)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("t1", "a"), ("t2", "b")]


CASES = [
    (tp.issued_tokens, sql.ISSUED_TOKENS),
    (tp.resolved_lookups, sql.RESOLVED_LOOKUPS),
    (tp.latency_histogram, sql.LATENCY_HISTOGRAM),
    (tp.audit_trail, sql.AUDIT_TRAIL),
    (tp.vault_problems, sql.VAULT_PROBLEMS),
    (tp.token_reuse, sql.TOKEN_REUSE),
    (tp.lookup_misses_daily, sql.LOOKUP_MISSES_DAILY),
    (tp.request_statuses_daily, sql.REQUEST_STATUSES_DAILY),
    (tp.rekeyed_vault, sql.REKEYED_VAULT),
    (tp.tokenized_silver, sql.TOKENIZED_SILVER),
    (tp.tokenized_gold, sql.TOKENIZED_GOLD),
    (tp.detokenized_gold, sql.DETOKENIZED_GOLD),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, statement):
    assert_same_rows(job(spark, tables_dir()), statement)


def test_tokenize_columns_and_lookup_undoes_it(spark):
    # Made-up contact values.
    df = spark.createDataFrame([("a@x", "p1"), ("b@x", None), ("a@x", "p2")], "email string, phone string")
    t = tok.tokenize(df, ["email"], "fixture-key")
    vault = tok.vault_upsert(spark.createDataFrame([], "token string, value string"),
                             df.select(token_of(F.col("email"), "fixture-key").alias("token"),
                                       F.col("email").alias("value")))
    back = tok.detokenize(t, "email", vault, "original")
    assert sorted((r.original, r.found) for r in back.collect()) == [("a@x", True), ("a@x", True), ("b@x", True)]
    assert vault.count() == 2


def test_grouped_latency_histogram_counts_never_decrease(spark):
    from strata.operators.aggregate import latency_histogram
    df = spark.createDataFrame([("a", 0.001), ("a", 3.0), ("b", 0.2), ("b", None)], "svc string, s double")
    rows = latency_histogram(df, "s", by=["svc"]).collect()
    for svc in ("a", "b"):
        counts = [r.cumulative_count for r in rows if r.svc == svc]
        assert counts == sorted(counts) and len(counts) == 11
    assert {(r.svc, r.total_count) for r in rows} == {("a", 2), ("b", 1)}


def test_equal_values_get_equal_tokens_whatever_the_spelling(spark):
    # Made-up bodies that all carry the same value, spelled differently.
    bodies = ['{"value":"Zoë"}', '{"x":1,"value":"Zo\\u00eb"}', '{ "value" : "Zoë", "y": [1,2] }']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id int, body string")
    rows = tok.issue_tokens(tok.validate_requests(df), "fixture-key").collect()
    assert {r.status for r in rows} == {"ok"}
    assert len({r.token for r in rows}) == 1
    assert rows[0].token == hmac.new(b"fixture-key", "Zoë".encode(), hashlib.sha256).hexdigest()


def test_rekeying_shared_tables_joins_old_and_new_rows(spark):
    base = run_folder(spark, "rekey-test")
    silver = spark.createDataFrame([("7", 1.0), ("7", 1.0), ("007", 2.0), (None, 3.0)], "customer_id string, amount double")
    silver = silver.withColumn("event_date", F.lit("2024-01-01").cast("date"))
    for key in ("old", "new"):
        files.partitioned_append(tp.tokenize_silver(silver, key), f"{base}/silver")
        tp.customer_vault_pairs(silver, key).write.mode("append").parquet(f"{base}/vault")
    tp.finish_rekey(spark, f"{base}/silver", f"{base}/vault", "new", f"{base}/a")
    tp.finish_rekey(spark, f"{base}/a/silver", f"{base}/a/vault", "new", f"{base}/b")
    tokens = {v: hmac.new(b"new", v.encode(), hashlib.sha256).hexdigest() for v in ("7", "007")}
    for once in ("a", "b"):
        rows = spark.read.parquet(f"{base}/{once}/silver").collect()
        assert sorted((str(r.customer_token), r.amount) for r in rows) == sorted(
            2 * [(tokens["7"], 1.0), (tokens["7"], 1.0), (tokens["007"], 2.0), ("None", 3.0)])
        assert {r.token: r.value for r in spark.read.parquet(f"{base}/{once}/vault").collect()} == {t: v for v, t in tokens.items()}
        totals = {r.customer_token: r.total_amount for r in spark.read.parquet(f"{base}/{once}/gold").collect()}
        assert totals == {tokens["7"]: 4.0, tokens["007"]: 4.0, None: 6.0}
    spark.createDataFrame([], "token string, value string").write.parquet(f"{base}/empty")
    with pytest.raises(Exception, match="vault lacks token"):
        tp.finish_rekey(spark, f"{base}/silver", f"{base}/empty", "new", f"{base}/c")


def test_rekeying_moves_tokens_as_bytes_and_knows_any_text(spark, monkeypatch):
    base = run_folder(spark, "rekey-text-test")
    # Made-up tokens of an older system: upper case, odd length, not hex at all.
    old = {"AB": "1", "ab": "2", "abc": "3", "tök": "4", "": "5"}
    spark.createDataFrame(list(old.items()), "token string, value string").write.parquet(f"{base}/vault")
    rows = spark.createDataFrame([(t, float(v)) for t, v in old.items()], "customer_token string, amount double")
    files.partitioned_append(rows.withColumn("event_date", F.lit("2024-01-01").cast("date")), f"{base}/silver")
    moved, append = [], files.partitioned_append
    monkeypatch.setattr(files, "partitioned_append", lambda df, *a, **k: (moved.append(dict(df.dtypes)["customer_token"]), append(df, *a, **k)))
    tp.finish_rekey(spark, f"{base}/silver", f"{base}/vault", "new", f"{base}/out")
    assert moved == ["binary", "binary"]
    got = {r.customer_token: r.amount for r in spark.read.parquet(f"{base}/out/silver").collect()}
    assert got == {hmac.new(b"new", v.encode(), hashlib.sha256).hexdigest(): float(v) for v in old.values()}
