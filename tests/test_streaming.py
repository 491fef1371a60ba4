"""Streaming jobs: arrivals in two phases with a stop and a restart from the checkpoint."""

import os

import pytest
from strata.session import run_folder

# Made-up landing files.
FIRST = "customer_id,event_ts,amount\n1,2024-01-01 10:00:00,5\n1,2024-01-01 10:00:00,5\n2,bad,x\n"
SECOND = "customer_id,event_ts,amount\n1,2024-01-02 09:00:00,2.5\n,2024-01-01 11:00:00,1\n"


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_compaction_keeps_the_vault_in_fewer_files(spark):
    from strata.sources.files import file_stats
    from strata.streaming import tokens as st

    base = run_folder(spark, "compaction")
    # Made-up tokens, added in three small batches.
    rows = [(f"{i % 4:02x}{i:04x}", None if i == 5 else f" Value {i}") for i in range(60)]
    for i in range(3):
        part = spark.createDataFrame(rows[i::3], "token string, value string")
        part.selectExpr("*", "substring(token, 1, 2) AS shard").write.mode("append").partitionBy("shard").parquet(f"{base}/vault")
    st.compact_vault(spark, f"{base}/vault", f"{base}/compacted")
    assert sorted(map(tuple, st.read_vault(spark, f"{base}/compacted").collect())) == sorted(rows)
    assert file_stats(spark, f"{base}/compacted").first().files < file_stats(spark, f"{base}/vault").first().files
