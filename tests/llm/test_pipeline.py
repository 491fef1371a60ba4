"""The stages of the corpus pipeline, on small tables made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.session import run_folder, session_setting

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def table(spark):
    docs = spark.read.parquet(f"{TABLES}/documents.parquet")
    # Columns that operators also use for their own results.
    return docs.withColumns({"score": F.lit("mine"), "kept": F.lit("mine"), "n_words": F.lit("mine"), "row": F.lit("mine")})


@pytest.mark.parametrize("stage", [corpus_pipeline.clean, corpus_pipeline.in_known_language, corpus_pipeline.without_near_copies])
def test_filters_keep_a_tables_own_columns(spark, table, stage):
    found = stage(spark, table, TABLES)
    assert found.columns == table.columns
    rows = found.collect()
    assert 0 < len(rows) <= table.count()
    assert {(r.score, r.kept, r.n_words, r.row) for r in rows} == {("mine",) * 4}
    assert stage(spark, table.limit(0), TABLES).count() == 0


def test_documents_without_copies_are_not_moved(spark):
    # Made-up texts: all differ, but for one that comes twice.
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, rows[7][1])], "doc_id long, text string").coalesce(1)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        kept = [r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, TABLES).collect()]
    assert sorted(kept) == list(range(60))
    assert [i for i in kept if i != 7] == [i for i in range(60) if i != 7]


def test_whole_run_packs_what_the_filters_keep(spark, table):
    folder = run_folder(spark, "tables")
    table.limit(60).write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= 60
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
