"""A training corpus from raw documents: clean, sort out languages, remove near copies, pack.

Every stage takes (spark, docs, tables folder) and returns a DataFrame.  It is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, line_rules, ngram_join, packing, queries
from strata.llm.support import slot_filter, stored


def set_aside(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, out of reach of columns that an operator adds."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def restored(judged: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with those in ``changed`` replaced."""
    columns = {c: F.col("text") if c == "text" else F.col("document").getField(c) for c in docs.columns}
    return judged.select(*[changed.get(c, column).alias(c) for c, column in columns.items()])


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their bad lines."""
    judged = line_rules.apply_line_rules(set_aside(docs)).where("kept")
    return restored(judged, docs, text=F.col("clean_text"), n_chars=F.char_length("clean_text").cast("long"))


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages learned from the table of documents."""
    named = language_id.identify_language(set_aside(docs), queries.language_tree(spark, tables_dir))
    return restored(named.where("lang_pred <> 'und' AND score >= 0.5"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group that shares 80 percent of its five-word shingles: the one with the smallest id.

    Ids may be NULL or repeat: every row counts as a document of its own, and one
    without an id only stands for a group in which no row has one.
    """
    # A row is known by its id and text; rows that are equal in both are counted.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = stored(ngram_join.join_similar(rows, id_column="_row").groupBy(F.col("doc_id").alias("_row"))
                              .agg(F.min("component_id").alias("group"), F.count("*").alias("copies")), "groups")
    ids = rows.groupBy("_row").agg(F.min("doc_id").alias("doc_id"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row", "copies")
    first = groups.join(ids, "_row").groupBy("group").agg(F.min(order).alias("first"))
    kept = stored(first.select("first._row", "first.copies"), "kept-rows")
    # Most rows have no copy and are kept where they are; only the others' texts are sent to be looked up.
    in_question = slot_filter(groups.join(kept.where("copies = 1"), "_row", "left_anti"), "_row")
    alone, others = rows.where(~in_question("_row")), rows.where(in_question("_row"))
    single = others.join(kept.where("copies = 1"), "_row", "left_semi")
    copied = others.join(kept.where("copies > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return alone.unionByName(single).unionByName(copied).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens placed in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [("quality rules", clean), ("language ID", in_known_language), ("n-gram Jaccard join", without_near_copies), ("best-fit packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to the table of documents."""
    docs = queries.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
