"""The operators applied to whole tables, each as (spark, tables folder) -> DataFrame.

``TOKENIZER_DIR`` names the folder with the tokenizers' files.
"""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe as bpe
from strata.llm import html_extraction, language_id, line_rules, ngram_join, packing, passage_quality, phrases, simhash, vector_search, warc
from strata.llm.labelled import choose_texts, held_out, sample_texts

#: Training documents per language and per quality label, and the longest text among them.
LANGUAGE_DOCUMENTS, QUALITY_DOCUMENTS, SAMPLE_BYTES = 1_500, 1_500, 64_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def page_model(spark: SparkSession) -> html_extraction.PageModel:
    """The trained page classifier; it depends on no table, so a session trains it once."""
    return html_extraction.fit_pages(spark)


def language_tree(spark: SparkSession, tables_dir: str) -> language_id.ContextTree:
    """Byte statistics of the documents' languages, from those not held out."""
    docs = table(spark, tables_dir, "documents")
    return language_id.fit_contexts(choose_texts(docs, docs.select("doc_id", F.col("lang").alias("label")), LANGUAGE_DOCUMENTS, SAMPLE_BYTES))


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_extraction.extract_text(pages, page_model(spark)).select("page_id", "url", "text", "n_chars")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = vector_search.whole_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    encode, decode, _ = bpe.byte_bpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    ids = table(spark, tables_dir, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", bpe.id_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether the line rules keep it."""
    judged = line_rules.apply_line_rules(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learned from labelled documents that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = passage_quality.fit_quality(sample_texts(docs, labels, QUALITY_DOCUMENTS, SAMPLE_BYTES))
    scored = passage_quality.score_quality(docs, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2,048."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by 90 percent equal three-word shingles."""
    return ngram_join.join_similar(table(spark, tables_dir, "documents"), width=3, percent=90)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    named = language_id.identify_language(table(spark, tables_dir, "documents").select("doc_id", "text"), language_tree(spark, tables_dir))
    return named.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from WARC archives, without its payload."""
    return warc.archive_pages(table(spark, tables_dir, "pages")).drop("url", "payload")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents").select("lang", "text"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most four bits."""
    return simhash.group_by_simhash(table(spark, tables_dir, "documents"))
