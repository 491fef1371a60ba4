"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a quarter of all ids, by checksum.  A NULL id is not."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def choose_texts(docs: DataFrame, labels: DataFrame, per_label: int, most_bytes: int) -> DataFrame:
    """At most ``per_label`` texts of every label, as (doc_id, text, label).

    ``labels`` has columns doc_id and label.  Documents are chosen by the hash of
    their id among those not held out; texts of more than ``most_bytes`` and
    NULL texts or labels are not used.
    """
    usable = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    # The first of each label are among the first of its 256 parts, so no task ranks a whole label.
    chosen = usable.select("doc_id", "label", F.xxhash64("doc_id").alias("_hash"), F.pmod(F.hash("doc_id"), F.lit(256)).alias("_part"))
    for group in (["label", "_part"], ["label"]):
        order = Window.partitionBy(*group).orderBy("_hash", "doc_id")
        chosen = chosen.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= per_label).drop("_row")
    chosen = chosen.select("doc_id", "label")
    texts = docs.select("doc_id", "text").where(F.octet_length("text").between(1, most_bytes))
    return texts.join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id").select("doc_id", "text", "label")


def sample_texts(docs: DataFrame, labels: DataFrame, per_label: int, most_bytes: int) -> pd.DataFrame:
    """The texts of ``choose_texts`` as (text, label).

    Only the chosen ids and texts leave the cluster, so the sample's size is bounded by the two limits.
    """
    found = choose_texts(docs, labels, per_label, most_bytes)
    return found.toPandas().sort_values(["doc_id", "text"], ignore_index=True)[["text", "label"]]
