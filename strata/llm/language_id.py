"""Language identification by prediction by partial matching.

One tree of byte contexts holds counts for every language.  A context predicts
the next byte by how often it followed; for bytes it has not seen it escapes to
the next shorter context, with a probability that grows with the number of
different bytes seen.  A text's language is the one whose frozen counts give it
the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from strata.llm.support import sums_between, text_slices

DEPTH = 3
#: Bytes as the numbers 1 to 256, A-Z as a-z; 0 stands before a text's start.
NUMBERS = 257
NUMBERED = np.arange(1, NUMBERS)
NUMBERED[65:91] += 32


@dataclass
class ContextTree:
    """Frozen statistics: every symbol's code length in every kept context, for every language."""

    languages: list[str]
    symbols: np.ndarray      # symbol of each byte; 0 also stands before a text's start
    deepest: np.ndarray      # longest kept context for the last DEPTH symbols
    lengths: np.ndarray      # [context * number of symbols + symbol, language], in nats


def contexts(symbols: np.ndarray, starts: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """For each position the last 0, 1, ... DEPTH symbols as one number; a text's start is preceded by symbol 0."""
    before, last = symbols, np.zeros(len(symbols), np.int32)
    yield last
    for k in range(DEPTH):
        before = np.concatenate([before[:1] * 0, before[:-1]])
        before[starts] = 0
        last = last + before.astype(np.int32) * count ** k
        yield last


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (text, label) to (label, run, n): how often each byte follows the DEPTH before it, all as one number."""
    for rows, data, bounds in text_slices(batches, "text"):
        here = NUMBERED[data]
        *_, last = contexts(here, bounds[:-1][np.diff(bounds) > 0], NUMBERS)
        run = last.astype(np.int64) * NUMBERS + here
        labels = rows.column("label").dictionary_encode()
        language = np.repeat(labels.indices.to_numpy(), np.diff(bounds))
        for i, label in enumerate(labels.dictionary.to_pylist()):
            runs, n = np.unique(run[language == i], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(runs), pa.string()), pa.array(runs), pa.array(n)], ["label", "run", "n"])


def fit_contexts(sample: DataFrame | pd.DataFrame, least: int = 48) -> ContextTree:
    """Count a sample of (text, label) into a tree; contexts seen fewer than ``least`` times are left out.

    A Spark table is counted where it lies, and only the counts are collected.
    """
    if isinstance(sample, pd.DataFrame):
        types = pa.schema([("label", pa.string()), ("run", pa.int64()), ("n", pa.int64())])
        counts = pa.Table.from_batches(count_runs([pa.RecordBatch.from_pandas(sample, preserve_index=False)]), types)
    else:
        runs = sample.select("text", "label").mapInArrow(count_runs, "label string, run long, n long")
        counts = runs.groupBy("label", "run").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(counts["label"]).to_pylist())
    language = pc.index_in(counts["label"], pa.array(languages, pa.string())).to_numpy()
    run, times = counts["run"].to_numpy(), counts["n"].to_numpy()
    seen = np.unique(run % NUMBERS)
    count = len(seen) + 1
    numbers = np.zeros(NUMBERS, np.uint8)
    numbers[seen] = np.arange(1, count)
    symbols = numbers[NUMBERED]
    here, *before = (numbers[run // NUMBERS ** k % NUMBERS].astype(np.int64) for k in range(DEPTH + 1))
    lengths, deepest = [], np.zeros(1, np.int64)
    shorter = np.full((1, count, len(languages)), np.log(count))
    for depth in range(DEPTH + 1):
        context = sum((b * count ** k for k, b in enumerate(before[:depth])), np.zeros(len(run), np.int64))
        kept = np.flatnonzero(np.bincount(context, times, count ** depth) >= (least if depth else 0))
        node = np.full(count ** depth, -1)
        node[kept] = np.arange(len(kept))
        inside = node[context] >= 0
        cell = (node[context[inside]] * count + here[inside]) * len(languages) + language[inside]
        n = np.bincount(cell, times[inside], len(kept) * count * len(languages)).reshape(len(kept), count, len(languages))
        total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
        if depth:
            shorter = np.concatenate(lengths)[deepest[kept % count ** (depth - 1)]]
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = shorter + np.where(total > 0, np.log((total + kinds) / np.maximum(kinds, 1)), 0)
            lengths.append(np.where(n > 0, np.log(total + kinds) - np.log(n), escaped))
        fallback = np.tile(deepest, count) if depth else deepest
        deepest = np.where(node >= 0, node + sum(map(len, lengths[:-1])), fallback)
    return ContextTree(languages, symbols, deepest.astype(np.int32),
                       np.concatenate([x.reshape(len(x) * count, len(languages)) for x in lengths]).astype(np.float32))


def code_lengths(tree: ContextTree, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Code length of every text in every language."""
    count = int(tree.symbols.max()) + 1
    here = tree.symbols[data]
    starts = bounds[:-1][np.diff(bounds) > 0]
    *_, last = contexts(here, starts, count)
    return sums_between(tree.lengths[tree.deepest[last] * count + here], bounds)


def identify_language(docs: DataFrame, tree: ContextTree, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1, how much likelier than the other languages) to every document.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every
    text if no language was learned.  The new columns
    replace columns of the same names; all others stay.
    """
    if not tree.languages:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    docs = docs.drop("lang_pred", "score").withColumn("_letter", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)))
    kept = docs.drop("_letter").schema
    schema = StructType([*kept.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    most = max(1 << 16, (8 << 20) // len(tree.languages))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*tree.languages, "und"], object)
        for rows, data, bounds in text_slices(batches, text_column, most):
            lengths = code_lengths(tree, data, bounds)
            lengths -= lengths.min(axis=1, keepdims=True)
            letter = rows.column("_letter").to_numpy(zero_copy_only=False)
            best = np.where(letter, lengths.argmin(axis=1), len(tree.languages))
            share = np.where(letter, 1 / np.exp(-lengths).sum(axis=1), 0.0)
            columns = [rows.column(n) for n in kept.names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names[best], pa.string()), pa.array(share)], schema.names)

    return docs.mapInArrow(score, schema)
