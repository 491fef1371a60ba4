"""Near-duplicate documents by an exact Jaccard join on word n-grams.

Documents are rows and n-grams columns of a sparse 0/1 matrix; its product with
itself counts the n-grams two documents share.  Two sets that are similar enough
differ in few n-grams, and their sizes bound how few.  With the columns in one
random order, similar rows therefore have a run of neighbouring n-grams in
common among their first ones; only rows that have one are put in a block and
multiplied.  Equal sets are one row.  Pairs whose overlap stays below the
size-derived bound are dropped, and the links that remain join documents into
components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import ODD, hash_words, mixed, word_bounds
from strata.llm.support import slot_filter, stored, text_slices

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def shingle_sets(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes of every text's distinct shingles, where each text's begin and the last one's end).

    A-Z count as a-z.  A text of fewer than ``width`` words is one shingle, one without words has none.
    """
    starts, ends = word_bounds(~SPACES[data], bounds)
    words = hash_words(data, starts, ends)
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), made)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made) + first[owner]
    hashes = np.full(len(owner), np.uint64(1))
    for k in range(width):
        more = at + k < first[owner + 1]
        hashes = np.where(more, mixed(hashes * np.uint64(3) + words[np.minimum(at + k, len(words) - 1)]), hashes) if len(words) else hashes
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def run_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int, run: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(set, key) for the first runs of ``run`` neighbouring n-grams, in order of their hashes, of every set.

    Let A and B share at least ``percent`` of their union.  An n-gram that only A
    has breaks at most ``run`` of A's runs, one that only B has at most run - 1,
    and the sizes bound how many of both there are: together fewer than
    run * (100 - percent) / 100 * |A| + 1 runs.  One more always leaves a run in common.
    """
    sizes = np.diff(bounds)
    keys = np.minimum(run * (100 - percent) * sizes // 100 + 1, sizes - run + 1)
    # Below this size only equal sets are similar enough, and those are one row already.
    keys[sizes * (100 - percent) < percent] = 0
    owner = np.repeat(np.arange(len(sizes)), np.maximum(keys, 0))
    at = bounds[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
    key = np.zeros(len(owner), np.uint64)
    for k in range(run):
        key = mixed(key * np.uint64(3) + hashes[at + k])
    return owner, key


def describe_sets(width: int):
    """mapInArrow from (doc_id, place, text) to a row per document with its set's size and id."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "text"):
            hashes, ends = shingle_sets(data, bounds, width)
            sizes = np.diff(ends)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("place"), pa.array(sizes), pa.array(set_ids(hashes, ends), mask=sizes == 0)],
                                             ["doc_id", "place", "n_shingles", "node"])

    return describe


def describe_keys(width: int, percent: int):
    """mapInArrow from (text) to a row (key, node, n_shingles) per key of each set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for _, data, bounds in text_slices(batches, "text"):
            hashes, ends = shingle_sets(data, bounds, width)
            sizes, node = np.diff(ends), set_ids(hashes, ends)
            # Equal sets have equal keys, which each task sends once.
            new = np.array([n not in known and not known.add(n) for n in node.tolist()], bool)
            if len(known) > 2_000_000:
                known.clear()
            owner, keys = run_keys(hashes[np.repeat(new, sizes)], np.concatenate([[0], np.cumsum(sizes[new])]), percent)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(node[new][owner]), pa.array(sizes[new][owner])], ["key", "node", "n_shingles"])

    return describe


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id for every set; equal sets have equal ids."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(hashes ^ ODD), dtype=np.uint64)])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def linked_sets(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """For each set the first one that links reach from it, from the product of the incidence matrix with itself."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    row, column = row[uses[column] > 1], shared[column[uses[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, columns):
        a, b = np.searchsorted(column, [first, first + columns])
        block = np.zeros((len(sets), columns), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        overlap += block @ block.T
    linked = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label, len(sets)).min(1)
        if (least == label).all():
            return label
        label = least


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, block: int = 768,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles share at least ``percent`` of their union.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest
    doc_id that links reach, itself included.  Words are runs of non-space
    characters and A-Z count as a-z.  A text of fewer words is one shingle; a NULL
    text or one without words has no shingles and stays alone.  Repeated rows each
    return a row; a NULL id stays NULL and gets the component of its text.
    Other columns are ignored.
    """
    # A text is found again by its place: the id, or a hash of the text if it has none.
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))
    documents = stored(docs.select("doc_id", "place", "text").mapInArrow(describe_sets(width), "doc_id long, place long, n_shingles long, node long"), "sets")
    nodes = documents.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_doc"), F.min("place").alias("place"))

    # Sets that share a key meet in the block of the smallest set with that key, unless no
    # other one there has a size near enough.  Sizes are compared by their logarithms.
    keys = (docs.select("text").mapInArrow(describe_keys(width, percent), "key long, node long, n_shingles long")
                .select("key", "node", F.round(1e6 * F.log("n_shingles")).cast("long").alias("size")))
    reach = math.ceil(1e6 * math.log(100 / percent)) + 2
    alike = F.count("*").over(Window.partitionBy("key").orderBy("size").rangeBetween(-reach, reach))
    smallest = F.min("node").over(Window.partitionBy("key"))
    met = stored(keys.select("node", smallest.alias("root"), alike.alias("alike")).where("alike > 1")
                     .select("node", "root").distinct(), "blocks")
    # A block is left out if all of its sets also meet in one other block, the first of each.
    home = met.groupBy("node").agg(F.min("root").alias("home"))
    needed = met.join(home, "node").groupBy("root").agg(F.min("home").alias("least"), F.max("home").alias("most"), F.count("*").alias("size"))
    parts = needed.where("size > 1 AND (least = root OR least <> most)").select("root", F.ceil(F.col("size") / block).alias("parts"))

    # A large block is cut into parts, and every two parts are one piece of work.
    spread = stored(met.join(parts, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
                       .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                       .select("root", "node", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
                       .join(nodes.select("node", "place"), "node"), "pieces")
    # Texts are smaller than their sets, and few are needed: the others are passed over before they are sent.
    needed_place = slot_filter(spread, "place")

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        texts = [t.encode() for t in cell["text"]]
        hashes, ends = shingle_sets(np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]), width)
        found, first = np.unique(set_ids(hashes, ends), return_index=True)
        right = np.isin(found, cell["node"])
        found, first = found[right], first[right]
        least = found[linked_sets([hashes[ends[i]:ends[i + 1]] for i in first], percent)]
        return pd.DataFrame({"a": found, "b": least})[found != least]

    texts = docs.where("text IS NOT NULL").where(needed_place("place")).select("place", "text")
    links = spread.join(texts, "place").select("root", "i", "j", "node", "text").groupBy("root", "i", "j").applyInPandas(link, "a long, b long")
    joined = connected_components(links)
    grouped = nodes.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(first, "root").select("node", "component_id")
    return (documents.join(named, "node", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
