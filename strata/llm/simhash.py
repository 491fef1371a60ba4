"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints of 64 bits that differ in at most four bits have at least four of
their eight bytes in common.  An inverted index from byte positions and their
values finds those pairs: every pair in a posting list counts the bytes it
shares, pairs below the guaranteed number are dropped, and the rest is verified
bit by bit.  The list of a single byte would hold one in 256 of all fingerprints,
so a list stands for three positions at once; twenty such triples are enough to
meet every pair that shares four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.support import stored, sums_between, text_slices

#: Most bits that linked fingerprints differ in, and the bytes of eight that they then share at least.
BITS, SHARED = 4, 4


def byte_triples() -> list[tuple[int, int, int]]:
    """Three of eight positions each, so that any four positions hold one of the triples.

    The positions form a ring of three classes; a triple lies in one class, or has
    two positions in a class and one in the next.
    """
    def fits(triple: tuple[int, ...]) -> bool:
        classes = sorted(p % 3 for p in triple)
        twice = classes[1]
        return len(set(classes)) < 3 and (sum(classes) - 3 * twice) % 3 in (0, 1)

    return [t for t in combinations(range(8), 3) if fits(t)]


def shingle_hashes(text: bytes, width: int) -> list[int]:
    """XXH64 (seed 42) of every ``width`` neighbouring words; fewer words are one shingle."""
    words = text.lower().split()
    joined = b" ".join(words)
    if len(words) <= width:
        return [xxhash.xxh64_intdigest(joined, 42)] if words else []
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    return [xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip(starts, starts[width:])]


def majority_bits(hashes: np.ndarray, bounds: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """For each run ``bounds[i]:bounds[i + 1]`` of hashes the bits that over half of them have."""
    ones = np.zeros((len(bounds) - 1, 64), np.int64)
    for first in range(0, len(hashes), step):
        bits = np.unpackbits(hashes[first:first + step].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        a, b = np.searchsorted(bounds, first, "right") - 1, np.searchsorted(bounds, first + len(bits), "left")
        ones[a:b] += sums_between(bits, np.clip(bounds[a:b + 1] - first, 0, len(bits)))
    return np.packbits(2 * ones > np.diff(bounds)[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a long) for every row of (doc_id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_slices(batches, "text"):
            raw = data.tobytes()
            hashes = [shingle_hashes(raw[a:b], width) for a, b in zip(bounds, bounds[1:])]
            ends = np.concatenate([[0], np.cumsum([len(h) for h in hashes])])
            found = majority_bits(np.array([x for h in hashes for x in h], np.uint64), ends)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "node"])

    return docs.mapInArrow(describe, "doc_id long, node long")


def least_reachable(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest one that the links (a, b) reach from it."""
    label = np.arange(count)
    while True:
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
        if (label == before).all():
            return label


def linked_in_lists(lists: np.ndarray, prints: np.ndarray, most_links: int = 1 << 22) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is close enough in each posting list; ``lists`` is sorted."""
    ends = np.searchsorted(lists, lists, "right")
    a, b, at, ahead = [], [], np.arange(len(lists)), 0
    found = 0

    def fewest() -> tuple[np.ndarray, np.ndarray]:
        if not a:
            return at[:0], at[:0]
        least = least_reachable(np.concatenate(a), np.concatenate(b), len(lists))
        more = np.flatnonzero(least != np.arange(len(lists)))
        return more, least[more]

    while len(at):
        ahead += 1
        at = at[at + ahead < ends[at]]
        unlike = prints[at] ^ prints[at + ahead]
        near = (unlike.view(np.uint8).reshape(-1, 8) == 0).sum(1) >= SHARED
        near[near] = np.bitwise_count(unlike[near]) <= BITS
        a.append(at[near])
        b.append(at[near] + ahead)
        found += len(a[-1])
        if found > most_links:
            (one, other), found = fewest(), 0
            a, b = [one], [other]
    more, least = fewest()
    return prints[more], prints[least]


def search_lists(batches: Iterator[pa.RecordBatch], least_rows: int = 1 << 16) -> Iterator[pa.RecordBatch]:
    """Links within posting lists, from rows (list, node) in order of their lists."""
    lists, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    for batch in batches:
        lists = np.concatenate([lists, batch.column("list").to_numpy()])
        prints = np.concatenate([prints, batch.column("node").to_numpy().view(np.uint64)])
        # The last list may go on in the next batch.
        whole = np.searchsorted(lists, lists[-1]) if len(lists) else 0
        if whole >= least_rows:
            yield links(*linked_in_lists(lists[:whole], prints[:whole]))
            lists, prints = lists[whole:], prints[whole:]
    yield links(*linked_in_lists(lists, prints))


def near_fingerprints(nodes: DataFrame, block: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints (``node``, each once) with at most four unlike bits."""
    def value(position: int):
        return F.shiftrightunsigned("node", 8 * position).bitwiseAND(F.lit(255))

    keys = [F.lit(i * 2**24) + value(a) * 2**16 + value(b) * 2**8 + value(c) for i, (a, b, c) in enumerate(byte_triples())]
    posted = nodes.select("node", F.explode(F.array(*keys)).alias("key"))
    parts = posted.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / block).alias("parts"))
    # A long list is cut into parts, and every two parts are searched together.
    spread = (posted.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                    .select("node", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("list")))
    return spread.repartition("list").sortWithinPartitions("list").mapInArrow(search_lists, "a long, b long")


def group_by_simhash(docs: DataFrame, width: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most four of 64 bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links reach, itself included.  A fingerprint's bit is 1 if over
    half of the text's ``width``-word shingles, repeats included, have it in their
    hash.  Words are runs of non-space characters and A-Z count as a-z.  A text of
    fewer words is one shingle; a NULL text or one without words has the
    fingerprint zero and is linked like any other.  Repeated rows each return a
    row; a NULL id stays NULL and gets the component of its text.  Other columns
    are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(fingerprints(docs, width), "fingerprints")
    nodes = stored(described.groupBy("node").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    joined = connected_components(near_fingerprints(nodes.select("node")))
    grouped = nodes.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(first, "root").select("node", "component_id")
    return described.join(named, "node").select("doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")
