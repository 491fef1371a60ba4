"""Collocations: phrases whose words stand together more often than chance, by dynamic itemset counting.

The documents are dealt into shards that are scanned one after another, round and
round.  Words are counted from the first scan on.  As soon as both the first and
the last words of a longer phrase have reached the threshold, the longer phrase is
counted too, in the middle of the round, until it has seen every shard once.  So
lengths overlap in time, and phrases with a rare part are never counted.

Which phrases have reached the threshold, and when, is kept in a table of a fixed
number of slots, one byte each, that every task reads.  Phrases may share a slot.
Then some are counted that needn't be, but each still over exactly one round, so
all counts stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hashing import hash_words, mixed, word_bounds
from strata.llm.support import marked, slot_bits, stored, text_slices

#: Bytes that end a piece of text, and those between words.
STOPS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
NEVER = 255
DESCRIPTION = "phrase long, grp string, words string, size int, whole long, firsts array<long>, rests array<long>"


def phrase_hashes(data: np.ndarray, bounds: np.ndarray, groups: np.ndarray, longest: int):
    """(word starts, word ends, hashes by length, how many words are left in the piece).

    ``hashes[k][i]`` stands for the ``k`` words from the i-th on, together with the
    text's group; ``hashes[0]`` for the group alone.
    """
    stop = np.isin(data, np.frombuffer(STOPS, np.uint8))
    starts, ends = word_bounds(~stop & ~np.isin(data, np.frombuffer(BLANKS, np.uint8)), bounds)
    owner = np.searchsorted(bounds, starts, "right") - 1
    piece = np.cumsum(stop)[starts] + owner if len(starts) else owner
    left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
    words, hashes = hash_words(data, starts, ends), [groups[owner]]
    for k in range(longest):
        following = np.concatenate([words[k:], np.zeros(min(k, len(words)), np.uint64)])
        hashes.append(mixed(hashes[-1] * np.uint64(3) + following))
    return starts, ends, hashes, left


def group_hashes(names: pa.Array) -> np.ndarray:
    """A 64-bit hash for each group's name."""
    return np.array([xxhash.xxh64_intdigest(name) for name in names.to_pylist()], np.uint64)


def active_from(reached: np.ndarray, hashes: list[np.ndarray], k: int) -> np.ndarray:
    """The first scan that counts each phrase of ``k`` words: when both of its parts had reached the threshold."""
    since = reached[hashes[k - 1] & np.uint64(len(reached) - 1)]
    return np.maximum(since[:-1], since[1:])


def count_phrases(reached, scan: int, shards: int, longest: int):
    """mapInArrow from (grp, text) to (phrase, size, since, n) for the phrases that this scan counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(reached.value, np.uint8)
        for rows, data, bounds in text_slices(batches, "text", 4 << 20):
            starts, _, hashes, left = phrase_hashes(data, bounds, group_hashes(rows.column("grp")), longest)
            chosen = [(0, hashes[0], np.zeros(len(starts), np.uint8)), (1, hashes[1], np.zeros(len(starts), np.uint8))] if scan < shards else []
            for k in range(2, longest + 1):
                since = active_from(table, hashes, k)
                at = np.flatnonzero((since <= scan) & (scan < since.astype(int) + shards) & (left[:-1] >= k))
                chosen.append((k, hashes[k][at], since[at]))
            for k, phrase, since in chosen:
                found, first, n = np.unique(phrase, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.full(len(found), k, np.int8)),
                                                  pa.array(since[first].astype(np.int16)), pa.array(n)], ["phrase", "size", "since", "n"])

    return count


def only_marked(bits):
    """mapInArrow that drops rows whose phrase has no bit set."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(bits.value, np.uint8)
        for rows in batches:
            yield rows.filter(pa.array(marked(table, rows.column("phrase").to_numpy().view(np.uint64))))

    return choose


def frequent_phrases(dealt: DataFrame, least: int, longest: int, shards: int, slots: int) -> DataFrame:
    """(phrase, size, n) for every phrase with at least ``least`` occurrences, from documents dealt into shards."""
    context, columns = dealt.sparkSession.sparkContext, "phrase long, size byte, since short, n long"
    reached, likely = np.full(slots, NEVER, np.uint8), np.zeros(slots // 8, np.uint8)
    scan, last, counts, done = 0, 0, [], []
    while scan < last + shards:
        table = context.broadcast(reached.tobytes())
        seen = dealt.where(F.col("shard") == scan % shards).select("grp", "text").mapInArrow(count_phrases(table, scan, shards, longest), columns)
        counts = [*counts, stored(seen.groupBy("phrase").agg(*(F.max(c).alias(c) for c in ("size", "since")), F.sum("n").alias("n")), "phrase-counts")][-shards:]
        table.destroy()
        # What reaches the threshold within a round has its share of it in one of the scans; only that is summed up.
        likely |= slot_bits(counts[-1].where(F.col("n") >= -(-least // shards)), "phrase", slots)
        bits = context.broadcast(likely.tobytes())
        current = reduce(DataFrame.unionByName, counts).where(F.col("since") > scan - shards).mapInArrow(only_marked(bits), columns)
        so_far = stored(current.groupBy("phrase").agg(*(F.max(c).alias(c) for c in ("size", "since")), F.sum("n").alias("n"))
                               .where(F.col("n") >= least), "phrases-so-far")
        bits.destroy()
        # Phrases that began ``shards - 1`` scans ago have now seen every shard.
        done.append(so_far.where(F.col("since") == scan - shards + 1).select("phrase", "size", "n"))
        taken = np.flatnonzero(np.unpackbits(slot_bits(so_far.where(F.col("size").between(1, longest - 1)), "phrase", slots), bitorder="little"))
        scan += 1
        new = taken[reached[taken] == NEVER]
        if len(new):
            if scan >= NEVER:
                raise ValueError("too many shards: scans are numbered in one byte")
            reached[new], last = scan, scan
    return stored(reduce(DataFrame.unionByName, done), "frequent-phrases")


def shares_of(phrases: DataFrame, halvings: Column, slots: int) -> np.ndarray:
    """Four bits for each slot: 0 if no phrase takes it, else 1 plus how often the share of its occurrences to read is halved."""
    code = (F.greatest(halvings, F.lit(0)) + 1).cast("long")
    slot = F.col("phrase").bitwiseAND(F.lit(slots - 1))
    words = phrases.select(F.shiftright(slot, 4).alias("word"), F.least(code, F.lit(15)).alias("code"), (slot.bitwiseAND(F.lit(15)) * 4).cast("int").alias("at"))
    words = words.groupBy("word").agg(F.bit_or(F.expr("shiftleft(code, at)")).alias("bits")).toArrow()
    table = np.zeros(slots // 16, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def describe_phrases(wanted, longest: int):
    """mapInArrow from (grp, text) to rows for the wanted phrases: their text and the hashes of their parts.

    Only a share of a phrase's occurrences is read, so that it isn't sent by all tasks that hold it.
    """
    names = ["phrase", "grp", "words", "size", "whole", "firsts", "rests"]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = np.frombuffer(wanted.value, np.uint8), np.zeros(0, np.uint64)
        for rows, data, bounds in text_slices(batches, "text", 4 << 20):
            starts, ends, hashes, left = phrase_hashes(data, bounds, group_hashes(rows.column("grp")), longest)
            for k in range(2, longest + 1):
                slot = hashes[k] & np.uint64(2 * len(table) - 1)
                share = (table[slot >> np.uint64(1)] >> (4 * (slot & np.uint64(1))).astype(np.uint8)) & 15
                rest = (np.uint64(1) << np.maximum(share, 1).astype(np.uint64) - np.uint64(1)) - np.uint64(1)
                at = np.flatnonzero((left >= k) & (share > 0) & (mixed(hashes[k] + starts.astype(np.uint64)) & rest == 0))
                found, first = np.unique(hashes[k][at], return_index=True)
                new = ~np.isin(found, known)
                found, at = found[new], at[first[new]]
                known = found if len(known) > 4_000_000 else np.concatenate([known, found])
                owner = np.searchsorted(bounds, starts[at], "right") - 1
                words = [b" ".join(data[a:b].tobytes().lower().split()).decode() for a, b in zip(starts[at], ends[at + k - 1])]
                parts = [np.stack([hashes[j][at] for j in range(1, k)], 1), np.stack([hashes[k - j][at + j] for j in range(1, k)], 1)]
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (k - 1)), pa.array(p.ravel().view(np.int64))) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), rows.column("grp").take(pa.array(owner)), pa.array(words, pa.string()),
                                                  pa.array(np.full(len(at), k, np.int32)), pa.array(hashes[0][at].view(np.int64)), *lists], names)

    return describe


def ratio(a: Column, n: Column, l: Column, r: Column) -> Column:
    """floor(1000 * a * n / (l * r)) without rounding on the way."""
    def wide(x: Column) -> Column:
        return x.cast("decimal(19,0)")

    above, below = wide(1000 * a) * wide(n), wide(l) * wide(r)
    return F.call_function("div", above, below)


def mine_phrases(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = 3, slots: int = 1 << 24,
                 group_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` collocations of 2 to ``longest`` words of every group of documents, by pointwise association.

    Returns the group, rank (from 1), phrase, a (its occurrences), l and r (those
    of its two parts), n (all words of the group) and score, floor(1000 * a * n /
    (l * r)) at the cut into two parts that makes it lowest (the earliest, if
    several do).  Phrases with fewer than ``least`` occurrences take no part, nor
    do those that always stand inside the same longer one.  Ties go to the larger
    a, then to the phrase that comes first by its UTF-8 bytes.

    Text ends a piece at ``. , ; : ! ?`` and at line ends; phrases lie within
    pieces.  Words are separated by spaces and tabs, and A-Z count as a-z.  A NULL
    text is empty and a NULL group is called ``und``.  Repeated rows all count.
    Other columns are ignored.  ``slots``, a power of two, bounds the memory of
    each task (a byte a slot); with more frequent phrases than slots, results stay
    the same but more phrases are counted.  Phrases are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(group_column), F.lit("und")).alias("grp"), F.col(text_column).alias("text"),
                       F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
    dealt = stored(docs.where("text <> ''"), "text-shards", "shard")
    counted = frequent_phrases(dealt, least, longest, shards, slots)

    # Each phrase is described from four to eight of its occurrences or so; all are read for those that this misses.
    missing, described = counted.where("size > 1"), []
    for halvings in (F.floor(F.log2(F.col("n") / 4)), F.lit(0)):
        wanted = spark.sparkContext.broadcast(shares_of(missing, halvings, slots).tobytes())
        texts = dealt.select("grp", "text").mapInArrow(describe_phrases(wanted, longest), DESCRIPTION).dropDuplicates(["phrase"])
        described.append(stored(texts.join(missing.select("phrase", F.col("n").alias("a")), "phrase"), "phrases"))
        wanted.destroy()
        missing = missing.join(described[-1], "phrase", "left_anti")
        if missing.isEmpty():
            break
    phrases = reduce(DataFrame.unionByName, described)

    # A phrase inside a longer one that is as frequent is also inside one that is a word longer.
    longer = (phrases.where("size > 2").select("a", F.explode(F.array(F.element_at("firsts", -1), F.element_at("rests", 1))).alias("phrase"))
                     .groupBy("phrase").agg(F.max("a").alias("longer")))
    alone = phrases.join(longer, "phrase", "left").where("longer IS NULL OR longer < a")

    def times(part: str) -> DataFrame:
        return counted.select(F.col("phrase").alias(part), F.col("n").alias(part[0]))

    cuts = (alone.select("phrase", "grp", "words", "a", "whole", F.posexplode(F.arrays_zip("firsts", "rests")).alias("cut", "parts"))
                 .select("*", F.col("parts.firsts").alias("left_part"), F.col("parts.rests").alias("right_part"))
                 .join(times("left_part"), "left_part").join(times("right_part"), "right_part")
                 .join(counted.select(F.col("phrase").alias("whole"), "n"), "whole"))
    scored = cuts.withColumn("score", ratio(*map(F.col, "anlr")))
    best = scored.groupBy("phrase").agg(F.min(F.struct("score", "cut", "grp", "words", "a", "l", "r", "n")).alias("best")).select("best.*")
    order = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "words")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .select(F.col("grp").alias(group_column), F.col("rank").cast("long"), F.col("words").alias("phrase"), "a", "l", "r", "n", "score"))
