"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters for the plan, so planning works
on a table of at most ``capacity`` counts however large the corpus is.  For the
longest pieces left, a combination of one, two or three lengths that fills the
gap exactly is looked up in an index of their sums and consumed as often as its
counts allow; where none exists, the
longest piece that fits goes in and the search goes on with what remains.
Every step uses up one length, which bounds the number of different sequence
layouts.  Pieces then find their place by their number among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.support import numbered, stored, worker_cache
from strata.llm.tokenization import RememberingEncoder, spell

#: The word pattern of the lower-case vocabulary.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

PIECE = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}


class LengthSums:
    """Which one, two or three of the available lengths add up to a gap.

    For every sum the index holds the shortest length that still starts a pair or
    a triple with it.  Counts only fall, so what was used up never comes back and
    an entry only moves on: all lookups together pass each combination once.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pairs, self.triples = [1] * len(counts), [1] * len(counts)

    def next_pair(self, total: int, shorter: int) -> int:
        """The first length from ``shorter`` on that makes a pair with this sum, or one above half of it."""
        lengths = np.arange(shorter, total // 2 + 1)
        there = (self.counts[lengths] > 0) & (self.counts[total - lengths] > (2 * lengths == total))
        return shorter + (int(there.argmax()) if there.any() else len(lengths))

    def pair(self, total: int) -> list[int]:
        """Two lengths that add up to ``total``, longest first."""
        if 2 * self.pairs[total] <= total:
            self.pairs[total] = self.next_pair(total, self.pairs[total])
        shorter = self.pairs[total]
        return [total - shorter, shorter] if 2 * shorter <= total else []

    def triple(self, total: int) -> list[int]:
        """Three lengths that add up to ``total``, longest first."""
        while 3 * self.triples[total] <= total:
            shortest = self.triples[total]
            found = self.pair(total - shortest) if self.counts[shortest] > 0 else []
            if found and self.counts[shortest] <= found.count(shortest):
                # The pair takes the same piece, so the next pair with its sum is due.
                shorter = self.next_pair(total - shortest, found[1] + 1)
                found = [total - shortest - shorter, shorter] if 2 * shorter <= total - shortest else []
            if found:
                return sorted([*found, shortest], reverse=True)
            self.triples[total] += 1
        return []

    def fill(self, gap: int) -> list[int]:
        """The fewest available lengths, three at most, that fill ``gap`` exactly; [] if there are none."""
        return [gap] if self.counts[gap] > 0 else self.pair(gap) or self.triple(gap)


def plan_layouts(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """(lengths in one sequence, number of such sequences) until every piece is placed.

    ``counts[n]`` is the number of pieces of length n, up to n = capacity.
    """
    counts, layouts = counts.copy(), []
    sums = LengthSums(counts)
    for longest in range(capacity, 0, -1):
        while counts[longest] > 0:
            layout, gap = [longest], capacity - longest
            counts[longest] -= 1
            taken = Counter(layout)
            while gap:
                fill = sums.fill(gap)
                if not fill:
                    fits = np.flatnonzero(counts[:gap + 1])
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for n in fill:
                    counts[n] -= 1
                layout += fill
                taken.update(fill)
                gap -= sum(fill)
            more = min(int(counts[n]) // k for n, k in taken.items())
            for n, k in taken.items():
                counts[n] -= more * k
            layouts.append((layout, more + 1))
    return layouts


def places(layouts: list[tuple[list[int], int]]) -> pd.DataFrame:
    """Runs of equally long pieces: numbers from ``first`` on go to sequences from ``sequence`` on, at ``offset``."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in layouts:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    runs = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")
    return runs.sort_values(["length", "first"], ignore_index=True)


def pieces_of(tokenizer_file: str, capacity: int, end_id: int):
    """A mapInArrow function from (doc_id, text) to the document's pieces."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    name = os.path.basename(tokenizer_file)

    def build() -> RememberingEncoder:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True

        def split(piece: str) -> list[str]:
            return [spell(w.encode()) for w in WORDS.findall(piece.lower())]

        return RememberingEncoder(tokenizer, split, leading_space=False, most=400_000)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_cache(f"encoder {name}", build)
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), PIECE.values())], list(PIECE))

    return cut


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; only documents longer
    than ``capacity`` are cut.  Returns a row per piece: doc_id, piece (from 0),
    start (ids of the document before it), length, ids_crc32, sequence_id and
    offset.  NULL and empty texts are one ``end_id``; rows that repeat an id are
    packed each; a NULL id stays NULL; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = stored(rows.mapInArrow(pieces_of(tokenizer_file, capacity, end_id), schema), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs = places(plan_layouts(counts, capacity))
    # Lengths stay below 2^22 and numbers below 2^41, so both fit one sortable integer.
    starts = (runs["length"].to_numpy() << 41) + runs["first"].to_numpy()
    firsts, sequences, offsets = (runs[c].to_numpy() for c in ("first", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(starts, (length.to_numpy() << 41) + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + number.to_numpy() - firsts[run], "offset": offsets[run]})

    found = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    return (found.withColumn("_place", place("length", "_number"))
                 .select("doc_id", "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"))
