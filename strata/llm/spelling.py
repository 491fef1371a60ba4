"""Spelling variants: words one letter apart, found in a trie of letter counts.

A word becomes a vector of counts, one for each group of letters.  A trie arranges
the vectors by one count after another.  One changed letter moves at most one
count up and one down, so the search walks down the trie depth first and may
leave a word's own counts once upwards and once downwards.  Words in the leaves
that it reaches are compared letter by letter.

The first counts and the length deal the words into cells.  A word is also sent
to the cells that its budget reaches, so every cell is searched by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.support import stored, text_slices

#: Runs of a-z and of the letters from U+00C0 to U+00FF, in UTF-8.
RUNS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
#: Letters whose codes leave the same remainder form a group; the first groups and the length make the cells.
GROUPS, TOP = 13, 3


def count_words(docs: DataFrame, text_column: str = "text", most_words: int = 500_000) -> DataFrame:
    """(word, n) for all runs of Latin letters in the texts, with A-Z as a-z.  NULL texts hold none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def counts() -> pa.RecordBatch:
            rows = [pa.array([w.decode() for w in seen], pa.string()), pa.array(list(seen.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(rows, ["word", "n"])

        for _, data, bounds in text_slices(batches, "text"):
            raw = data.tobytes().lower()
            for a, b in zip(bounds, bounds[1:]):
                seen.update(RUNS.findall(raw, a, b))
            if len(seen) > most_words:
                yield counts()
                seen.clear()
        yield counts()

    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[bytes]) -> np.ndarray:
    """One row of group counts for every word in Latin-1."""
    sizes = np.array([len(w) for w in words], int)
    letters = np.frombuffer(b"".join(words), np.uint8).astype(int)
    return np.bincount(np.repeat(np.arange(len(words)), sizes) * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def reachable_cells() -> list[tuple[int, ...]]:
    """What one inserted or replaced letter adds to (length, first counts), each pair of words in one direction only."""
    unit = np.eye(TOP, dtype=int)
    inserted = [(1, *np.zeros(TOP, int)), *((1, *u) for u in unit)]
    moved = [*unit, *-unit, *(a - b for a in unit for b in unit if (a != b).any())]
    return [(0,) * (TOP + 1), *inserted, *((0, *m) for m in moved if m[np.flatnonzero(m)[0]] > 0)]


def send_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (cell, home, word, n): every word in its own cell and as a visitor in those that it may reach."""
    for batch in batches:
        words = [w.encode("latin-1") for w in batch.column("word").to_pylist()]
        counts = letter_counts(words)[:, :TOP]
        own = np.column_stack([[len(w) for w in words], counts]).astype("<i4") if words else np.zeros((0, TOP + 1), "<i4")
        encoded = pa.array(words, pa.binary())
        for step in [None, *reachable_cells()]:
            cells = own if step is None else own + np.array(step, "<i4")
            there = np.flatnonzero((cells >= 0).all(1))
            raw, size = cells[there].tobytes(), 4 * (TOP + 1)
            yield pa.RecordBatch.from_arrays([pa.array([raw[i:i + size] for i in range(0, len(raw), size)], pa.binary()), pa.array(np.full(len(there), step is None)),
                                              encoded.take(pa.array(there)), batch.column("n").take(pa.array(there))], ["cell", "home", "word", "n"])


class CountTrie:
    """A trie of count vectors: level by level, the children's counts in order of their parents."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        ordered = vectors[self.order]
        self.base = int(vectors.max(initial=0)) + 3
        self.levels: list[np.ndarray] = []
        node = np.zeros(len(vectors), np.int64)
        for counts in ordered.T:
            children, node = np.unique(node * self.base + counts + 1, return_inverse=True)
            self.levels.append(children)
        self.leaves = np.searchsorted(node, np.arange(node.max(initial=-1) + 2))

    def search(self, vectors: np.ndarray, most: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(searching row, found row) for all vectors at most one count above and one below.

        Branches wait on a stack in large batches, the deepest is taken first.
        """
        stack = [(0, np.arange(a, min(a + most, len(vectors))), np.zeros(min(most, len(vectors) - a), np.int64), np.zeros(min(most, len(vectors) - a), np.int8))
                 for a in range(0, len(vectors), most)]
        while stack:
            level, row, node, spent = stack.pop()
            if level == len(self.levels):
                ends = np.cumsum(self.leaves[node + 1] - self.leaves[node])
                begins = np.concatenate([[0], ends[:-1]])
                for first in range(0, int(ends[-1]) if len(ends) else 0, most):
                    at = np.arange(first, min(first + most, ends[-1]))
                    which = np.searchsorted(ends, at, "right")
                    yield row[which], self.order[self.leaves[node[which]] + at - begins[which]]
                continue
            children, found = self.levels[level], []
            for step, cost in ((0, 0), (1, 1), (-1, 2)):
                able = np.flatnonzero((spent & cost) == 0)
                # A count beyond the largest in the trie has no child.
                count = np.minimum(vectors[row[able], level] + step + 1, self.base - 1)
                key = node[able] * self.base + count
                at = np.minimum(np.searchsorted(children, key), len(children) - 1)
                hit = children[at] == key
                found.append((row[able[hit]], at[hit], spent[able[hit]] | cost))
            row, node, spent = (np.concatenate(x) for x in zip(*found))
            stack += [(level + 1, row[a:a + most], node[a:a + most], spent[a:a + most]) for a in range(0, len(row), most)]


def letter_matrix(words: list[bytes], width: int) -> np.ndarray:
    """Words as rows of letters, filled up with zeros."""
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


def one_apart(a: np.ndarray, b: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether b is a with one letter replaced, or inserted where a is ``shorter``: all before and after it agrees."""
    width = b.shape[1]
    alike = np.concatenate([a == b, np.zeros((len(a), 1), bool)], 1).argmin(1)
    moved = np.concatenate([np.zeros((len(a), 1), np.uint8), a[:, :-1]], 1)
    behind = np.where(shorter[:, None], moved, a)[:, ::-1] == b[:, ::-1]
    after = np.concatenate([behind, np.zeros((len(a), 1), bool)], 1).argmin(1)
    return (alike < width) & (alike + after >= width - 1)


def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Every pair of near words of one cell, as (a, b, a_n, b_n)."""
    home, visitor = cell[cell["home"]], cell[~cell["home"]]
    words, searching = home["word"].tolist(), visitor["word"].tolist()
    if not words or not searching:
        return pd.DataFrame(columns=["a", "b", "a_n", "b_n"], dtype=object)
    width = len(words[0])
    letters, others = letter_matrix(words, width), letter_matrix(searching, width)
    shorter, own = np.array([len(w) < width for w in searching]), letter_counts(searching)
    # Words of the same cell meet in both directions: one is enough.
    top = letter_counts(words)[:1, :TOP]
    inside = ~shorter & (own[:, :TOP] == top).all(1)
    rank = np.unique(np.array(words + searching, object), return_inverse=True)[1]
    found = []
    for i, j in CountTrie(letter_counts(words)).search(own):
        fits = ~inside[i] | (rank[len(words) + i] < rank[j])
        i, j = i[fits], j[fits]
        near = one_apart(others[i], letters[j], shorter[i])
        found.append((i[near], j[near]))
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
    return pd.DataFrame({"a": visitor["word"].to_numpy()[i], "b": home["word"].to_numpy()[j], "a_n": visitor["n"].to_numpy()[i], "b_n": home["n"].to_numpy()[j]})


def near_words(words: DataFrame, block: int = 50_000) -> DataFrame:
    """(word, near, near_n) for all words that differ by one inserted, deleted or replaced letter, in both directions."""
    sent = stored(words.mapInArrow(send_words, "cell binary, home boolean, word binary, n long"), "word-cells")
    # A large cell is cut into parts: part i of its words is searched by part j of its visitors.
    parts = sent.where("home").groupBy("cell").agg(F.ceil(F.count("*") / block).alias("parts"))
    part, each = F.pmod(F.xxhash64("word"), "parts"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    spread = (sent.join(parts, "cell").withColumn("part", part).withColumn("other", each)
                  .withColumn("i", F.when(F.col("home"), F.col("part")).otherwise(F.col("other")))
                  .withColumn("j", F.when(F.col("home"), F.col("other")).otherwise(F.col("part"))))
    pairs = spread.select("cell", "i", "j", "home", "word", "n").groupBy("cell", "i", "j").applyInPandas(search_cell, "a binary, b binary, a_n long, b_n long")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return (pairs.select(F.explode(both).alias("pair")).select("pair.*")
                 .withColumns({c: F.decode(c, "ISO-8859-1") for c in ("word", "near")}))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following (word, form) from word to word ends.  Every round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left")
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def group_spellings(words: DataFrame, least_letters: int = 5, least_n: int = 3, times: int = 2) -> DataFrame:
    """Group words with their variants: each word's form is its most frequent near word.

    Takes (word, n), every word once, of letters up to U+00FF.  Returns word, form,
    root, n, n_near and form_n for words of at least ``least_letters`` letters and
    ``least_n`` occurrences.  Two words are near if they differ by exactly one
    inserted, deleted or replaced letter; n_near counts a word's near words.  The
    form is the one with the largest n (of several the first in code-point order),
    if that is at least ``times`` the word's own, else NULL.  The root is where
    following forms ends, the word itself if it has none.  Rows with a NULL word
    or n are left out; other columns are ignored.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n"))
                        .where((F.char_length("word") >= least_letters) & (F.col("n") >= least_n)), "words")
    best = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")))
    fits = -F.col("best.n") >= times * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"), F.when(fits, -F.col("best.n")).alias("form_n")), "forms")
    roots = last_forms(formed.where("form IS NOT NULL").select("word", "form"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
