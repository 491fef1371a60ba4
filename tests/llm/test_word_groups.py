"""Phrases, spelling variants and fingerprint groups against brute force, on small rows made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import phrases, simhash, spelling


def components(count: int, linked) -> list[int]:
    """The smallest node reachable from each, by trying all pairs."""
    root = list(range(count))
    for i in range(count):
        for j in range(i):
            if root[i] != root[j] and linked(i, j):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def fingerprint(text: str | None, width: int = 4) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(spark):
    rng = random.Random(3)
    words = "the quiet Lion sleeps in a mighty jungle tonight élan 42 #tag".split()
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 80, 200]))) for _ in range(120)]
    texts += [t + rng.choice([" more", " and more", "\n"]) for t in texts] + [None, "", " \n\t", "one", "中文 🙂", "w " * 40_000, texts[0]]
    rows = [(i, t, "x", "x") for i, t in enumerate(texts)] + [(None, texts[0], "x", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id string")
    found = {r.doc_id: r for r in simhash.group_by_simhash(table).collect()}
    expected = [fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{x:016x}" for x in expected]
    root = components(len(texts), lambda i, j: (expected[i] ^ expected[j]).bit_count() <= 4)
    assert [found[i].component_id for i in range(len(texts))] == root
    assert len(set(root)) < len(set(expected)) and found[None].component_id == 0
    assert simhash.group_by_simhash(table.limit(0)).count() == 0


def test_close_fingerprints_meet_in_long_lists_too(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(40)]
    prints = base + [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for x in base for _ in range(8)]
    prints += [base[0] ^ (1 << a) ^ (1 << b) for a in range(24) for b in range(a)]  # one crowded neighbourhood
    prints = sorted(set(prints))
    nodes = spark.createDataFrame([(int(np.uint64(x).astype(np.int64)),) for x in prints], "node long")
    index = {x: i for i, x in enumerate(prints)}
    links = {tuple(sorted(index[v % 2**64] for v in (r.a, r.b))) for r in simhash.near_fingerprints(nodes, block=16).collect()}
    assert components(len(prints), lambda i, j: (j, i) in links) == components(
        len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)


def distance_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("block", [100_000, 7])
def test_every_near_word_is_found(spark, block):
    rng = random.Random(7)
    words = {"".join(rng.choices("abnoé", k=rng.randint(4, 8))) for _ in range(900)} | {"aaaaa", "aaaaaa", "ÿéÀ×÷ß", "z" * 3000, "z" * 3001}
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(sorted(words))], "word string, n long")
    found = collections.Counter((r.word, r.near, r.near_n) for r in spelling.near_words(table, block).collect())
    n = {r.word: r.n for r in table.collect()}
    assert found == collections.Counter((a, b, n[b]) for a in words for b in words if distance_one(a, b))


def test_forms_and_roots(spark):
    counts = {"colour": 100, "color": 40, "colr": 50, "colur": 9, "colurs": 4, "harbor": 10, "harbar": 5, "harbur": 10, "lonely": 2, "single": 3}
    table = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 9, "x"), ("nothing", None, "x")], "word string, n long, root string")
    rows = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(table).collect()}
    assert rows == {
        "colour": (None, "colour", 100, 2, None), "color": ("colour", "colour", 40, 2, 100), "colur": ("colour", "colour", 9, 3, 100),
        "colurs": ("colur", "colour", 4, 1, 9), "harbor": (None, "harbor", 10, 2, None), "harbur": (None, "harbur", 10, 2, None),
        "harbar": ("harbor", "harbor", 5, 2, 10), "single": (None, "single", 3, 0, None)}
    assert spelling.group_spellings(table.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["The café—THE Café, x2y ÉTÉ été", None, "", "中文 ñandú ā", "a" * 50_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = collections.Counter(
        w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t)))
    assert {r.word: r.n for r in spelling.count_words(table).collect()} == expected


def best_phrases(rows, least, longest, top):
    """The definition, counted phrase by phrase."""
    total, count = collections.Counter(), collections.Counter()
    for group, text in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[group or "und"] += len(words)
            count.update((group or "und", tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in count.items() if len(key[1]) > 1 and a >= least}
    inside = {(g, p[i:i + k]) for (g, p), a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[g, p[i:i + k]]}
    found = collections.defaultdict(list)
    for (g, p), a in frequent.items():
        if (g, p) not in inside:
            cuts = [(1000 * a * total[g] // (count[g, p[:k]] * count[g, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            found[g].append((-score, -a, b" ".join(p).decode(), count[g, p[:k]], count[g, p[k:]]))
    return sorted((g, rank, p, -a, l, r, total[g], -score) for g, every in found.items() for rank, (score, a, p, l, r) in enumerate(sorted(every)[:top], 1))


@pytest.mark.parametrize("shards, slots, top", [(3, 1 << 16, 2000), (1, 1 << 16, 50), (4, 32, 2000)])
def test_phrases_match_their_definition(spark, shards, slots, top):
    rng = random.Random(9)
    words = "the Quiet lion sleeps, in a mighty jungle. tonight élan of\tstate the of".split(" ")
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for _ in range(250)]
    rows += [("en", "United States of America! ") for _ in range(30)] + [("de", None), ("de", ""), (None, "..."), ("fr", "ha ha ha ha ha ha \n" * 400)]
    table = spark.createDataFrame([(g, t, "x") for g, t in rows], "lang string, text string, phrase string")
    found = phrases.mine_phrases(table, least=8, top=top, shards=shards, slots=slots)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(rows, 8, 5, top)
    assert phrases.mine_phrases(table.limit(0)).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    a, n, l, r = 987_654_321_012, 8_765_432_109_876, 4_321_098_765_432, 3_210_987_654_321
    row = spark.range(1).select(phrases.ratio(*(F.lit(x).cast("long") for x in (a, n, l, r))).alias("score")).first()
    assert row.score == 1000 * a * n // (l * r)
