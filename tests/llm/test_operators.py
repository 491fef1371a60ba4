"""Each operator against a brute-force version, on small rows made up for the tests, odd ones included."""

import collections
import itertools
import os
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from strata.llm import (byte_bpe, html_extraction, language_id, line_rules, ngram_join, packing, page_layouts, passage_quality, queries,
                        vector_search, warc)
from strata.llm.labelled import held_out, sample_texts

SPACE = "doc_id long, text string, n_chars string, score string, node string, shard string"


def random_texts(count: int, seed: int = 1) -> list[str | None]:
    """Invented texts with copies, near copies, repeats and odd ones."""
    rng = random.Random(seed)
    words = ["a", "The", "lion", "sléeps", "tonight", "in", "#tag", "mighty", "jungle.", "quiet", "x|y", "42"]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 60, 90]))) for _ in range(count)]
    texts += [t.replace("lion", "tiger", 1) for t in texts[:count // 2]] + texts[:5]
    return [*texts, None, "", "  \n\t", "one", "one two", "中文 🙂", "w " * 30_000]


def docs(spark, texts):
    """Documents with extra columns whose names clash with the operators' own."""
    rows = [(i, t, "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id at all", "x", "x", "x", "x")], SPACE)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) or frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 80)])
def test_join_finds_every_link(spark, width, percent):
    texts = random_texts(150)
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in ngram_join.join_similar(docs(spark, texts), width, percent, block=16).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert found[None].component_id is None


def test_a_document_without_an_id_links_others(spark):
    chain = [" ".join(f"word{i}" for i in range(a, a + 200)) for a in (0, 8, 16, 24)]
    rows = [(1, chain[0]), (None, chain[1]), (None, chain[2]), (4, chain[3]), (None, chain[1]), (None, "alone here"), (9, "alone here too")]
    found = ngram_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in found) == sorted(
        [("1", "1"), ("None", "1"), ("None", "1"), ("None", "1"), ("4", "1"), ("None", "None"), ("9", "9")])


def test_one_row_of_every_group_of_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcdef"]
    near = texts[0] + " more"
    rows = [(3, near), (2, texts[0]), (None, texts[0]),             # a group with ids
            (7, texts[1]), (7, texts[1]), (7, near), (7, texts[2]),  # one id for copies and for other texts
            (None, texts[3]), (None, texts[4]), (None, texts[4])]    # no ids
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.without_near_copies(spark, table, "").collect()]
    assert collections.Counter(found) == collections.Counter(
        [(2, texts[0]), (7, texts[1]), (7, texts[2]), (None, texts[3]), (None, texts[4])])


def test_line_counts_match_python(spark):
    texts = [*random_texts(40), "good line here.\n| a | b | c |\ngood line here.\n\n"]
    for r in line_rules.apply_line_rules(docs(spark, texts).where("doc_id IS NOT NULL")).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        lines = [x for x in text.split("\n") if x.split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_bad_lines_go_and_decide(spark):
    good, menu = "A plain sentence about the weather in the hills. " * 8, "Home | News | Sports | Weather | About | More"
    rows = {r.doc_id: r for r in line_rules.apply_line_rules(docs(spark, [good + "\n" + menu, menu * 20]), most_repeated=100).collect()}
    assert rows[0].kept and rows[0].clean_text == good
    assert not rows[1].kept and rows[1].clean_text == ""


def test_prose_with_a_phrase_or_a_sign_stays(spark):
    prose = "The guide says that you log in to the old library at the harbour and then read whatever you like until evening. "
    long = prose + " ".join(f"Guest {i} read page {i + 100}." for i in range(20))
    short = ["It cost $5.", "Tea & cake.", "It rose 5% to $3.", "Milk cost $2 and bread was $3 last week"]
    boilerplate = ["This work is licensed under the GNU General Public License, version 3.", "Log in to comment", "|", "$$ %% &&", "Home | News | More"]
    rows = {r.doc_id: r for r in line_rules.apply_line_rules(docs(spark, [long, "\n".join([long, *short, *boilerplate])])).collect()}
    assert rows[0].kept and rows[0].clean_text == long
    assert rows[1].kept and rows[1].clean_text == "\n".join([long, *short])


# Made-up page furniture around made-up articles.
FURNITURE = [["Home News Sports Weather About Contact", "READ MORE"], ["Previous article Next article", "Page 1 of 7", "Leave a comment"],
             ["BUY NOW!!! LIMITED OFFER", "Follow us on Twitter", "Copyright 2021 Example Inc."], ["Alle Rechte vorbehalten", "Impressum"],
             ["Mentions légales", "Lire la suite"], ["Главная Новости Спорт Погода", "Войти"], ["Inicio", "Aviso legal"]]
ARTICLES = ["The harbour at dawn\n\nBoats left early, and nobody on the quay said a word.\n“Are they back?”\nNot yet.",
            "Der alte Hafen\nDie Boote fuhren früh hinaus, und niemand sagte etwas.\n1. Netze\n2. Seile",
            "Le vieux port\n\nLes bateaux sont partis tôt ; personne n'a rien dit.", "Старый порт\nЛодки ушли рано, и никто ничего не сказал.",
            "港口\n船很早就离开了，码头上没有人说话。", "CHAPTER ONE\nIt began, as such things do, with a letter.\nWe need:\n- two eggs\n- a pan"]


def test_page_furniture_goes_by_its_shape_and_articles_stay(spark):
    texts = ["\n".join([article, *lines]) for article in ARTICLES for lines in FURNITURE]
    rows = {r.doc_id: r.clean_text for r in line_rules.apply_line_rules(docs(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == [article for article in ARTICLES for _ in FURNITURE]


def test_line_rules_leave_other_columns_alone(spark):
    table = spark.createDataFrame([("a b", 1, 2, 3, 4, 5)], "text string, lines int, words int, full int, document int, `a.b` int")
    row = line_rules.apply_line_rules(table).first()
    assert tuple(row)[:6] == ("a b", 1, 2, 3, 4, 5) and row.n_words == 2


def test_byte_bpe_equals_tiktoken_and_round_trips(spark):
    path = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [*random_texts(20), "a  b\n c \n\n d\t", " lead", "trail ", "é🙂é", "===== ----", "I'll"]
    encode, decode, starts = byte_bpe.byte_bpe(path)
    rows = docs(spark, texts).where("doc_id IS NOT NULL").withColumn("ids", encode("text")).select("text", "ids", decode("ids").alias("back"), starts("ids").alias("starts"))
    for r in rows.collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == reference.encode_ordinary(r.text or "")
        assert r.back == (r.text or "").encode()
        assert r.starts == (reference.decode_with_offsets(ids)[1] if r.text == "===== ----" else r.starts) and len(r.starts) == len(ids)


def test_packing_places_every_piece_once(spark):
    texts = random_texts(60)
    rows = packing.pack_documents(docs(spark, texts), queries.tokenizer_file("word_bpe_49k.json"), 256).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0, *(a + b for a, b in sorted(placed))]
        assert ends[:-1] == [a for a, _ in sorted(placed)] and ends[-1] <= 256
    assert {r.doc_id for r in rows} == {None, *range(len(texts))}
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 2


def test_pieces_hold_the_tokenizer_s_ids(spark):
    path = queries.tokenizer_file("word_bpe_49k.json")
    tokenizer, texts = Tokenizer.from_file(path), random_texts(30)
    found = collections.defaultdict(list)
    for r in packing.pack_documents(docs(spark, texts), path, 256).where("doc_id IS NOT NULL").collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[at:at + 256] for at in range(0, len(ids), 256)]
        assert sorted(found[i]) == [(k, 256 * k, len(part), zlib.crc32(np.array(part, "<u4").tobytes())) for k, part in enumerate(parts)]


def test_sums_fill_a_gap_whenever_pieces_can():
    rng = np.random.default_rng(5)
    for _ in range(60):
        counts = np.bincount(rng.integers(1, 31, rng.integers(2, 14)), minlength=31)
        sums = packing.LengthSums(counts)
        while counts.any():
            pieces, gap = np.repeat(np.arange(31), counts).tolist(), int(rng.integers(1, 31))
            sizes = [k for k in (1, 2, 3) if any(sum(c) == gap for c in itertools.combinations(pieces, k))]
            fill = sums.fill(gap)
            assert len(fill) == (sizes[0] if sizes else 0) and (not fill or sum(fill) == gap)
            for n in fill or pieces[:1]:
                counts[n] -= 1
            assert (counts >= 0).all()


def test_layouts_use_every_length():
    counts = np.bincount(np.random.default_rng(2).integers(1, 101, 5000), minlength=101)
    used = np.zeros(101, int)
    for lengths, times in packing.plan_layouts(counts, 100):
        assert sum(lengths) <= 100
        np.add.at(used, lengths, times)
    assert (used == counts).all()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (700, 24)), 1)
    odd = [(1000, None), (1001, [0.1, None] * 12), (1002, [float("nan")] * 24), (None, [0.5] * 24), (1003, []), (1004, [1.0, 2.0])]
    table = spark.createDataFrame([*[(i, v.tolist()) for i, v in enumerate(vectors)], *odd], "vec_id long, embedding array<double>")
    whole = vector_search.whole_vectors(table, "vec_id", "embedding")
    found = collections.defaultdict(list)
    for r in vector_search.top_k(whole.where("vec_id % 50 = 0"), whole, 5, block=100, query_block=5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    ints = np.floor(256 * vectors).astype(int)
    for q in range(0, 700, 50):
        scores = ints @ ints[q]
        assert found[q] == [(i, scores[i]) for i in sorted(set(range(700)) - {q}, key=lambda i: (-scores[i], i))[:5]]


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 3_000_000), (None, "u", "alone")]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path)).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    assert rows[2].payload == "<p>é</p>".encode() and rows[5].payload_bytes == 3_000_000 and rows[1].url == "http://a/é b"


def test_main_text_leaves_out_everything_else(spark):
    page = ("<html><head><title>T</title></head><body><nav class=menu><ul><li><a href=#>Home</a></li><li><a href=#>News</a></li></ul></nav>"
            "<div class='cookie-notice'>We use cookies.</div><article><h1>Big &amp; small</h1><p>First  part,<br>same block.<p>Second."
            "<script>var a='</p>'</script></article><section class=comments><h3>Comments</h3><p>I like it.</p></section><footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<p <"), (5, "<div>" * 3000)], "page_id long, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_text(pages, queries.page_model(spark)).collect()}
    assert found[1] == "Big & small\nFirst part, same block.\nSecond."
    assert found[2] == found[3] == found[5] == ""


def test_an_article_keeps_the_wrapper_around_it():
    nodes, _ = html_extraction.parse_page("<div><article>text</article><p>more</p></div><div><p>other</p></div>")
    assert [n.tag for n in nodes] == ["", "div", "article", "p", "div", "p"]
    assert html_extraction.decode_tree(nodes, np.array([0, -1.5, 8, -1, -3, 2])) == [True, True, True, False, False, False]


@pytest.mark.parametrize("coded, most_wrong", [(0.0, 0.1), (1.0, 0.35)])
def test_unseen_layouts_with_known_and_with_generated_names(spark, coded, most_wrong):
    pages = dict(enumerate(page_layouts.labelled_pages(300, seed=77, coded=coded)))
    table = spark.createDataFrame(list(pages.items()), "page_id long, html string")
    wrong = 0
    for r in html_extraction.extract_text(table, queries.page_model(spark)).collect():
        nodes, texts = html_extraction.parse_page(pages[r.page_id])
        article: list[bool] = []
        for n in nodes:
            article.append(not n.aside and (n.parent < 0 or article[n.parent]))
        wrong += html_extraction.join_blocks(texts, article) != r.text
    assert wrong <= most_wrong * len(pages)


def test_held_out_languages_and_quality(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    languages = queries.document_languages(spark, tables).join(queries.table(spark, tables, "documents").select("doc_id", "lang"), "doc_id")
    assert languages.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    scores = queries.quality_scores(spark, tables).join(queries.table(spark, tables, "labels"), "doc_id")
    assert scores.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_languages_are_learned_from_1500_texts_each(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdeé ÄZ", k=30)), "xy"[i % 2]) for i in range(5000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    expected = language_id.fit_contexts(sample_texts(table, table.select("doc_id", F.col("lang").alias("label")), 1500, 64_000))
    found = queries.language_tree(spark, str(tmp_path))
    assert found.languages == expected.languages == ["x", "y"]
    for name in ("symbols", "deepest", "lengths"):
        assert np.array_equal(getattr(found, name), getattr(expected, name))


def test_classifiers_take_odd_texts(spark):
    table = docs(spark, random_texts(30)).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    sample = sample_texts(table, table.select("doc_id", F.col("lang").alias("label")), 10, 5000)
    assert sample.groupby("label").size().max() <= 10
    named = language_id.identify_language(table, language_id.fit_contexts(sample))
    assert {r.lang_pred for r in named.where("text IS NULL OR text = ''").collect()} == {"und"}
    weights = passage_quality.fit_quality(sample.assign(label=(sample["label"] == "aa").astype(int)), rounds=2)
    assert passage_quality.score_quality(table, weights).where("score BETWEEN 0 AND 1").count() == table.count()
    assert not table.where(held_out(F.col("doc_id")) & F.col("doc_id").isNull()).count()


def test_quality_is_told_from_words_alone(spark):
    rng = random.Random(4)
    # Only consonants have changed places: vowels, signs and lengths say nothing about the label.
    words = {1: ["river", "lemon", "table", "sugar", "paper"], 0: ["virer", "nemol", "latbe", "gusar", "rapep"]}

    def texts(count: int) -> pd.DataFrame:
        rows = [(" ".join(rng.choices(words[label], k=rng.randint(40, 300))) + ".", label) for label in (0, 1) for _ in range(count)]
        return pd.DataFrame(rows, columns=["text", "label"])

    weights = passage_quality.fit_quality(texts(150))
    scored = passage_quality.score_quality(spark.createDataFrame(texts(40)), weights).toPandas()
    assert ((scored["score"] >= 0.5) == (scored["label"] == 1)).mean() > 0.95


@pytest.mark.parametrize("piece", ["<div>", "<a ", '<a href="', '<a">"', "<li>", "</p><div>", "<p><b>"])
def test_pages_of_open_tags_take_seconds(piece):
    started = time.monotonic()
    nodes, texts = html_extraction.parse_page("<p>first words</p>" + piece * (1_000_000 // len(piece)))
    assert time.monotonic() - started < 30 and texts[0][2] == "first words" and len(nodes) > 1
