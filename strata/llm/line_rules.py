"""Line-first quality rules, in Spark's own functions only.

Every line is judged by its signs, its shape and the line after it: lines of
symbols, of shouting, of menu entries, labels without an end mark and known
boilerplate are removed, and a document goes if that takes too much of its text.  Counts over the whole text catch very short and very repetitive
documents before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Signs that prose uses rarely, amounts like $5 and 5% aside; a line with many of them is markup, a menu or noise.
NOISE = r"[#*&|<>{}=~^\\_]|\$(?![0-9])|(?<![0-9])%|!!+"
#: Phrases of licence lines, site navigation and notices.
BOILERPLATE = (r"(?i)\b(all rights reserved|(released|licensed) under the|terms of (use|service)|privacy policy"
               r"|cookie (policy|settings)|accept (all )?cookies|subscribe to our|sign up for|log in to"
               r"|click here|skip to (main )?content|back to top|share (this|on))\b")
HAS_WORD = r"[^\x20\x09-\x0D]"
#: A punctuation mark that closes a sentence or a part of one, in several scripts, and quotes or brackets after it.
ENDED = r"[.!?…:;,。！？：；，؟।][\p{Pe}\p{Pf}\"'“”]*\s*$"
#: A word that starts with a small letter.
SMALL_INITIAL = r"(^|[^\p{L}\p{N}])\p{Ll}"
UP_TO_FOUR_WORDS, FOUR_WORDS, SIX_WORDS = r"^\s*\S+(\s+\S+){0,3}\s*$", r"^\s*(\S+\s+){3}\S", r"^\s*(\S+\s+){5}\S"
LIST_ENTRY = r"^\s*([-–—•·]|[0-9]+[.)])\s"


def repeated_windows(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Each window becomes one long: its hash in the upper bits and its position in
    the lower ones.  Sorting brings equal windows together; their positions,
    sorted again, give the words covered.
    """
    last = F.size(words) - width
    room = F.pow(F.lit(2), F.ceil(F.log2(F.size(words)))).cast("long") - 1

    def covered(bound: Column) -> Column:
        words, room = bound["words"], bound["room"]
        tagged = F.sort_array(F.transform(
            F.sequence(F.lit(0), bound["last"]),
            lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]).bitwiseAND(F.bitwise_not(room)).bitwiseOR(i)))

        def positions(tagged: Column) -> Column:
            def same(a: Column, b: Column) -> Column:
                return a.bitwiseXOR(b) <= room

            alike = F.filter(tagged, lambda x, i: _either(
                (i > 0) & _fits(same, x, F.get(tagged, i - 1)), _fits(same, x, F.get(tagged, i + 1))))
            return F.sort_array(F.transform(alike, lambda x: x.bitwiseAND(room)))

        def count(at: Column) -> Column:
            new = F.transform(at, lambda p, i: F.least(F.lit(width).cast("long"), F.coalesce(p - F.get(at, i - 1), F.lit(width))))
            return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

        return _let(_let(tagged, positions), count)

    return F.when(last < 1, F.lit(0).cast("long")).otherwise(
        _let(F.struct(words.alias("words"), room.alias("room"), last.alias("last")), covered))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _either(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))


def _fits(same, a: Column, b: Column) -> Column:
    return (a.bitwiseXOR(b) >= 0) & same(a, b)


def count_of(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that matches of ``pattern`` take."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def noisy(line: Column) -> Column:
    """Whether signs or phrases of boilerplate take much of a line.

    Prose may hold a sign or a phrase of these too.  So noise takes two signs, or one
    in a line without letters and digits, and more than a twentieth of the line;
    boilerplate phrases must take a fifth of it.
    """
    several = (F.regexp_count(line, F.lit(NOISE)) > 1) | ~line.rlike(r"[\p{L}\p{N}]")
    noise = (count_of(line, NOISE) * 20 > F.char_length(line)) & several
    return noise | (line.rlike(BOILERPLATE) & (count_of(line, BOILERPLATE) * 5 >= F.char_length(line)))


def unlike_prose(line: Column, following: Column) -> Column:
    """Whether a line has the shape of navigation, a button, a notice or shouting, in any language.

    Running text has words in small letters and ends with a punctuation mark.  Four
    words or more without a small initial are a menu, a notice or shouting.  One to
    four words without an end mark are a label.  A short line of either shape is a
    heading if prose follows it, and stays; so do list entries.
    """
    heads = following.rlike(ENDED) & (following.rlike(SMALL_INITIAL) | ~following.rlike(r"\p{Lu}"))
    capitals = line.rlike(FOUR_WORDS) & line.rlike(r"\p{Lu}") & ~line.rlike(SMALL_INITIAL)
    label = ~line.rlike(ENDED) & line.rlike(UP_TO_FOUR_WORDS) & ~line.rlike(LIST_ENTRY)
    return (capitals & (line.rlike(SIX_WORDS) | ~heads)) | (label & ~heads)


def good_lines(lines: Column) -> Column:
    """The lines that are text, and empty ones, in order.

    The line that follows another may be one empty line away.
    """
    def judged(lines: Column) -> Column:
        def following(i: Column) -> Column:
            after = F.coalesce(F.get(lines, i + 1), F.lit(""))
            return F.when(after.rlike(HAS_WORD), after).otherwise(F.coalesce(F.get(lines, i + 2), F.lit("")))

        return F.filter(lines, lambda line, i: ~(noisy(line) | unlike_prose(line, following(i))))

    return _let(lines, judged)


def apply_line_rules(docs: DataFrame, text_column: str = "text", least_words: int = 50,
                     most_repeated: int = 50, most_lost: int = 40) -> DataFrame:
    """Add word and line counts, the text without bad lines, and whether to keep the document.

    New columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated three-word windows), clean_text and kept (not
    base_failed, and at most ``most_lost`` percent of the characters were in bad
    lines).  They replace columns of the same names; all others stay.  A NULL
    text counts as empty and is not kept.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # The caller's columns wait in one column, so that none is taken for a step's own.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), text.alias("text"),
                       F.split(text, "\n").alias("lines"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    rows = rows.withColumn("full", F.filter("lines", lambda x: x.rlike(HAS_WORD)))
    rows = rows.withColumn("clean_text", F.array_join(good_lines(F.col("lines")), "\n"))
    rows = rows.select("document", "text", "clean_text", F.size("words").cast("long").alias("n_words"),
                       F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
                       (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
                       repeated_windows(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    lost = F.char_length("text") - F.char_length("clean_text")
    rows = rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (100 * lost <= most_lost * F.char_length("text")))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed", "kept"]
    return rows.select(*[F.col("document").getField(c).alias(c) for c in docs.columns if c not in added], *added)
