"""Byte-level BPE encoding and decoding over Arrow batches.

A rank file lists every token's bytes with its rank.  The tokenizers library
works on characters, so each byte is written as one printable character; ids
are the ranks.  Decoding looks every id's bytes up again.  Since a token may
end inside a character, decoded bytes are joined before they are read as UTF-8,
and token starts are counted in characters by skipping continuation bytes.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from strata.llm.support import worker_cache
from strata.llm.tokenization import RememberingEncoder, spell

#: How text is cut before merging: contractions, then letters, digits or other signs
#: with an optional space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS = regex.compile(SPLIT)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges like the ranks do.

    Any two neighbours whose bytes together form a token may merge, at that
    token's rank, so every way to cut a token in two becomes a merge.
    """
    spelled = {token: spell(token) for token in ranks}
    merges = [(spelled[t[:i]], spelled[t[i:]]) for t in sorted(ranks, key=ranks.get)
              for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
    made = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    made.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return made


def build_encoder(ranks: dict[bytes, int]) -> RememberingEncoder:
    return RememberingEncoder(build_tokenizer(ranks), lambda piece: [spell(w.encode()) for w in WORDS.findall(piece)],
                              leading_space=True)


class ByteTable:
    """Every token's bytes in one array, for decoding many ids at once."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def starts(self, packed: bytes) -> np.ndarray:
        """The character in which each token starts; a token that starts inside one counts as its next."""
        ids = np.frombuffer(packed, "<u4")
        new = np.frombuffer(self.decode(packed), np.uint8) & 0xC0 != 0x80
        before = np.concatenate([[0], np.cumsum(new)])
        ends = np.cumsum(self.sizes[ids])
        return before[ends - self.sizes[ids]]


def byte_bpe(rank_file: str):
    """Column functions (encode, decode, starts) for the vocabulary in ``rank_file``.

    * ``encode(text)``: the whole text's ids as binary, little-endian unsigned
      32-bit integers.  Special tokens are ordinary text.  NULL and '' give no ids.
    * ``decode(ids)``: the bytes of the text.  NULL gives no bytes.
    * ``starts(ids)``: an array with the character position of every token.

    The file is read once, by the caller, and travels with the functions.
    """
    ranks = read_ranks(rank_file)
    name = os.path.basename(rank_file)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoder = worker_cache(f"encoder {name}", lambda: build_encoder(ranks))
        return pd.Series([encoder.encode(t or "") for t in texts], dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        table = worker_cache(f"bytes {name}", lambda: ByteTable(ranks))
        return pd.Series([table.decode(i or b"") for i in ids], dtype=object)

    @F.pandas_udf("array<int>")
    def starts(ids: pd.Series) -> pd.Series:
        table = worker_cache(f"bytes {name}", lambda: ByteTable(ranks))
        return pd.Series([table.starts(i or b"") for i in ids], dtype=object)

    return encode, decode, starts


def id_count(ids: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")
