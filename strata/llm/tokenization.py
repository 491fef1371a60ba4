"""Fast exact tokenisation: the tokenizers library runs once per distinct piece of text.

Text is cut where a space separates two other characters.  For the vocabularies
used here no token crosses such a cut, so ids can be remembered per piece; most
pieces repeat, and looking them up is many times faster than encoding again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

#: Letters up to here are in composed form already, and Python's character classes
#: and lower case agree with the tokenizers library's.
PLAIN = regex.compile("[^\u0000-\u024f]")


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


SPELLING = str.maketrans(dict(enumerate(byte_characters())))


def spell(token: bytes) -> str:
    """The characters that stand for a token's bytes."""
    return token.decode("latin-1").translate(SPELLING)


class Remembered(dict):
    """Ids by piece or word; a missing one is encoded when it is first asked for.

    Entries age together: those not asked for between two calls of ``age`` are
    forgotten, so frequent ones stay while rare ones make room.
    """

    def __init__(self, encode: Callable[[str], bytes | None]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, key: str) -> bytes | None:
        ids = self.older.get(key)
        if ids is None:
            ids = self.encode(key)
        self[key] = ids
        return ids

    def age(self) -> None:
        self.older = dict(self)
        self.clear()


class RememberingEncoder:
    """Encodes texts to packed little-endian 32-bit ids, remembering pieces and words.

    ``split`` lists the words of a plain piece exactly as the tokenizer's own
    normaliser and pre-tokeniser do; other pieces go through the tokenizer
    whole.  Entries age when there are more than ``most``, so memory stays bounded.
    """

    def __init__(self, tokenizer: Tokenizer, split: Callable[[str], list[str]], leading_space: bool, most: int = 300_000):
        self.tokenizer, self.split, self.leading_space, self.most = tokenizer, split, leading_space, most
        self.words = Remembered(self.word)
        self.first = Remembered(self.piece)
        self.later = Remembered(self.spaced) if leading_space else self.first

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(word)])

    def piece(self, piece: str) -> bytes:
        if not piece.isascii() and PLAIN.search(piece):
            return self.whole(piece)
        return b"".join([self.words[w] for w in self.split(piece)])

    def spaced(self, piece: str) -> bytes | None:
        """Ids of a piece after a space; None beside more white space, whose run only the whole text shows."""
        return None if not piece or piece[0].isspace() or piece[-1].isspace() else self.piece(" " + piece)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.leading_space:
            head, *tail = text.split(" ")
            try:
                ids = b"".join([self.first[head], *map(self.later.__getitem__, tail)])
            except TypeError:
                ids = self.whole(text)
        else:
            ids = b"".join(map(self.later.__getitem__, text.replace("\n", " ").split(" ")))
        for known in (self.first, self.later, self.words):
            if len(known) > self.most:
                known.age()
        return ids
