"""Tokenising whole texts inside Spark tasks.

A byte-pair vocabulary splits each text at white space first, so the ids of a
text are the ids of its pieces in order. Most pieces recur, and each worker
keeps the ids of those it has met; the tokenizer itself only sees new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import punctuation
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pandas as pd

from flightlens.llm.common import forget_late_words

#: White space as Unicode defines it; Python's \s and str.split() add the four separators.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: White space other than blanks and line feeds, within ASCII and beyond it.
OTHER_SPACE = "\t\x0b\x0c\r"
WIDE_SPACE = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word and the blank before it, or white space up to such a word.
SPACED = re.compile(f"( ?)([^{SPACE}]+)|([{SPACE}]+(?![^{SPACE}])|[{SPACE}]+)")
#: White space next to other white space.
DOUBLED = ("  ", "\n\n", " \n", "\n ")
#: Byte-level vocabularies spell printable Latin-1 bytes as themselves and the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SIGNS = dict(zip((b for b in range(256) if b not in PRINTABLE), range(256, 512)))
BLANK_SIGN = chr(BYTE_SIGNS[0x20])
#: ASCII marks that the tokenizers part from a word before them; an apostrophe may belong to it.
MARKS = punctuation.replace("'", "")
WORDS = re.compile(f"[^{SPACE}]+")


class Memory(dict):
    """Ids by word, worked out by ``encode`` when first asked for.

    When full it keeps the fifth that it learnt first, which are mostly the commonest words.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__({"": b""})
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) >= self.most:
            forget_late_words(self, self.most)
        self[word] = ids
        return ids


class PieceTokenizer:
    """Encodes texts as a tokenizer file of the ``tokenizers`` library does, without adding special tokens.

    At most ``memory`` words are remembered for either position, after a blank and elsewhere.
    """

    def __init__(self, path: str, memory: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.bare = Memory(lambda word: self.word_ids(word, False), memory)
        self.spaced = Memory(lambda word: self.word_ids(word, True), memory)

    def whole(self, text: str) -> bytes:
        """The ids as the tokenizer itself gives them."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def word_ids(self, word: str, after_blank: bool) -> bytes:
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and stem.isalpha():
            return (self.spaced if after_blank else self.bare)[stem] + self.bare[word[len(stem):]]
        spelt = self.spelling(word)
        if spelt is None:
            return self.whole(" " + word if after_blank else word)
        ids = [token.id for token in self.tokenizer.model.tokenize(BLANK_SIGN + spelt if after_blank else spelt)]
        return pack(f"<{len(ids)}I", *ids)

    def spelling(self, word: str) -> str | None:
        """A word of letters only, as the vocabulary spells it; None where only the tokenizer itself can tell."""
        if self.folds_case:
            if not word.isascii() and ("\u03a3" in word or not is_normalized("NFC", word)):
                return None
            word = word.lower()
        if not word.isalpha():
            return None
        return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(BYTE_SIGNS)

    def ids(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers, put together from those of its words."""
        if any(token in text for token in self.added):
            return self.whole(text)
        odd = any(c in text for c in SEPARATORS)
        bare, spaced = self.bare, self.spaced
        if not self.keeps_space:
            return b"".join(map(bare.__getitem__, WORDS.findall(text) if odd else text.split()))
        if (odd or text[:1].isspace() or text[-1:].isspace() or any(c in text for c in DOUBLED)
                or any(c in text for c in (OTHER_SPACE if text.isascii() else OTHER_SPACE + WIDE_SPACE))):
            return b"".join([(spaced if blank else bare)[word or space] for blank, word, space in SPACED.findall(text)])
        lines = []
        for line in text.split("\n"):  # single separators only: a blank belongs to the word after it
            first, *rest = line.split(" ")
            lines.append(bare[first] + b"".join(map(spaced.__getitem__, rest)))
        return bare["\n"].join(lines)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text. Null counts as empty."""
        return (self.ids(text or "") for text in texts)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    """The tokenizer of this Python worker, which keeps its memory from task to task."""
    return PieceTokenizer(path)


def token_batches(batches: Iterator[pd.DataFrame], tokenizer_path: str, end_id: int) -> Iterator[pd.DataFrame]:
    """Inside a task: ``doc_id`` and ``ids`` for rows of ``doc_id`` and ``text``.

    The ids are those of the whole text, then ``end_id``, 4 bytes each,
    little-endian. A null text counts as empty. Rows repeated under one id stay apart.
    """
    tokenizer, last = piece_tokenizer(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for low in range(0, len(batch), 512):
            part = batch.iloc[low:low + 512]
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": [ids + last for ids in tokenizer.encode(part["text"])]})
