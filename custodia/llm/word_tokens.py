"""Token ids of whole texts for a word-level BPE vocabulary, through a table of words already seen.

A vocabulary whose tokeniser drops white space never lets a token span two
words, so a text's ids are its words' ids in order. Each worker keeps a bounded
table from word to ids; words are encoded once per worker, not once per use.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

#: Lower-case words of plain Latin letters, which need no Unicode normalisation.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
#: Characters that str.split() takes for white space and the tokeniser does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level BPE vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


BYTE_SYMBOLS = byte_symbols()


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokeniser that neither truncates nor pads."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, dtype="<u4").tobytes()


class WordIds(dict):
    """Packed ids by word; holds at most ``limit`` words and starts afresh beyond that."""

    def __init__(self, definition: str, limit: int = 400_000):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        self.model = self.tokenizer.model
        self.packed_id = [packed([i]) for i in range(self.tokenizer.get_vocab_size())]
        self.limit = limit

    def library_ids(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def model_ids(self, word: str) -> bytes:
        """The ids of a lower-case word without white space or a change of character class."""
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_SYMBOLS)
        return b"".join([self.packed_id[token.id] for token in self.model.tokenize(symbols)])

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        if core and core != word:
            # Letters and a closing full stop or comma are separate pieces.
            ids = self[core] + self[word[len(core):]] if PLAIN.fullmatch(core.lower()) else self.library_ids(word)
        elif PLAIN.fullmatch(lower := word.lower()):
            ids = self.model_ids(lower)
        else:
            ids = self.library_ids(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if any(c in text for c in SEPARATORS):
            return self.library_ids(text)
        return b"".join(map(self.__getitem__, text.split()))


_tables: dict[tuple[type, int], WordIds] = {}


def worker_table(kind: type, definition: str) -> WordIds:
    """This worker process's table for a tokeniser definition, kept between tasks."""
    key = (kind, hash(definition))
    if key not in _tables:
        _tables.clear()
        _tables[key] = kind(definition)
    return _tables[key]
