"""Byte-level BPE encoding and decoding that reuses chunks shared between documents.

A rolling hash cuts texts at places that depend on the text around them only, so
copied passages give equal chunks wherever they stand. A worker encodes each
chunk once. A chunk's own encoding is right from its first to its last *firm
point*, a single space between two words, where the pre-tokeniser always starts
a new piece whatever surrounds it. What lies between the last firm point of one
chunk and the first of the next is encoded again across the join; a chunk
without a firm point joins that stretch, which grows until both sides agree.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.word_tokens import BYTE_SYMBOLS, SEPARATORS, load_tokenizer, packed
from custodia.session import ensure_python_stage

#: The pieces that byte-level BPE encodes one by one (the published split pattern).
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Words with the space before them, and white space: pieces never cross these, and many texts share whole words.
WORD = re.compile(r" ?\S+|\s+(?!\S)|\s+")
#: Longer words are encoded each time.
LONGEST_KEPT = 64
FIRM = re.compile(r"(?<=\S) (?=\S)")
#: One in MEAN_CHUNK byte positions ends a chunk; the hash sees WINDOW bytes.
MEAN_CHUNK, WINDOW = 256, 16
GEAR = np.random.RandomState(7).randint(0, 2**32, 256, dtype=np.uint64).astype(np.uint32)


def chunks(data: bytes) -> list[bytes]:
    """UTF-8 text cut where the rolling hash of the bytes before a character says so."""
    raw = np.frombuffer(data, np.uint8)
    if len(raw) <= WINDOW:
        return [data]
    rolled = GEAR[raw]
    seen = 1
    while seen < WINDOW:
        before = rolled[:-seen] << np.uint32(seen)
        rolled[seen:] += before
        seen *= 2
    ends = np.flatnonzero((rolled[:-1] >> np.uint32(WINDOW)) % MEAN_CHUNK == 0) + 1
    ends = ends[(raw[ends] & 0xC0) != 0x80].tolist()
    return [data[a:b] for a, b in zip([0, *ends], [*ends, len(data)])]


class WordPieces(dict):
    """Packed ids by word; holds at most ``limit`` words and starts afresh beyond that."""

    def __init__(self, model: object, packed_id: list[bytes], limit: int):
        super().__init__()
        self.model, self.packed_id, self.limit = model, packed_id, limit

    def model_ids(self, symbols: str) -> bytes:
        return b"".join([self.packed_id[token.id] for token in self.model.tokenize(symbols)])

    def __missing__(self, word: str) -> bytes:
        letters = word.removeprefix(" ")
        if letters.isascii() and letters.isalpha():
            ids = self.model_ids(word.replace(" ", BYTE_SYMBOLS[32]))
        elif len(pieces := SPLIT.findall(word)) > 1:
            ids = b"".join(map(self.__getitem__, pieces))
        else:
            ids = self.model_ids(word.encode().decode("latin-1").translate(BYTE_SYMBOLS))
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


class ChunkCodec:
    """Encodes and decodes whole texts exactly as the tokeniser library does."""

    def __init__(self, definition: str, words: int = 300_000, reused: int = 40_000):
        self.tokenizer = load_tokenizer(definition)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        symbols = {c: b for b, c in BYTE_SYMBOLS.items()}
        added = set(self.specials)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes_of = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_of[i] = token.encode() if token in added else bytes(symbols[c] for c in token)
        self.words = WordPieces(self.tokenizer.model, [packed([i]) for i in range(len(self.bytes_of))], words)
        self.chunk_ids: dict[bytes, tuple[str, bytes, str] | None] = {}
        self.reused = reused

    def encode_pieces(self, text: str) -> bytes:
        """The ids of text that starts and ends between two pre-tokeniser pieces."""
        return b"".join(map(self.words.__getitem__, WORD.findall(text)))

    def chunk(self, data: bytes) -> tuple[str, bytes, str] | None:
        """Text before the first firm point, ids up to the last one, text after it; None without firm points."""
        if data in self.chunk_ids:
            return self.chunk_ids[data]
        text = data.decode()
        first = FIRM.search(text)
        entry = None
        if first:
            last = FIRM.search(text[::-1])
            a, b = first.start(), len(text) - last.end()
            entry = text[:a], self.encode_pieces(text[a:b]), text[b:]
        if len(self.chunk_ids) >= self.reused:
            self.chunk_ids.clear()
        self.chunk_ids[data] = entry
        return entry

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; null counts as empty."""
        if not text:
            return b""
        if any(s in text for s in (*self.specials, *SEPARATORS)):
            return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        out, open_text = [], []
        for data in chunks(text.encode()):
            entry = self.chunk(data)
            if entry is None:
                open_text.append(data.decode())
                continue
            before, ids, after = entry
            out += self.encode_pieces("".join([*open_text, before])), ids
            open_text = [after]
        return b"".join([*out, self.encode_pieces("".join(open_text))])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; invalid UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_codecs: dict[int, ChunkCodec] = {}


def worker_codec(definition: str) -> ChunkCodec:
    key = hash(definition)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ChunkCodec(definition)
    return _codecs[key]


def encoded(docs: DataFrame, tokenizer_path: str, text: str = "text") -> Column:
    """A column with the ids of whole texts (binary, little-endian unsigned 32-bit; null text: none)."""
    spark = docs.sparkSession
    ensure_python_stage(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        codec = worker_codec(shared.value)
        return pd.Series([codec.encode(x) for x in texts], dtype=object)

    return encode(F.col(text).cast("string"))


def decoded(docs: DataFrame, tokenizer_path: str, ids: str = "ids") -> Column:
    """A column with the text of packed ids, special tokens included (null ids: empty)."""
    spark = docs.sparkSession
    ensure_python_stage(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        codec = worker_codec(shared.value)
        return pd.Series([codec.decode(x or b"") for x in column], dtype=object)

    return decode(F.col(ids))
