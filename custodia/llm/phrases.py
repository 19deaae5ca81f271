"""Collocations: phrases whose words occur together more than their parts suggest.

Frequent phrases are mined as Toivonen described. A sample of the documents
proposes phrases. One pass over all documents then counts, exactly, every phrase
whose two parts (all words but the last, all but the first) were proposed: those
are the proposed phrases and the negative border around them. If a phrase of the
border turns out to be frequent, phrases that hold it may be frequent too, so it
is proposed as well, and a further pass counts what became countable. Once no
such phrase is left, every frequent phrase has been counted.

These passes know phrases by 64-bit hashes, which are cheap to count. A last pass
spells out and counts once more those whose hash is frequent, so phrases that
share a hash are told apart.

Proposals are kept as bit arrays of fixed size, so what every worker needs does
not grow with the corpus. A full array proposes too much, which costs time and
changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.components import written
from custodia.session import ensure_python_stage, work_dir

#: What divides words, and what also ends a piece that phrases lie within.
BLANKS, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Bytes of text counted at once, but for longer single texts.
RUN = 1 << 21
#: Bits of the array that holds the proposals of one phrase length.
FILTER_BITS = 1 << 25
KEYS = "size int, key long, proposed boolean, n long"
NAMES = "lang string, size int, phrase string, n long"
MIX = np.uint64(0x9E3779B97F4A7C15)

KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)], KIND[list(ENDS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Proposals by phrase length; None proposes everything.
Filters = dict[int, np.ndarray] | None


def _joined_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    mixed = (first ^ last >> np.uint64(29)) * MIX + last
    return mixed ^ mixed >> np.uint64(32)


def _word_hash(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a filter that stand for each hash."""
    return hashes & np.uint64(FILTER_BITS - 1), hashes >> np.uint64(32) & np.uint64(FILTER_BITS - 1)


def _proposed(filters: Filters, size: int, hashes: np.ndarray) -> np.ndarray:
    if filters is None:
        return np.ones(len(hashes), bool)
    if size not in filters:
        return np.zeros(len(hashes), bool)
    low, high = [filters[size][b >> np.uint64(6)] >> (b & np.uint64(63)) & np.uint64(1) for b in _bits(hashes)]
    return (low & high).astype(bool)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of some texts, with the piece and the text that each lies in."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    opens = np.zeros(len(data) + 1, bool)
    opens[ends[:-1]] = True
    opens = opens[:-1]
    kind = KIND[data]
    inside = kind == 0
    begins = inside & opens
    begins[1:] |= inside[1:] & ~inside[:-1]
    starts = np.flatnonzero(begins)
    piece = np.cumsum((kind == 2) | opens, dtype=np.int32)[starts]
    bounds = np.append(np.cumsum(inside, dtype=np.int64)[starts] - 1, np.count_nonzero(inside))
    letters = LOWER[data[inside]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
    return words, piece, np.searchsorted(ends, starts, "right") - 1


class _Phrases:
    """The phrases of one length in some texts: each distinct one, and where it stands."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        found, self.piece, text = _words(texts)
        langs, found = langs.dictionary_encode(), found.dictionary_encode()
        vocabulary = max(1, len(found.dictionary))
        terms, self.ids, self.counts = np.unique(langs.indices.to_numpy()[text].astype(np.int64) * vocabulary + found.indices.to_numpy(),
                                                 return_inverse=True, return_counts=True)
        lang, word = terms // vocabulary, terms % vocabulary
        self.langs, self.dictionary = langs.dictionary, found.dictionary
        self.lang, self.words = lang, [word]
        self.hashes = _joined_hash(_word_hash(langs.dictionary)[lang], _word_hash(found.dictionary)[word])
        self.word_ids, self.word, self.word_hashes = self.ids, word, self.hashes
        self.size, self.places = 1, np.arange(len(self.ids))

    def lengthen(self, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Goes on to phrases one word longer, both parts of which are ``usable``; returns the parts of each."""
        places, ids = self.places, self.ids
        follows = np.flatnonzero((places[1:] == places[:-1] + 1) & usable[ids[1:]] & usable[ids[:-1]])
        follows = follows[self.piece[places[follows]] == self.piece[places[follows] + self.size]]
        first, rest, last = ids[follows], ids[follows + 1], self.word_ids[places[follows] + self.size]
        _, at, self.ids, self.counts = np.unique(first * np.int64(len(usable)) + rest, return_index=True, return_inverse=True, return_counts=True)
        first, rest, last = first[at], rest[at], last[at]
        self.places, self.lang = places[follows], self.lang[first]
        self.words = [*[w[first] for w in self.words], self.word[last]]
        self.hashes = _joined_hash(self.hashes[first], self.word_hashes[last])
        self.size += 1
        return first, rest

    def spelled(self, chosen: np.ndarray) -> pa.Array:
        words = [self.dictionary.take(w[chosen]) for w in self.words]
        return pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())).cast(pa.string())


def _key_counts(found: _Phrases, longest: int, now: Filters, before: Filters, again: bool) -> Iterator[pa.RecordBatch]:
    """Counts by hash of the phrases countable by the proposals ``now`` and, in a pass made ``again``, not by those ``before``."""
    counted = np.full(len(found.hashes), again)
    while True:
        proposed, fresh = _proposed(now, found.size, found.hashes), ~counted
        sizes = pa.array(np.full(np.count_nonzero(fresh), found.size, np.int32))
        yield pa.RecordBatch.from_arrays([sizes, pa.array(found.hashes[fresh].view(np.int64)), pa.array(proposed[fresh]),
                                          pa.array(found.counts[fresh])], ["size", "key", "proposed", "n"])
        if found.size == longest:
            return
        old = counted & _proposed(before, found.size, found.hashes) if again else counted
        first, rest = found.lengthen(proposed)
        counted = old[first] & old[rest]


def _name_counts(found: _Phrases, longest: int, frequent: Filters) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose hash is ``frequent``, spelled out, and all words of each language as the phrase of no words."""
    words = np.bincount(found.lang, found.counts, len(found.langs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([found.langs, pa.array(np.zeros(len(words), np.int32)), pa.array([""] * len(words)), pa.array(words)],
                                     ["lang", "size", "phrase", "n"])
    while True:
        kept = _proposed(frequent, found.size, found.hashes)
        chosen = np.flatnonzero(kept)
        yield pa.RecordBatch.from_arrays([found.langs.take(found.lang[chosen]), pa.array(np.full(len(chosen), found.size, np.int32)),
                                          found.spelled(chosen), pa.array(found.counts[chosen])], ["lang", "size", "phrase", "n"])
        if found.size == longest:
            return
        found.lengthen(kept)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in runs of texts of about RUN bytes."""
    run = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64)) // RUN
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(batch)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _over_texts(docs: DataFrame, count: Callable[..., Iterator[pa.RecordBatch]], schema: str, *settings) -> DataFrame:
    """The rows that ``count`` gives for runs of texts, with the broadcast ``settings``, added up."""
    shared = docs.sparkSession.sparkContext.broadcast(settings)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch):
                yield from count(_Phrases(run["text"], run["lang"]), *shared.value)

    rows = docs.select("text", "lang").mapInArrow(counted, schema)
    return rows.groupBy(*[c for c in rows.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _filters(keys: DataFrame, earlier: Filters = None) -> Filters:
    """``earlier`` proposals, and phrases by size and hash besides."""
    places = [F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)), F.shiftright("key", 32).bitwiseAND(F.lit(FILTER_BITS - 1))]
    bits = keys.select("size", F.explode(F.array(*places)).alias("bit"))
    cells = bits.groupBy("size", F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS int))")).alias("bits")).toArrow()
    out = {size: held.copy() for size, held in (earlier or {}).items()}
    sizes, at, values = [cells[c].to_numpy() for c in ("size", "cell", "bits")]
    for size in np.unique(sizes).tolist():
        held = out.setdefault(size, np.zeros(FILTER_BITS // 64, np.uint64))
        held[at[sizes == size]] |= values[sizes == size].view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, longest: int, least: int, fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in their language, and each language's words.

    ``docs`` has text and lang without nulls. Returns (lang, size, phrase, n) and
    (lang, n); counts are exact whatever the sampled ``fraction`` proposes.
    """
    folder = work_dir(docs.sparkSession, "phrases")
    sample = _over_texts(docs.sample(fraction, seed=1), _key_counts, KEYS, longest - 1, None, None, False)
    now, before = _filters(sample.where(F.col("n") >= max(1, int(least * fraction)))), None
    found = []
    while True:
        keys = _over_texts(docs, _key_counts, KEYS, longest, now, before, bool(found)).where(F.col("n") >= least)
        found.append(written(keys, f"{folder}/{len(found)}"))
        missed = found[-1].where(~F.col("proposed") & (F.col("size") < longest))
        if missed.isEmpty():
            break
        before, now = now, _filters(missed, now)
    frequent = _filters(reduce(DataFrame.unionByName, found))
    names = _over_texts(docs, _name_counts, NAMES, longest, frequent).where((F.col("n") >= least) | (F.col("size") == 0))
    names = written(names, f"{folder}/names")
    return names.where("size > 0"), names.where("size = 0").select("lang", "n")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, text: str = "text",
                 lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut in
    two; with l and r occurrences of the parts its score is a * a / (l * r) in
    millionths, rounded down, at the cut where that is lowest (the first of
    equals). Phrases that lie within a longer frequent one in at least
    ``covered`` percent of their occurrences are left out. Words are divided by
    blanks, compared with A-Z as a-z, and phrases never reach over punctuation or
    line ends. A null text is empty, a null language is ``und``.
    """
    ensure_python_stage(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    frequent, totals = frequent_phrases(texts, longest, least)
    candidates = frequent.where("size > 1")
    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"cast({c} AS decimal(15, 0))" for c in "alr"}
    score = F.expr(f"(1000000 * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    within = F.expr("""flatten(transform(sequence(2, size - 1), w -> transform(sequence(1, size - w + 1),
                       i -> array_join(slice(split(phrase, ' '), i, w), ' '))))""")
    longer = candidates.where("size > 2").select("lang", F.explode(within).alias("phrase"), F.col("n").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
