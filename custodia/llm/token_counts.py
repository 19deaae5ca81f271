"""Token counts of whole texts, without shuffling words.

Two tiers on the map side: a broadcast table with the token counts of the
corpus's most frequent words, and behind it each worker's own cache of the
words it had to encode. Only short per-partition summaries of frequent words
are shuffled, never the words of the texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.word_tokens import SEPARATORS, WordIds, worker_table
from custodia.session import ensure_python_stage

#: Words held while a partition is counted, and words each partition reports.
COUNTED_WORDS, REPORTED_WORDS = 200_000, 4_000
#: Words of the broadcast table: its size bound, whatever the corpus.
FREQUENT_WORDS = 16_384
#: Longer words stay out of the broadcast table.
LONGEST_FREQUENT = 64


class WordLengths(WordIds):
    """Token counts by word: frequent words stay, other words come and go."""

    frequent: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        n = self[word] = len(self.ids[word]) // 4
        return n

    def __init__(self, definition: str, limit: int = 400_000):
        super().__init__(definition, limit)
        self.ids = WordIds(definition, limit=100_000)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(c in text for c in SEPARATORS):
            return len(self.library_ids(text)) // 4
        return sum(map(self.__getitem__, text.split()))


def _frequent_in_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update((text or "").split())
            if len(counts) > COUNTED_WORDS:
                counts = Counter(dict(counts.most_common(COUNTED_WORDS // 4)))
    top = [(w, n) for w, n in counts.most_common(REPORTED_WORDS) if len(w) <= LONGEST_FREQUENT]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The corpus's most frequent words, from a summary of every partition.

    The summaries are approximate; they decide which words are looked up
    fastest, never a count.
    """
    ensure_python_stage(docs.sparkSession)
    partial = docs.select(F.col(text)).mapInArrow(_frequent_in_partition, "word string, n long")
    top = partial.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [r.word for r in top.collect()]


def token_count(docs: DataFrame, tokenizer_path: str, text: str = "text") -> Column:
    """A column with the number of tokens of ``docs``'s whole texts (null: 0).

    ``tokenizer_path`` is a tokenizers definition whose pre-tokeniser drops
    white space. Special tokens are only counted where the text itself holds
    their strings.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    table = WordLengths(definition)
    lengths = {w: table[w] for w in frequent_words(docs, text)}
    shared = spark.sparkContext.broadcast((definition, lengths))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        definition, lengths = shared.value
        table = worker_table(WordLengths, definition)
        if table.frequent is not lengths:
            table.frequent = lengths
            table.update(lengths)
        return pd.Series([table.count(x) for x in texts], dtype="int64")

    return count(F.col(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit to ``docs``; columns of these names are replaced.

    Null and empty texts have no bytes and no tokens; repeated rows are counted
    each; an empty table gives an empty result.
    """
    n_tokens = token_count(docs, tokenizer_path)
    return docs.withColumn("n_tokens", n_tokens).withColumns({
        "n_bytes": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
        "over_limit": F.col("n_tokens") > limit,
    })
