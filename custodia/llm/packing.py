"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

A transformer's work on a document grows with its length (projections) and with
its square (attention). Documents are placed in descending order of length, each
in the sequence with the lowest cost so far that still has room, so sequences
are full and cost about the same. A document is cut only when it is longer than
a sequence or when that sequence's room is shorter than the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.word_tokens import WordIds, packed, worker_table
from custodia.session import ensure_python_stage

#: Tokens packed together; bounds a task's memory, whatever the size of a partition.
WINDOW_TOKENS = 2_000_000
#: Shortest sequence that a window's last tokens are put in.
SHORTEST = 64

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_length", pa.int64()),
])
PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "sequence_length long")


@dataclass(frozen=True)
class Cost:
    """Relative cost of a piece: ``linear`` a token plus ``quadratic`` a pair of tokens."""

    linear: float = 1.0
    quadratic: float = 1 / 2048

    def of(self, tokens: int) -> float:
        return self.linear * tokens + self.quadratic * tokens * tokens


def capacities(total: int, length: int) -> list[int]:
    """Sequence lengths that hold ``total`` tokens: full ones, then powers of two for the rest.

    Together they have room for less than SHORTEST tokens more.
    """
    full, rest = divmod(total, length)
    rest = -(-rest // SHORTEST) * SHORTEST
    sizes = [length] * full
    while rest:
        size = min(length, 1 << (rest.bit_length() - 1))
        sizes.append(size)
        rest -= size
    return sizes


def assign(lengths: list[int], length: int, cost: Cost) -> Iterator[tuple[int, int, int, int, int]]:
    """Places documents of the given lengths; yields (sequence, offset, document, start, tokens).

    Every token is placed once; offsets are gapless from 0 in each sequence.
    """
    sizes = capacities(sum(lengths), length)
    used = [0] * len(sizes)
    sequences = [(0.0, -size, s) for s, size in enumerate(sizes)]
    heapq.heapify(sequences)
    pieces = [(-min(n - a, length), d, a) for d, n in enumerate(lengths) for a in range(0, n, length)]
    heapq.heapify(pieces)
    while pieces:
        tokens, d, start = heapq.heappop(pieces)
        tokens = -tokens
        spent, _, s = heapq.heappop(sequences)
        put = min(tokens, sizes[s] - used[s])
        yield s, used[s], d, start, put
        used[s] += put
        if put < tokens:
            heapq.heappush(pieces, (put - tokens, d, start + put))
        if used[s] < sizes[s]:
            heapq.heappush(sequences, (spent + cost.of(put), used[s] - sizes[s], s))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, cost: Cost = Cost()) -> DataFrame:
    """Packs the whole texts of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    A document is its token ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone. Returns one row per piece: doc_id, start (the document's
    tokens before it), length, ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id, offset in the sequence, and sequence_length, the length that
    the sequence is padded to. Repeated rows are packed each. Documents are
    packed within windows of a partition, so nothing is shuffled, and a
    sequence's id follows from its partition, so a rerun task repeats it.
    """
    spark = docs.sparkSession
    ensure_python_stage(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    end = packed([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(WordIds, shared.value)
        first = TaskContext.get().partitionId() << 36
        window: list[tuple[int, bytes]] = []
        held = 0

        def packed_window() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = [len(ids) // 4 for _, ids in window]
            sizes = capacities(sum(lengths), length)
            rows = []
            for s, offset, d, start, n in assign(lengths, length, cost):
                doc_id, ids = window[d]
                rows.append((doc_id, start, n, ids[4 * start:4 * (start + n)], lengths[d], first + s, offset, sizes[s]))
                if len(rows) == 5_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)
            first += len(sizes)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                window.append((doc_id, table.encode(text) + end))
                held += len(window[-1][1]) // 4
                if held >= WINDOW_TOKENS:
                    yield from packed_window()
                    window, held = [], 0
        if window:
            yield from packed_window()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_DDL)
