"""Vectors packed into blocks of bounded size, the unit that vector searches compare."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of one block.
BLOCK = 2048
BLOCKS_DDL = "part string, block long, size int, ids binary, extra binary, vectors binary"
BLOCKS = pa.schema([("part", pa.string()), ("block", pa.int64()), ("size", pa.int32()), ("ids", pa.binary()), ("extra", pa.binary()),
                    ("vectors", pa.binary())])


def usable(vector: str) -> Column:
    """Whether a vector is there, not empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def packed_blocks(rows: DataFrame) -> DataFrame:
    """Blocks of ``rows`` (part string, id long, extra long, vector array<double>), in the order and partitions they have.

    A block holds vectors of one part and one partition; ids, extra and vectors
    are arrays of 8-byte numbers.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            part, ids, extra, vectors = batch.columns
            parts = np.array(part.to_pylist(), dtype=object)
            width = len(vectors.flatten()) // max(1, len(parts))
            matrix = np.asarray(vectors.flatten(), float).reshape(len(parts), width) if all(
                n == width for n in np.diff(vectors.offsets.to_numpy())) else None
            changes = np.flatnonzero(parts[1:] != parts[:-1]) + 1 if len(parts) else []
            for a, b in zip([0, *changes], [*changes, len(parts)]):
                for c in range(a, b, BLOCK):
                    d = min(b, c + BLOCK)
                    data = matrix[c:d] if matrix is not None else np.array(vectors[c:d].to_pylist(), float)
                    yield pa.RecordBatch.from_arrays([pa.array([v], t.type) for v, t in zip(
                        (parts[c], number, d - c, np.asarray(ids[c:d], np.int64).tobytes(), np.asarray(extra[c:d], np.int64).tobytes(), data.tobytes()), BLOCKS)],
                        schema=BLOCKS)
                    number += 1

    return rows.select("part", "id", "extra", "vector").mapInArrow(pack, BLOCKS_DDL)


def numbers(data: bytes, kind: type, size: int) -> np.ndarray:
    """A packed column's numbers, one row for each of a block's vectors."""
    return np.frombuffer(data, kind).reshape(size, -1)
