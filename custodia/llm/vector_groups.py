"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two vectors of high cosine lie close together on every line. Each vector is
projected on many random lines; on each, a window centred on it holds the
vectors it collides with. Pairs that collide on enough lines are verified by
their exact cosine. The window and the count follow from the recall that pairs
just at the threshold must have.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import smallest_reachable, written
from custodia.llm.vector_blocks import BLOCK, numbers, packed_blocks, usable
from custodia.session import ensure_python_stage, work_dir

#: Random lines, and half a window in standard deviations of a pair at the threshold.
LINES, WINDOW = 16, 2.5
#: Share of the pairs at the threshold that must reach the collision count.
RECALL = 0.999999


def least_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest count of collisions that pairs at the threshold reach with the given probability."""
    p = erf(window / sqrt(2))
    reached, count = 0.0, lines + 1
    while reached < recall:
        count -= 1
        reached += comb(lines, count) * p ** count * (1 - p) ** (lines - count)
    return count


def lines(width: int) -> np.ndarray:
    """The random lines for vectors of a width, the same in every task."""
    return np.random.RandomState(width).standard_normal((width, LINES))


def linked(a: np.ndarray, b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of two blocks whose cosine reaches the threshold."""
    a_norm, b_norm = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    directions = lines(a.shape[1])
    on_a = (a / a_norm[:, None] @ directions).astype(np.float32)
    on_b = (b / b_norm[:, None] @ directions).astype(np.float32)
    half = np.float32(WINDOW * sqrt(2 - 2 * cosine) + 1e-5)
    collisions = np.zeros((len(a), len(b)), np.int8)
    for line in range(LINES):
        collisions += np.abs(on_a[:, line, None] - on_b[None, :, line]) <= half
    i, j = np.nonzero(collisions >= least_collisions())
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[s:s + 50_000]], b[j[s:s + 50_000]]) for s in range(0, len(i), 50_000)] or [np.zeros(0)])
    close = exact >= cosine * a_norm[i] * b_norm[j]
    return i[close], j[close]


def _forest(nodes: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each node, the smallest node that links (i, j) lead to."""
    least = np.arange(nodes)
    while True:
        before = least.copy()
        np.minimum.at(least, i, least[j])
        np.minimum.at(least, j, least[i])
        least = least[least]
        if (least == before).all():
            return least


def near_vector_groups(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links vectors of equal label whose cosine, in double precision, is at least ``cosine``.

    ``vectors`` holds vec_id, embedding and label. Returns one row per row:
    vec_id, n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links) and kept (vec_id = component_id). Vectors
    without a label, and vectors that are null, zero or hold null or non-finite
    numbers, have no links. Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    ensure_python_stage(spark)
    folder = work_dir(spark, "vector-groups")
    valid = usable("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    part = F.concat_ws("/", F.col("label").cast("string"), F.size("embedding").cast("string"))
    vector = F.transform("embedding", lambda x: x.cast("double") + 0.0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(valid, part).alias("part"), F.when(valid, vector).alias("vector"))
    known = rows.where("part IS NOT NULL").groupBy("part", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("extra"))
    known = written(known, f"{folder}/distinct")
    spread = known.repartitionByRange(max(1, known.count() // BLOCK), "part", "id").sortWithinPartitions("part", "id")
    blocks = written(packed_blocks(spread), f"{folder}/blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                r = batch.slice(row, 1).to_pylist()[0]
                a, b = (numbers(r[x + "vectors"], float, r[x + "size"]) for x in ("", "o_"))
                ids, others = (numbers(r[x + "ids"], np.int64, r[x + "size"])[:, 0] for x in ("", "o_"))
                copies, o_copies = (numbers(r[x + "extra"], np.int64, r[x + "size"])[:, 0] for x in ("", "o_"))
                same = r["block"] == r["o_block"]
                i, j = linked(a, b, cosine)
                if same:
                    i, j = i[i != j], j[i != j]
                own = np.zeros(len(a), np.int64)
                np.add.at(own, i, o_copies[j])
                theirs = np.zeros(len(b), np.int64)
                if not same:
                    np.add.at(theirs, j, copies[i])
                nodes, degrees = np.concatenate([ids, others]), np.concatenate([own, theirs])
                roots = nodes[_forest(len(nodes), i, j if same else j + len(a))]
                touched = degrees > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[touched]) for x in (nodes, roots, degrees)], ["a", "b", "n"])

    other = blocks.select("part", *[F.col(c).alias(f"o_{c}") for c in ("block", "size", "ids", "extra", "vectors")])
    links = written(blocks.join(other, "part").where("block <= o_block").mapInArrow(compare, "a long, b long, n long"), f"{folder}/links")
    reach = smallest_reachable(links.select("a", "b"))
    degrees = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    groups = known.join(degrees, "id", "left").join(reach, known.id == reach.node, "left").select(
        "part", "vector", (F.coalesce("n", F.lit(0)) + F.col("extra") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    named = rows.where("part IS NOT NULL").join(groups, ["part", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("part IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return named.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
