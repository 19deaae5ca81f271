"""Exact search for the largest inner products.

Vectors are compared in blocks of descending length. All are rotated so that the
first dimensions carry most of the corpus's energy (singular vectors of all
vectors); the product over these plus the Cauchy-Schwarz bound of the rest is an
upper bound of the score. A query skips every vector whose bound is below its
k-th best score so far. Blocks whose longest vector is too short for all queries
of a block are left out before any vectors are joined; the others are dealt out to
one task each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.components import written
from custodia.llm.vector_blocks import BLOCK, numbers, packed_blocks, usable
from custodia.session import ensure_python_stage, work_dir

#: Share of the dimensions whose products are formed first; vectors tested at a time.
LEADING, STEP = 0.5, 512
#: What rounding may take from a bound, as a share and at least.
SLACK = 1e-6
#: Above this size a sum of products might not be exact in double precision.
EXACT = 2.0 ** 52


def rotation(blocks: DataFrame) -> dict[str, np.ndarray]:
    """By part (vectors of one width), the singular vectors of all its vectors, strongest first."""
    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                m = numbers(r["vectors"], float, r["size"])
                totals[r["part"]] = totals.get(r["part"], 0) + m.T @ m
        for part, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([part] * total.size), pa.array(np.arange(total.size)), pa.array(total.ravel())],
                                             ["part", "cell", "value"])

    cells = blocks.select("part", "size", "vectors").mapInArrow(gram, "part string, cell long, value double").groupBy("part", "cell").agg(F.sum("value").alias("value"))
    by_part: dict[str, dict[int, float]] = {}
    for r in cells.collect():
        by_part.setdefault(r.part, {})[r.cell] = r.value
    out = {}
    for part, values in by_part.items():
        width = round(len(values) ** 0.5)
        out[part] = np.linalg.svd(np.array([values[i] for i in range(width * width)]).reshape(width, width))[0]
    return out


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int,
          least: np.ndarray) -> list[tuple[int, int, int]]:
    """Each query's k best of a block of descending length: (query id, vector id, score); ``least`` is what a score must reach."""
    lead = max(1, int(len(turn) * LEADING))
    q, v = queries @ turn, vectors @ turn
    q_rest, v_rest = np.linalg.norm(q[:, lead:], axis=1), np.linalg.norm(v[:, lead:], axis=1)
    q_norm, v_norm = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    exact = q_norm.max(initial=0) * v_norm.max(initial=0) < EXACT
    found: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    least = least.copy()
    for a in range(0, len(ids), STEP):
        b = min(a + STEP, len(ids))
        slack = SLACK * (1 + q_norm * v_norm[a])
        live = np.flatnonzero(q_norm * v_norm[a:b].max() + slack >= least)
        if not len(live):
            continue
        bound = q[live, :lead] @ v[a:b, :lead].T + q_rest[live, None] * v_rest[None, a:b] + slack[live, None]
        rows, columns = np.nonzero((bound >= least[live, None]) & (query_ids[live, None] != ids[None, a:b]))
        if exact:
            scores = np.einsum("ij,ij->i", queries[live[rows]], vectors[a + columns]).astype(np.int64).tolist()
        else:
            scores = [sum(int(x) * int(y) for x, y in zip(queries[live[r]], vectors[a + c])) for r, c in zip(rows, columns)]
        for row, start, end in zip(*_runs(rows)):
            own = found[live[row]]
            own += zip([-s for s in scores[start:end]], ids[a + columns[start:end]].tolist())
            own.sort()
            del own[k:]
            if len(own) == k:
                least[live[row]] = max(least[live[row]], -own[-1][0])
    return [(int(i), vec, -score) for i, own in zip(query_ids, found) for score, vec in own]


def _runs(rows: np.ndarray) -> tuple[list[int], list[int], list[int]]:
    """Values, starts and ends of the runs of equal numbers in a sorted array."""
    values, starts = np.unique(rows, return_index=True)
    return values.tolist(), starts.tolist(), [*starts[1:].tolist(), len(rows)]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products with all other vectors.

    ``vectors`` and ``queries`` hold vec_id and embedding; components count as
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score; equal
    scores are ranked by vec_id, and a row's own vec_id is left out. Vectors that
    are null, empty or hold null or non-finite numbers take no part, and vectors
    of other widths are never compared. A repeated row counts each time.
    """
    spark = vectors.sparkSession
    ensure_python_stage(spark)
    folder = work_dir(spark, "products")

    def whole(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        rows = df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        return rows.select("id", F.size("vector").cast("string").alias("part"), "vector",
                           F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x).alias("norm"), F.lit(0).cast("long").alias("extra"))

    corpus = whole(vectors)
    n = max(1, corpus.count() // BLOCK)
    ordered = corpus.repartitionByRange(n, "part", F.desc("norm"), "id").sortWithinPartitions("part", F.desc("norm"), "id")
    blocks = written(packed_blocks(ordered), f"{folder}/blocks")
    asked = whole(queries)
    asked = written(packed_blocks(asked.repartition(max(1, asked.count() // BLOCK), "id").sortWithinPartitions("part", "id")), f"{folder}/queries")
    turns = spark.sparkContext.broadcast(rotation(blocks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                wanted = numbers(r["q_vectors"], float, r["q_size"])
                rows = _best(wanted, numbers(r["q_ids"], np.int64, r["q_size"])[:, 0], numbers(r["vectors"], float, r["size"]),
                             numbers(r["ids"], np.int64, r["size"])[:, 0], turns.value[r["part"]], k, np.full(r["q_size"], -np.inf)
                             if r["least"] is None else np.frombuffer(r["least"], float))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ([], [], []))], ["query_id", "vec_id", "score"])

    found = "query_id long, vec_id long, score long"
    # The block of the longest vectors of each width gives every query a score to beat.
    first = blocks.groupBy("part").agg(F.min("block").alias("block"))
    seeds = blocks.join(F.broadcast(first), ["part", "block"], "left_semi")
    renamed = asked.select("part", F.col("block").alias("q_block"), F.col("size").alias("q_size"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    seeded = written(renamed.join(seeds, "part").withColumn("least", F.lit(None).cast("binary")).mapInArrow(search, found), f"{folder}/seeds")
    kth = seeded.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") == k)

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """By block of queries, the scores to beat and the length (reach) below which no vector beats any of them."""
        for batch in batches:
            known = [dict(zip(a or [], b or [])) for a, b in zip(batch.column("of").to_pylist(), batch.column("scores").to_pylist())]
            ids = [np.frombuffer(x, np.int64).tolist() for x in batch.column("q_ids").to_pylist()]
            least = [np.array([own.get(i, -np.inf) for i in block], float) for own, block in zip(known, ids)]
            norms = [np.linalg.norm(numbers(v.as_py(), float, len(block)), axis=1) for v, block in zip(batch.column("q_vectors"), ids)]
            reach = [float(np.where(n > 0, (a - SLACK) / np.where(n > 0, n * (1 + SLACK), 1), -np.inf).min()) for a, n in zip(least, norms)]
            yield pa.RecordBatch.from_arrays([batch.column("q_block"), pa.array([a.tobytes() for a in least], pa.binary()), pa.array(reach, pa.float64())],
                                             ["q_block", "least", "reach"])

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = [float(np.linalg.norm(numbers(v.as_py(), float, n.as_py()), axis=1).max()) for v, n in zip(batch.column("vectors"), batch.column("size"))]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), pa.array(longest, pa.float64())], ["part", "block", "longest"])

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([q_block] * len(own), pa.int64()), pa.array(own)], ["q_block", "query_id"])

    by_block = (renamed.select("q_block", "q_ids").mapInArrow(members, "q_block long, query_id long").join(kth, "query_id").groupBy("q_block")
                .agg(F.collect_list(F.struct("query_id", "least")).alias("known")).select("q_block", F.col("known.query_id").alias("of"), F.col("known.least").alias("scores")))
    least = written(renamed.select("q_block", "q_ids", "q_vectors").join(by_block, "q_block", "left").mapInArrow(thresholds, "q_block long, least binary, reach double"),
                    f"{folder}/least")
    others = blocks.join(F.broadcast(first), ["part", "block"], "left_anti")
    sizes = others.select("part", "block", "size", "vectors").mapInArrow(lengths, "part string, block long, longest double")
    pairs = renamed.select("part", "q_block").join(least.select("q_block", "reach"), "q_block").join(sizes, "part").where("longest >= reach").select("q_block", "block")
    # A number of partitions of its own keeps Spark from gathering these few but costly rows in one task.
    tasks = 2 * blocks.count() + 1
    dealt = pairs.join(renamed, "q_block").join(least.select("q_block", "least"), "q_block").repartition(tasks, "block")
    rest = dealt.join(others.drop("part").repartition(tasks, "block"), "block").mapInArrow(search, found)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return seeded.unionByName(rest).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
