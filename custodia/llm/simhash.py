"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within ``distance`` bits are found by a generalised pigeonhole
principle. The 64 bits are split into m partitions, correlated bits together,
and each partition i gets a threshold t_i of its own; if the thresholds add up
to distance - m + 1, two fingerprints within the distance must be within t_i bits
in some partition i. Dynamic programming picks the thresholds with the fewest
expected candidates, from counts over all fingerprints. A partition searched
with threshold t is probed once for each choice of t of its bits to ignore, so
all probes are equality joins; the full distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import smallest_reachable, written
from custodia.session import ensure_python_stage, work_dir

BITS = 64
#: A probe's row costs about as much as comparing this many candidates.
PROBE_COST = 20
#: Bit counts of every byte value, by bit.
BYTE_BITS = np.array([[b >> k & 1 for k in range(8)] for b in range(256)])
PLACES = (1 << np.arange(BITS, dtype=np.uint64))


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are separated by ASCII white space and A-Z count as a-z. A text of
    fewer words than a shingle is one shingle; a text without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    width = min(shingle, len(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b - 1], seed) for a, b in zip(starts, starts[width:])])
    by_byte = np.frombuffer(hashes, np.uint8).reshape(-1, 8)[:, ::-1]
    ones = np.concatenate([np.bincount(by_byte[:, j], minlength=256) @ BYTE_BITS for j in range(8)])
    return int((PLACES * (2 * ones > len(by_byte))).sum(dtype=np.uint64).astype(np.int64))


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42, text: str = "text") -> Column:
    """A column with the fingerprints of ``docs``'s whole texts (null: 0)."""
    ensure_python_stage(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle, seed) for x in texts], dtype="int64")

    return simhash(F.col(text).cast("string"))


def _bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together, over a partition's fingerprints."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy().astype(np.uint64)
        bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices(total.shape)
    yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "n"])


def bit_groups(together: np.ndarray, rows: int, m: int) -> list[list[int]]:
    """m partitions of the bits, each grown from a free bit by the free bits most correlated with it."""
    share = together.diagonal() / rows
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / rows - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for g in range(m):
        size = -(-len(free) // (m - g))
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].mean(axis=0)))))
        groups.append(sorted(group))
    return groups


def thresholds(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds that add up to ``total`` at the lowest cost; costs[i][t + 1] is that of t, from -1 (not searched)."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(options, start=-1):
                if spent + t not in following or cost + more < following[spent + t][0]:
                    following[spent + t] = cost + more, [*chosen, t]
        best = following
    return best[total]


def _mask(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def probe_masks(prints: DataFrame, distance: int) -> list[int]:
    """Bit masks such that any two of ``prints`` (fp) within ``distance`` bits agree under one of them."""
    pairs = prints.select("fp").mapInArrow(_bit_pairs, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n").alias("n"))
    together = np.zeros((BITS, BITS))
    for r in pairs.collect():
        together[r.i, r.j] = r.n
    rows = max(1, prints.count())
    share = together.diagonal() / rows
    differ = 2 * share * (1 - share)
    odds = differ / (1 - differ)
    groupings = {m: bit_groups(together, rows, m) for m in range(2, distance + 2)}
    masks = [_mask(bits) for groups in groupings.values() for bits in groups]
    agreeing = (prints.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(mask)).alias("key"))
                                                  for i, mask in enumerate(masks)])).alias("p"))
                .groupBy("p").count().groupBy("p.i").agg(F.sum(F.col("count").cast("double") * F.col("count")).alias("n")))
    equal = iter([n for _, n in sorted((r.i, r.n) for r in agreeing.collect())] or [0.0] * len(masks))
    plans = []
    for m, groups in groupings.items():
        costs = []
        for bits in groups:
            same, options = next(equal), [0.0]
            for t in range(distance + 1):
                ways = comb(len(bits), t)
                options.append(ways * (same * (1 + odds[bits].mean()) ** t + PROBE_COST * rows))
            costs.append(options)
        cost, chosen = thresholds(costs, distance - m + 1)
        plans.append((cost, [(bits, t) for bits, t in zip(groups, chosen) if t >= 0]))
    _, searched = min(plans, key=lambda p: p[0])
    return [_mask([b for b in bits if b not in ignored]) for bits, t in searched for ignored in combinations(bits, t)]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints are within ``distance`` bits; ``prints`` (id, fp) has each fp once."""
    masks = probe_masks(prints, distance)
    probes = prints.select("id", "fp", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("mask", "bits")).select(
        "id", "fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    a, b = probes.alias("a"), probes.alias("b")
    near = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
    verified = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= distance
    return a.join(b, near & verified).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, seed: int = 42) -> DataFrame:
    """Groups documents (doc_id, text) linked by fingerprints at most ``distance`` bits apart.

    Returns doc_id, fp (the fingerprint as a signed long) and component_id, the
    smallest doc_id reachable over links. Documents with equal fingerprints are
    one node, so a group of copies costs no pairs. Null and empty texts have
    fingerprint 0 and are linked like any other; a repeated row gives a repeated
    result row; rows without a doc_id are left out.
    """
    folder = work_dir(docs.sparkSession, "simhash")
    prints = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), fingerprints(docs, shingle, seed).alias("fp"))
    prints = written(prints, f"{folder}/prints")
    nodes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), f"{folder}/nodes")
    reach = smallest_reachable(near_links(nodes, distance))
    named = nodes.join(reach, nodes.id == reach.node, "left").select("fp", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group; a repeated row stays once."""
    groups = near_duplicate_groups(docs, shingle, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
