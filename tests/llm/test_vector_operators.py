"""Vector operators on small made-up tables, against brute force."""

import math

import numpy as np
import pytest

from custodia.llm import vector_blocks, vector_groups, vector_topk


@pytest.fixture(scope="module")
def rows():
    random = np.random.RandomState(3)
    base = random.standard_normal((120, 16))
    near = base[:60] + random.standard_normal((60, 16)) * 0.03
    out = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, near, base[:20], base[:1].repeat(40, 0)]))]
    odd = [None, [], [None] * 16, [math.nan] * 16, [math.inf] * 16, [0.0] * 16]
    return [*out, *[(1000 + i, v, 0) for i, v in enumerate(odd)], (1010, base[0].tolist(), None)]


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]


@pytest.mark.parametrize("block", [2048, 16])
def test_top_products_equal_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(vector_topk, "BLOCK", block)
    monkeypatch.setattr(vector_blocks, "BLOCK", block)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {tuple(r) for r in vector_topk.top_products(table, table.where("vec_id % 50 = 0")).collect()}
    scaled = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in usable(rows)}
    want = set()
    for q in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert got == want


def test_vector_groups_equal_brute_force(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    vectors = [(i, np.array(v), label) for i, v, label in usable(rows) if label is not None and any(v)]
    links, root = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    pairs = [(a, b) for a, x, la in vectors for b, y, lb in vectors if a != b and la == lb and x @ y >= 0.98 * np.linalg.norm(x) * np.linalg.norm(y)]
    for a, _ in pairs:
        links[a] += 1
    for _ in range(20):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups.near_vector_groups(table).collect()}
    assert got == {i: (links[i], root[i], root[i] == i) for i in links}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_topk.top_products(empty, empty).collect() == []
    assert vector_groups.near_vector_groups(empty).collect() == []
