"""Merkle manifests on small made-up tables, against a plain recursion."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from custodia.llm import merkle

COLUMNS = ("doc_id", "lang", "text")
SCHEMA = "doc_id long, lang string, text string, place int, node string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes, fan_out):
    """The top node of a tree, and for each leaf the siblings on the way up."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i:i + fan_out] for i in range(0, len(nodes), fan_out)]
    top, above = tree([digest("".join(run)) for run in runs], fan_out)
    return top, ["".join(run[:i] + run[i + 1:]) + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def expected(rows, fan_out):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[1], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    order = {x: sorted(by_lang[x], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for x in langs}
    trees = {x: tree([leaf(r) for r in order[x]], fan_out) for x in langs}
    root, upper = tree([trees[x][0] for x in langs], fan_out)
    return sorted((str(r[0]), leaf(r), trees[x][0], root, digest(below + above))
                  for x, above in zip(langs, upper) for r, below in zip(order[x], trees[x][1]))


def proofs(spark, rows, **options):
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(5)
    return merkle.inclusion_proofs(table, "lang", "doc_id", merkle.row_hash(*map(F.col, COLUMNS)), [F.col("doc_id")], **options)


ODD = [(None, None, None), (5, None, ""), (5, None, ""), (6, None, "é"), (7, "", "x"), (8, "zh", "日本"), (9, "éa", "a"), (9, "éa", "b")]


@pytest.mark.parametrize("fan_out, span", [(2, 2), (2, 10), (3, 1)])
def test_proofs_equal_plain_recursion(spark, fan_out, span):
    rows = ODD + [(i * 7 % 131, "en", "text " * (i % 5)) for i in range(131)]
    got = proofs(spark, rows, fan_out=fan_out, span=span)
    joined = merkle.digest(merkle.siblings(F.col("proof")))
    found = got.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "leaf", "subroot", "root", joined).collect()
    assert sorted(map(tuple, found)) == expected(rows, fan_out)
    wrong = F.translate("leaf", "0123456789", "1234567890")
    folds = got.select((merkle.folded(F.col("leaf"), F.col("proof")) == F.col("root")).alias("right"),
                       (merkle.folded(wrong, F.col("proof")) == F.col("root")).alias("wrong")).distinct().collect()
    assert [tuple(r) for r in folds] == [(True, False)]


def test_one_row_is_its_own_root(spark):
    row = proofs(spark, [(1, "en", "a")]).first()
    assert row.leaf == row.subroot == row.root and row.proof == []


def test_single_rows_of_several_groups(spark):
    rows = [(1, "en", "a"), (2, "de", "b"), (3, None, "c")]
    got = proofs(spark, rows).withColumn("siblings", merkle.digest(merkle.siblings(F.col("proof")))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.siblings) for r in got) == expected(rows, 2)


def test_empty_table(spark):
    assert proofs(spark, []).collect() == []
