"""Merkle manifests of tables: one hash for a whole table, and a short proof for each of its rows.

Rows are the leaves of one tree for each group (for example a language); the
trees' top nodes, in the groups' order, are the leaves of one more tree, whose
top is the root. Every ``fan_out`` consecutive nodes are hashed into one.

Only every few levels are stored. The nodes between two stored levels belong to
aligned subtrees of at most ``fan_out ** span`` stored nodes. A subtree is small,
so one task makes it again from its stored nodes whenever proofs are read off,
and drops it afterwards: a table of n rows needs about n stored hashes, and no
task ever holds more than one subtree.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import written
from custodia.llm.positions import numbered
from custodia.session import ensure_python_stage, work_dir

NODE = "tree string, place long, size long, node string"
PROOF = "array<struct<left: string, right: string>>"
ARROW_PROOF = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def digest(text: Column) -> Column:
    """The hash of a text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def row_hash(*values: Column) -> Column:
    """A row's leaf: its values one after another, each led by its length in bytes and a colon; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: digest(F.concat(level["left"], node, level["right"])))


def siblings(proof: Column) -> Column:
    """All hashes of a proof in one text, from the leaf's own siblings up to those below the root."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _subtree(nodes: list[str], size: int, fan_out: int, span: int) -> tuple[list[list[str]], int]:
    """The levels from ``nodes`` up to the next stored one, and that one's size; ``size`` counts the whole tree's nodes."""
    levels = [nodes]
    while size > 1 and len(levels) <= span:
        nodes = [sha256("".join(nodes[i:i + fan_out]).encode()).hexdigest() for i in range(0, len(nodes), fan_out)]
        size = -(-size // fan_out)
        levels.append(nodes)
    return levels, size


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.combine_chunks().sort_by("place")


def _stored_levels(leaves: DataFrame, fan_out: int, span: int) -> list[DataFrame]:
    """``leaves`` (NODE and more) and the levels stored above them; the last has one node for each tree."""

    def top(rows: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        levels, size = _subtree(rows["node"].to_pylist(), rows["size"][0].as_py(), fan_out, span)
        place = rows["place"][0].as_py() // fan_out ** span
        return pa.table({"tree": rows["tree"][:1], "place": [place], "size": [size], "node": levels[-1]})

    levels, folder = [leaves], work_dir(leaves.sparkSession, "merkle")
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        below = levels[-1].select("tree", "place", "size", "node", F.floor(F.col("place") / fan_out ** span).alias("block"))
        levels.append(written(below.groupBy("tree", "block").applyInArrow(top, NODE), f"{folder}/{len(levels)}"))
    return levels


def _proofs(levels: list[DataFrame], tops: DataFrame, fan_out: int, span: int) -> DataFrame:
    """The lowest level's rows with their ``proof`` and their tree's ``top``, from those of the highest level's nodes."""

    def extend(rows: pa.Table, above: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        levels, _ = _subtree(rows["node"].to_pylist(), rows["size"][0].as_py(), fan_out, span)
        higher = above["proof"][0].as_py()
        left, right, ends = [], [], [0]
        for i in range(len(rows)):
            for nodes in levels[:-1]:
                first = i - i % fan_out
                left.append("".join(nodes[first:i]))
                right.append("".join(nodes[i + 1:first + fan_out]))
                i //= fan_out
            left += [level["left"] for level in higher]
            right += [level["right"] for level in higher]
            ends.append(len(left))
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        proof = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps).cast(ARROW_PROOF)
        top = pa.array([above["top"][0].as_py()] * len(rows), pa.string())
        return rows.drop_columns("block").append_column("proof", proof).append_column("top", top)

    for level in reversed(levels[:-1]):
        schema = level.schema.simpleString()[len("struct<"):-1]
        blocks = level.withColumn("block", F.floor(F.col("place") / fan_out ** span))
        tops = blocks.groupBy("tree", "block").cogroup(tops.groupBy("tree", "place")).applyInArrow(
            extend, f"{schema}, proof: {PROOF}, top: string")
    return tops


def inclusion_proofs(rows: DataFrame, group: str, order: str, leaf: Column, carried: Iterable[Column] = (),
                     fan_out: int = 2, span: int = 10) -> DataFrame:
    """A proof for each of ``rows`` that it belongs to the table.

    ``leaf`` is a row's hash, as by :func:`row_hash`. Trees are ordered by
    ``group`` in UTF-8 byte order, null first, and each tree's leaves by
    ``order``, null first, rows equal in it by ``leaf``. Returns the ``carried``
    columns with leaf, subroot (the top of the row's tree), root, and proof: for
    each level up to the root the hashes left and right of the row's node.
    A repeated row is one more leaf; a table without rows has no proofs.
    """
    spark = rows.sparkSession
    ensure_python_stage(spark)
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    hashed = rows.select(name.alias("tree"), leaf.alias("node"), F.struct(F.col(order).alias("_order"), *carried).alias("item"))
    hashed = written(hashed, work_dir(spark, "leaves")).withColumn("_key", F.col("item._order"))
    leaves = numbered(hashed, "tree", ["_key", "node"]).select("tree", "place", "size", "node", "item")
    trees = _stored_levels(leaves, fan_out, span)
    subroots = trees[-1].select("tree", "node")
    joint = numbered(subroots.select(F.lit("").alias("tree"), "node", F.col("tree").alias("item")), "tree", ["item"])
    upper = _stored_levels(joint.select("tree", "place", "size", "node", "item"), fan_out, span)
    root = (upper[-1].first() or {"node": None})["node"]
    nothing = F.array().cast(PROOF)
    joint_proofs = _proofs(upper, upper[-1].select("*", nothing.alias("proof"), F.col("node").alias("top")), fan_out, span)
    tops = joint_proofs.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("top"))
    if len(trees) == 1:
        proofs = trees[0].join(tops.drop("place"), "tree")
    else:
        proofs = _proofs(trees, tops, fan_out, span)
    names = [f.name for f in hashed.schema["item"].dataType.fields[1:]]
    return proofs.select(*[F.col("item")[n].alias(n) for n in names], F.col("node").alias("leaf"), F.col("top").alias("subroot"),
                         F.lit(root).alias("root"), "proof")
