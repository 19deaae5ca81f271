"""Connected components of an undirected graph by alternating star contractions.

Each round replaces every node's links by links to the smallest node it knows;
after a number of rounds that grows with the logarithm of the graph's size, each
node is linked to its component's smallest node alone. Links stay distributed,
and each round is written to the shared work folder, so a lost executor costs at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import work_dir


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a Parquet table, which cuts its lineage."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _to_smallest(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = _to_smallest(both, both).where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from the larger to the smaller node."""
    joined = _to_smallest(links, links)
    near = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = joined.select("a", F.col("least").alias("b"))
    return near.unionByName(own).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b longs) but the components' smallest: node, component.

    A component is named by its smallest node. Links in either direction,
    repeated links and links to oneself are allowed.
    """
    folder = work_dir(links.sparkSession, "components")
    current = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    current = written(current, f"{folder}/0")
    state, done, round_ = None, current.isEmpty(), 0
    while not done:
        round_ += 1
        current = written(_small_star(_large_star(current)), f"{folder}/{round_}")
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        done = state == before
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
