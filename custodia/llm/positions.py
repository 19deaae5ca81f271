"""Places of rows within ordered groups, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.components import written
from custodia.session import work_dir


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, their place from 0 in their ``group`` (not null) by ``order``, and ``size``, its rows.

    Rows are dealt out by ranges of group and order, so a large group spreads
    over many tasks; each range counts its own rows, and a running total over
    the small table of ranges gives where each starts. Nulls come first; which
    of several rows equal in ``order`` comes first is left open.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    spread = written(spread.withColumn("_row", F.monotonically_increasing_id()), work_dir(rows.sparkSession, "places"))
    spread = spread.withColumn("_range", F.shiftright("_row", 33))
    ranges = spread.groupBy(group, "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(group, "_range", "_first", F.sum("_rows").over(whole).alias("size"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    placed = spread.join(starts, [group, "_range"])
    return placed.select(*rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "size")
