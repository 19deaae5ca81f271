"""Previous-row lookups over per-booking sequences that stay balanced under skew.

A plain ``lag`` over ``Window.partitionBy(booking).orderBy(poll_id)`` puts every
row of a booking into one task; a booking polled all day long then holds a
large share of the data in a single partition. Instead each sequence is cut
into chunks (by default one hour of capture time) that must be monotone in the
order column:

1. ``lag`` inside each (key, chunk) window finds the previous row for all but
   the first row of a chunk;
2. each chunk's last row is aggregated (one row per key and chunk), and a
   window over those small rows finds the last row of the preceding chunk;
3. that carry is joined back on (key, chunk), which is also the partitioning
   of step 1, so the large side is not shuffled again.

Optional seeds (one row per key, for example the latest stored history row)
precede every chunk of their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"
PREV = "_prev"
SEED = "_seed"
# Chunk number reserved for seeds; lower than any real chunk.
SEED_CHUNK = -(2**63)
HOUR_SECONDS = 3600


def time_chunk(ts: Column, seconds: int = HOUR_SECONDS) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-long spans since the epoch."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def value_chunk(value: Column, width: int) -> Column:
    """Chunk number of an increasing integer: whole ``width``-long ranges."""
    return F.floor(value / F.lit(width)).cast("long")


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    values: Sequence[str],
    chunk: Column | str,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add ``_prev``, a struct of ``order`` and ``values`` of the row before each row.

    The first row of a key gets its seed (or NULL). With seeds, ``_seed`` holds
    the key's seed for every row (or NULL). ``chunk`` (an expression, or the
    name of an existing column) must not decrease along ``order`` within a key.
    Passing a column name lets inputs already partitioned by (key, chunk) skip
    the shuffle.
    """
    key = list(key)
    fields = [order, *values]
    if isinstance(chunk, str):
        rows, chunk_name = df, chunk
    else:
        rows, chunk_name = df.withColumn(CHUNK, chunk), CHUNK
    in_chunk = Window.partitionBy(*key, chunk_name).orderBy(order)
    rows = rows.withColumn(PREV, F.lag(F.struct(*fields)).over(in_chunk))

    tails = rows.groupBy(*key, chunk_name).agg(F.max_by(F.struct(*fields), F.col(order)).alias("_tail"))
    if seeds is not None:
        seed_rows = seeds.select(
            *key, F.lit(SEED_CHUNK).cast("long").alias(chunk_name), F.struct(*fields).alias("_tail")
        )
        tails = tails.unionByName(seed_rows)
    along = Window.partitionBy(*key).orderBy(chunk_name)
    carry = tails.withColumn("_carry", F.lag("_tail").over(along))
    carry_cols = [*key, chunk_name, "_carry"]
    if seeds is not None:
        whole = Window.partitionBy(*key)
        is_seed = F.col(chunk_name) == F.lit(SEED_CHUNK)
        carry = carry.withColumn(SEED, F.max(F.when(is_seed, F.col("_tail"))).over(whole)).where(~is_seed)
        carry_cols.append(SEED)
    out = rows.join(carry.select(*carry_cols), on=[*key, chunk_name], how="left")
    out = out.withColumn(PREV, F.coalesce(F.col(PREV), F.col("_carry"))).drop("_carry")
    return out.drop(CHUNK) if chunk_name == CHUNK else out


def change_rows(
    df: DataFrame,
    key: Sequence[str],
    order: str,
    compare: Sequence[str],
    chunk: Column | str,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Rows whose ``compare`` values differ (NULLs equal) from the previous row's.

    The first row of a key is compared with its seed and always kept without
    one. Rows at or below their seed's ``order`` are ignored, as is every
    repeated copy of a row. Returns ``df``'s columns.
    """
    base_cols = df.columns
    out = with_previous(df, key, order, compare, chunk, seeds)
    prev = F.col(PREV)
    if seeds is not None:
        seed = F.col(SEED)
        stale = prev.isNull() | (seed.isNotNull() & (prev[order] <= seed[order]))
        prev = F.when(stale, seed).otherwise(prev)
        fresh = seed.isNull() | (F.col(order) > seed[order])
    else:
        fresh = F.lit(True)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(prev[c])
    changed = prev.isNull() | ~same
    return out.where(fresh & changed).select(*base_cols)


LATER_MIN = "_later_min"


def with_later_min(df: DataFrame, key: Sequence[str], order: str, value: str, chunk: Column) -> DataFrame:
    """Add ``_later_min``, the least ``value`` among rows of the key with a greater ``order``.

    Chunked like :func:`with_previous`: a suffix minimum inside each chunk, and
    one over the per-chunk minima of the chunks after it.
    """
    key = list(key)
    rows = df.withColumn(CHUNK, chunk)
    after = Window.partitionBy(*key, CHUNK).orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    rows = rows.withColumn("_in_chunk", F.min(value).over(after))
    mins = rows.groupBy(*key, CHUNK).agg(F.min(value).alias("_chunk_min"))
    later_chunks = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(1, Window.unboundedFollowing)
    carry = mins.select(*key, CHUNK, F.min("_chunk_min").over(later_chunks).alias("_after_chunks"))
    out = rows.join(carry, on=[*key, CHUNK], how="left")
    later = F.least(F.col("_in_chunk"), F.col("_after_chunks"))
    return out.withColumn(LATER_MIN, later).drop("_in_chunk", "_after_chunks", CHUNK)


def with_position(df: DataFrame, key: Sequence[str], order: str, chunk: Column) -> DataFrame:
    """Add ``_position``, a row's place from 1 along ``order`` within its key, and ``_total``, the key's rows.

    Chunked like :func:`with_previous`: places inside each chunk, after the rows
    of the chunks before it.
    """
    key = list(key)
    inside = F.row_number().over(Window.partitionBy(*key, CHUNK).orderBy(order))
    rows = df.withColumn(CHUNK, chunk).withColumn("_inside", inside)
    sizes = rows.groupBy(*key, CHUNK).agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*key)
    earlier = F.sum("_n").over(whole.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(*key, CHUNK, F.coalesce(earlier, F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_total"))
    out = rows.join(sizes, on=[*key, CHUNK])
    return out.withColumn("_position", F.col("_before") + F.col("_inside")).drop("_before", "_inside", CHUNK)
