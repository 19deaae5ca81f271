"""Weighted SimHash fingerprints of texts, and the search for all fingerprints within a Hamming radius.

Every word votes on 128 bits with a hash of its own: for the bits that are set,
against the others, with a weight of its length, since long words say more about
a text than short ones. A bit is set where the set side has over half the
weight, so texts that share much of their wording share most of their bits.

Votes are summed by Spark's own hash aggregation. Two bits share one sum, each
in half of a long, which holds because the words' lengths add up to less than
the greatest length of a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
HALF = 32
#: The lowest bit of each half of a long.
LANES = 1 << HALF | 1
WHITE_SPACE = r"[ \x09-\x0D]+"


def fingerprints(texts: DataFrame, text: str, key: Sequence[str]) -> DataFrame:
    """The fingerprint of each text as ``high`` and ``low`` longs, beside its ``key`` columns.

    ``key`` names texts: rows equal in it must hold the same text, and give one
    row. Words are divided by ASCII white space and compared in lower case. A
    null text and one without words have a fingerprint of zeros.
    """
    words = texts.select(*key, F.explode(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE_SPACE)).alias("_word"))
    votes = words.select(*key, F.length("_word").alias("_weight"), F.xxhash64("_word").alias("_low"),
                         F.xxhash64(F.lit(1), "_word").alias("_high"))
    for_bits = [F.sum(F.shiftright(half, bit).bitwiseAND(F.lit(LANES)) * F.col("_weight")).alias(f"{half}{bit}")
                for half in ("_high", "_low") for bit in range(HALF)]
    counted = votes.groupBy(*key).agg(F.sum("_weight").alias("_all"), *for_bits)

    def decided(half: str) -> Column:
        bits = [F.when(2 * votes > F.col("_all"), F.lit(1 << bit + shift if bit + shift < 63 else -1 << 63)).otherwise(F.lit(0))
                for bit in range(HALF)
                for shift, votes in ((0, F.col(f"{half}{bit}").bitwiseAND(F.lit((1 << HALF) - 1))),
                                     (HALF, F.shiftright(f"{half}{bit}", HALF)))]
        return reduce(Column.bitwiseOR, bits)

    return counted.select(*key, decided("_high").alias("high"), decided("_low").alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 lower-case hex digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(half), BITS // 8, "0") for half in (high, low)]))


def distance(a: tuple[Column, Column], b: tuple[Column, Column]) -> Column:
    """The number of bits in which two fingerprints, given as high and low, differ."""
    return F.bit_count(a[0].bitwiseXOR(b[0])) + F.bit_count(a[1].bitwiseXOR(b[1]))


def likeness(distance: Column) -> Column:
    """1 for equal fingerprints, about 0.5 for unrelated ones, 0 for opposite ones."""
    return 1 - distance / F.lit(float(BITS))


def _block_keys(blocks: int, agreeing: int) -> Column:
    """A fingerprint's key in each permuted table: the table's chosen blocks, moved to the front."""
    width = BITS // blocks
    bounds = [(i * width, BITS if i == blocks - 1 else (i + 1) * width) for i in range(blocks)]

    def masked(half: str, first: int, chosen: tuple[int, ...]) -> Column:
        mask = sum(1 << bit - first for i in chosen for bit in range(*bounds[i]) if first <= bit < first + 64)
        return F.col(half).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    tables = list(combinations(range(blocks), agreeing))
    return F.array(*[F.struct(F.lit(t).alias("table"), masked("low", 0, chosen).alias("low"), masked("high", 64, chosen).alias("high"))
                     for t, chosen in enumerate(tables)])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 4) -> DataFrame:
    """All pairs of a fingerprint of ``queries`` and one of ``prints`` (high, low) that differ in up to ``radius`` bits.

    Two such fingerprints agree in at least ``blocks - radius`` of their blocks.
    There is a table for each choice of so many blocks, keyed by them, and equal
    keys in any table are verified in full. Equal fingerprints count once on
    either side, so copies cost nothing. Returns query_high, query_low, high,
    low and distance.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("there must be more blocks than differing bits")
    keys = F.explode(_block_keys(blocks, blocks - radius)).alias("key")
    a = queries.select("high", "low").distinct().select("high", "low", keys).alias("a")
    b = prints.select("high", "low").distinct().select("high", "low", keys).alias("b")
    found = a.join(b, F.col("a.key") == F.col("b.key")).select(
        F.col("a.high").alias("query_high"), F.col("a.low").alias("query_low"), F.col("b.high"), F.col("b.low"))
    bits = distance((F.col("query_high"), F.col("query_low")), (F.col("high"), F.col("low")))
    return found.withColumn("distance", bits).where(F.col("distance") <= radius).distinct()
