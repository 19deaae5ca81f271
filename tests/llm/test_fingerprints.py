"""Weighted fingerprints and the search by Hamming radius, on small made-up texts and bits."""

import random

from pyspark.sql import functions as F

from custodia.llm import fingerprints


def bits(row):
    return (row["high"] % 2**64) << 64 | row["low"] % 2**64


def prints(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: bits(r) for r in fingerprints.fingerprints(table, "text", ["doc_id"]).collect()}


def test_bits_are_the_weighted_majority(spark):
    texts = ["one three three\tseventeen", "One  three THREE seventeen ", "a", "", None, " \n", "日本語 テキスト", "word " * 50_000]
    words = sorted({w for t in texts for w in (t or "").lower().split()})
    hashed = spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("low"), F.xxhash64(F.lit(1), "w").alias("high"))
    votes = {r.w: bits(r) for r in hashed.collect()}
    got = prints(spark, texts)
    for i, text in enumerate(texts):
        found = (text or "").lower().split()
        total = sum(map(len, found))
        want = sum(1 << b for b in range(128) if 2 * sum(len(w) for w in found if votes[w] >> b & 1) > total)
        assert got[i] == want
    assert got[0] == got[1] and got[3] == got[4] == got[5] == 0


def test_shared_wording_shows(spark):
    draw = random.Random(5)
    words = [["".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(400)] for _ in range(2)]
    got = prints(spark, [" ".join(words[0]), " ".join(words[0][:390]), " ".join(words[0][:200] + words[1][:200]), " ".join(words[1])])
    far = [(got[0] ^ got[i]).bit_count() for i in range(4)]
    assert far == sorted(far) and far[1] < 16 and 25 < far[2] < 60 and far[3] > 45


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(7)
    rows = [draw.getrandbits(128) for _ in range(30)]
    rows += [r ^ sum(1 << b for b in draw.sample(range(128), draw.randint(0, 6))) for r in rows * 5] + [0, 2**128 - 1, 1 << 127]
    signed = [tuple(x - 2**64 if x >> 63 else x for x in (r >> 64, r % 2**64)) for r in rows]
    table = spark.createDataFrame(signed * 2, "high long, low long")
    for radius, blocks in ((0, 1), (3, 4), (3, 5), (5, 7)):
        found = fingerprints.within_radius(table.limit(40), table, radius, blocks).collect()
        got = {((r.query_high, r.query_low), (r.high, r.low)): r.distance for r in found}
        want = {(signed[i], signed[j]): (rows[i] ^ rows[j]).bit_count() for i in range(40) for j in range(len(rows))}
        assert len(found) == len(got) and got == {k: d for k, d in want.items() if d <= radius}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    none = fingerprints.fingerprints(empty, "text", ["doc_id"])
    assert none.collect() == [] and fingerprints.within_radius(none, none).collect() == []
