"""Chunked previous-row lookups agree with a plain in-order scan, whatever the chunking."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from custodia.operators.sequence import PREV, LATER_MIN, change_rows, with_later_min, with_previous

SEQUENCES = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(["a", "b", None]), st.integers(1, 4)),
    min_size=1,
    max_size=40,
)


def _rows(seq):
    """(key, order, value, chunk) with chunks non-decreasing along order within each key."""
    out, chunk = [], {}
    for i, (key, value, step) in enumerate(seq, start=1):
        chunk[key] = chunk.get(key, 0) + (step // 3)
        out.append((key, i, value, chunk[key]))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(SEQUENCES, st.dictionaries(st.sampled_from(["k1", "k2"]), st.sampled_from(["a", "b"]), max_size=2))
def test_change_rows_matches_scan(spark, seq, seeds):
    rows = _rows(seq)
    df = spark.createDataFrame(rows, "key string, pos long, value string, chunk long")
    seed_df = spark.createDataFrame([(k, 0, v) for k, v in seeds.items()], "key string, pos long, value string")
    got = sorted(r["pos"] for r in change_rows(df, ["key"], "pos", ["value"], "chunk", seed_df).collect())
    expected, last = [], dict(seeds)
    for key, pos, value, _ in rows:
        if key not in last or last[key] != value:
            expected.append(pos)
        last[key] = value
    assert got == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(SEQUENCES)
def test_previous_and_later_min_match_scan(spark, seq):
    rows = _rows(seq)
    df = spark.createDataFrame(rows, "key string, pos long, value string, chunk long")
    prev = {r["pos"]: (r[PREV]["pos"] if r[PREV] else None) for r in with_previous(df, ["key"], "pos", [], "chunk").collect()}
    later = {r["pos"]: r[LATER_MIN] for r in with_later_min(df, ["key"], "pos", "pos", F.col("chunk")).collect()}
    for key, pos, _, _ in rows:
        before = [p for k, p, _, _ in rows if k == key and p < pos]
        after = [p for k, p, _, _ in rows if k == key and p > pos]
        assert prev[pos] == (max(before) if before else None)
        assert later[pos] == (min(after) if after else None)
