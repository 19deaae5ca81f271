"""The distributed load appends exactly the rows a row-by-row replay appends."""

import os

import duckdb
import pytest

import brute
from custodia.plans.context import Captures
from custodia.plans.loads import load_rows
from custodia.sources.store import STORE_TABLES

KEYS = {
    "inmate": ("inmate_id",),
    "poll": ("poll_id", "inmate_id", "status"),
    "rejects": ("fetch_id",),
    "court_date": ("poll_id", "inmate_id"),
    "inmate_bond": ("poll_id", "inmate_id", "amount", "status"),
    "inmate_charges": ("poll_id", "inmate_id", "statute", "description"),
    "jail_location": ("poll_id", "inmate_id", "location"),
    "visitation": ("poll_id", "inmate_id", "visitation"),
}


def _rows(root, name):
    con = duckdb.connect()
    rel = con.execute(f"SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    cols = [d[0] for d in rel.description]
    return [dict(zip(cols, r)) for r in rel.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_load_equals_replay(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    captures = {r["fetch_id"]: r for r in _rows(root, "fetches")}.values()
    stored = {name: _rows(root, name) for name in ("inmate", "inmate_bond", "inmate_charges", "court_date", "jail_location", "visitation")}
    expected = brute.load(list(captures), stored)
    ctx = Captures(spark, root)
    state = {name: ctx.stored(name) if name in ctx.store else spark.createDataFrame([], STORE_TABLES[name]) for name in STORE_TABLES}
    got = load_rows(ctx.parsed, state)
    for name, key in KEYS.items():
        spark_side = sorted(tuple(r[k] for k in key) for r in got[name].select(*key).collect())
        replay = sorted(tuple(r[k] for k in key) for r in expected[name])
        assert spark_side == replay, name
