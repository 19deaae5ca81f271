"""Merging stored batches leaves every row as it was, and the newest batch replaceable."""

import datetime as dt
import uuid

import pytest

from custodia.schemas import STORED
from custodia.session import checkpoint_root
from custodia.sources.store import Store

NOON = dt.datetime(2026, 3, 5, 12)


def visits(spark, *ids):
    return spark.createDataFrame([(i, f"2026-0305{i:03d}", 200, NOON) for i in ids], STORED["poll"])


def contents(store):
    return sorted(tuple(r) for r in store.table("poll").collect())


@pytest.fixture()
def store(spark):
    store = Store(spark, f"{checkpoint_root(spark)}/test-merge-{uuid.uuid4().hex[:8]}")
    for batch, ids in (("b1", [1, 2, 2]), ("b2", [3]), ("b3", [4, 5])):
        store.write({"poll": visits(spark, *ids), "loaded": visits(spark, *ids).selectExpr("poll_id AS fetch_id")}, batch)
    hidden = spark.createDataFrame([("2026-0305001",)], "inmate_id string")
    store.write({"poll": visits(spark, 1, 1), "repaired": hidden}, "b3r")
    store.write({"poll": visits(spark, 6)}, "b4")
    # A batch that stopped midway must stay invisible.
    store.write({"poll": visits(spark, 9)}, "b5", ids=[])
    return store


def test_merge_changes_no_row_and_can_be_repeated(spark, store):
    before, files = contents(store), store.data_files()["poll"]
    assert len(before) == 8
    for _ in range(2):
        store.merge_batches()
        for view in (store, Store(spark, store.home)):
            assert contents(view) == before and view.completed() == ["b3r", "b4"]
            assert view.table("loaded").count() == 6
    assert store.data_files()["poll"] < files


def test_newest_batch_can_still_be_replaced_after_a_merge(spark, store):
    before = contents(store)
    store.merge_batches()
    store.write({"poll": visits(spark, 7, 8)}, "b4")
    assert contents(store) == [r for r in before if r[0] != 6] + sorted(tuple(r) for r in visits(spark, 7, 8).collect())


def test_merge_that_stops_midway_changes_nothing(spark, store, monkeypatch):
    before, files = contents(store), store.data_files()

    def stop(self, folder):
        raise RuntimeError("stopped on purpose before the switch")

    monkeypatch.setattr(Store, "_switch", stop)
    with pytest.raises(RuntimeError):
        store.merge_batches()
    again = Store(spark, store.home)
    assert contents(again) == before and again.data_files() == files


def test_repair_after_a_merge_hides_merged_rows(spark, store):
    store.merge_batches()
    hidden = spark.createDataFrame([("2026-0305002",)], "inmate_id string")
    store.write({"poll": visits(spark, 2), "repaired": hidden}, "b4r")
    assert [r[0] for r in contents(store)] == [1, 1, 2, 3, 4, 5, 6]
