"""Store batches are replaceable; loads are idempotent and split-invariant."""

import os
import uuid

from pyspark.sql import functions as F

from custodia.plans.context import Captures
from custodia.plans.loads import LOAD_TABLES, load_batch, load_into, repair_late
from custodia.session import checkpoint_root
from custodia.sources.store import Store


def _store(spark, base):
    return Store(spark, f"{checkpoint_root(spark)}/test-store-{uuid.uuid4().hex[:8]}", base=base)


def _appended(store):
    return {t: sorted(map(tuple, store.appended(t).collect())) for t in LOAD_TABLES}


def test_rerun_appends_nothing_and_rewrite_replaces(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    parsed = Captures(spark, root).parsed
    store = _store(spark, root)
    load_into(store, parsed, "b1")
    once = _appended(store)
    load_into(store, parsed, "b2")
    assert _appended(store) == once
    load_into(store, parsed, "b1")
    assert _appended(store) == once


def test_unmarked_batch_is_invisible(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    parsed = Captures(spark, root).parsed
    store = _store(spark, root)
    store.write({"poll": store.given("poll").limit(3)}, "b9", ids=[])
    assert store.appended("poll").count() == 0


def test_fetch_ordered_batches_equal_one_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    parsed = Captures(spark, root).parsed
    whole = _store(spark, root)
    load_into(whole, parsed, "b1")
    cut = parsed.approxQuantile("fetch_id", [0.5], 0.0)[0]
    split = _store(spark, root)
    load_into(split, parsed.where(F.col("fetch_id") <= cut), "b1")
    load_into(split, parsed.where(F.col("fetch_id") > cut), "b2")
    assert _appended(split) == _appended(whole)


def test_arrival_batches_with_repair_equal_one_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    parsed = Captures(spark, root).parsed
    whole = _store(spark, root)
    load_into(whole, parsed, "b1")
    late = _store(spark, root)
    # Deliver the newest half first, so the older half arrives late.
    cut = parsed.approxQuantile("fetch_id", [0.5], 0.0)[0]
    load_batch(late, parsed.where(F.col("fetch_id") > cut), "b1")
    load_batch(late, parsed.where(F.col("fetch_id") <= cut), "b2")
    assert late.appended("late").count() > 0
    repair_late(late, "b3")
    assert _appended(late) == _appended(whole)


def test_one_pass_incremental_equals_day_by_day(spark, data_dir):
    from custodia.plans.loads import incremental_load

    root = os.path.join(data_dir, "sf0.01")
    parsed = Captures(spark, root).parsed
    days = _store(spark, root)
    batches = incremental_load(days, parsed, through="2026-03-20", one_pass=False)
    once = _store(spark, root)
    assert incremental_load(once, parsed, through="2026-03-20") == batches
    tables = (*LOAD_TABLES, "late")
    per_batch = lambda s: sorted(map(tuple, s.counts(batches, tables).collect()))
    assert per_batch(once) == per_batch(days)
    for t in tables:
        assert sorted(map(tuple, once.appended(t).collect())) == sorted(map(tuple, days.appended(t).collect())), t


def test_only_disordered_bookings_are_loaded_in_turn(spark, data_dir):
    from custodia.plans.loads import disordered_bookings, incremental_load, mark_late_by_arrival, utc_date

    root = os.path.join(data_dir, "sf0.001")
    parsed = Captures(spark, root).parsed
    # Made up for the test: some polled pages show another booking's number and arrive two days later, out of that booking's order.
    busy = parsed.where("source = 'poll' AND inmate_id IS NOT NULL").groupBy("inmate_id").count().orderBy(F.desc("count"), "inmate_id").first()[0]
    shown = (F.col("source") == "poll") & (F.col("fetch_id") % 3 == 0) & F.col("inmate_id").isNotNull()
    parsed = parsed.withColumns({
        "inmate_id": F.when(shown, busy).otherwise(F.col("inmate_id")),
        "requested_id": F.when(shown, F.concat(F.lit("2026-0301"), "fetch_id")).otherwise(F.col("requested_id")),
        "archived_at": F.when(shown, F.col("archived_at") + F.expr("INTERVAL 2 DAYS")).otherwise(F.col("archived_at")),
    })
    through = "2026-03-05"
    dated = parsed.withColumn("_batch", utc_date(F.col("archived_at")).cast("string")).where(F.col("_batch") <= through)
    on_time = mark_late_by_arrival(dated, Captures(spark, root).stored("poll")).where("NOT _late")
    assert [r.inmate_id for r in disordered_bookings(on_time).collect()] == [busy]
    days, once = _store(spark, root), _store(spark, root)
    batches = incremental_load(days, parsed, through=through, one_pass=False)
    assert incremental_load(once, parsed, through=through) == batches
    for t in (*LOAD_TABLES, "late"):
        assert sorted(map(str, once.appended(t).collect())) == sorted(map(str, days.appended(t).collect())), t


def test_load_ignores_input_order_and_partitioning(spark, data_dir):
    from custodia.plans.loads import load_rows
    from custodia.sources.store import STORE_TABLES

    root = os.path.join(data_dir, "sf0.001")
    ctx = Captures(spark, root)
    state = {n: ctx.stored(n) if n in ctx.store else spark.createDataFrame([], STORE_TABLES[n]) for n in STORE_TABLES}
    parsed = ctx.parsed
    first = load_rows(parsed.repartition(3), state)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        second = load_rows(parsed.orderBy(F.col("fetch_id").desc()).repartition(7), state)
        for name in LOAD_TABLES:
            assert sorted(map(tuple, first[name].collect())) == sorted(map(tuple, second[name].collect())), name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
