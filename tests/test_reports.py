"""Reports agree with the roster they summarize, on the sf0.01 tables."""

import datetime as dt
import os
from custodia.plans import reports
from custodia.plans.context import Captures


def test_timeline_steps_match_a_plain_window(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    root = os.path.join(data_dir, "sf0.01")
    got = reports.booking_change_timeline(spark, root)
    plain = got.withColumn(
        "expected", F.row_number().over(Window.partitionBy("inmate_id").orderBy("poll_id", "history"))
    )
    assert plain.where(F.col("step") != F.col("expected")).count() == 0
    assert got.count() > 0


def test_custody_spans_match_pandas(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    visits = Captures(spark, root).visits.toPandas()
    got = {r["inmate_id"]: r for r in reports.custody_spans(spark, root).collect()}
    assert set(got) == set(visits["inmate_id"])
    for booking, rows in visits.sort_values("poll_id").groupby("inmate_id"):
        absent = rows[rows["status"] == 500]
        cut = absent["poll_id"].iloc[0] if len(absent) else None
        present = rows[(rows["status"] == 200) & ((rows["poll_id"] < cut) if cut is not None else True)]
        r = got[booking]
        assert r["visits"] == len(rows) and r["present_visits"] == int((rows["status"] == 200).sum())
        assert r["first_seen"] == rows["checked"].min().to_pydatetime()
        expected_last = present["checked"].max().to_pydatetime() if len(present) else None
        assert r["last_present"] == expected_last
        expected_absent = absent["checked"].iloc[0].to_pydatetime() if len(absent) else None
        assert r["first_absent"] == expected_absent


def test_orphan_visits_match_a_plain_anti_join(spark, data_dir):
    from custodia.plans import tracking

    root = os.path.join(data_dir, "odd")
    ctx = Captures(spark, root)
    plain = ctx.visits.join(ctx.registered.select("inmate_id"), "inmate_id", "left_anti")
    got = tracking.orphan_visits(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.select(*got.columns).collect()))
