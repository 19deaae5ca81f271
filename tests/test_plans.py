"""Plan checks: one Python stage, no cartesian products, no window over a whole booking."""

import os

from custodia.operators import histories as hist
from custodia.operators import parse
from custodia.plans import parsing
from custodia.plans.context import Captures


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_has_one_python_stage_and_prunes_columns(spark, data_dir):
    ctx = Captures(spark, os.path.join(data_dir, "sf0.001"), materialize=False)
    plan = _plan(parse.distinct_parsed(parse.parse_captures(ctx.fetches)))
    assert plan.count("ArrowEvalPython") == 1
    ids_plan = _plan(ctx.captures.select("fetch_id", "requested_id"))
    assert "html" not in ids_plan


def test_captures_are_read_once_each_without_moving_pages(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = parsing.read_captures(spark, root)
    assert "Exchange hashpartitioning" not in _plan(got)
    plain = Captures(spark, root).fetches.distinct()
    assert got.count() == plain.count() == got.select("fetch_id").distinct().count()
    assert got.exceptAll(plain).isEmpty()


def test_histories_window_on_booking_and_chunk(spark, data_dir):
    ctx = Captures(spark, os.path.join(data_dir, "sf0.001"))
    rows = hist.sequenced_histories(ctx.observations, {n: ctx.stored(n) for n in hist.SEQUENCED})
    for df in rows.values():
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        for line in plan.splitlines():
            if "Window [" in line and "lag(" in line:
                assert "_time" in line, line
