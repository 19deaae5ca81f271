"""Jobs that make rows of stored tables write them, and return exactly what they made."""

import os

import pytest

from custodia.plans import parsing, tracking
from custodia.plans.context import Captures


@pytest.mark.parametrize("size, job, made", [
    ("sf0.001", tracking.visit_log, lambda ctx: ctx.visit_log),
    ("sf0.001", tracking.register_bookings, lambda ctx: ctx.new_bookings),
    ("sf0.001", tracking.bond_history, lambda ctx: ctx.new_history_rows["inmate_bond"]),
    ("sf0.001", parsing.parse_observations, lambda ctx: ctx.observations),
    ("sf0.01", parsing.parse_rejects, lambda ctx: ctx.rejects),
])
def test_returned_rows_are_those_written(spark, data_dir, size, job, made):
    root = os.path.join(data_dir, size)
    got, expected = job(spark, root), made(Captures(spark, root))
    assert got.columns == expected.columns and all("/run-" in path and root not in path for path in got.inputFiles())
    assert got.inputFiles() and got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()
