"""Jobs that need histories and visits parse the archived pages once for both."""

import pytest

from custodia.operators import parse
from custodia.plans import custody, reports


@pytest.mark.parametrize("job", [reports.booking_current_state, custody.first_bond_by_offense, custody.booking_periods])
def test_pages_are_parsed_once(spark, data_dir, monkeypatch, job):
    calls, parse_captures = [], parse.parse_captures
    monkeypatch.setattr(parse, "parse_captures", lambda fetches: calls.append(1) or parse_captures(fetches))
    job(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1
