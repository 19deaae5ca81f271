"""Visit log, first-write-wins registration and registration conflicts on made-up captures."""

import datetime as dt

from custodia.operators import parse
from custodia.operators.visits import register_bookings, registration_conflicts, visit_log
from custodia.schemas import INMATE, TYPED_CAPTURES

T0 = dt.datetime(2026, 3, 2, 12, 0)
DOB = dt.date(1990, 3, 5)


def captures(spark, rows):
    out = []
    for i, (source, status, requested, page_id, weight, reason) in enumerate(rows, start=1):
        r = dict.fromkeys(TYPED_CAPTURES.fieldNames())
        r.update(fetch_id=i, source=source, requested_id=requested, http_status=status,
                 fetched_at=T0 + dt.timedelta(hours=i), archived_at=T0 + dt.timedelta(hours=i))
        if status == 200:
            r.update(inmate_id=page_id, name="SAMPLE", date_of_birth=DOB, race="R", sex="S", height=71,
                     weight=weight, booked_date=dt.date(2026, 3, 2), housing_location="", visiting_information="",
                     charges=[], courthouse_location="", reason=reason)
        out.append(tuple(r[f] for f in TYPED_CAPTURES.fieldNames()))
    return spark.createDataFrame(out, TYPED_CAPTURES)


def test_visit_log_rules(spark):
    caps = captures(spark, [
        ("intake", 500, "B1", None, None, None),
        ("intake", 200, "B1", "B1", 180, None),
        ("poll", 503, "B1", None, None, None),
        ("poll", 200, "B1", "B1", None, "invalid birth date"),
        ("poll", 500, "B1", None, None, None),
        ("intake", 200, "B2", "B2", None, "intake page without weight"),
        ("poll", 200, "B1", "B9", None, None),
    ])
    got = sorted((r["poll_id"], r["inmate_id"], r["status"]) for r in visit_log(caps).collect())
    assert got == [(2, "B1", 200), (4, "B1", 200), (5, "B1", 500), (7, "B1", 200)]
    assert sorted(r["fetch_id"] for r in parse.rejects(caps).collect()) == [4, 6]


def test_first_write_wins_and_conflicts(spark):
    caps = captures(spark, [
        ("intake", 200, "B1", "B1", 180, None),
        ("intake", 200, "B1", "B1", 190, None),
        ("poll", 200, "B3", "B3", 150, None),
        ("intake", 200, "B2", "B2", 170, None),
    ])
    stored = spark.createDataFrame(
        [("B2", "SAMPLE", DOB, "R", "S", 71, 175, dt.date(2026, 3, 2), T0)], INMATE
    )
    obs = parse.observations(caps)
    new = {r["inmate_id"]: r["weight"] for r in register_bookings(obs, stored).collect()}
    assert new == {"B1": 180}
    registered = stored.unionByName(register_bookings(obs, stored))
    conflicts = {r["poll_id"]: r["differing"] for r in registration_conflicts(obs, registered).collect()}
    assert conflicts == {2: ["weight"], 4: ["weight"]}
