"""Periods, headcounts, stays, persons and first bonds on small made-up tables, against plain Python."""

import datetime as dt
import random
import statistics
from collections import Counter
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from custodia.operators import periods
from custodia.plans import custody
from custodia.schemas import STORED

START = dt.datetime(2026, 3, 6, 17, 40)
CHICAGO = ZoneInfo("America/Chicago")


@pytest.fixture(scope="module")
def made_up():
    """Visits of a few bookings across the change to daylight saving, and housing rows at some of them."""
    draw = random.Random(11)
    visits = [(i, f"2026-030{draw.randint(1, 4)}001", draw.choice([200] * 6 + [500]), START + dt.timedelta(minutes=97 * i)) for i in range(1, 90)]
    housing = [(i, b, draw.choice(["DIV1-A", "DIV1-B", "DIV2", "-X", "div2-"])) for i, b, s, _ in visits if s == 200 and draw.random() < 0.5]
    return visits, housing + [(5000, "2026-0301001", "DIV1-no visit")]


def expected_periods(visits, housing):
    times = {i: t for i, _, _, t in visits}
    out = []
    for i, booking, place in housing:
        if i in times:
            ends = [j for j, b, _ in housing if b == booking and j > i and j in times] + [j for j, b, s, _ in visits if b == booking and s == 500 and j > i]
            out.append(("jail_location", booking, i, place, times[i], times[min(ends)] if ends else None))
    return sorted(out, key=lambda r: r[2])


@pytest.fixture(scope="module")
def housed(spark, made_up):
    visits, housing = made_up
    tables = {"jail_location": spark.createDataFrame(housing, STORED["jail_location"])}
    return periods.booking_periods(tables, spark.createDataFrame(visits, STORED["poll"]))


def test_periods_end_with_the_next_row_or_absence(made_up, housed):
    assert sorted((tuple(r) for r in housed.collect()), key=lambda r: r[2]) == expected_periods(*made_up)


def test_bond_values_name_the_status_or_the_amount(spark):
    bonds = [(1, "a", Decimal("5000.00"), None), (4, "a", None, "*NO BOND*")]
    visits = [(i, "a", 500 if i == 6 else 200, START + dt.timedelta(hours=i)) for i in (1, 4, 6)]
    got = periods.booking_periods({"inmate_bond": spark.createDataFrame(bonds, STORED["inmate_bond"])}, spark.createDataFrame(visits, STORED["poll"]))
    times = [t for *_, t in visits]
    assert sorted(tuple(r)[2:] for r in got.collect()) == [(1, "5000.00", times[0], times[1]), (4, "*NO BOND*", times[1], times[2])]


def test_census_counts_open_periods_at_each_midnight(made_up, housed):
    first, last = dt.date(2026, 3, 7), dt.date(2026, 3, 14)
    want = Counter()
    for n in range((last - first).days + 1):
        midnight = dt.datetime.combine(first + dt.timedelta(days=n + 1), dt.time(), CHICAGO).astimezone(dt.timezone.utc).replace(tzinfo=None)
        instant = midnight - dt.timedelta(microseconds=1)
        for _, _, _, place, start, end in expected_periods(*made_up):
            if start <= instant and (end is None or end > instant):
                want[first + dt.timedelta(days=n), place.split("-")[0]] += 1
    got = periods.daily_census(housed, F.substring_index("value", "-", 1), first, last)
    assert {(r.day, r.division): r.bookings for r in got.collect()} == dict(want)


def test_survival_counts_open_stays_while_they_were_seen(spark):
    stays = spark.createDataFrame([("a", 0, True), ("b", 1, False), ("c", 2, True), ("d", 2, False)], "inmate_id string, days long, has_ended boolean")
    got = [tuple(r) for r in custody.survival(stays).orderBy("days").collect()]
    assert got == [(0, 4, 1, 0, 0.75), (1, 3, 0, 1, 0.75), (2, 2, 1, 1, 0.375)]


def test_persons_are_known_by_name_and_birth(spark):
    born, other = dt.date(1990, 1, 2), dt.date(1990, 1, 3)
    people = [("b3", "ÉVA  Díaz ", born, 9), ("b1", " éva\tdíaz", born, 1), ("b2", "Éva Díaz", born, 1), ("b4", "Eva Díaz", born, 2),
              ("b5", "Éva Díaz", other, 3), ("b6", None, born, 4), ("b7", None, born, 5), ("b8", "Éva Díaz", None, 6), ("b9", "ÉVA DÍAZ", born, 400)]
    table = spark.createDataFrame([(i, n, b, dt.date(2025, 1, 1) + dt.timedelta(days=d)) for i, n, b, d in people],
                                  "inmate_id string, name string, date_of_birth date, booked_date date")
    got = {r[0]: tuple(r)[1:] for r in custody.link_bookings(table).collect()}
    same = {"b1": (4, 1, None, None), "b2": (4, 2, "b1", 0), "b3": (4, 3, "b2", 8), "b9": (4, 4, "b3", 391)}
    assert got == same | {i: (1, 1, None, None) for i in ("b4", "b5", "b6", "b7", "b8")}


def test_first_bonds_have_exact_medians(spark):
    draw = random.Random(2)
    inmate = [(f"b{i}", draw.choice("XY")) for i in range(60)]
    charges = [(i * 10 + k, b, "s", draw.choice(["theft", None])) for i, (b, _) in enumerate(inmate[:55]) for k in (2, 1)]
    bonds = [(i * 10 + k, b, None if none else Decimal(draw.randint(1, 9) * 500), "*NO BOND*" if none else None)
             for i, (b, _) in enumerate(inmate[5:]) for k in (3, 1) for none in [draw.random() < 0.3]]
    groups = {}
    for booking, race in inmate:
        charge, bond = [min((r for r in rows if r[1] == booking), default=None, key=lambda r: r[0]) for rows in (charges, bonds)]
        if charge and bond:
            groups.setdefault((charge[3], race), []).append(bond)
    want = {k: (len(v), sum(b[3] is not None for b in v), statistics.median([float(b[2]) for b in v if b[2]]) if any(b[2] for b in v) else None)
            for k, v in groups.items()}
    got = custody.first_bonds(spark.createDataFrame(inmate, "inmate_id string, race string"), spark.createDataFrame(charges, STORED["inmate_charges"]),
                              spark.createDataFrame(bonds, STORED["inmate_bond"]))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got.collect()} == want
