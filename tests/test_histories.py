"""Change-only history laws on small, made-up observation sequences."""

import datetime as dt
from decimal import Decimal

from custodia.operators import histories as hist
from custodia.schemas import OBSERVATIONS, TABLE_SCHEMAS

T0 = dt.datetime(2026, 3, 2, 12, 0)


def obs(spark, rows):
    """Observations of one booking 'B1' with poll_id 1, 2, ... (fields given per row)."""
    out = []
    for i, fields in enumerate(rows, start=1):
        base = dict.fromkeys(OBSERVATIONS.fieldNames())
        base.update(
            poll_id=i, source="poll", checked=T0 + dt.timedelta(minutes=37 * i), inmate_id="B1",
            housing_location="", visiting_information="Call for Visit Info", charges=[],
        )
        base.update(fields)
        out.append(tuple(base[f] for f in OBSERVATIONS.fieldNames()))
    return spark.createDataFrame(out, OBSERVATIONS)


def ids(df):
    return sorted(r["poll_id"] for r in df.collect())


def stored(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def test_charges_compare_statute_only(spark):
    o = obs(spark, [{"charges": ["S1", "x"]}, {"charges": ["S1", "y"]}, {}, {"charges": ["S2", "y"]}, {"charges": ["S1", "x"]}])
    assert ids(hist.charge_history(o, None)) == [1, 4, 5]
    o = obs(spark, [{"charges": ["A"]}, {"charges": ["B"]}, {"charges": ["A"]}])
    rows = hist.charge_history(o, None).orderBy("poll_id").collect()
    assert [(r["statute"], r["description"]) for r in rows] == [("A", None), ("B", None), ("A", None)]


def test_bond_shares_one_sequence_and_ignores_zero(spark):
    nb = {"bail_status": "*NO BOND*"}
    amt = lambda a: {"bail_amount": Decimal(a)}
    o = obs(spark, [amt("5000"), amt("5000"), nb, nb, amt("5000"), amt("0"), amt("5000")])
    assert ids(hist.bond_history(o, None)) == [1, 3, 5]


def test_visitation_keeps_empty_text(spark):
    v = lambda t: {"visiting_information": t}
    o = obs(spark, [v("Mon"), v("Call for Visit Info 555"), v("Mon"), v(""), v("Mon")])
    assert ids(hist.visitation_history(o, None)) == [1, 4, 5]


def test_housing_ignores_blank_and_seeds(spark):
    h = lambda t: {"housing_location": t}
    o = obs(spark, [h("A"), h(""), h("A"), h("B"), h("A")])
    assert ids(hist.housing_history(o, None)) == [1, 4, 5]
    seed = stored(spark, "jail_location", [(0, "B1", "A")])
    o = obs(spark, [h("A"), h("B"), h("A")])
    assert ids(hist.housing_history(o, seed)) == [2, 3]
    late_seed = stored(spark, "jail_location", [(2, "B1", "B")])
    assert ids(hist.housing_history(o, late_seed)) == [3]


def test_court_dates_first_sighting_against_all_history(spark):
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 8)
    c = lambda d, loc: {"next_court_date": d, "courthouse_location": loc}
    o = obs(spark, [c(d1, "X"), c(d2, "X"), c(d1, "X"), c(d1, "Y"), c(None, "Y")])
    assert ids(hist.court_date_history(o, None)) == [1, 2, 4]
    seen = stored(spark, "court_date", [(0, "B1", d2, "X"), (-1, "B1", d1, "Y")])
    assert ids(hist.court_date_history(o, seen)) == [1]


def test_batches_equal_one_load_and_replay_adds_nothing(spark):
    h = lambda t: {"housing_location": t}
    values = ["A", "B", "B", "", "A", "C", "C", "A", "B", "B"]
    o = obs(spark, [h(v) for v in values])
    whole = ids(hist.housing_history(o, None))
    first = hist.housing_history(o.where("poll_id <= 4"), None)
    second = hist.housing_history(o.where("poll_id > 4"), first)
    assert sorted(ids(first) + ids(second)) == whole
    both = first.unionByName(second)
    assert ids(hist.housing_history(o, both)) == []


def test_hot_booking_spans_many_chunks(spark):
    """A booking observed every few minutes for days crosses many hour chunks."""
    rows = []
    for i in range(1, 801):
        rows.append({"checked": T0 + dt.timedelta(minutes=7 * i), "housing_location": f"L{(i // 3) % 4}"})
    o = obs(spark, rows)
    got = ids(hist.housing_history(o, None))
    expected, last = [], None
    for i in range(1, 801):
        v = f"L{(i // 3) % 4}"
        if v != last:
            expected.append(i)
            last = v
    assert got == expected


def test_duplicate_observations_count_once(spark):
    h = lambda t: {"housing_location": t}
    o = obs(spark, [h("A"), h("B"), h("A")])
    assert ids(hist.housing_history(o.unionByName(o), None)) == [1, 2, 3]
