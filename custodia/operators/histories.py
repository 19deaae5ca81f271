"""Change-only histories of the five tracked attributes.

Each history stores a row for an observation only when the page says something
about the attribute (it *qualifies*) and the value differs from the booking's
previous qualifying value; the first qualifying observation of a booking is
compared with the booking's latest stored row (its *seed*). Observations at or
below the seed's ``poll_id`` are ignored. Court dates differ: a (date,
location) pair is new only if the booking never had it stored.

Comparing each observation with the previous *qualifying* observation is the
same as comparing it with the latest stored row, because every qualifying
observation is either stored or equal to the latest stored row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import text as txt
from custodia.operators.sequence import HOUR_SECONDS, change_rows, time_chunk
from custodia.session import materialized

# Visiting text that starts with this is a placeholder and says nothing.
VISIT_PLACEHOLDER = "Call for Visit Info"


def qualifies(attribute: str) -> Column:
    """Whether an observation says anything about ``attribute``."""
    c = F.col
    if attribute == "charges":
        return F.size(c("charges")) > 0
    if attribute == "bond":
        return (c("bail_amount").isNotNull() & (c("bail_amount") != 0)) | c("bail_status").isNotNull()
    if attribute == "court":
        return c("next_court_date").isNotNull()
    if attribute == "visitation":
        return ~c("visiting_information").startswith(VISIT_PLACEHOLDER)
    if attribute == "housing":
        return c("housing_location") != ""
    raise ValueError(attribute)


ATTRIBUTES = ("charges", "bond", "court", "visitation", "housing")


def qualifying_observations(observations: DataFrame) -> DataFrame:
    """One row per observation and attribute it says something about."""
    tags = F.array(*[F.when(qualifies(a), F.lit(a)) for a in ATTRIBUTES])
    return observations.select(
        "poll_id", "inmate_id", F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("attribute")
    )


def latest_rows(history: DataFrame) -> DataFrame:
    """Each booking's stored row with the greatest poll_id (a map-side aggregate)."""
    cols = history.columns
    latest = history.groupBy("inmate_id").agg(F.max_by(F.struct(*cols), F.col("poll_id")).alias("_row"))
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


TIME_CHUNK = "_time"

# The four histories kept by comparing with the previous value: for each, the
# attribute that qualifies an observation, the stored columns in order, the
# observation expressions that fill them, and how many leading columns are
# compared (the rest are carried along).
SEQUENCED = {
    "inmate_charges": ("charges", ("statute", "description"), 1),
    "inmate_bond": ("bond", ("amount", "status"), 2),
    "visitation": ("visitation", ("visitation",), 1),
    "jail_location": ("housing", ("location",), 1),
}


def _observed_values(name: str) -> list[Column]:
    c = F.col
    if name == "inmate_charges":
        return [txt.statute(c("charges")), txt.description(c("charges"))]
    if name == "inmate_bond":
        return [c("bail_amount").cast("string"), c("bail_status")]
    if name == "visitation":
        return [c("visiting_information")]
    return [c("housing_location")]


def _stored_values(name: str, table: DataFrame) -> DataFrame:
    """A stored history as (history, inmate_id, poll_id, v1, v2, carry)."""
    cols = SEQUENCED[name][1]
    vals = [F.col(k).cast("string") for k in cols]
    compared = SEQUENCED[name][2]
    v = (vals[:compared] + [F.lit(None).cast("string")] * 2)[:2]
    carry = vals[compared] if len(vals) > compared else F.lit(None).cast("string")
    return table.select(
        F.lit(name).alias("history"), "inmate_id", "poll_id", v[0].alias("v1"), v[1].alias("v2"), carry.alias("carry")
    )


def sequenced_histories(
    observations: DataFrame,
    stored: dict[str, DataFrame | None],
    names=tuple(SEQUENCED),
    chunk_seconds: int = HOUR_SECONDS,
) -> dict[str, DataFrame]:
    """New rows of the value-compared histories, all in one pass.

    Each observation becomes one row per history it qualifies for, as
    (history, booking, poll_id, compared values, carried value); these are
    shuffled once by (history, booking, capture-hour chunk), and one change
    detection seeded by the latest stored row of each history and booking
    serves all of them. Its few rows are written before they are told apart by
    history, so it runs once. A booking polled all day long is spread over as
    many tasks as it has chunks.
    """
    c = F.col
    entries = []
    for name in names:
        attribute, cols, compared = SEQUENCED[name]
        vals = _observed_values(name)
        v = (vals[:compared] + [F.lit(None).cast("string")] * 2)[:2]
        carry = vals[compared] if len(vals) > compared else F.lit(None).cast("string")
        entries.append(
            F.when(qualifies(attribute), F.struct(F.lit(name).alias("history"), v[0].alias("v1"), v[1].alias("v2"), carry.alias("carry")))
        )
    rows = observations.select(
        "poll_id", "inmate_id", time_chunk(c("checked"), chunk_seconds).alias(TIME_CHUNK),
        F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_e"),
    ).select("poll_id", "inmate_id", TIME_CHUNK, "_e.history", "_e.v1", "_e.v2", "_e.carry")
    rows = rows.repartition("history", "inmate_id", TIME_CHUNK)
    seeds = None
    tables = [_stored_values(n, stored[n]) for n in names if stored.get(n) is not None]
    if tables:
        union = tables[0]
        for t in tables[1:]:
            union = union.unionByName(t)
        latest = union.groupBy("history", "inmate_id").agg(
            F.max_by(F.struct("poll_id", "v1", "v2"), c("poll_id")).alias("_row")
        )
        seeds = latest.select("history", "inmate_id", "_row.poll_id", "_row.v1", "_row.v2")
    changed = change_rows(rows, ["history", "inmate_id"], "poll_id", ["v1", "v2"], TIME_CHUNK, seeds)
    if len(names) > 1:
        # Split by history before this point, each part would repeat the whole detection.
        changed = materialized(changed, "changes")
    out = {}
    for name in names:
        part = changed.where(c("history") == name)
        cols, compared = SEQUENCED[name][1], SEQUENCED[name][2]
        values = [c("v1"), c("v2")][:compared] + ([c("carry")] if len(cols) > compared else [])
        schema_types = {"amount": "decimal(18,2)"}
        out[name] = part.select(
            "poll_id", "inmate_id", *[v.cast(schema_types.get(k, "string")).alias(k) for k, v in zip(cols, values)]
        )
    return out


def charge_history(observations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New ``inmate_charges`` rows: the first charge, stored when the statute changes."""
    return sequenced_histories(observations, {"inmate_charges": stored}, ("inmate_charges",))["inmate_charges"]


def bond_history(observations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New ``inmate_bond`` rows: amount or no-bond status, one shared sequence."""
    return sequenced_histories(observations, {"inmate_bond": stored}, ("inmate_bond",))["inmate_bond"]


def visitation_history(observations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New ``visitation`` rows, ignoring the placeholder but keeping empty text."""
    return sequenced_histories(observations, {"visitation": stored}, ("visitation",))["visitation"]


def housing_history(observations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New ``jail_location`` rows, ignoring blank locations."""
    return sequenced_histories(observations, {"jail_location": stored}, ("jail_location",))["jail_location"]


def court_sightings(observations: DataFrame) -> DataFrame:
    """Each booking's distinct (date, location) pairs at the first poll_id showing them."""
    rows = observations.where(qualifies("court")).select(
        "poll_id", "inmate_id", F.col("next_court_date").alias("date"), F.col("courthouse_location").alias("location")
    )
    return rows.groupBy("inmate_id", "date", "location").agg(F.min("poll_id").alias("poll_id"))


def court_date_history(observations: DataFrame, stored: DataFrame | None) -> DataFrame:
    """New ``court_date`` rows: first sightings never stored for the booking."""
    first = court_sightings(observations)
    if stored is not None:
        first = first.join(
            stored.select("inmate_id", "date", "location"), on=["inmate_id", "date", "location"], how="left_anti"
        )
    return first.select("poll_id", "inmate_id", "date", "location")


def unseen_court_rows(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct (inmate_id, date, location) sightings that match no stored row."""
    return court_date_history(observations, stored).select("inmate_id", "date", "location")


HISTORY_BUILDERS = {
    "inmate_charges": charge_history,
    "inmate_bond": bond_history,
    "court_date": court_date_history,
    "visitation": visitation_history,
    "jail_location": housing_history,
}


def build_histories(observations: DataFrame, stored: dict[str, DataFrame | None]) -> dict[str, DataFrame]:
    """New rows of all five histories from one set of observations."""
    out = sequenced_histories(observations, stored)
    out["court_date"] = court_date_history(observations, stored.get("court_date"))
    return {name: out[name] for name in HISTORY_BUILDERS}


def all_histories(histories: dict[str, DataFrame]) -> DataFrame:
    """Which visits add a row to which history."""
    parts = [df.select(F.lit(name).alias("history"), "poll_id", "inmate_id") for name, df in histories.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
