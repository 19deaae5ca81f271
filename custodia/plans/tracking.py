"""Jobs that log visits, register bookings and build change-only histories.

Jobs that make new rows of a stored table append them to a store and return what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import histories as hist
from custodia.operators import visits as vis
from custodia.operators.sequence import PREV, change_rows, time_chunk, value_chunk, with_previous
from custodia.plans.context import Captures
from custodia.schemas import HISTORIES


def visit_log(spark: SparkSession, root: str) -> DataFrame:
    """One ordered visit per present or absent response."""
    ctx = Captures(spark, root, materialize=False)
    return ctx.appended({"poll": ctx.visit_log})["poll"]


def register_bookings(spark: SparkSession, root: str) -> DataFrame:
    """New bookings from their first intake observation; stored ones never change."""
    ctx = Captures(spark, root, materialize=False)
    return ctx.appended({"inmate": ctx.new_bookings})["inmate"]


def registration_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Intake pages that disagree with their booking's registered record."""
    ctx = Captures(spark, root)
    return vis.registration_conflicts(ctx.observations, ctx.registered)


def orphan_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits logged for booking numbers never registered."""
    ctx = Captures(spark, root)
    return vis.orphan_visits(ctx.visits, ctx.registered)


def qualifying_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each observation with each attribute it says something about."""
    return hist.qualifying_observations(Captures(spark, root, materialize=False).observations)


def latest_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per stored history and booking, the latest row's poll_id and the distinct row count."""
    ctx = Captures(spark, root)
    parts = []
    for name in HISTORIES:
        rows = ctx.stored(name).distinct()
        parts.append(
            rows.groupBy("inmate_id").agg(F.max("poll_id").alias("poll_id"), F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("history"), "inmate_id", "poll_id", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _history_job(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        ctx = Captures(spark, root)
        return ctx.appended({name: hist.HISTORY_BUILDERS[name](ctx.observations, ctx.stored(name))})[name]

    return job


charge_history = _history_job("inmate_charges")
charge_history.__doc__ = "New charge-history rows: the first charge, stored when the statute changes."
bond_history = _history_job("inmate_bond")
bond_history.__doc__ = "New bond-history rows: amount or no-bond status, stored when it changes."
visitation_history = _history_job("visitation")
visitation_history.__doc__ = "New visitation-history rows, ignoring the placeholder text."
housing_history = _history_job("jail_location")
housing_history.__doc__ = "New housing-location rows, ignoring blank locations."
court_date_history = _history_job("court_date")
court_date_history.__doc__ = "New court-date rows: first sightings never stored for the booking."


def all_histories(spark: SparkSession, root: str) -> DataFrame:
    """Which visits add a row to which of the five histories, from one parse."""
    ctx = Captures(spark, root)
    return hist.all_histories(ctx.appended(ctx.new_history_rows))


def unseen_rows(spark: SparkSession, root: str) -> DataFrame:
    """Court sightings matching no stored court_date row."""
    ctx = Captures(spark, root, materialize=False)
    return hist.unseen_court_rows(ctx.observations, ctx.stored("court_date"))


def presence_changes(spark: SparkSession, root: str) -> DataFrame:
    """Visits at which a booking's status differs from its previous visit."""
    visits = Captures(spark, root).visits
    out = change_rows(visits, ["inmate_id"], "poll_id", ["status"], time_chunk(F.col("checked")))
    return out.select("inmate_id", "poll_id", "status", "checked")


# poll_ids per chunk when auditing stored sequences (see operators.sequence).
AUDIT_CHUNK = 4096
# Compared value of each stored history, for the repeat audit.
AUDIT_COMPARE = {
    "inmate_charges": ["statute"],
    "inmate_bond": ["amount", "status"],
    "jail_location": ["location"],
    "visitation": ["visitation"],
}


def stored_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored history rows that are repeated or repeat the booking's previous value."""
    ctx = Captures(spark, root)
    parts = []
    for name in HISTORIES:
        stored = ctx.stored(name)
        cols = stored.columns
        collapsed = stored.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        if name == "court_date":
            first = collapsed.groupBy("inmate_id", "date", "location").agg(F.min("poll_id").alias("_first"))
            flagged = collapsed.join(first, on=["inmate_id", "date", "location"], how="left").withColumn(
                "same_as_previous", F.col("poll_id") > F.col("_first")
            )
        else:
            compare = AUDIT_COMPARE[name]
            prev = with_previous(collapsed, ["inmate_id"], "poll_id", compare, value_chunk(F.col("poll_id"), AUDIT_CHUNK))
            same = F.lit(True)
            for c in compare:
                same = same & F.col(c).eqNullSafe(F.col(PREV)[c])
            flagged = prev.withColumn("same_as_previous", F.col(PREV).isNotNull() & same)
        parts.append(
            flagged.where((F.col("copies") > 1) | F.col("same_as_previous")).select(
                F.lit(name).alias("history"), "poll_id", "inmate_id", "copies", "same_as_previous"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB, tables as views, used by the tests) for the stored-history summary.
LATEST_HISTORY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS history, inmate_id, max(poll_id) AS poll_id, count(*) AS row_count "
    f"FROM (SELECT DISTINCT * FROM {name}) GROUP BY inmate_id"
    for name in HISTORIES
)
