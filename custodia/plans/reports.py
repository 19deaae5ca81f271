"""Reports over the loaded history: current and past state, timelines, custody series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.ids import local_date
from custodia.operators import roster
from custodia.operators.histories import latest_rows
from custodia.operators.sequence import PREV, time_chunk, value_chunk, with_previous
from custodia.plans.context import Captures
from custodia.plans.rosters import AS_OF

# Local days that the archive covers.
FIRST_DAY, LAST_DAY = dt.date(2026, 3, 2), dt.date(2026, 4, 26)
# Default instant of the point-in-time view: noon UTC on 1 April 2026, inside the capture span.
STATE_INSTANT = dt.datetime(2026, 4, 1, 12, 0, tzinfo=dt.timezone.utc)

# Visits whose changes of one booking are numbered in one task.
POLL_RANGE = 1_000_000

# Latest value columns taken from each history, with their report names.
LATEST_VALUES = {
    "jail_location": {"location": "housing"},
    "visitation": {"visitation": "visitation"},
    "inmate_charges": {"statute": "statute"},
    "inmate_bond": {"amount": "bond_amount", "status": "bond_status"},
    "court_date": {"date": "court_day", "location": "court_location"},
}
VALUE_COLUMNS = [out for cols in LATEST_VALUES.values() for out in cols.values()]


def _latest_values(history_rows: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    out = ids
    for name, cols in LATEST_VALUES.items():
        latest = latest_rows(history_rows[name].select("poll_id", "inmate_id", *cols))
        out = out.join(latest.select("inmate_id", *[F.col(k).alias(v) for k, v in cols.items()]), on="inmate_id", how="left")
    return out


def booking_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Every registered booking with the latest value of each tracked attribute."""
    ctx = Captures(spark, root)
    rows = ctx.histories()
    last_visit = ctx.visits.groupBy("inmate_id").agg(F.max_by(F.struct("checked", "status"), F.col("poll_id")).alias("_v"))
    base = ctx.registered.drop("_created_at")
    out = _latest_values(rows, base).join(last_visit, on="inmate_id", how="left")
    return out.select(
        *base.columns, *VALUE_COLUMNS, F.col("_v")["checked"].alias("last_checked"), F.col("_v")["status"].alias("last_status")
    )


def state_as_of(spark: SparkSession, root: str, at: dt.datetime = STATE_INSTANT) -> DataFrame:
    """Each booking's recorded attributes and presence as they stood at ``at``."""
    ctx = Captures(spark, root)
    kept = roster.kept_visits(ctx.visits, at)
    kept_ids = kept.select("poll_id")
    rows = {name: df.join(kept_ids, on="poll_id", how="left_semi") for name, df in ctx.histories().items()}
    summary = roster.visit_summary(kept).select("inmate_id", F.col("all_present").alias("present"))
    out = _latest_values(rows, summary)
    return out.select("inmate_id", *VALUE_COLUMNS, "present")


def _visit_times(ctx: Captures) -> DataFrame:
    return ctx.visits.select("poll_id", "checked").dropDuplicates(["poll_id"])


def bond_change_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly captured bond rows with the time of the visit that recorded them."""
    ctx = Captures(spark, root)
    bonds = ctx.history("inmate_bond")
    out = bonds.join(_visit_times(ctx), on="poll_id", how="left")
    return out.select("inmate_id", "poll_id", F.col("checked").alias("changed_at"), "amount", "status")


def booking_change_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded change across the five histories, numbered per booking."""
    ctx = Captures(spark, root)
    parts = [df.select(F.lit(name).alias("history"), "inmate_id", "poll_id") for name, df in ctx.histories().items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.join(_visit_times(ctx), on="poll_id", how="left")
    # Position among the booking's rows by (poll_id, history): rank inside a
    # range of poll_ids plus the sizes of the booking's earlier ranges.
    rows = rows.withColumn("_chunk", value_chunk(F.col("poll_id"), POLL_RANGE))
    inner = F.row_number().over(Window.partitionBy("inmate_id", "_chunk").orderBy("poll_id", "history"))
    sizes = rows.groupBy("inmate_id", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "inmate_id",
        "_chunk",
        F.coalesce(
            F.sum("_n").over(Window.partitionBy("inmate_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = rows.withColumn("_inner", inner).join(offsets, on=["inmate_id", "_chunk"], how="left")
    return out.select("history", "inmate_id", "poll_id", "checked", (F.col("_offset") + F.col("_inner")).cast("long").alias("step"))


def custody_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per booking: first seen, last seen present, first found absent, visit counts.

    "Last present" needs each visit compared with its booking's first absence.
    That per-booking value is attached to a small table of (booking, hour)
    chunks, and visits join it on (booking, hour), so a booking with very many
    visits is spread over its hours instead of one task; the comparison itself
    is on poll_id, so it is exact whatever the chunking.
    """
    return spans_of(Captures(spark, root).visits)


def spans_of(visits: DataFrame) -> DataFrame:
    """:func:`custody_spans` of given visits."""
    visits = visits.withColumn("_chunk", time_chunk(F.col("checked")))
    c = F.col
    per = visits.groupBy("inmate_id").agg(
        F.min("checked").alias("first_seen"),
        F.min(F.when(c("status") == 500, c("poll_id"))).alias("_first_absent_id"),
        F.min_by(c("checked"), F.when(c("status") == 500, c("poll_id"))).alias("first_absent"),
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(c("status") == 200, 1)).alias("present_visits"),
    )
    chunks = visits.select("inmate_id", "_chunk").distinct()
    cutoffs = chunks.join(per.select("inmate_id", "_first_absent_id"), on="inmate_id", how="inner")
    present = visits.where(c("status") == 200).join(cutoffs, on=["inmate_id", "_chunk"], how="inner")
    before = present.where(c("_first_absent_id").isNull() | (c("poll_id") < c("_first_absent_id")))
    last = before.groupBy("inmate_id").agg(F.max("checked").alias("last_present"))
    out = per.join(last, on="inmate_id", how="left")
    return out.select("inmate_id", "first_seen", "last_present", "first_absent", "visits", "present_visits")


def daily_active_counts(spark: SparkSession, root: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Active roster size at the end of each local day of the span, and new bookings per day.

    A booking is active at the end of day D when its first visit is on or
    before D and its first absence (if any) after D; counting +1 on the first
    visit's day and -1 on the first absence's day, a running sum over the few
    distinct days gives every day's count at once.
    """
    ctx = Captures(spark, root, materialize=False)
    c = F.col
    per = ctx.visits.groupBy("inmate_id").agg(
        F.min("checked").alias("_first"), F.min(F.when(c("status") == 500, c("checked"))).alias("_absent")
    )
    starts = per.select(local_date(c("_first")).alias("day"), F.lit(1).alias("_d"), F.lit(1).alias("_new"))
    ends = per.where(c("_absent").isNotNull()).select(local_date(c("_absent")).alias("day"), F.lit(-1).alias("_d"), F.lit(0).alias("_new"))
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    events = starts.unionByName(ends).groupBy("day").agg(F.sum("_d").alias("_d"), F.sum("_new").alias("_new"))
    series = events.unionByName(days.select("day", F.lit(0).cast("long").alias("_d"), F.lit(0).cast("long").alias("_new")))
    series = series.groupBy("day").agg(F.sum("_d").alias("_d"), F.sum("_new").alias("_new"))
    running = F.sum("_d").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    out = series.select("day", running.alias("active"), "_new").join(days, on="day", how="left_semi")
    return out.select("day", c("active").cast("long").alias("active"), c("_new").cast("long").alias("new_bookings"))


def court_calendar(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Upcoming court appearances of active bookings at ``as_of``."""
    ctx = Captures(spark, root)
    at = as_of
    kept = roster.kept_visits(ctx.visits, at)
    active = roster.active_roster(ctx.visits, at).select("inmate_id")
    rows = ctx.history("court_date").join(kept.select("poll_id"), on="poll_id", how="left_semi")
    latest = latest_rows(rows).join(active, on="inmate_id", how="left_semi")
    today = local_date(F.lit(at))
    return latest.where(F.col("date") >= today).select("inmate_id", "date", "location")


def reject_rates_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Present and rejected pages per local day and source."""
    parsed = Captures(spark, root, materialize=False).parsed.where(F.col("http_status") == 200)
    out = parsed.groupBy(local_date(F.col("fetched_at")).alias("day"), "source").agg(
        F.count(F.lit(1)).alias("pages"), F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects")
    )
    return out.withColumn("reject_share", F.col("rejects").cast("double") / F.col("pages"))


def visit_cadence(spark: SparkSession, root: str) -> DataFrame:
    """How often each booking page is polled, and the longest gap between polls."""
    caps = Captures(spark, root).captures.where((F.col("source") == "poll") & F.col("http_status").isin(200, 500))
    rows = caps.select("requested_id", "fetch_id", "fetched_at")
    prev = with_previous(rows, ["requested_id"], "fetch_id", ["fetched_at"], time_chunk(F.col("fetched_at")))
    gap = F.floor((F.unix_micros("fetched_at") - F.unix_micros(F.col(PREV)["fetched_at"])) / F.lit(1_000_000))
    per = prev.groupBy("requested_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.max(gap).cast("long").alias("max_gap_seconds"),
    )
    span = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(1_000_000.0)
    mean = F.when(F.col("polls") > 1, span / (F.col("polls") - 1))
    return per.select("requested_id", "polls", "first_at", "last_at", "max_gap_seconds", mean.alias("mean_gap_seconds"))


# Equivalent SQL (DuckDB, tables as views, used by the tests) for the poll cadence report.
VISIT_CADENCE_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, requested_id, fetched_at FROM fetches
           WHERE source = 'poll' AND http_status IN (200, 500)),
g AS (SELECT *, lag(fetched_at) OVER (PARTITION BY requested_id ORDER BY fetch_id) AS prev FROM c)
SELECT requested_id, count(*) AS polls, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       CAST(max(floor((epoch_us(fetched_at) - epoch_us(prev)) / 1000000.0)) AS BIGINT) AS max_gap_seconds,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000.0 / (count(*) - 1) END
         AS mean_gap_seconds
FROM g GROUP BY requested_id
"""
