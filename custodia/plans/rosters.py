"""Jobs that select who is held, who to revisit first, and in which order.

``as_of`` defaults to the local midnight that closes the archive's last day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.operators import roster
from custodia.plans.context import Captures
from custodia.session import materialized, work_dir
from custodia.streaming.ingest import current_worklist, publish_worklist

#: The end of 26 April 2026 in Chicago.
AS_OF = dt.datetime(2026, 4, 27, 5, 0, tzinfo=dt.timezone.utc)


def _bonds(ctx: Captures) -> DataFrame:
    return ctx.history("inmate_bond")


def active_roster(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Bookings all of whose visits up to ``as_of`` returned the page."""
    ctx = Captures(spark, root, materialize=False)
    return roster.active_roster(ctx.visits, as_of)


def poll_bond_join(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per booking, visits joined with bond rows, aggregated on each side first."""
    ctx = Captures(spark, root)
    return roster.poll_bond_join(ctx.visits, _bonds(ctx), as_of)


def priority_cohort(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active bookings held only with no bond and first seen under a day ago."""
    ctx = Captures(spark, root)
    return roster.priority_cohort(ctx.visits, _bonds(ctx), as_of)


def regular_cohort(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active bookings not in the priority cohort."""
    ctx = Captures(spark, root)
    return roster.regular_cohort(roster.active_roster(ctx.visits, as_of), roster.priority_cohort(ctx.visits, _bonds(ctx), as_of))


def revisit_worklist(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Ranked revisit order alternating priority and regular bookings, written as a table of its own."""
    ctx = Captures(spark, root)
    priority = roster.priority_cohort(ctx.visits, _bonds(ctx), as_of)
    regular = roster.regular_cohort(roster.active_roster(ctx.visits, as_of), priority)
    return materialized(roster.revisit_worklist(priority, regular), "worklist")


#: When the default worklist to go on with was published, and when a restarted poller takes it up.
PUBLISHED_AT = dt.datetime(2026, 4, 20, 12, 0, tzinfo=dt.timezone.utc)
TAKEN_UP_AT = dt.datetime(2026, 4, 20, 15, 0, tzinfo=dt.timezone.utc)


def remaining_slots(spark: SparkSession, folder: str, captures: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """What is left of the worklist published in ``folder`` after the poll captures since then (one row per fetch_id)."""
    answered = captures.where((F.col("source") == "poll") & F.col("http_status").isin(200, 500))
    visits = answered.where((F.col("fetched_at") > F.lit(since)) & (F.col("fetched_at") <= F.lit(until)))
    return roster.unserved_slots(current_worklist(spark, folder), visits.select(F.col("requested_id").alias("inmate_id")))


def remaining_worklist(spark: SparkSession, root: str, since: dt.datetime = PUBLISHED_AT, until: dt.datetime = TAKEN_UP_AT) -> DataFrame:
    """Publish the worklist of ``since``, and find what a poller restarted at ``until`` still has to visit."""
    folder = work_dir(spark, "worklist")
    publish_worklist(revisit_worklist(spark, root, since), folder, since.strftime("%Y%m%dT%H%M%S"), since)
    return remaining_slots(spark, folder, Captures(spark, root).captures, since, until)
