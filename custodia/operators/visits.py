"""The visit log and booking registration.

The two capture sources log visits differently:

* an intake capture logs a visit (under the ID parsed from the page) only when
  its page becomes an observation with a weight; intake misses (HTTP 500) log
  nothing, because a number probed just before it is issued would otherwise be
  barred from the active roster for good;
* a poll capture logs a visit under the requested ID for status 200 (even when
  the page does not parse) and for status 500.

``poll_id`` is the capture's ``fetch_id``, which increases with capture time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INMATE_COLUMNS = ("name", "date_of_birth", "race", "sex", "height", "weight", "booked_date")


def visit_log(parsed: DataFrame) -> DataFrame:
    """Visits from parsed captures, one row per visit (``parsed`` one row per fetch_id)."""
    c = F.col
    intake = (c("source") == "intake") & (c("http_status") == 200) & c("reason").isNull()
    polled = (c("source") == "poll") & c("http_status").isin(200, 500)
    return parsed.where(intake | polled).select(
        c("fetch_id").alias("poll_id"),
        F.when(c("source") == "intake", c("inmate_id")).otherwise(c("requested_id")).alias("inmate_id"),
        c("http_status").alias("status"),
        c("fetched_at").alias("checked"),
    )


def register_bookings(observations: DataFrame, inmate: DataFrame, keep_poll_id: bool = False) -> DataFrame:
    """New ``inmate`` rows: each unregistered booking's first intake observation.

    First write wins: bookings already in ``inmate`` are never changed, and later
    observations of a new booking are ignored. ``min_by`` aggregates map-side,
    so a booking with many intake pages does not gather into one task.
    """
    c = F.col
    intake = observations.where((c("source") == "intake") & c("weight").isNotNull())
    first = intake.groupBy("inmate_id").agg(
        F.min_by(F.struct(*INMATE_COLUMNS, c("checked").alias("_created_at"), "poll_id"), c("poll_id")).alias("_first")
    )
    new = first.join(inmate.select("inmate_id"), on="inmate_id", how="left_anti")
    extra = [c("_first")["poll_id"].alias("poll_id")] if keep_poll_id else []
    return new.select("inmate_id", *[c("_first")[k].alias(k) for k in (*INMATE_COLUMNS, "_created_at")], *extra)


def registration_conflicts(observations: DataFrame, registered: DataFrame) -> DataFrame:
    """Intake observations that disagree with their booking's registered row.

    ``differing`` lists the differing columns in table order (NULLs equal).
    """
    c = F.col
    intake = observations.where((c("source") == "intake") & c("weight").isNotNull()).select(
        "poll_id", "inmate_id", *INMATE_COLUMNS
    )
    reg = registered.select("inmate_id", *[c(k).alias(f"_reg_{k}") for k in INMATE_COLUMNS])
    joined = intake.join(reg, on="inmate_id", how="inner")
    flags = [F.when(~c(k).eqNullSafe(c(f"_reg_{k}")), F.lit(k)) for k in INMATE_COLUMNS]
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return joined.select("poll_id", "inmate_id", differing.alias("differing")).where(F.size("differing") > 0)


def orphan_visits(visits: DataFrame, registered: DataFrame) -> DataFrame:
    """Visits whose booking number was never registered.

    The anti-join runs on (booking, capture hour): registered bookings are
    first matched to the small table of their (booking, hour) pairs, so a
    booking with very many visits is spread over its hours.
    """
    from custodia.operators.sequence import time_chunk

    chunked = visits.withColumn("_chunk", time_chunk(F.col("checked")))
    pairs = chunked.select("inmate_id", "_chunk").distinct()
    known = pairs.join(registered.select("inmate_id").distinct(), on="inmate_id", how="left_semi")
    return chunked.join(known, on=["inmate_id", "_chunk"], how="left_anti").select(
        "poll_id", "inmate_id", "status", "checked"
    )
