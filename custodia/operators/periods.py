"""Periods of validity for change-only histories, and counts of open periods.

A history row says what held from its visit on. It ends with the booking's next
row in the same history, or with the next visit that found the booking gone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.ids import local_date
from custodia.operators.sequence import LATER_MIN, time_chunk, with_later_min

#: The value that each history keeps over time. Court dates are first sightings, so they have no periods.
PERIOD_VALUES: dict[str, Column | str] = {
    "inmate_charges": "statute",
    "inmate_bond": "coalesce(status, cast(amount AS string))",
    "jail_location": "location",
    "visitation": "visitation",
}


def booking_periods(histories: dict[str, DataFrame], visits: DataFrame) -> DataFrame:
    """One row per history row whose poll_id is a visit: its value, valid from that visit until ``valid_to`` (or NULL).

    Rows and absences of a booking form one sequence for each history. It is cut
    by the hour, so a booking with very many visits stays spread over tasks.
    """
    times = visits.select("poll_id", "checked").dropDuplicates(["poll_id"])
    parts = [df.selectExpr(f"'{name}' AS history", "inmate_id", "poll_id", f"{PERIOD_VALUES[name]} AS value") for name, df in histories.items()]
    rows = reduce(DataFrame.unionByName, parts).join(times, "poll_id").withColumn("is_row", F.lit(True))
    names = F.explode(F.array(*map(F.lit, histories))).alias("history")
    absences = visits.where("status = 500").select("inmate_id", "poll_id", "checked", names).distinct()
    events = rows.unionByName(absences.withColumns({"value": F.lit(None).cast("string"), "is_row": F.lit(False)}))
    events = events.withColumn("visit", F.struct("poll_id", "checked"))
    following = with_later_min(events, ["history", "inmate_id"], "poll_id", "visit", time_chunk(F.col("checked")))
    return following.where("is_row").select(
        "history", "inmate_id", "poll_id", "value", F.col("checked").alias("valid_from"), F.col(LATER_MIN)["checked"].alias("valid_to"))


def daily_census(periods: DataFrame, group: Column, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """How many of a booking's ``periods`` are open at the end of each local day, by ``group``: day, division, bookings.

    A period open at a day's end starts on that day or before and ends on a
    later one. So it counts once on the day it starts and is taken off on the
    day it ends, and a running total over days gives every headcount.
    """
    start = F.greatest(local_date(F.col("valid_from")), F.lit(first_day))
    end = F.coalesce(local_date(F.col("valid_to")), F.lit(last_day + dt.timedelta(days=1)))
    open_ = periods.select(group.alias("division"), start.alias("start"), end.alias("end")).where("start < end")
    steps = F.explode(F.array(*[F.struct(F.col(day).alias("day"), F.lit(step).alias("step")) for day, step in (("start", 1), ("end", -1))]))
    changes = open_.select("division", steps.alias("s")).select("division", "s.*").groupBy("division", "day").agg(F.sum("step").alias("step"))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    every = changes.select("division").distinct().select("division", days, F.lit(0).cast("long").alias("step"))
    daily = changes.unionByName(every).groupBy("division", "day").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("division").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    counted = daily.select("day", "division", F.sum("step").over(so_far).alias("bookings"))
    return counted.where((F.col("bookings") > 0) & (F.col("day") <= F.lit(last_day)))
