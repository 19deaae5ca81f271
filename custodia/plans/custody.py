"""Jobs on how long things last: periods of validity, headcounts, stays, and who returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.functions.fields import NO_BOND
from custodia.operators import periods
from custodia.operators.sequence import PREV, with_position, with_previous
from custodia.plans.context import Captures
from custodia.plans.reports import FIRST_DAY, LAST_DAY, spans_of
from custodia.session import materialized

MICROS_PER_DAY = 86_400_000_000


def booking_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each recorded charge, bond, housing location and visiting text of a booking held; written once."""
    ctx = Captures(spark, root)
    return materialized(periods.booking_periods(ctx.histories(tuple(periods.PERIOD_VALUES)), ctx.visits), "periods")


def housing_census(spark: SparkSession, root: str, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY) -> DataFrame:
    """Bookings in each housing division (the location before its first hyphen) at the end of each local day."""
    ctx = Captures(spark, root)
    housed = periods.booking_periods({"jail_location": ctx.history("jail_location")}, ctx.visits)
    return periods.daily_census(housed, F.substring_index("value", "-", 1), first_day, last_day)


def stay_lengths(spans: DataFrame) -> DataFrame:
    """Whole days in custody per booking, and whether the stay ended; a stay still open counts to its last visit."""
    end = F.coalesce("first_absent", "last_present")
    days = F.floor((F.unix_micros(end) - F.unix_micros("first_seen")) / F.lit(MICROS_PER_DAY)).cast("long")
    return spans.where(end.isNotNull()).select("inmate_id", days.alias("days"), F.col("first_absent").isNotNull().alias("has_ended"))


def survival(stays: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate of the share of stays that last longer than each number of days.

    Stays that have not ended count among those at risk for as long as they were
    seen. The windows run over one row per number of days, not over stays.
    """
    per = stays.groupBy("days").agg(F.count_if("has_ended").alias("ended"), F.count_if(~F.col("has_ended")).alias("censored"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per.withColumn("at_risk", F.sum(F.col("ended") + F.col("censored")).over(longer))
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    share = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "ended", "censored", share.alias("share_remaining"))


def custody_survival(spark: SparkSession, root: str) -> DataFrame:
    """The share of bookings still in custody after each number of days."""
    return survival(stay_lengths(spans_of(Captures(spark, root).visits)))


def person_name(name: F.Column) -> F.Column:
    """A name without case, each run of Unicode white space as one space and none at the ends."""
    return F.btrim(F.regexp_replace(F.lower(name), r"(?U)[\s\x1c-\x1f]+", " "))


def link_bookings(inmate: DataFrame) -> DataFrame:
    """Each booking with its place among those of the same person, who is known by name and date of birth.

    A booking without either is a person of its own. The bookings of one person
    are counted year by year, so a name given to very many stays spread over tasks.
    """
    known = F.col("name").isNotNull() & F.col("date_of_birth").isNotNull()
    people = inmate.select(
        "inmate_id", "booked_date", F.struct("booked_date", "inmate_id").alias("stay"),
        F.when(known, person_name(F.col("name"))).alias("_name"), F.when(known, F.col("date_of_birth").cast("string")).otherwise(F.col("inmate_id")).alias("_born"),
    ).withColumn("person", F.concat_ws("\n", "_born", "_name"))
    year = F.coalesce(F.year("booked_date"), F.lit(0))
    placed = with_position(people, ["person"], "stay", year)
    linked = with_previous(placed, ["person"], "stay", ["inmate_id"], year)
    before = F.col(PREV)["stay"]
    return linked.select(
        "inmate_id", F.col("_total").alias("person_bookings"), F.col("_position").cast("long").alias("booking_number"),
        before["inmate_id"].alias("previous_id"), F.date_diff("booked_date", before["booked_date"]).alias("days_since_previous"))


def rebookings(spark: SparkSession, root: str) -> DataFrame:
    """Who returns, and after how many days: every registered booking with the same person's one before it."""
    return link_bookings(Captures(spark, root).registered)


def first_bonds(inmate: DataFrame, charges: DataFrame, bonds: DataFrame) -> DataFrame:
    """The first bond of each first charge's description, by race: bookings, those without bond, and the median amount."""
    charge = charges.groupBy("inmate_id").agg(F.min_by("description", "poll_id").alias("offense"))
    bond = bonds.groupBy("inmate_id").agg(F.min_by(F.struct("amount", "status"), "poll_id").alias("bond"))
    booked = inmate.select("inmate_id", "race").join(charge, "inmate_id").join(bond, "inmate_id")
    return booked.groupBy("offense", "race").agg(
        F.count("*").alias("bookings"), F.count_if(F.col("bond.status") == NO_BOND).alias("no_bond"),
        F.median(F.col("bond.amount").cast("double")).alias("median_amount"))


def first_bond_by_offense(spark: SparkSession, root: str) -> DataFrame:
    """Whether the same offense gets the same first bond whatever the race code."""
    ctx = Captures(spark, root)
    histories = ctx.histories(("inmate_charges", "inmate_bond"))
    return first_bonds(ctx.registered, histories["inmate_charges"], histories["inmate_bond"])
