"""Batch loads of archived captures into the history store.

A load turns captures into the rows it appends to each table: registrations
(``inmate``), visits (``poll``), the five change-only histories, quarantined
``rejects``, the typed ``observations`` and the ``loaded`` fetch_ids. Captures
whose fetch_id is already loaded are skipped, so a rerun appends nothing, and
every history is seeded by the latest stored row, so loading captures in
fetch_id-ordered batches appends the same rows as one load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.operators import histories as hist
from custodia.operators import parse
from custodia.operators.sequence import time_chunk
from custodia.operators.visits import register_bookings, visit_log
from custodia.plans.context import Captures
from custodia.schemas import HISTORIES, LOAD_TABLES, STORED
from custodia.session import joins_by_measured_size, materialized, work_dir
from custodia.sources.booking_state import BookingState, bucket_of
from custodia.sources.store import STORE_TABLES, Store

SOURCES = ("intake", "poll")
STORED_TABLES = tuple(STORED)
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts) -> F.Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def load_rows(
    parsed: DataFrame, state: dict[str, DataFrame], sources=SOURCES, keep_poll_id: bool = False
) -> dict[str, DataFrame]:
    """Rows one load appends to each table, from one-per-fetch_id parsed captures.

    With ``keep_poll_id``, registrations also carry the poll_id that made them.
    """
    picked = parsed.where(F.col("source").isin(*sources))
    fresh = picked.join(state["loaded"].select("fetch_id"), on="fetch_id", how="left_anti")
    obs = parse.observations(fresh)
    rows: dict[str, DataFrame] = {}
    if "intake" in sources:
        rows["inmate"] = register_bookings(obs, state["inmate"], keep_poll_id)
    rows["poll"] = visit_log(fresh)
    rows.update(hist.build_histories(obs, {name: state[name] for name in HISTORIES}))
    rows["rejects"] = parse.rejects(fresh)
    rows["captures"] = fresh
    rows["loaded"] = fresh.select("fetch_id")
    return rows


def _report(store: Store, batches: list[str], tables) -> DataFrame:
    """One row per table with the rows the given batches appended (zero included)."""
    spark = store.spark
    counts = store.counts(batches, tables).groupBy("table_name").agg(F.sum("row_count").alias("row_count"))
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    out = names.join(counts, on="table_name", how="left")
    return out.select("table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))


def load_into(store: Store, parsed: DataFrame, batch: str, sources=SOURCES) -> list[str]:
    """Load parsed captures as one batch on top of the store's completed batches."""
    rows = load_rows(parsed, store.state(before=batch), sources)
    return store.write(rows, batch)


def _load_job(spark: SparkSession, root: str, sources, tables, base: bool = True) -> DataFrame:
    ctx = Captures(spark, root)
    store = Store(spark, work_dir(spark, "store"), base=root if base else None)
    batches = load_into(store, ctx.parsed, "000001", sources)
    return _report(store, batches, tables)


def capture_history_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every archived capture onto the stored tables; report rows appended per table."""
    return _load_job(spark, root, SOURCES, LOAD_TABLES)


def intake_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load intake captures only: register, log visits and start histories."""
    return _load_job(spark, root, ("intake",), LOAD_TABLES)


def poll_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load poll captures only: log presence and changes, never registering bookings."""
    return _load_job(spark, root, ("poll",), tuple(t for t in LOAD_TABLES if t != "inmate"))


def rebuild_from_captures(spark: SparkSession, root: str) -> DataFrame:
    """Build every stored table from the captures alone, as if the store were empty."""
    return _load_job(spark, root, SOURCES, LOAD_TABLES, base=False)


def late_captures_in(parsed: DataFrame, poll: DataFrame) -> DataFrame:
    """Captures at or below the greatest stored poll_id of their booking.

    The booking is the requested ID for poll captures and the parsed ID for
    intake captures.
    """
    key = F.when(F.col("source") == "poll", F.col("requested_id")).otherwise(F.col("inmate_id"))
    keyed = parsed.withColumn("_booking", key).withColumn("_hour", time_chunk(F.col("fetched_at")))
    latest = poll.groupBy(F.col("inmate_id").alias("_booking")).agg(F.max("poll_id").alias("_threshold"))
    # Attach each booking's maximum to its (booking, hour) pairs first, so the
    # captures join on (booking, hour) and a busy booking spreads over hours.
    pairs = keyed.select("_booking", "_hour").distinct().join(latest, on="_booking", how="inner")
    return _flag_late(keyed, pairs, ["_booking", "_hour"]).drop("_hour")


def _flag_late(keyed: DataFrame, thresholds: DataFrame, on: list[str]) -> DataFrame:
    """Add ``_late``: whether a capture is at or below the ``_threshold`` of its booking.

    Captures without a booking are never late. They stay out of the join, where
    all of them would share one key.
    """
    booking = F.col("_booking")
    named = keyed.where(booking.isNotNull()).join(thresholds, on=on, how="left")
    late = F.coalesce(F.col("fetch_id") <= F.col("_threshold"), F.lit(False))
    nameless = keyed.where(booking.isNull()).withColumn("_late", F.lit(False))
    return named.withColumn("_late", late).drop("_threshold").unionByName(nameless)


@joins_by_measured_size
def load_batch(store: Store, parsed: DataFrame, batch: str, sources=SOURCES) -> list[str]:
    """Load one arrival batch onto the state its earlier batches left, setting aside late captures.

    What the captures are compared with comes from the store's booking state, so
    a batch reads the buckets of its own bookings and days, however much is
    stored. Captures delivered before are skipped, loaded or set aside.
    """
    state = BookingState(store)
    version = state.version(before=batch)
    picked = parsed.where(F.col("source").isin(*sources))
    stored, buckets = state.for_captures(version, picked)
    new = picked.join(stored["loaded"], on="fetch_id", how="left_anti")
    marked = late_captures_in(new, stored["poll"])
    on_time = marked.where(~F.col("_late")).drop("_late", "_booking")
    rows = load_rows(on_time, stored, sources)
    late = marked.where(F.col("_late"))
    rows["late"] = late.select("fetch_id", F.col("_booking").alias("inmate_id"))
    rows["captures"] = rows["captures"].unionByName(late.drop("_late", "_booking"))
    store.write(rows, batch, ids=[])
    captures = store.batch_rows(batch).where(F.col("table_name") == "captures").select("captures.*")
    state.advance(batch, version, buckets, captures)
    store.mark_complete([batch])
    return [batch]


@joins_by_measured_size
def repair_late(store: Store, batch: str, sources=SOURCES) -> list[str]:
    """Rebuild, as one batch, every booking that received captures set aside as late.

    The affected bookings are those named by late captures (requested or
    parsed ID); their rows are recomputed by a single load of every typed
    capture of theirs that the store has seen onto the given tables, and rows
    of those bookings in earlier batches are hidden.
    """
    state = store.state(before=batch)
    parsed = parse.distinct_parsed(state["captures"])
    late_ids = state["late"].select("fetch_id").distinct().join(
        state["loaded"].select("fetch_id"), on="fetch_id", how="left_anti"
    )
    late_rows = parsed.join(late_ids, on="fetch_id", how="left_semi")
    affected = (
        state["late"].select("inmate_id")
        .unionByName(late_rows.select("inmate_id"))
        .unionByName(late_rows.select(F.col("requested_id").alias("inmate_id")))
        .where(F.col("inmate_id").isNotNull())
        .distinct()
    )
    affected = materialized(affected, "affected")
    by_page = parsed.join(affected, on="inmate_id", how="left_semi")
    by_request = parsed.join(affected.withColumnRenamed("inmate_id", "requested_id"), on="requested_id", how="left_semi")
    given = {name: store.given(name) for name in STORE_TABLES}
    full = load_rows(parse.distinct_parsed(by_page.unionByName(by_request)), given, sources)
    del full["captures"]
    rows: dict[str, DataFrame] = {}
    for name, df in full.items():
        if name in ("rejects", "loaded"):
            rows[name] = df.join(late_ids, on="fetch_id", how="left_semi")
        else:
            rows[name] = df.join(affected, on="inmate_id", how="left_semi")
    rows["repaired"] = affected
    booking_state = BookingState(store)
    version = booking_state.version(before=batch)
    store.write(rows, batch, ids=[])
    buckets = [r[0] for r in affected.select(bucket_of(F.col("inmate_id"))).distinct().collect()]
    nothing = parsed.select("fetch_id", "fetched_at").limit(0)
    booking_state.advance(batch, version, buckets, nothing, affected)
    store.mark_complete([batch], "repair")
    return [batch]


def arrival_batches(parsed: DataFrame) -> list[str]:
    """UTC arrival dates of the captures, in order (one id per day)."""
    days = parsed.select(utc_date(F.col("archived_at")).alias("d")).distinct().collect()
    return sorted(r["d"].isoformat() for r in days)


def arrival_batch(parsed: DataFrame, day: str) -> DataFrame:
    return parsed.where(utc_date(F.col("archived_at")) == F.lit(day).cast("date"))


def visit_key(parsed: DataFrame) -> F.Column:
    """The booking a capture's visit is logged under: requested ID for polls, parsed ID for intake."""
    return F.when(F.col("source") == "poll", F.col("requested_id")).otherwise(F.col("inmate_id"))


def makes_visit(parsed: DataFrame) -> F.Column:
    c = F.col
    intake = (c("source") == "intake") & (c("http_status") == 200) & c("reason").isNull()
    return intake | ((c("source") == "poll") & c("http_status").isin(200, 500))


def mark_late_by_arrival(parsed: DataFrame, given_poll: DataFrame) -> DataFrame:
    """Flag ``_late`` on captures with an arrival ``_batch``, as a day-by-day load would.

    A capture is late when its fetch_id is at or below the greatest poll_id of
    its booking stored before its batch. That greatest poll_id is the larger of
    the given one and the greatest visit among the booking's captures of
    earlier batches: a late visit can only be late because of an even greater
    stored one, so counting late visits too changes nothing. The running
    maximum runs over one row per booking and batch.
    """
    c = F.col
    keyed = parsed.withColumn("_booking", visit_key(parsed))
    per = keyed.groupBy("_booking", "_batch").agg(F.max(F.when(makes_visit(keyed), c("fetch_id"))).alias("_m"))
    earlier = Window.partitionBy("_booking").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    prior = per.select("_booking", "_batch", F.max("_m").over(earlier).alias("_prior"))
    given = given_poll.groupBy(c("inmate_id").alias("_booking")).agg(F.max("poll_id").alias("_given"))
    # Fold the given maximum into the small per-(booking, batch) table, so the
    # captures join once, on (booking, batch): a busy booking spreads over days.
    thresholds = prior.join(given, on="_booking", how="left").select(
        "_booking", "_batch", F.greatest(c("_prior"), c("_given")).alias("_threshold")
    )
    return _flag_late(keyed, thresholds, ["_booking", "_batch"])


def disordered_bookings(on_time: DataFrame) -> DataFrame:
    """Bookings with observations that do not arrive in poll_id order across batches.

    For every other booking, loading the batches one after another appends
    exactly what one load of all of them appends (the law of fetch_id-ordered
    batches). One row per booking and batch is aggregated.
    """
    c = F.col
    obs = on_time.where((c("http_status") == 200) & c("reason").isNull())
    per = obs.groupBy("inmate_id", "_batch").agg(F.min("fetch_id").alias("_lo"), F.max("fetch_id").alias("_hi"))
    earlier = Window.partitionBy("inmate_id").orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    disorder = per.select("inmate_id", (c("_lo") < F.max("_hi").over(earlier)).alias("_bad")).where("_bad")
    return disorder.select("inmate_id").distinct()


def _load_in_turn(captures: DataFrame, base: str | None, sources) -> Store | None:
    """Load captures with a ``_batch`` one batch after another into a store of their own; None without captures."""
    days = sorted(r["_batch"] for r in captures.select("_batch").distinct().collect())
    store = Store(captures.sparkSession, work_dir(captures.sparkSession, "disordered"), base=base)
    for day in days:
        rows = load_rows(captures.where(F.col("_batch") == day).drop("_batch"), store.state(before=day), sources)
        store.write(rows, day)
    return store if days else None


def incremental_load(
    store: Store, parsed: DataFrame, sources=SOURCES, through: str | None = None, one_pass: bool = True
) -> list[str]:
    """Load captures day by day of arrival, each batch onto the state of the earlier ones.

    Bookings whose on-time captures arrive in order are computed for all
    batches in one pass, each row under the batch of the capture behind it;
    only the other bookings are loaded one batch after another. One job writes
    both.
    """
    batches = [d for d in arrival_batches(parsed) if through is None or d <= through]
    if not batches or store.completed() or not one_pass:
        for day in batches:
            load_batch(store, arrival_batch(parsed, day), day, sources)
        return batches
    picked = parsed.where(F.col("source").isin(*sources)).withColumn(
        "_batch", utc_date(F.col("archived_at")).cast("string")
    ).where(F.col("_batch") <= F.lit(batches[-1]))
    marked = materialized(mark_late_by_arrival(picked, store.given("poll")), "marked")
    on_time = marked.where(~F.col("_late")).drop("_late", "_booking")
    disordered = materialized(disordered_bookings(on_time), "disordered-bookings")
    in_turn = _load_in_turn(on_time.join(disordered, on="inmate_id", how="left_semi"), store.base, sources)
    in_order = on_time.join(disordered, on="inmate_id", how="left_anti").drop("_batch")
    rows = load_rows(in_order, store.state(), sources, keep_poll_id=True)
    dated = {
        "captures": marked.drop("_late", "_booking"),
        "loaded": on_time.select("fetch_id", "_batch"),
        "late": marked.where(F.col("_late")).select("fetch_id", F.col("_booking").alias("inmate_id"), "_batch"),
    }
    by_fetch = marked.select("fetch_id", "_batch")
    for name in rows.keys() - dated.keys():
        key = "fetch_id" if "fetch_id" in rows[name].columns else "poll_id"
        columns = [*STORE_TABLES[name].fieldNames(), "_batch"]
        dated[name] = rows[name].join(by_fetch.withColumnRenamed("fetch_id", key), on=key, how="inner").select(*columns)
        if in_turn is not None:
            dated[name] = dated[name].unionByName(in_turn.with_batches(name))
    store.write(dated, F.col("_batch"), batches)
    return batches


def late_capture_repair(spark: SparkSession, root: str) -> DataFrame:
    """Daily loads, then a batch rebuild of bookings that received late captures.

    Reports rows per table visible after the repair (given rows excluded),
    which equal those of one full load over every capture.
    """
    ctx = Captures(spark, root)
    store = Store(spark, work_dir(spark, "store"), base=root)
    batches = incremental_load(store, ctx.parsed)
    repair_late(store, f"{batches[-1]}r" if batches else "r")
    return store.visible_counts()


def incremental_capture_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival batches loaded in order; rows appended and captures set aside per batch."""
    ctx = Captures(spark, root)
    store = Store(spark, work_dir(spark, "store"), base=root)
    batches = incremental_load(store, ctx.parsed)
    counts = store.counts(batches, (*LOAD_TABLES, "late"))
    return counts.select(F.col("batch").cast("date").alias("batch_date"), "table_name", "row_count")


def compact_stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """Merge what daily loads left into few files; rows and files per stored table."""
    store = Store(spark, work_dir(spark, "store"), base=root)
    incremental_load(store, Captures(spark, root).parsed)
    before = store.data_files()
    store.merge_batches()
    files = [(t, before[t], n) for t, n in store.data_files().items()]
    counts = [store.table(t).agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(t)) for t in STORED_TABLES]
    sizes = spark.createDataFrame(files, "table_name string, files_before long, files_after long")
    out = reduce(DataFrame.unionByName, counts).join(sizes, "table_name")
    return out.select("table_name", "row_count", "files_before", "files_after")


def batch_date_of(rows: dict[str, DataFrame], parsed: DataFrame) -> dict[str, DataFrame]:
    """Each stored row with ``_batch``, the UTC date of the capture behind it."""
    times = parsed.select(F.col("fetch_id").alias("poll_id"), "fetched_at")
    out = {}
    for name, df in rows.items():
        if name == "poll":
            out[name] = df.withColumn("_batch", utc_date(F.col("checked")).cast("string"))
        elif name == "inmate":
            out[name] = df.withColumn("_batch", utc_date(F.col("_created_at")).cast("string"))
        else:
            joined = df.join(times, on="poll_id", how="left")
            out[name] = joined.withColumn("_batch", utc_date(F.col("fetched_at")).cast("string")).drop("fetched_at")
    return out


def append_by_capture_day(store: Store, parsed: DataFrame) -> list[str]:
    """Append one load's new stored rows in one replaceable batch per UTC capture day."""
    state = store.state()
    new = load_rows(parsed, state)
    stored = {name: new[name] for name in STORED_TABLES}
    days = sorted(r["d"].isoformat() for r in parsed.select(utc_date(F.col("fetched_at")).alias("d")).distinct().collect())
    return store.write(batch_date_of(stored, parsed), F.col("_batch"), days)


def append_stored_batch(spark: SparkSession, root: str) -> DataFrame:
    """New stored rows written per UTC capture day; rows per table and day."""
    ctx = Captures(spark, root)
    store = Store(spark, work_dir(spark, "store"), base=root)
    batches = append_by_capture_day(store, ctx.parsed)
    counts = store.counts(batches, STORED_TABLES)
    return counts.select("table_name", F.col("batch").cast("date").alias("batch_date"), "row_count")
