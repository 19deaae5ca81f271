"""Jobs over the capture archive up to typed observations.

Each job takes a session and the folder holding the tables and returns a
DataFrame; the intermediate jobs expose one stage of the page parser each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions import fields as fld
from custodia.functions import ids
from custodia.functions import text as txt
from custodia.operators import parse
from custodia.plans.context import Captures
from custodia.schemas import RAW_FIELDS
from custodia.session import materialized
from custodia.sources.tables import repeated_deliveries


def read_captures(spark: SparkSession, root: str) -> DataFrame:
    """The archive with its declared schema, one row per fetch_id.

    Copies are looked up by file and row, so that page text stays where it is
    read as long as the table of copies is small enough to broadcast.
    """
    fetches = Captures(spark, root).fetches
    copies = materialized(repeated_deliveries(fetches), "copies")
    places = fetches.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
    return places.join(copies, ["file_path", "row_index"], "left_anti").select(fetches.columns)


def classify_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every capture as present page, absent booking (500) or error."""
    ctx = Captures(spark, root)
    classified = parse.classify(ctx.fetches).dropDuplicates(["fetch_id"])
    return classified.select("fetch_id", "source", "requested_id", "outcome")


def _present_fields(spark: SparkSession, root: str) -> DataFrame:
    """Raw cells of present pages that have all fourteen, one row per fetch_id."""
    ctx = Captures(spark, root)
    present = ctx.fetches.where((F.col("http_status") == 200) & F.col("html").isNotNull())
    cells = parse.page_fields(present).where(F.col("missing").isNull())
    return cells.select("fetch_id", "source", *RAW_FIELDS).dropDuplicates(["fetch_id"])


def extract_page_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen raw text fields of each present page, by table, row and cell."""
    return _present_fields(spark, root).select("fetch_id", *RAW_FIELDS)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return parse.clean_fields(_present_fields(spark, root))


def clean_cell_text(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted field stripped of Unicode whitespace at both ends."""
    return _clean(spark, root).select("fetch_id", *RAW_FIELDS)


def split_multiline(spark: SparkSession, root: str) -> DataFrame:
    """Charges, visiting and courthouse text as ordered, de-duplicated tokens."""
    clean = _clean(spark, root)
    return clean.select(
        "fetch_id",
        txt.split_lines(F.col("charges")).alias("charges_tokens"),
        txt.split_lines(F.col("visiting_information")).alias("visiting_tokens"),
        txt.split_lines(F.col("courthouse_location")).alias("courthouse_tokens"),
    )


def split_charges(spark: SparkSession, root: str) -> DataFrame:
    """The statute and description the charge history stores, from a page's tokens."""
    tokens = split_multiline(spark, root).where(F.size("charges_tokens") > 0)
    return tokens.select(
        "fetch_id",
        txt.statute(F.col("charges_tokens")).alias("statute"),
        txt.description(F.col("charges_tokens")).alias("description"),
        F.size("charges_tokens").alias("token_count"),
    )


def flatten_multiline(spark: SparkSession, root: str) -> DataFrame:
    """Visiting and courthouse text flattened to one line."""
    tokens = split_multiline(spark, root)
    return tokens.select(
        "fetch_id",
        txt.flatten_lines(F.col("visiting_tokens")).alias("visiting_information"),
        txt.flatten_lines(F.col("courthouse_tokens")).alias("courthouse_location"),
    )


def parse_page_dates(spark: SparkSession, root: str) -> DataFrame:
    """Birth, booking and court dates, and whether they leave the page usable."""
    clean = _clean(spark, root)
    out = clean.select(
        "fetch_id",
        fld.parse_date(F.col("dob")).alias("date_of_birth"),
        fld.parse_date(F.col("booked_date")).alias("booked_date"),
        fld.parse_date(F.col("next_court_date")).alias("next_court_date"),
        F.col("next_court_date").alias("_court_text"),
    )
    ok = (
        F.col("date_of_birth").isNotNull()
        & F.col("booked_date").isNotNull()
        & ((F.col("_court_text") == "") | F.col("next_court_date").isNotNull())
    )
    return out.select("fetch_id", "date_of_birth", "booked_date", "next_court_date", ok.alias("dates_ok"))


def decode_height(spark: SparkSession, root: str) -> DataFrame:
    """Packed feet-and-inches height text decoded to inches."""
    clean = _clean(spark, root)
    return clean.select("fetch_id", F.col("height").alias("height_text"), fld.decode_height(F.col("height")).alias("height"))


def parse_bail(spark: SparkSession, root: str) -> DataFrame:
    """Bail text as an amount or the no-bond status, and whether it was readable."""
    clean = _clean(spark, root)
    bail = F.col("bail_amount")
    return clean.select(
        "fetch_id",
        fld.bail_amount(bail).alias("bail_amount"),
        fld.bail_status(bail).alias("bail_status"),
        fld.bail_ok(bail).alias("bail_ok"),
    )


def parse_weight(spark: SparkSession, root: str) -> DataFrame:
    """Weight as an integer, and whether an intake page can register with it."""
    clean = _clean(spark, root)
    weight = fld.parse_weight(F.col("weight"))
    intake_ok = ~((F.col("source") == "intake") & weight.isNull())
    return clean.select("fetch_id", weight.alias("weight"), intake_ok.alias("intake_ok"))


def parse_observations(spark: SparkSession, root: str) -> DataFrame:
    """Present pages as typed observations, written as a table of their own."""
    return materialized(Captures(spark, root, materialize=False).observations, "observations")


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Status-200 pages that cannot become observations, with the first reason, set aside in a store."""
    ctx = Captures(spark, root, materialize=False)
    return ctx.appended({"rejects": ctx.rejects})["rejects"]


def booking_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each capture's local day and its booking number as day plus sequence."""
    caps = Captures(spark, root).captures
    rid = F.col("requested_id")
    out = caps.select(
        "fetch_id",
        ids.local_date(F.col("fetched_at")).alias("local_day"),
        ids.id_day(rid).alias("id_day"),
        ids.id_seq(rid).alias("seq"),
    )
    canonical = F.when(F.col("id_day").isNotNull() & F.col("seq").isNotNull(), ids.format_id(F.col("id_day"), F.col("seq")))
    return out.select("fetch_id", "local_day", "id_day", "seq", canonical.alias("canonical_id"))


def page_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Polled pages showing a different booking number than the one requested."""
    parsed = Captures(spark, root, materialize=False).parsed
    obs = parsed.where((F.col("http_status") == 200) & F.col("reason").isNull() & (F.col("source") == "poll"))
    return obs.where(F.col("inmate_id") != F.col("requested_id")).select("fetch_id", "requested_id", "inmate_id", "fetched_at")


# Equivalent SQL (DuckDB, tables as views, used by the tests) for the parse-free jobs above.
CLASSIFY_RESPONSES_SQL = """
SELECT DISTINCT fetch_id, source, requested_id,
       CASE WHEN http_status = 200 AND html IS NOT NULL THEN 'present'
            WHEN http_status = 500 THEN 'absent' ELSE 'error' END AS outcome
FROM fetches
"""

BOOKING_IDS_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, requested_id, fetched_at FROM fetches),
p AS (
  SELECT fetch_id, CAST(timezone('America/Chicago', fetched_at) AS DATE) AS local_day,
         CASE WHEN regexp_matches(requested_id, '^[0-9]{4}-[0-9]{4}[0-9]+$')
              THEN CAST(try_strptime(substr(requested_id, 1, 9), '%Y-%m%d') AS DATE) END AS id_day,
         CASE WHEN regexp_matches(requested_id, '^[0-9]{4}-[0-9]{4}[0-9]+$')
              THEN TRY_CAST(substr(requested_id, 10) AS BIGINT) END AS seq
  FROM c
)
SELECT fetch_id, local_day, id_day, seq,
       CASE WHEN id_day IS NOT NULL AND seq IS NOT NULL THEN strftime(id_day, '%Y-%m%d') || printf('%03d', seq) END
         AS canonical_id
FROM p
"""
