"""From archived responses to typed observations and quarantined rejects.

Stages, each a narrow projection (no shuffle):

* :func:`classify` marks every capture ``present``, ``absent`` (HTTP 500) or
  ``error``;
* :func:`page_fields` reads the fourteen raw cells of each status-200 page;
* :func:`clean_fields` strips Unicode whitespace from both ends of each cell;
* :func:`parse_captures` types the cells and names the first reason a page
  cannot become an observation.

Repeated deliveries of a capture are identical, so they are removed after
parsing, on narrow typed rows (:func:`distinct_parsed`); page text is never
shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.functions import fields as fld
from custodia.functions import text as txt
from custodia.operators.page_cells import page_cells
from custodia.schemas import OBSERVATIONS, RAW_FIELDS
from custodia.session import ensure_python_stage
from custodia.sources.tables import CAPTURE_COLUMNS

OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATIONS.fields)
TYPED_COLUMNS = tuple(c for c in OBSERVATION_COLUMNS if c not in ("poll_id", "source", "checked"))


def outcome(http_status: Column, html_present: Column) -> Column:
    return (
        F.when((http_status == 200) & html_present, F.lit("present"))
        .when(http_status == 500, F.lit("absent"))
        .otherwise(F.lit("error"))
    )


def classify(fetches: DataFrame) -> DataFrame:
    """Capture columns plus ``outcome``; page text is not carried."""
    return fetches.select(
        *CAPTURE_COLUMNS, outcome(F.col("http_status"), F.col("html").isNotNull()).alias("outcome")
    )


#: Set to "true" to deal page text out over all cores before it is parsed.
SPREAD_PAGES = "spark.custodia.spreadPages"


def spread_for_python(df: DataFrame) -> DataFrame:
    """Deals captures out by fetch_id where the session asks for it.

    Worth its shuffle of all page text only for an archive of a few large,
    unsplittable files; off by default.
    """
    spark = df.sparkSession
    if spark.conf.get(SPREAD_PAGES, "false") == "true":
        return df.repartition(spark.sparkContext.defaultParallelism, "fetch_id")
    return df


def _cells(fetches: DataFrame) -> DataFrame:
    """Capture columns plus ``_cells``, the raw cells of status-200 pages (else NULL)."""
    ensure_python_stage(fetches.sparkSession)
    rows = spread_for_python(fetches.select(*CAPTURE_COLUMNS, "html"))
    html = F.when(F.col("http_status") == 200, F.col("html"))
    return rows.select(*CAPTURE_COLUMNS, page_cells(html).alias("_cells"))


def _expand(cells: DataFrame) -> DataFrame:
    return cells.select(
        *CAPTURE_COLUMNS,
        *[F.col("_cells")[name].alias(name) for name in RAW_FIELDS],
        F.col("_cells")["missing"].alias("missing"),
    )


def page_fields(fetches: DataFrame) -> DataFrame:
    """Raw cells of every status-200 capture row; ``missing`` names the first absent cell."""
    return _expand(_cells(fetches)).where(F.col("http_status") == 200)


def clean_fields(raw: DataFrame) -> DataFrame:
    """Every raw cell stripped of Unicode whitespace at both ends."""
    return raw.select(
        *[txt.clean_text(F.col(c)).alias(c) if c in RAW_FIELDS else F.col(c) for c in raw.columns]
    )


def _typed(clean: DataFrame) -> DataFrame:
    c = F.col
    typed = clean.select(
        *CAPTURE_COLUMNS,
        c("id").alias("inmate_id"),
        "name",
        fld.parse_date(c("dob")).alias("date_of_birth"),
        "race",
        "sex",
        fld.decode_height(c("height")).alias("height"),
        fld.parse_weight(c("weight")).alias("weight"),
        fld.parse_date(c("booked_date")).alias("booked_date"),
        "housing_location",
        txt.flatten_lines(txt.split_lines(c("visiting_information"))).alias("visiting_information"),
        fld.bail_amount(c("bail_amount")).alias("bail_amount"),
        fld.bail_status(c("bail_amount")).alias("bail_status"),
        txt.split_lines(c("charges")).alias("charges"),
        fld.parse_date(c("next_court_date")).alias("next_court_date"),
        txt.flatten_lines(txt.split_lines(c("courthouse_location"))).alias("courthouse_location"),
        c("next_court_date").alias("_court_text"),
        fld.bail_ok(c("bail_amount")).alias("_bail_ok"),
        "missing",
    )
    reason = (
        F.when(c("http_status") != 200, F.lit(None).cast("string"))
        .when(c("missing") == "page", F.lit("no page"))
        .when(c("missing").isNotNull(), F.concat(F.lit("missing cell: "), c("missing")))
        .when(c("date_of_birth").isNull(), F.lit("invalid birth date"))
        .when(c("booked_date").isNull(), F.lit("invalid booking date"))
        .when((c("_court_text") != "") & c("next_court_date").isNull(), F.lit("invalid court date"))
        .when(c("height").isNull(), F.lit("height does not decode"))
        .when(~c("_bail_ok"), F.lit("unreadable bail"))
        .when((c("source") == "intake") & c("weight").isNull(), F.lit("intake page without weight"))
    )
    return typed.withColumn("reason", reason).drop("_court_text", "_bail_ok", "missing")


def parse_captures(fetches: DataFrame) -> DataFrame:
    """One row per capture row: capture columns, typed page columns and ``reason``.

    Page columns are NULL unless ``http_status`` is 200. For status-200 rows,
    ``reason`` is NULL exactly when the page makes an observation.
    """
    return _typed(clean_fields(_expand(_cells(fetches))))


def distinct_parsed(parsed: DataFrame) -> DataFrame:
    """One parsed row per fetch_id; copies parse identically, so any one is kept.

    Measured: keying on fetch_id alone is several times faster than a
    whole-row ``distinct``, whose wide keys are costly to hash and compare.
    """
    return parsed.dropDuplicates(["fetch_id"])


def observations(parsed: DataFrame) -> DataFrame:
    """Typed observations: status-200 pages without a reject reason."""
    c = F.col
    return parsed.where((c("http_status") == 200) & c("reason").isNull()).select(
        c("fetch_id").alias("poll_id"),
        "source",
        c("fetched_at").alias("checked"),
        *TYPED_COLUMNS,
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Quarantined status-200 pages with the first reason they failed."""
    c = F.col
    return parsed.where((c("http_status") == 200) & c("reason").isNotNull()).select(
        "fetch_id", "source", "requested_id", "reason"
    )
