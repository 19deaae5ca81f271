"""Jobs that check the archive and the store before and after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions import ids
from custodia.operators.sequence import LATER_MIN, time_chunk, with_later_min
from custodia.plans.context import Captures
from custodia.schemas import STORED
from custodia.session import materialized

# The two capture sources.
SOURCES = ("intake", "poll")


def capture_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per capture and each expected property of the source it breaks, written as a table of their own."""
    fetches = Captures(spark, root).fetches
    c = F.col
    rows = fetches.select(
        "fetch_id", "source", "requested_id", "http_status", "fetched_at", "archived_at",
        c("html").isNotNull().alias("has_html"),
    )
    per_id = rows.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(F.struct("source", "requested_id", "http_status", "fetched_at", "archived_at", "has_html")).alias("r"),
    )
    r = c("r")
    id_day = ids.id_day(r["requested_id"])
    checks = {
        "repeated": c("rows") > 1,
        "bad_source": ~F.coalesce(r["source"].isin(*SOURCES), F.lit(False)),
        "bad_id": ~ids.is_canonical_id(r["requested_id"]),
        "missing_page": (r["http_status"] == 200) & ~r["has_html"],
        "unexpected_page": (r["http_status"] != 200) & r["has_html"],
        "archived_early": r["archived_at"] < r["fetched_at"],
        "other_day": (r["source"] == "intake") & (id_day != ids.local_date(r["fetched_at"])),
    }
    flags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()])
    failed = per_id.select("fetch_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("failed_check"))
    return materialized(failed, "failed_checks")


def duplicate_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures the archive delivered more than once."""
    fetches = Captures(spark, root).fetches
    per_id = fetches.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("requested_id").alias("requested_id"), F.first("fetched_at").alias("fetched_at")
    )
    return per_id.where(F.col("copies") > 1)


def late_captures(spark: SparkSession, root: str) -> DataFrame:
    """Captures archived after a newer capture of the same booking number."""
    caps = Captures(spark, root).captures.select("fetch_id", "requested_id", "fetched_at", "archived_at")
    out = with_later_min(caps, ["requested_id"], "fetch_id", "archived_at", time_chunk(F.col("fetched_at")))
    late = out.where(F.col(LATER_MIN) < F.col("archived_at"))
    delay = F.floor((F.unix_micros("archived_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("long")
    return late.select("fetch_id", "requested_id", "fetched_at", "archived_at", delay.alias("delay_seconds"))


def read_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Each stored table's row count and count of distinct rows."""
    ctx = Captures(spark, root)
    parts = []
    for name in STORED:
        df = ctx.stored(name)
        sizes = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*df.columns)).alias("distinct_row_count"),
        )
        parts.append(sizes.select(F.lit(name).alias("table_name"), "row_count", "distinct_row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB, tables as views, used by the tests) for the archive checks above.
DUPLICATE_CAPTURES_SQL = """
SELECT fetch_id, count(*) AS copies, any_value(requested_id) AS requested_id, any_value(fetched_at) AS fetched_at
FROM fetches GROUP BY fetch_id HAVING count(*) > 1
"""

LATE_CAPTURES_SQL = """
WITH c AS (SELECT DISTINCT fetch_id, requested_id, fetched_at, archived_at FROM fetches)
SELECT fetch_id, requested_id, fetched_at, archived_at,
       CAST(floor((epoch_us(archived_at) - epoch_us(fetched_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM c
WHERE EXISTS (SELECT 1 FROM c AS n
              WHERE n.requested_id = c.requested_id AND n.fetch_id > c.fetch_id AND n.archived_at < c.archived_at)
"""

CAPTURE_VALIDATION_SQL = """
WITH per_id AS (
  SELECT fetch_id, count(*) AS n_rows, any_value(source) AS source, any_value(requested_id) AS requested_id,
         any_value(http_status) AS http_status, any_value(fetched_at) AS fetched_at,
         any_value(archived_at) AS archived_at, bool_or(html IS NOT NULL) AS has_html
  FROM fetches GROUP BY fetch_id
), typed AS (
  SELECT *, CASE WHEN regexp_matches(requested_id, '^[0-9]{4}-[0-9]{4}[0-9]+$')
                 THEN CAST(try_strptime(substr(requested_id, 1, 9), '%Y-%m%d') AS DATE) END AS id_day
  FROM per_id
)
SELECT fetch_id, 'repeated' AS failed_check FROM typed WHERE n_rows > 1
UNION ALL SELECT fetch_id, 'bad_source' FROM typed WHERE source IS NULL OR source NOT IN ('intake', 'poll')
UNION ALL SELECT fetch_id, 'bad_id' FROM typed
  WHERE requested_id IS NULL OR NOT regexp_matches(requested_id, '^[0-9]{4}-[0-9]{4}[0-9]{3,}$') OR id_day IS NULL
UNION ALL SELECT fetch_id, 'missing_page' FROM typed WHERE http_status = 200 AND NOT has_html
UNION ALL SELECT fetch_id, 'unexpected_page' FROM typed WHERE http_status <> 200 AND has_html
UNION ALL SELECT fetch_id, 'archived_early' FROM typed WHERE archived_at < fetched_at
UNION ALL SELECT fetch_id, 'other_day' FROM typed
  WHERE source = 'intake' AND id_day <> CAST(timezone('America/Chicago', fetched_at) AS DATE)
"""

READ_STORED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_row_count"
    for name in STORED
)
