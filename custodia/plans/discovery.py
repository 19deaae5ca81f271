"""Jobs that replay discovery over the archived intake probes.

Every day starts from cursor 0 and a sweep gives up after ``max_missing``
misses in a row (20 by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import discovery as disc
from custodia.plans.context import Captures


def _inputs(spark: SparkSession, root: str):
    caps = Captures(spark, root).captures
    return caps, disc.hits(caps), disc.default_cursors(caps)


def reachable_hits(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """Booking numbers a gap-tolerant sweep reaches, per day."""
    _, hits, cursors = _inputs(spark, root)
    return disc.reachable_hits(hits, cursors, max_missing)


def unreachable_hits(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """Issued numbers a sweep never reaches, behind a long run of misses."""
    _, hits, cursors = _inputs(spark, root)
    return disc.unreachable_hits(hits, cursors, max_missing)


def daily_cursors(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """Each day's discovery high-water mark."""
    _, hits, cursors = _inputs(spark, root)
    return disc.daily_cursors(disc.reachable_hits(hits, cursors, max_missing), cursors)


def candidate_ids(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """The next booking numbers to probe after each day's cursor."""
    return disc.candidate_ids(daily_cursors(spark, root, max_missing), max_missing)


def sweep_probes(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """Every number each day's sweep requests, flagged hit or miss."""
    _, hits, _ = _inputs(spark, root)
    return disc.sweep_probes(daily_cursors(spark, root, max_missing), hits, max_missing)


def discovery_summary(spark: SparkSession, root: str, max_missing: int = disc.MAX_MISSING) -> DataFrame:
    """Per day: probes, misses, hits, reached, unreached and the final cursor."""
    caps, hits, cursors = _inputs(spark, root)
    return disc.discovery_summary(caps, hits, cursors, max_missing)


# Equivalent SQL (DuckDB, tables as views, used by the tests) for discovery with cursor 0 and 20 misses.
_DISCOVERY_CTE = """
WITH probes AS (
  SELECT DISTINCT fetch_id, http_status,
         CAST(try_strptime(substr(requested_id, 1, 9), '%Y-%m%d') AS DATE) AS day,
         TRY_CAST(substr(requested_id, 10) AS BIGINT) AS seq
  FROM fetches
  WHERE source = 'intake' AND regexp_matches(requested_id, '^[0-9]{4}-[0-9]{4}[0-9]+$')
), valid AS (SELECT * FROM probes WHERE day IS NOT NULL AND seq IS NOT NULL),
hits AS (SELECT DISTINCT day, seq FROM valid WHERE http_status = 200),
gaps AS (SELECT day, seq, seq - coalesce(lag(seq) OVER (PARTITION BY day ORDER BY seq), 0) AS gap
         FROM hits WHERE seq > 0),
stops AS (SELECT day, min(seq) AS stop FROM gaps WHERE gap > 20 GROUP BY day),
marked AS (SELECT g.*, (s.stop IS NULL OR g.seq < s.stop) AS reached FROM gaps g LEFT JOIN stops s USING (day)
           UNION ALL SELECT day, seq, 0, FALSE FROM hits WHERE seq = 0),
cursors AS (
  SELECT d.day, coalesce(max(m.seq) FILTER (WHERE m.reached), 0) AS last_seq
  FROM (SELECT DISTINCT day FROM valid) d LEFT JOIN marked m USING (day) GROUP BY d.day
)
"""

REACHABLE_HITS_SQL = _DISCOVERY_CTE + """
SELECT day, seq, strftime(day, '%Y-%m%d') || printf('%03d', seq) AS requested_id FROM marked WHERE reached
"""

UNREACHABLE_HITS_SQL = _DISCOVERY_CTE + """
SELECT day, seq, strftime(day, '%Y-%m%d') || printf('%03d', seq) AS requested_id, gap FROM marked WHERE NOT reached
"""

DAILY_CURSORS_SQL = _DISCOVERY_CTE + "SELECT day, CAST(last_seq AS BIGINT) AS last_seq FROM cursors"

CANDIDATE_IDS_SQL = _DISCOVERY_CTE + """
SELECT day, CAST(s.seq AS BIGINT) AS seq, strftime(day, '%Y-%m%d') || printf('%03d', s.seq) AS requested_id
FROM cursors, LATERAL (SELECT unnest(generate_series(last_seq + 1, last_seq + 20)) AS seq) s
"""

SWEEP_PROBES_SQL = _DISCOVERY_CTE + """
SELECT c.day, CAST(s.seq AS BIGINT) AS seq, strftime(c.day, '%Y-%m%d') || printf('%03d', s.seq) AS requested_id,
       (h.seq IS NOT NULL) AS is_hit
FROM cursors c, LATERAL (SELECT unnest(generate_series(1, c.last_seq + 20)) AS seq) s
LEFT JOIN hits h ON h.day = c.day AND h.seq = s.seq
"""

DISCOVERY_SUMMARY_SQL = _DISCOVERY_CTE + """
SELECT c.day,
       (SELECT count(DISTINCT fetch_id) FROM valid v WHERE v.day = c.day) AS probes,
       (SELECT count(DISTINCT fetch_id) FROM valid v WHERE v.day = c.day AND v.http_status = 500) AS misses,
       (SELECT count(*) FROM hits h WHERE h.day = c.day) AS hits,
       (SELECT count(*) FROM marked m WHERE m.day = c.day AND m.reached) AS reached,
       (SELECT count(*) FROM marked m WHERE m.day = c.day AND NOT m.reached) AS unreached,
       CAST(c.last_seq AS BIGINT) AS last_seq
FROM cursors c
"""
