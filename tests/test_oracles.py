"""Queries that need no page parsing agree with their equivalent SQL on DuckDB."""

import os

import pytest

from custodia.plans import audits, discovery, parsing, provision, reports, tracking
from oracle_compare import diff, duckdb_rows, spark_rows

CASES = {
    "provision_stored_tables": (provision.provision_stored_tables, provision.STORED_TABLE_COLUMNS_SQL),
    "capture_validation": (audits.capture_validation, audits.CAPTURE_VALIDATION_SQL),
    "duplicate_captures": (audits.duplicate_captures, audits.DUPLICATE_CAPTURES_SQL),
    "late_captures": (audits.late_captures, audits.LATE_CAPTURES_SQL),
    "read_stored_tables": (audits.read_stored_tables, audits.READ_STORED_TABLES_SQL),
    "classify_responses": (parsing.classify_responses, parsing.CLASSIFY_RESPONSES_SQL),
    "booking_ids": (parsing.booking_ids, parsing.BOOKING_IDS_SQL),
    "latest_history_rows": (tracking.latest_history_rows, tracking.LATEST_HISTORY_ROWS_SQL),
    "reachable_hits": (discovery.reachable_hits, discovery.REACHABLE_HITS_SQL),
    "unreachable_hits": (discovery.unreachable_hits, discovery.UNREACHABLE_HITS_SQL),
    "daily_cursors": (discovery.daily_cursors, discovery.DAILY_CURSORS_SQL),
    "candidate_ids": (discovery.candidate_ids, discovery.CANDIDATE_IDS_SQL),
    "sweep_probes": (discovery.sweep_probes, discovery.SWEEP_PROBES_SQL),
    "discovery_summary": (discovery.discovery_summary, discovery.DISCOVERY_SUMMARY_SQL),
    "visit_cadence": (reports.visit_cadence, reports.VISIT_CADENCE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    root = os.path.join(data_dir, "sf0.01")
    only_spark, only_sql = diff(spark_rows(job(spark, root)), duckdb_rows(root, sql))
    assert not only_spark and not only_sql
