"""Jobs against their DuckDB statements, on the small tables and on the copy with odd rows."""

import datetime
import os

import duckdb
import pytest
from pyspark.sql import Row

from frames import DATA_DIR
from tidemark.booktrade import checks, events, jobs, reports, snapshots, stock
from tidemark.streaming import queries as stream_queries

CASES = [
    (checks.extract_profile, checks.EXTRACT_PROFILE_SQL),
    (checks.truncated_extract_guard, checks.TRUNCATED_EXTRACT_GUARD_SQL),
    (checks.dedupe_extract, checks.DEDUPE_EXTRACT_SQL),
    (checks.null_text_conflicts, checks.NULL_TEXT_CONFLICTS_SQL),
    (checks.digest_collisions, checks.DIGEST_COLLISIONS_SQL),
    (checks.role_validation, checks.ROLE_VALIDATION_SQL),
    (checks.column_roles, checks.COLUMN_ROLES_SQL),
    (checks.state_layout_names, checks.TO_STATE_LAYOUT_SQL),
    (checks.null_token_concat, checks.NULL_TOKEN_CONCAT_SQL),
    (checks.key_digest, checks.KEY_DIGEST_SQL),
    (checks.value_digest, checks.VALUE_DIGEST_SQL),
    (checks.add_fingerprints, checks.ADD_FINGERPRINTS_SQL),
    (checks.strip_fingerprints, checks.STRIP_FINGERPRINTS_SQL),
    (checks.from_state_layout, checks.FROM_STATE_LAYOUT_SQL),
    (stream_queries.stream_skipped_deliveries, stream_queries.STREAM_SKIPPED_DELIVERIES_SQL),
    (snapshots.align_snapshots, snapshots.ALIGN_SNAPSHOTS_SQL),
    (snapshots.new_image, snapshots.NEW_IMAGE_SQL),
    (snapshots.old_image, snapshots.OLD_IMAGE_SQL),
    (snapshots.inserted_rows, snapshots.INSERTED_ROWS_SQL),
    (snapshots.updated_rows, snapshots.UPDATED_ROWS_SQL),
    (snapshots.deleted_rows, snapshots.DELETED_ROWS_SQL),
    (snapshots.unchanged_rows, snapshots.UNCHANGED_ROWS_SQL),
    (snapshots.nonempty_classes, snapshots.NONEMPTY_CLASSES_SQL),
    (reports.change_counts, reports.CHANGE_COUNTS_SQL),
    (reports.publisher_churn, reports.PUBLISHER_CHURN_SQL),
    (reports.top_churn_publishers, reports.TOP_CHURN_PUBLISHERS_SQL),
    (reports.changed_columns, reports.CHANGED_COLUMNS_SQL),
    (reports.column_change_frequency, reports.COLUMN_CHANGE_FREQUENCY_SQL),
    (reports.diff_snapshots, reports.DIFF_SNAPSHOTS_SQL),
    (reports.next_state, reports.NEXT_STATE_SQL),
    (reports.apply_changes, reports.APPLY_CHANGES_SQL),
    (reports.rebuild_state_from_changes, reports.REBUILD_STATE_FROM_CHANGES_SQL),
    (reports.validity_history, reports.VALIDITY_HISTORY_SQL),
    (reports.net_changes, reports.NET_CHANGES_SQL),
    (reports.key_lifecycle, reports.KEY_LIFECYCLE_SQL),
    (reports.reappearing_keys, reports.REAPPEARING_KEYS_SQL),
    (reports.ignored_only_edits, reports.IGNORED_ONLY_EDITS_SQL),
    (reports.stale_ignored_values, reports.STALE_IGNORED_VALUES_SQL),
    (reports.moved_key_candidates, reports.MOVED_KEY_CANDIDATES_SQL),
    (reports.warehouse_churn, reports.WAREHOUSE_CHURN_SQL),
    (jobs.capture_changes, jobs.CAPTURE_CHANGES_SQL),
    (jobs.initial_load, jobs.INITIAL_LOAD_SQL),
    (jobs.capture_all_extracts, jobs.CAPTURE_ALL_EXTRACTS_SQL),
    (jobs.capture_digest_mode, jobs.CAPTURE_DIGEST_MODE_SQL),
    (jobs.capture_stock_changes, jobs.CAPTURE_STOCK_CHANGES_SQL),
    (jobs.change_csv_export, jobs.CHANGE_CSV_EXPORT_SQL),
    (jobs.state_write, jobs.STATE_WRITE_SQL),
    (jobs.state_scan, jobs.STATE_SCAN_SQL),
    (jobs.state_rollover, jobs.STATE_ROLLOVER_SQL),
    (jobs.state_consistency_check, jobs.STATE_CONSISTENCY_CHECK_SQL),
    (jobs.exchange_legacy_state, jobs.EXCHANGE_LEGACY_STATE_SQL),
    (jobs.repair_late_extracts, jobs.REPAIR_LATE_EXTRACTS_SQL),
    (events.enrich_stock_changes, events.ENRICH_STOCK_CHANGES_SQL),
    (events.publish_book_documents, events.PUBLISH_BOOK_DOCUMENTS_SQL),
    (stock.stock_value_ledger, stock.STOCK_VALUE_LEDGER_SQL),
]


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(DATA_DIR, request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, folder, job, sql):
    df = job(spark, folder)
    got = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    res = duck(folder).execute(sql)
    expected = sorted((norm(r) for r in res.fetchall()), key=repr)
    assert df.columns == [d[0] for d in res.description]
    assert got == expected
