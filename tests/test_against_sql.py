"""Jobs compared with DuckDB statements of what they return, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from rowtide.plans import feed, sql, tables, upserts
from tests.conftest import data_dir
from tests.helpers import duck, duck_rows, rows_of

CASES = {
    "captured_tables": (feed.captured_tables, sql.CAPTURED_TABLES),
    "current_state": (feed.current_state, sql.CURRENT_STATE),
    "state_as_of": (feed.state_as_of, sql.STATE_AS_OF),
    "compact_change_log": (feed.compact_change_log, sql.COMPACT_CHANGE_LOG),
    "table_activity": (feed.table_activity, sql.TABLE_ACTIVITY),
    "sliding_table_activity": (feed.sliding_table_activity, sql.SLIDING_TABLE_ACTIVITY),
    "daily_activity": (feed.daily_activity_half_open_labels, sql.DAILY_ACTIVITY_HALF_OPEN),
    "late_arrivals": (feed.late_arrivals, sql.LATE_ARRIVALS),
    "reject_malformed_records": (feed.reject_malformed_records, sql.REJECT_MALFORMED_RECORDS),
    "dedupe_redelivered_records": (feed.dedupe_redelivered_records,
                                   sql.DEDUPE_REDELIVERED_RECORDS),
    "land_feed_by_table": (feed.land_feed_by_table, sql.LAND_FEED_BY_TABLE),
    "select_tables": (feed.select_tables, sql.SELECT_TABLES),
    "changes_since": (tables.changes_since, sql.CHANGES_SINCE),
    "image_schema_drift": (feed.image_schema_drift, sql.IMAGE_SCHEMA_DRIFT),
    "read_upsert_log": (upserts.read_upsert_log, sql.READ_UPSERT_LOG),
    "upsert_log_current_state": (upserts.upsert_log_current_state,
                                 sql.UPSERT_LOG_CURRENT_STATE),
    "upsert_log_compaction": (upserts.upsert_log_compaction, sql.UPSERT_LOG_COMPACTION),
    "retract_changelog": (upserts.retract_changelog, sql.RETRACT_CHANGELOG),
    "members_retractions": (tables.members_retractions, sql.MEMBERS_RETRACTIONS),
    "members_mirror_merge": (tables.members_mirror_merge, sql.MEMBERS_MIRROR_MERGE),
    "replicate_positional": (upserts.replicate_positional, sql.REPLICATE_POSITIONAL),
    "backfill_new_tables": (tables.backfill_new_tables, sql.BACKFILL_NEW_TABLES),
    "change_feed_activity": (feed.change_feed_activity_job, sql.CHANGE_FEED_ACTIVITY),
    "activity_by_operation": (feed.activity_by_operation, sql.ACTIVITY_BY_OPERATION),
    "hot_keys_report": (feed.hot_keys_report, sql.HOT_KEYS_REPORT),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    job, statement = CASES[name]
    result = job(spark, path)
    expected = duck_rows(duck(path), statement, result.columns)
    assert rows_of(result) == expected
