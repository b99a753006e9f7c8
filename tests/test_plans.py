"""Physical plans: narrow operators do not shuffle, only alert delivery uses
Python, filters reach the Parquet scan and scans read only needed columns."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from rowtide.operators import activity, alerts, envelopes, feed as feed_ops, history, temporals
from rowtide.plans import alerting, feed, streams, tables, upserts
from rowtide.schemas import CAPTURE_LIST, CHANGE_RECORDS
from rowtide.sources import read_change_records, read_envelope_messages
from tests.conftest import data_dir

SF = "sf0.001"


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


NARROW = {
    "compact_envelope": lambda s: envelopes.compact_envelope(read_change_records(s, data_dir(SF))),
    "select_tables": lambda s: feed.select_tables(s, data_dir(SF)),
    "parse_standard_envelope": lambda s: alerting.parse_standard_envelope(s, data_dir(SF)),
    "alert_payloads": lambda s: alerting.alert_payloads(s, data_dir(SF)),
    "normalize_temporals": lambda s: tables.normalize_temporals(s, data_dir(SF)),
    "read_upsert_log": lambda s: upserts.read_upsert_log(s, data_dir(SF)),
}


@pytest.mark.parametrize("name", ["compact_envelope", "select_tables",
                                  "parse_standard_envelope", "alert_payloads",
                                  "normalize_temporals", "read_upsert_log"])
def test_narrow_operators_do_not_shuffle(spark, name):
    text = plan_text(NARROW[name](spark))
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [feed.current_state, feed.table_activity, feed.captured_tables,
                                 tables.members_retractions, upserts.retract_changelog,
                                 tables.orders_mirror_merge])
def test_jobs_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, data_dir(SF)))
    assert "Python" not in text and "MapInPandas" not in text


def test_filters_and_pruning_reach_the_scan(spark):
    records = read_change_records(spark, data_dir(SF))
    df = feed_ops.table_changes(records, "shop", "orders").select("seq", "after")
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "IsNotNull(ts_sec)" in pushed
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "after" in read_schema
    assert "ts_ms" not in read_schema and "before" not in read_schema


def test_state_shuffles_once_after_partial_aggregation(spark):
    text = plan_text(feed.current_state(spark, data_dir(SF)))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "partial_max_by" in text and "before" not in text.split("partial_max_by")[1][:200]


def test_landing_dedupes_and_groups_tables_in_one_exchange(spark):
    text = plan_text(feed_ops.landed_change_log(read_change_records(spark, data_dir(SF))))
    tree = text.split("\n\n")[0]
    assert tree.count("Exchange") == 1
    assert "rangepartitioning" in text.lower()


def exchanges(df):
    """Shuffles and scans of a plan, each counted once."""
    tree = plan_text(df).split("\n\n")[0]
    return tree.count("Exchange hashpartitioning") + tree.count("Exchange ("), tree.count("Scan parquet")


def test_mirrors_shuffle_once_and_churn_twice(spark):
    mirror = tables._orders_mirror(spark, data_dir(SF), 0, None)
    assert exchanges(mirror) == (1, 2)
    churn = activity.field_churn(read_change_records(spark, data_dir(SF)))
    assert exchanges(churn) == (2, 1)


def test_retractions_read_the_written_log_only(spark):
    shuffles, scans = exchanges(tables.members_retractions(spark, data_dir(SF)))
    assert scans <= 2 and shuffles <= 4


def test_history_jobs_shuffle_narrow_rows(spark, scratch):
    records = read_change_records(spark, data_dir(SF))
    lost = history.lost_changes(records, f"{scratch}/lost")
    assert "before" not in plan_text(lost) and "after" not in plan_text(lost)
    versions = history.row_versions(records, f"{scratch}/versions")
    # Four shuffles of narrow rows find what ended each version, one joins them with the images, which take one.
    shuffles, scans = exchanges(versions)
    assert shuffles <= 6 and scans <= 3
    assert plan_text(versions).count("after:string") == 1


@pytest.mark.parametrize("job", [
    lambda m: alerts.distinct_changes(m, "monitor", "camera_status"),
    lambda m: alerts.alert_payloads(m, db="monitor", tbl="camera_status"),
    envelopes.after_images, envelopes.reject_corrupt_envelopes])
def test_a_message_is_parsed_once(spark, job):
    plan = job(read_envelope_messages(spark, data_dir(SF)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 1


@pytest.fixture()
def unknown_sizes(spark):
    """Joins as Spark plans them in a micro-batch, where it neither knows sizes nor plans again."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def busy_table(spark):
    """Records of one table in four partitions, and the list that captures it."""
    records = spark.createDataFrame(
        [(i, "one.shop.orders", "UPDATE", i, i * 1000, f'{{"order_id":{i}}}', None,
          '{"updated_at":"2024-03-01T00:00:00Z"}') for i in range(1, 41)], CHANGE_RECORDS)
    listed = spark.createDataFrame([(1, "one", "shop", "ord.*", True, None, None, "Asia/Tokyo")], CAPTURE_LIST)
    return records.repartition(4), listed


def test_captured_records_of_a_busy_table_stay_in_many_tasks(spark, unknown_sizes):
    captured = feed_ops.captured_records(*busy_table(spark))
    assert captured.count() == 40
    assert captured.select(F.spark_partition_id()).distinct().count() == 4


def test_local_times_of_a_busy_table_are_written_in_many_tasks(spark, unknown_sizes):
    records, listed = busy_table(spark)
    local = temporals.local_time_images(records, feed_ops.server_zones(records, listed), {"shop.orders.updated_at": "TIMESTAMP"})
    assert [r.after for r in local.select("after").distinct().collect()] == ['{"updated_at":"2024-03-01 09:00:00"}']
    assert local.select("after", F.spark_partition_id()).distinct().count() == 4


def test_lines_of_a_busy_table_are_published_by_many_tasks(spark, scratch, unknown_sizes):
    records, listed = busy_table(spark)
    records.write.parquet(f"{scratch}/landed")
    listed.write.parquet(f"{scratch}/capture_list.parquet")
    published = streams.change_feed_publish_job(spark, scratch, f"{scratch}/landed")
    assert published.count() == 40
    assert published.select(F.input_file_name()).distinct().count() == 4
