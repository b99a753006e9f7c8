"""Streaming forms equal their batch forms, over several micro-batches and a
restart from the same checkpoint."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators import state
from rowtide.plans import feed, streams, tables, upserts
from rowtide.session import STATE_STORE
from tests.conftest import data_dir
from tests.helpers import rows_of

SF = "sf0.001"


def land(spark, rows, folder, schema, name):
    """Land each list of rows as its own delivery file, one after the other."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{folder}/{name}-{i:03d}")


def land_table(spark, scratch, name, parts=3, order=None):
    """Land a test table in ``parts`` ordered delivery files."""
    df = spark.read.parquet(os.path.join(data_dir(SF), f"{name}.parquet"))
    if order is None:
        df = df.withColumn("_pos", F.monotonically_increasing_id())
        order = "_pos"
    bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    folder = os.path.join(scratch, f"landing-{name}")
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(order) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(order) <= edges[i + 1])
        part.drop("_pos").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def test_current_state_stream_equals_batch(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    streamed = streams.stream_current_state(spark, data_dir(SF), source, max_files=1)
    assert rows_of(streamed) == rows_of(feed.current_state(spark, data_dir(SF)))


def test_current_state_stream_keeps_tombstones(spark, scratch):
    def rec(seq, op, name=None):
        image = json.dumps({"id": 1, "name": name})
        return (seq, "s.crm.members", op, 1, 1000, '{"id":1}',
                image if op == "DELETE" else None, None if op == "DELETE" else image)

    source = os.path.join(scratch, "feed")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    land(spark, [[rec(1, "CREATE", "a"), rec(3, "DELETE")]], source, schemas.CHANGE_RECORDS, "a")
    streams.stream_current_state(spark, scratch, source, 1, out, checkpoint)
    # The older update arrives after the delete, in a later micro-batch.
    land(spark, [[rec(2, "UPDATE", "b")]], source, schemas.CHANGE_RECORDS, "b")
    result = streams.stream_current_state(spark, scratch, source, 1, out, checkpoint)
    assert result.count() == 0


def test_land_feed_stream_dedupes_across_batches(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    streamed = streams.stream_land_feed(spark, data_dir(SF), source, max_files=1)
    assert rows_of(streamed) == rows_of(feed.land_feed_by_table(spark, data_dir(SF)))


def test_retract_stream_equals_batch_and_replay_emits_nothing(spark, scratch):
    source = land_table(spark, scratch, "upsert_messages", order="msg_offset")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    streamed = streams.stream_retract_changelog(spark, data_dir(SF), source, 1, out, checkpoint)
    batch = upserts.retract_changelog(spark, data_dir(SF))
    assert rows_of(streamed) == rows_of(batch)
    # Replay old messages in a new delivery: nothing new is emitted.
    old = spark.read.parquet(os.path.join(data_dir(SF), "upsert_messages.parquet")).limit(20)
    old.write.parquet(os.path.join(source, "replayed"))
    again = streams.stream_retract_changelog(spark, data_dir(SF), source, 1, out, checkpoint)
    assert rows_of(again) == rows_of(batch)


def test_table_activity_stream_equals_batch(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    streamed = streams.stream_table_activity(spark, data_dir(SF), source, max_files=1)
    assert rows_of(streamed) == rows_of(feed.table_activity(spark, data_dir(SF)))


def test_orders_mirror_stream_equals_batch(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    streamed = streams.stream_orders_mirror(spark, data_dir(SF), source, max_files=1)
    assert rows_of(streamed) == rows_of(tables.orders_mirror_merge(spark, data_dir(SF)))


def test_upsert_log_stream_follows_current_state(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    log = streams.stream_upsert_log(spark, data_dir(SF), source, max_files=1)
    last = state.last_change_per_key(log, ["key"], "seq", ["value"])
    now = sorted((json.loads(r["value"])["user_id"], json.loads(r["value"])["user_name"])
                 for r in last.where("value IS NOT NULL").collect())
    mirror = sorted((r["id"], r["name"]) for r in
                    tables.members_mirror_merge(spark, data_dir(SF)).collect())
    assert now == mirror


def test_snapshot_then_changes_stream_equals_batch(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    streamed = streams.stream_snapshot_then_changes(spark, data_dir(SF), source, max_files=1)
    assert rows_of(streamed) == rows_of(tables.snapshot_then_changes(spark, data_dir(SF)))


def test_changes_since_stream_reuses_saved_start(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    start = 170930000000000000
    first = streams.stream_changes_since(spark, data_dir(SF), start, source, 1, out, checkpoint)
    store = os.path.join(scratch, "store")
    batch = tables.changes_since(spark, data_dir(SF), start, store)
    assert rows_of(first) == rows_of(batch)
    again = streams.stream_changes_since(spark, data_dir(SF), None, source, 1, out, checkpoint)
    assert rows_of(again) == rows_of(batch)
    assert rows_of(tables.changes_since(spark, data_dir(SF), None, store)) == rows_of(batch)


def test_resume_after_restart_loses_and_repeats_nothing(spark, scratch):
    source = land_table(spark, scratch, "change_records", parts=4)
    result = streams.resume_after_restart(spark, data_dir(SF), source, 1, stop_after_batches=2)
    expected = feed.compact_envelope(spark, data_dir(SF))
    assert sorted(r["seq"] for r in result.collect()) == sorted(
        r["seq"] for r in expected.collect())


def test_change_feed_job_lines_and_rejects(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    out = os.path.join(scratch, "job")
    ledger = streams.change_feed_job(spark, data_dir(SF), source, 1, out,
                                     os.path.join(scratch, "cp"))
    lines = streams.change_feed_lines(spark, out)
    assert sorted(r["line"] for r in lines.collect()) == sorted(
        r["line"] for r in ledger.collect())
    records = spark.read.parquet(os.path.join(data_dir(SF), "change_records.parquet"))
    rejects = spark.read.parquet(os.path.join(out, "rejects"))
    captured = ledger.count()
    assert rejects.count() + captured <= records.count()
    for row in ledger.limit(50).collect():
        assert set(json.loads(row["line"])) == {"database", "table", "before", "after", "op", "ts"}


def test_camera_alert_stream_equals_the_batch_job(spark, scratch):
    from rowtide.plans import alerting

    def sender(body, timeout):
        return 503 if body.endswith('"]}}') and "online" in body else 200

    source = land_table(spark, scratch, "envelope_messages", order="msg_offset")
    streamed = streams.stream_camera_alerts(spark, data_dir(SF), sender, -1, source, 1)
    batch = alerting.camera_alert_job(spark, data_dir(SF), sender)
    assert rows_of(streamed) == rows_of(batch)
    assert {r["status"] for r in batch.collect()} == {"sent", "failed"}


def test_current_state_stream_equals_batch_on_odd_rows(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    records = spark.read.parquet(os.path.join(odd, "change_records.parquet"))
    source = os.path.join(scratch, "odd-landing")
    for i, part in enumerate(records.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(f"{source}/part-{i:03d}")
    streamed = streams.stream_current_state(spark, odd, source, max_files=1)
    assert rows_of(streamed) == rows_of(feed.current_state(spark, odd))


def test_compacting_landed_files_keeps_every_row(spark, scratch):
    source = land_table(spark, scratch, "change_records")
    out = os.path.join(scratch, "landed")
    streamed = streams.stream_land_feed(spark, data_dir(SF), source, 1, out,
                                        os.path.join(scratch, "cp"))
    packed = feed.compact_landed_files(spark, os.path.join(out, "changes"),
                                       os.path.join(scratch, "packed"))
    assert rows_of(packed) == rows_of(streamed)


def test_stream_jobs_take_a_streaming_dataframe(spark, scratch):
    from rowtide.sources import stream_table
    folder = land_table(spark, scratch, "upsert_messages", order="msg_offset")
    topic = stream_table(spark, folder, "upsert_messages", 1)
    streamed = streams.stream_retract_changelog(spark, data_dir(SF), source=topic)
    assert rows_of(streamed) == rows_of(upserts.retract_changelog(spark, data_dir(SF)))


def test_activity_streams_on_arrival_and_with_a_watermark_obey_their_laws(spark, scratch):
    from pyspark.sql import functions as F

    from rowtide.operators.feed import valid_records
    source = land_table(spark, scratch, "change_records")
    records = spark.read.parquet(os.path.join(data_dir(SF), "change_records.parquet"))
    valid = valid_records(records)
    arrived = streams.table_activity_processing_time(spark, data_dir(SF), source, 1)
    assert arrived.agg(F.sum("n")).first()[0] == valid.count()
    watermarked = streams.table_activity_watermarked(spark, data_dir(SF), source, 1)
    total = watermarked.agg(F.sum("n")).first()[0] or 0
    assert 0 < total <= valid.select("seq").distinct().count()


@pytest.fixture
def default_state_store(spark):
    """The session as a user has it who does not choose a state store."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    yield spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, before)


def test_retractions_need_no_state_store_setting(spark, scratch, default_state_store):
    def message(offset, name):
        value = None if name is None else json.dumps({"user_id": 1, "user_name": name})
        return (offset, 0, '{"user_id":1}', value, None)

    land(spark, [[message(1, "a")], [message(2, "b"), message(3, None)]], f"{scratch}/in", schemas.UPSERT_MESSAGES, "m")
    rows = streams.stream_retract_changelog(spark, scratch, f"{scratch}/in", 1).collect()
    assert sorted((r.msg_offset, r.kind, r.user_name) for r in rows) == [
        (1, "+I", "a"), (2, "+U", "b"), (2, "-U", "a"), (3, "-D", "b")]
    assert spark.conf.get(STATE_STORE) == default_state_store


def test_order_report_needs_no_state_store_setting(spark, scratch, default_state_store):
    def line(seq, order, qty):
        image = json.dumps({"item_id": 5, "order_id": order, "qty": qty, "price": "2.50"})
        return (seq, "s.shop.order_items", "UPDATE", 1, 1000, '{"item_id":5}', None, image)

    orders = [(n, 1, "new", Decimal(9), None, None, None, None, None) for n in (1, 2)]
    spark.createDataFrame(orders, schemas.ORDER_ROWS).write.parquet(f"{scratch}/order_rows.parquet")
    land(spark, [[line(1, 1, 3)], [line(2, 2, 4)]], f"{scratch}/in", schemas.CHANGE_RECORDS, "r")
    report = streams.stream_order_report(spark, scratch, f"{scratch}/in", 1).collect()
    assert sorted((r.order_id, r.lines, r.units, r.lines_total) for r in report) == [
        (1, 0, 0, Decimal(0)), (2, 1, 4, Decimal(10))]
    assert spark.conf.get(STATE_STORE) == default_state_store
