"""Streaming jobs wired from a folder of tables.

``folder`` holds the static tables (snapshots, capture list).  ``source``
is the landing folder the streamed table arrives in, one Parquet file per
delivery, or a streaming DataFrame with the table's columns (for example a
topic read with ``sources.kafka.read_topic``); without it the table's own
file in ``folder`` is streamed as a single micro-batch.  ``max_files`` caps the files per micro-batch.  Each
job runs with an available-now trigger into a new run folder under the
session's working folder (or ``out``/``checkpoint`` when given, to resume
an earlier run) and returns what its sink holds.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.alerts import Sender
from rowtide.operators.feed import feed_tables, match_capture_list, valid_records
from rowtide.operators.orders import order_images
from rowtide.plans import defaults
from rowtide.plans.alerting import CAMERA_DB, CAMERA_TABLE
from rowtide.schemas import CHANGE_RECORDS
from rowtide.session import run_dir, table_exists
from rowtide.sinks import TopicSink, read_lines, read_topic_folder, write_once
from rowtide.sources import (read_capture_list, read_member_rows, read_order_rows, read_table,
                             stream_table)
from rowtide.streaming import activity as stream_activity
from rowtide.streaming import alerts as stream_alerts
from rowtide.streaming import captured
from rowtide.streaming import feed as stream_feed
from rowtide.streaming import tables as stream_tables
from rowtide.streaming.digests import AlertDigests
from rowtide.streaming.reports import OrderReport
from rowtide.streaming.retries import AttemptSender, RetriedAlerts


def _stream(spark: SparkSession, folder: str, name: str, source: str | DataFrame | None,
            max_files: int | None) -> DataFrame:
    if isinstance(source, DataFrame):
        return source
    if source:
        return stream_table(spark, source, name, max_files)
    return stream_table(spark, folder, name, single_file=True)


def _dirs(spark: SparkSession, name: str, out: str | None, checkpoint: str | None):
    base = run_dir(spark, name)
    return out or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_land_feed(spark: SparkSession, folder: str, source: str | None = None,
                     max_files: int | None = None, out: str | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Land the streamed feed partitioned by db and tbl, one row per position, rejects aside."""
    out, checkpoint = _dirs(spark, "land-feed", out, checkpoint)
    stream_feed.land_feed(_stream(spark, folder, "change_records", source, max_files),
                          out, checkpoint)
    return spark.read.parquet(f"{out}/changes").select(
        "seq", "db", "tbl", "op", "ts", "record_key", "before", "after")


def resume_after_restart(spark: SparkSession, folder: str, source: str | None = None,
                         max_files: int | None = 1, stop_after_batches: int = 2,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Write compact envelopes as a stream, stop after some micro-batches,
    restart from the same checkpoint and return the sink's rows."""
    out, checkpoint = _dirs(spark, "resume", out, checkpoint)
    records = _stream(spark, folder, "change_records", source, max_files)
    first = stream_feed.compact_envelopes(records, out, checkpoint, available_now=False,
                                          processing_time="0 seconds")
    deadline = time.monotonic() + 600
    try:
        while first.isActive and time.monotonic() < deadline:
            progress, status = first.lastProgress, first.status
            if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
                break
            if progress is not None and not status["isDataAvailable"] \
                    and not status["isTriggerActive"]:
                break
            time.sleep(0.2)
    finally:
        first.stop()
    again = _stream(spark, folder, "change_records", source, max_files)
    stream_feed.compact_envelopes(again, out, checkpoint).awaitTermination()
    return spark.read.parquet(out).select("seq", "envelope")


def change_feed_job(spark: SparkSession, folder: str, source: str | None = None,
                    max_files: int | None = None, out: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """The change-feed job: compact lines of captured tables in a text folder
    (``out/lines``), positions in ``out/ledger``, malformed records in
    ``out/rejects``.  Returns (seq, line) from the ledger."""
    out, checkpoint = _dirs(spark, "change-feed", out, checkpoint)
    stream_feed.change_feed(_stream(spark, folder, "change_records", source, max_files),
                            read_capture_list(spark, folder), out, checkpoint)
    return spark.read.parquet(f"{out}/ledger").select("seq", "line")


def change_feed_local_times_job(spark: SparkSession, folder: str, source: str | None = None,
                                max_files: int | None = None, out: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """The change-feed job with dates and times as standard text, instants in each server's zone."""
    out, checkpoint = _dirs(spark, "change-feed-local", out, checkpoint)
    stream_feed.change_feed(_stream(spark, folder, "change_records", source, max_files),
                            read_capture_list(spark, folder), out, checkpoint, local_times=True)
    return spark.read.parquet(f"{out}/ledger").select("seq", "line")


def follow_captured_tables(spark: SparkSession, folder: str, out: str, checkpoint: str,
                           without: tuple[str, str, str] | None = None,
                           snapshots_of: dict[tuple[str, str, str], DataFrame] | None = None,
                           position: int | None = None, source: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Land the changes of the capture list's tables, but for ``without``; see
    ``streaming.captured`` for what happens when a later start has another list."""
    present = spark.read.schema(CHANGE_RECORDS).option("recursiveFileLookup", "true").parquet(
        source or f"{folder}/change_records.parquet")
    tables = match_capture_list(feed_tables(valid_records(present)), read_capture_list(spark, folder))
    if without:
        tables = tables.where(F.struct("server", "db", "tbl") != F.struct(*[F.lit(x) for x in without]))
    captured.follow_tables(spark, _stream(spark, folder, "change_records", source, max_files), present, tables,
                           out, checkpoint, snapshots_of, position)
    return captured.read_followed(spark, out)


ORDERS = ("dbsrv1", "shop", "orders")


def restart_with_added_table_job(spark: SparkSession, folder: str, cutover: int = defaults.DEFAULT_AS_OF,
                                 source: str | None = None, max_files: int | None = None,
                                 out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Follow all captured tables but the orders, then start again with the orders added: they
    begin with a snapshot taken at ``cutover`` while the other tables resume."""
    out, checkpoint = _dirs(spark, "added-table", out, checkpoint)
    follow_captured_tables(spark, folder, out, checkpoint, without=ORDERS, source=source, max_files=max_files)
    return follow_captured_tables(
        spark, folder, out, checkpoint, source=source, max_files=max_files, position=cutover,
        snapshots_of={ORDERS: order_images(read_table(spark, folder, "order_rows_later"))})


def recapture_table_job(spark: SparkSession, folder: str, deliveries: Iterable[str], off: int = defaults.TAKEN_OFF,
                        back: int = defaults.DEFAULT_AS_OF, max_files: int | None = None,
                        out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Follow all captured tables, take the orders off the list at position ``off`` and put them
    back at ``back`` with a new snapshot.

    ``deliveries`` gives the landing folder once for each of the three starts, when the
    changes up to the next start have been delivered to it."""
    out, checkpoint = _dirs(spark, "recapture", out, checkpoint)
    lists = [{}, {"without": ORDERS, "position": off},
             {"position": back, "snapshots_of": {ORDERS: order_images(read_table(spark, folder, "order_rows_later"))}}]
    for source, listed in zip(deliveries, lists):
        landed = follow_captured_tables(spark, folder, out, checkpoint, source=source, max_files=max_files, **listed)
    return landed


def change_feed_lines(spark: SparkSession, out: str) -> DataFrame:
    """The text lines a change-feed run wrote."""
    return read_lines(spark, f"{out}/lines")


def change_feed_publish_job(spark: SparkSession, folder: str, source: str | None = None,
                            max_files: int | None = None, topic: TopicSink | None = None,
                            out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """The change-feed job publishing every line to one topic without a key."""
    out, checkpoint = _dirs(spark, "change-feed-publish", out, checkpoint)
    topic = topic or TopicSink(topic="change_feed", folder=f"{out}/topics")
    stream_feed.change_feed(_stream(spark, folder, "change_records", source, max_files),
                            read_capture_list(spark, folder), out, checkpoint, topic)
    if topic.folder:
        return read_topic_folder(spark, topic)
    return spark.read.parquet(f"{out}/ledger").select(
        F.lit(None).cast("string").alias("key"), F.col("line").alias("value"))


def stream_current_state(spark: SparkSession, folder: str, source: str | None = None,
                         max_files: int | None = None, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Keep the current rows of every table up to date as changes stream in, deletes included."""
    out, checkpoint = _dirs(spark, "current-state", out, checkpoint)
    stream_feed.current_state(_stream(spark, folder, "change_records", source, max_files),
                              out, checkpoint)
    return stream_feed.read_current_state(spark, out)


def stream_table_activity(spark: SparkSession, folder: str, source: str | None = None,
                          max_files: int | None = None, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Per-table ten-minute counts kept up to date as changes stream in, late ones included."""
    out, checkpoint = _dirs(spark, "table-activity", out, checkpoint)
    stream_feed.table_activity(_stream(spark, folder, "change_records", source, max_files),
                               out, checkpoint)
    return stream_feed.read_table_activity(spark, out)


def stream_changes_since(spark: SparkSession, folder: str, start: int | None = None,
                         source: str | None = None, max_files: int | None = None,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Follow new changes from a start saved beside the checkpoint."""
    out, checkpoint = _dirs(spark, "changes-since", out, checkpoint)
    records = _stream(spark, folder, "change_records", source, max_files)
    store = f"{checkpoint}-start"
    if isinstance(source, DataFrame):
        if start is None and not table_exists(spark, store, "json"):
            raise ValueError("a streaming DataFrame source needs a start position on its first run")
        batch = None
    elif source:
        batch = spark.read.schema(records.schema).option("recursiveFileLookup", "true") \
            .parquet(source)
    else:
        batch = spark.read.schema(records.schema).parquet(f"{folder}/change_records.parquet")
    stream_feed.changes_since(spark, records, out, checkpoint, store, start, batch)
    return spark.read.parquet(out).drop("batch")


def stream_retract_changelog(spark: SparkSession, folder: str, source: str | None = None,
                             max_files: int | None = None, out: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Stream the upsert topic as +I, -U, +U and -D rows, recalling each key's value in state."""
    out, checkpoint = _dirs(spark, "retractions", out, checkpoint)
    stream_tables.retract_changelog(_stream(spark, folder, "upsert_messages", source, max_files),
                                    out, checkpoint)
    return stream_tables.read_retractions(spark, out)


def stream_upsert_log(spark: SparkSession, folder: str, source: str | None = None,
                      max_files: int | None = None, cutover: int = defaults.SNAPSHOT_CUTOVER,
                      out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Replicate the members table continuously into an upsert log keyed by user_id."""
    out, checkpoint = _dirs(spark, "members-upsert-log", out, checkpoint)
    stream_tables.members_upsert_log(
        spark, read_member_rows(spark, folder),
        _stream(spark, folder, "change_records", source, max_files), out, checkpoint, cutover)
    return stream_tables.read_upsert_log_folder(spark, out)


def replicate_members_job(spark: SparkSession, folder: str, source: str | None = None,
                          max_files: int | None = None,
                          cutover: int = defaults.SNAPSHOT_CUTOVER, out: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Replication job, write side: members snapshot and later changes as an
    upsert log keyed by user_id, resumable from its checkpoint."""
    return stream_upsert_log(spark, folder, source, max_files, cutover, out, checkpoint)


def stream_orders_mirror(spark: SparkSession, folder: str, source: str | None = None,
                         max_files: int | None = None, cutover: int = defaults.SNAPSHOT_CUTOVER,
                         out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep the typed orders mirror merged micro-batch by micro-batch."""
    out, checkpoint = _dirs(spark, "orders-mirror", out, checkpoint)
    stream_tables.orders_mirror(spark, read_order_rows(spark, folder),
                                _stream(spark, folder, "change_records", source, max_files),
                                out, checkpoint, cutover)
    return stream_tables.read_orders_mirror(spark, out)


def stream_order_report(spark: SparkSession, folder: str, source: str | None = None, max_files: int | None = None,
                        cutover: int = defaults.SNAPSHOT_CUTOVER, out: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Keep the report of orders and their lines current as changes of both stream in."""
    out, checkpoint = _dirs(spark, "order-report", out, checkpoint)
    report = OrderReport(spark, out)
    report.follow(read_order_rows(spark, folder), _stream(spark, folder, "change_records", source, max_files),
                  checkpoint, cutover)
    write_once(report.orphans(), f"{run_dir(spark, 'order-report')}/orphans")
    return report.report()


def stream_snapshot_then_changes(spark: SparkSession, folder: str, source: str | None = None,
                                 max_files: int | None = None,
                                 cutover: int = defaults.SNAPSHOT_CUTOVER,
                                 cutover_ts: datetime = defaults.SNAPSHOT_TIME,
                                 out: str | None = None,
                                 checkpoint: str | None = None) -> DataFrame:
    """Land the orders snapshot, then stream every later change, as one change log."""
    out, checkpoint = _dirs(spark, "snapshot-then-changes", out, checkpoint)
    stream_tables.snapshot_then_changes(
        spark, read_order_rows(spark, folder),
        _stream(spark, folder, "change_records", source, max_files), out, checkpoint,
        cutover, cutover_ts)
    return stream_tables.read_log_folder(spark, out).select(
        "seq", "op", "order_id", "ts", "before", "after")


def stream_camera_alerts(spark: SparkSession, folder: str, sender: Sender,
                         start_offset: int = -1, source: str | None = None,
                         max_files: int | None = None, out: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """The alerting job as a stream: camera alerts posted per micro-batch with statuses."""
    out, checkpoint = _dirs(spark, "camera-alerts", out, checkpoint)
    stream_alerts.camera_alert_stream(
        spark, _stream(spark, folder, "envelope_messages", source, max_files), out, checkpoint,
        sender, start_offset, defaults.ALERT_MENTIONS)
    return stream_alerts.read_camera_alerts(spark, out)


def camera_alert_digest_job(spark: SparkSession, folder: str, sender: Sender, gap: timedelta = timedelta(minutes=10),
                            source: str | None = None, max_files: int | None = None, out: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Post one message for each burst of changes of a camera instead of one for each change."""
    out, checkpoint = _dirs(spark, "camera-digests", out, checkpoint)
    digests = AlertDigests(spark, out, checkpoint, sender, CAMERA_DB, CAMERA_TABLE, gap, defaults.ALERT_MENTIONS)
    digests.run(_stream(spark, folder, "envelope_messages", source, max_files))
    return digests.statuses()


def alert_retry_job(spark: SparkSession, folder: str, sender: AttemptSender, retries: int = 2, pause: float = 5.0,
                    source: str | None = None, max_files: int | None = None, out: str | None = None,
                    checkpoint: str | None = None, **clock) -> DataFrame:
    """Post the camera alerts, repeat failed posts after growing pauses, and set aside what never arrives."""
    out, checkpoint = _dirs(spark, "retried-alerts", out, checkpoint)
    retried = RetriedAlerts(spark, out, checkpoint, sender, CAMERA_DB, CAMERA_TABLE, retries, pause,
                            defaults.ALERT_MENTIONS, **clock)
    retried.run(_stream(spark, folder, "envelope_messages", source, max_files))
    return retried.statuses()


def table_activity_processing_time(spark: SparkSession, folder: str, source: str | None = None,
                                   max_files: int | None = None, out: str | None = None,
                                   checkpoint: str | None = None) -> DataFrame:
    """Changes per table per 10 ms window of processing time, as records arrive."""
    out, checkpoint = _dirs(spark, "activity-processing-time", out, checkpoint)
    stream_activity.processing_time_activity(
        _stream(spark, folder, "change_records", source, max_files), out, checkpoint)
    return stream_activity.read_window_counts(spark, out)


def table_activity_watermarked(spark: SparkSession, folder: str, source: str | None = None,
                               max_files: int | None = None, delay: str = "1 hour",
                               out: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Per-table window counts on change time with a watermark bounding state."""
    out, checkpoint = _dirs(spark, "activity-watermarked", out, checkpoint)
    stream_activity.watermarked_activity(
        _stream(spark, folder, "change_records", source, max_files), out, checkpoint,
        delay=delay)
    return stream_activity.read_window_counts(spark, out, batched=False)
