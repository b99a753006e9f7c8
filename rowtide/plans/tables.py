"""Jobs over single captured tables: typed changes, temporal normalisation,
snapshots with their later changes, mirrors, retractions and the upsert and
append logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import feed, orders, retract, snapshots, state, upserts
from rowtide.operators.common import full_match
from rowtide.operators.envelopes import compact_line
from rowtide.operators.temporals import normalize_temporals as normalize
from rowtide.plans import defaults
from rowtide.session import run_dir, table_exists
from rowtide.sinks import TopicSink, read_topic_folder, write_once, write_ordered_log, write_topic
from rowtide.sources import (read_capture_list, read_change_records, read_member_rows,
                             read_order_rows)


# Jobs that keep the last change of each key take the feed with its copies
# (``distinct=False``): the copies vanish in the same aggregate.
def _orders_changes(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return feed.table_changes(read_change_records(spark, folder), "shop", "orders", distinct)


def _members_changes(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return feed.table_changes(read_change_records(spark, folder), "crm", "members", distinct)


def typed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The orders changes decoded into the orders table's own types."""
    return orders.typed_order_changes(_orders_changes(spark, folder))


def normalize_temporals(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The orders snapshot with every date and time column as standard text."""
    return normalize(read_order_rows(spark, folder), zone, {"pickup_time": "TIME"})


def normalize_image_temporals(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """The orders changes with their date and time fields written as standard text in ``zone``."""
    return orders.order_image_temporals(_orders_changes(spark, folder), zone)


def snapshot_then_changes(spark: SparkSession, folder: str,
                          cutover: int | None = defaults.SNAPSHOT_CUTOVER,
                          cutover_ts: datetime = defaults.SNAPSHOT_TIME,
                          store: str | None = None) -> DataFrame:
    """The orders table as one change log: its snapshot at ``cutover``, then
    every later change.

    The position is saved in ``store`` before the table is read, and a later run with the same store
    uses the saved one.  Without a ``cutover`` it is the largest position in the feed."""
    store = store or f"{run_dir(spark, 'snapshot')}/cutover"
    position = snapshots.resolve_start(spark, store, read_change_records(spark, folder), cutover)
    return snapshots.snapshot_then_changes(read_order_rows(spark, folder),
                                           _orders_changes(spark, folder), "order_id",
                                           position, cutover_ts)


def changes_since(spark: SparkSession, folder: str, start: int | None = None,
                  store: str | None = None) -> DataFrame:
    """Changes after the saved start position.  The first run saves ``start``
    (or the largest position present) in ``store``; later runs reuse it."""
    records = read_change_records(spark, folder)
    store = store or f"{run_dir(spark, 'changes-since')}/start"
    begin = snapshots.resolve_start(spark, store, records, start)
    return snapshots.changes_since(records, begin)


def backfill_new_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Which wanted tables need a snapshot on restart."""
    return snapshots.backfill_plan(read_capture_list(spark, folder),
                                   read_change_records(spark, folder))


def members_mirror_merge(spark: SparkSession, folder: str,
                         cutover: int = defaults.SNAPSHOT_CUTOVER) -> DataFrame:
    """The members snapshot with every later change merged by id, written as
    a mirror table that keeps tombstones; returns the live rows."""
    start = read_member_rows(spark, folder).select(
        "id", "name", F.lit(cutover).cast("long").alias("seq"), F.lit("r").alias("op"))
    later = _members_changes(spark, folder, distinct=False).where(F.col("seq") > F.lit(cutover))
    changes = upserts.keyed_member_changes(later)
    merged = state.merge_mirror(start, changes, "id")
    stored = write_once(merged, f"{run_dir(spark, 'members-mirror')}/batch=0")
    return state.mirror_rows(stored).select("id", "name", "seq")


def _orders_mirror(spark: SparkSession, folder: str, cutover: int, until: int | None) -> DataFrame:
    """The orders snapshot merged with the changes after it, up to ``until``; tombstones kept."""
    start = orders.order_snapshot_mirror(read_order_rows(spark, folder), cutover)
    later = _orders_changes(spark, folder, distinct=False).where(F.col("seq") > F.lit(cutover))
    if until is not None:
        later = later.where(F.col("seq") <= F.lit(until))
    return state.merge_mirror(start, orders.order_mirror_changes(later), "order_id")


def orders_state(spark: SparkSession, folder: str, cutover: int = defaults.SNAPSHOT_CUTOVER,
                 until: int | None = None) -> DataFrame:
    """The typed orders rows now, or as they were at feed position ``until``."""
    return state.mirror_rows(_orders_mirror(spark, folder, cutover, until))


def orders_mirror_merge(spark: SparkSession, folder: str,
                        cutover: int = defaults.SNAPSHOT_CUTOVER) -> DataFrame:
    """The typed orders mirror: the snapshot merged with all later changes."""
    stored = write_once(_orders_mirror(spark, folder, cutover, None),
                        f"{run_dir(spark, 'orders-mirror')}/batch=0")
    return state.mirror_rows(stored)


def member_log(spark: SparkSession, folder: str,
               cutover: int = defaults.SNAPSHOT_CUTOVER) -> DataFrame:
    """The members snapshot at ``cutover`` and its later changes as one keyed
    log (seq, id, name, is_delete)."""
    snap = read_member_rows(spark, folder).select(
        F.lit(cutover).cast("long").alias("seq"), "id", "name",
        F.lit(False).alias("is_delete"))
    later = upserts.keyed_member_changes(
        _members_changes(spark, folder).where(F.col("seq") > F.lit(cutover)))
    return snap.unionByName(later.select("seq", "id", "name",
                                         (F.col("op") == "d").alias("is_delete")))


def members_retractions(spark: SparkSession, folder: str,
                        cutover: int = defaults.SNAPSHOT_CUTOVER) -> DataFrame:
    """The members snapshot and later changes as a retraction changelog."""
    # Several steps read the log, which is written once in narrow form.
    log = write_once(member_log(spark, folder, cutover), run_dir(spark, "member-log"))
    return retract.retractions(log, ["id"], "seq", "name", "is_delete") \
        .select("kind", "id", "name", "seq")


def to_upsert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The members changes as an upsert log keyed by id, written so that each
    key's messages are in position order."""
    log = upserts.to_upsert_log(_members_changes(spark, folder))
    return write_ordered_log(log, run_dir(spark, "members-upsert-log"))


def to_append_log(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Append the audit login log as plain JSON messages to the log folder
    ``log`` (a new folder by default) and return this batch's messages.  An
    update or delete fails the job, and nothing of the batch is committed."""
    changes = feed.table_changes(read_change_records(spark, folder), "audit", "login_log")
    batch = run_dir(spark, "login-append-batch")
    messages = write_once(upserts.append_messages(changes), batch)
    if log is not None:
        messages.write.mode("append").parquet(log)
    return messages


def publish_changes(spark: SparkSession, folder: str, key_by: str | None = None,
                    sink: TopicSink | None = None) -> DataFrame:
    """Compact lines of every valid record to one topic, keyless by default;
    ``key_by='record'`` keys each message by its record key."""
    records = feed.valid_records(read_change_records(spark, folder))
    key = F.col("record_key") if key_by == "record" else F.lit(None).cast("string")
    messages = records.select(key.alias("key"), compact_line().alias("value"))
    sink = sink or TopicSink(topic="changes", folder=run_dir(spark, "topics"))
    write_topic(messages, sink)
    if sink.folder:
        return read_topic_folder(spark, sink)
    return messages


def backfill_landed_feed(spark: SparkSession, folder: str, landed: str,
                         snapshots_by_table: dict[tuple[str, str, str], tuple[DataFrame, list[str]]],
                         snapshot_ts: datetime) -> DataFrame | None:
    """Append snapshots of newly wanted tables to a landed change log.

    A table offered in ``snapshots_by_table`` ((server, db, tbl) to its rows and key
    columns) is backfilled when the backfill plan says it needs a snapshot and ``landed`` holds
    no snapshot reads of it yet, so a job can call this at every start.  For each, the feed
    position is recorded, the rows are read, and they are appended to ``landed``
    (partitioned by db and tbl) as snapshot reads at that table's own
    cutover.  Tables already captured resume from the feed.  Returns the
    appended rows, or None when nothing needed a snapshot."""
    records = read_change_records(spark, folder)
    capture_list = read_capture_list(spark, folder)
    plan = snapshots.backfill_plan(capture_list, records).where(F.col("needs_snapshot"))
    offered = spark.createDataFrame(sorted(snapshots_by_table), "server string, db string, tbl string")
    in_feed = plan.where(F.col("tbl").isNotNull()).select(
        "server", F.col("db_name").alias("db"), "tbl")
    not_yet = (plan.where(F.col("tbl").isNull()).select("entry_id")
               .join(capture_list.withColumnRenamed("server", "from_server"), "entry_id")
               .join(offered, (F.col("from_server") == F.col("server")) & (F.col("db_name") == F.col("db"))
                     & full_match("tbl", "table_pattern"))
               .select("server", "db", "tbl"))
    wanted = offered.join(in_feed.unionByName(not_yet), ["server", "db", "tbl"], "left_semi")
    if table_exists(spark, landed):
        taken = spark.read.parquet(landed).where(F.col("op") == "r").select("db", "tbl").distinct()
        wanted = wanted.join(taken, ["db", "tbl"], "left_anti")
    chosen = {}
    for row in wanted.collect():
        rows, key_cols = snapshots_by_table[(row["server"], row["db"], row["tbl"])]
        taken, position = snapshots.take_snapshot(records, lambda rows=rows: rows)
        chosen[(row["db"], row["tbl"])] = (taken, key_cols, position)
    appended = snapshots.backfill_snapshots(chosen, snapshot_ts)
    if appended is None:
        return None
    appended.write.mode("append").partitionBy("db", "tbl").parquet(landed)
    return appended
