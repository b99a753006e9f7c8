"""Streaming jobs over keyed tables: retraction changelogs, upsert-log
replication, the typed orders mirror and snapshot-then-changes logs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rowtide.functions import short_op, topic_db, topic_tbl
from rowtide.operators import feed, orders, snapshots, state, upserts
from rowtide.session import keyed_state, ship_by_value
from rowtide.streaming.batches import read_batches, run, write_batch
from rowtide.streaming.keyed import KeyedLog
from rowtide.streaming.seen import SeenPositions

REPLICATED_WITH_POSITION = T.StructType(upserts.REPLICATED_MEMBERS.fields + [
    T.StructField("seq", T.LongType()), T.StructField("op", T.StringType())])

class LastValues(StatefulProcessor):
    """Retractions of one user's messages from the last value kept in the stream's state.

    Messages at or below the last offset are copies and give nothing.  A trigger limit bounds the
    messages of one user that are put in order at once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", "seq bigint, user_name string, is_delete boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers: object) -> Iterator[Row]:
        seq, name, absent = self.last.get() or (None, None, True)
        for row in sorted(rows, key=lambda r: r.seq):
            if seq is not None and row.seq <= seq:
                continue
            kinds = []
            if row.is_delete:
                kinds = [] if absent else [("-D", name)]
            elif absent:
                kinds = [("+I", row.user_name)]
            elif row.user_name != name:
                kinds = [("-U", name), ("+U", row.user_name)]
            for kind, value in kinds:
                yield Row(kind=kind, user_id=key[0], user_name=value, msg_offset=row.seq)
            seq, name, absent = row.seq, row.user_name, row.is_delete
        self.last.update((seq, name, absent))

    def close(self) -> None:
        pass


def retract_changelog(messages: DataFrame, out: str, checkpoint: str,
                      every: str | None = None) -> StreamingQuery:
    """Stream upsert messages as +I, -U, +U and -D rows into ``out/rows``.

    A micro-batch reads and updates only the state of its own users.  Messages must arrive in offset order across
    micro-batches."""
    ship_by_value(LastValues)
    decoded = upserts.read_upsert_log(messages).select("user_id", "seq", "user_name", "is_delete")
    rows = decoded.groupBy("user_id").transformWithState(
        LastValues(), "kind string, user_id bigint, user_name string, msg_offset bigint", "append", "none")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/rows", batch_id)

    with keyed_state(messages.sparkSession):
        return run(rows.writeStream.foreachBatch(write), checkpoint, every)


def read_retractions(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/rows").select("kind", "user_id", "user_name", "msg_offset")


def members_upsert_log(spark: SparkSession, member_rows: DataFrame, records: DataFrame,
                       out: str, checkpoint: str, cutover: int,
                       every: str | None = None) -> StreamingQuery:
    """Replicate the members table into an upsert log keyed by user_id.

    The snapshot is landed first, at position ``cutover``, as batch
    'snapshot'; then each micro-batch of later crm.members changes (one per
    position, across batches) is written in (key, seq) order.  Columns map
    by position: id to user_id, name to user_name."""
    snap = upserts.replicate_positional(member_rows.select("id", "name"),
                                        upserts.REPLICATED_MEMBERS)
    snap_log = upserts.upsert_messages(
        snap.select("user_id", "user_name", F.lit(cutover).cast("long").alias("seq"),
                    F.lit("r").alias("op")),
        [("user_id", "user_id")], [("user_id", "user_id"), ("user_name", "user_name")])
    write_batch(snap_log, out, "snapshot")

    changes = (feed.valid_records(records)
               .where((topic_db() == "crm") & (topic_tbl() == "members")
                      & (F.col("seq") > F.lit(cutover)))
               .select("seq", short_op().alias("op"), "record_key", "before", "after"))
    seen = SeenPositions(spark, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.new_rows(batch, batch_id) as new:
            typed = upserts.keyed_member_changes(new)
            mapped = upserts.replicate_positional(typed.select("id", "name", "seq", "op"),
                                                  REPLICATED_WITH_POSITION)
            log = upserts.upsert_messages(mapped, [("user_id", "user_id")],
                                          [("user_id", "user_id"), ("user_name", "user_name")])
            ordered = log.repartitionByRange("key", "seq").sortWithinPartitions("key", "seq")
            write_batch(ordered, out, batch_id)

    return run(changes.writeStream.foreachBatch(write), checkpoint, every)


def read_upsert_log_folder(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).select("key", "value", "seq")


def orders_mirror(spark: SparkSession, order_rows: DataFrame, records: DataFrame,
                  out: str, checkpoint: str, cutover: int,
                  every: str | None = None) -> StreamingQuery:
    """Keep the typed orders mirror up to date micro-batch by micro-batch.

    The mirror is a ``KeyedLog`` by order_id that starts as the snapshot at
    ``cutover``.  Each micro-batch appends its changes; the largest position wins when
    the mirror is read, so a copy that comes again changes nothing."""
    table = KeyedLog(spark, out, ["order_id"])
    table.start(orders.order_snapshot_mirror(order_rows, cutover))

    changes = (feed.valid_records(records)
               .where((topic_db() == "shop") & (topic_tbl() == "orders")
                      & (F.col("seq") > F.lit(cutover)))
               .select("seq", short_op().alias("op"), "record_key", "before", "after"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, orders.order_mirror_changes(batch))

    return run(changes.writeStream.foreachBatch(write), checkpoint, every)


def read_orders_mirror(spark: SparkSession, out: str) -> DataFrame:
    """The live rows of a mirror written by ``orders_mirror``."""
    return state.mirror_rows(KeyedLog(spark, out, ["order_id"]).read())


def snapshot_then_changes(spark: SparkSession, order_rows: DataFrame, records: DataFrame,
                          out: str, checkpoint: str, cutover: int,
                          cutover_ts: datetime,
                          every: str | None = None) -> StreamingQuery:
    """Land the orders snapshot as the first part of the log (op 'r' at
    ``cutover``), then stream every later change, one row per position."""
    write_batch(snapshots.snapshot_as_changes(order_rows, "order_id", cutover, cutover_ts),
                out, "snapshot")
    later = (feed.valid_records(records)
             .where((topic_db() == "shop") & (topic_tbl() == "orders"))
             .select("seq", short_op().alias("op"),
                     F.timestamp_seconds("ts_sec").alias("ts"), "record_key", "before", "after"))
    rows = snapshots.changes_after(later, "order_id", cutover)
    seen = SeenPositions(spark, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.new_rows(batch, batch_id) as new:
            write_batch(new, out, batch_id)

    return run(rows.writeStream.foreachBatch(write), checkpoint, every)


def read_log_folder(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, out).drop("batch")
