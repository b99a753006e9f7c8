"""Streaming jobs over the raw change feed: landing, change-feed lines and
topics, envelopes, current state, activity windows and new-change
following."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions import bracket_label, short_op, topic_db, topic_tbl
from rowtide.operators import activity, envelopes, feed, snapshots, state, temporals
from rowtide.operators.envelopes import compact_line
from rowtide.sinks import TopicSink, write_topic
from rowtide.sinks.writers import encode_lines
from rowtide.streaming.batches import (batch_written, each_batch, read_batches, run, start,
                                      write_batch)
from rowtide.streaming.keyed import KeyedLog
from rowtide.streaming.seen import SeenPositions


def land_feed(records: DataFrame, out: str, checkpoint: str,
              every: str | None = None) -> StreamingQuery:
    """Land a streamed feed into ``out/changes`` partitioned by db and tbl,
    one row per position even when copies arrive in different micro-batches,
    and quarantine malformed records into ``out/rejects``."""
    seen = SeenPositions(records.sparkSession, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed.malformed_records(batch), f"{out}/rejects", batch_id)
        with seen.new_rows(feed.change_log(batch, distinct=False), batch_id) as changes:
            write_batch(changes, f"{out}/changes", batch_id, partition_by=["db", "tbl"])

    return run(records.writeStream.foreachBatch(each_batch(write)), checkpoint, every)


def compact_envelopes(records: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Compact envelopes (seq, envelope) of valid records to a Parquet folder
    with the exactly-once file sink: after a stop and a restart from the
    same checkpoint the folder holds each envelope exactly once."""
    writer = (envelopes.compact_envelope(records).writeStream.format("parquet")
              .option("path", out))
    return start(writer, checkpoint, available_now, processing_time)


def change_feed(records: DataFrame, capture_list: DataFrame, out: str, checkpoint: str,
                topic: TopicSink | None = None, local_times: bool = False,
                every: str | None = None) -> StreamingQuery:
    """The change-feed job: every record of a captured table becomes one
    compact line.  With ``local_times`` the images' dates and times are standard text, instants
    in the source server's zone.

    Per micro-batch: malformed records go to ``out/rejects``; the lines go to
    the text folder ``out/lines`` and, with their positions, to the ledger
    ``out/ledger``; with ``topic`` they are also published without a key.
    Folders are per batch id and written once, so a replayed batch leaves
    them as they are; topic delivery is at least once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed.malformed_records(batch), f"{out}/rejects", batch_id)
        captured = feed.captured_records(batch, capture_list)
        if local_times:
            captured = temporals.local_time_images(captured, feed.server_zones(batch, capture_list))
        lines = captured.select("seq", compact_line().alias("line"))
        lines.persist()
        try:
            # Publish before the ledger commits: a batch replayed after a crash
            # in between is published again (at least once), never skipped.
            if topic is not None and not batch_written(batch.sparkSession, f"{out}/ledger",
                                                       batch_id):
                write_topic(lines.select(F.lit(None).cast("string").alias("key"),
                                         F.col("line").alias("value")), topic)
            write_batch(lines, f"{out}/ledger", batch_id)
            write_batch(encode_lines(lines, "line"), f"{out}/lines", batch_id, fmt="text")
        finally:
            lines.unpersist()

    return run(records.writeStream.foreachBatch(each_batch(write)), checkpoint, every)


STATE_KEYS = ["db", "tbl", "record_key"]


def current_state(records: DataFrame, out: str, checkpoint: str,
                  every: str | None = None) -> StreamingQuery:
    """Keep the current rows of every table up to date as changes stream in.

    Each micro-batch appends the last change of its own keys, deletes included, to a
    ``KeyedLog``; no state is held between batches.  ``read_current_state`` gives the
    current rows."""
    keyed = feed.valid_records(records).select(
        *[c.alias(n) for c, n in ((topic_db(), "db"), (topic_tbl(), "tbl"))], "record_key", "seq",
        short_op().alias("op"), "after")

    def write(batch: DataFrame, batch_id: int) -> None:
        last = state.last_change_per_key(batch, STATE_KEYS, "seq", ["op", "after"])
        KeyedLog(batch.sparkSession, out, STATE_KEYS).append(batch_id, last)

    return run(keyed.writeStream.foreachBatch(write), checkpoint, every)


def read_current_state(spark: SparkSession, out: str) -> DataFrame:
    """The current rows written by ``current_state``."""
    return state.state_from_compacted(KeyedLog(spark, out, STATE_KEYS).read())


def table_activity(records: DataFrame, out: str, checkpoint: str,
                   size: str = "10 minutes",
                   every: str | None = None) -> StreamingQuery:
    """Per-table window counts kept up to date as changes stream in, with no
    watermark, so no change is dropped however late, and a copy counts
    once.  Each micro-batch adds its own counts in ``out/batch=<id>``."""
    changes = feed.valid_records(records).select(
        "seq", topic_db().alias("db"), topic_tbl().alias("tbl"), F.timestamp_seconds("ts_sec").alias("ts"))
    seen = SeenPositions(records.sparkSession, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.new_rows(batch, batch_id) as new:
            write_batch(activity.window_counts(new, "ts", size), out, batch_id)

    return run(changes.writeStream.foreachBatch(write), checkpoint, every)


def read_table_activity(spark: SparkSession, out: str) -> DataFrame:
    """Count per window and table: the sum of what the micro-batches added."""
    total = (read_batches(spark, out).groupBy("window_start", "window_end", "db", "tbl")
             .agg(F.sum("n").alias("n")))
    return total.withColumn("label", bracket_label(F.col("window_start"), F.col("window_end")))


def changes_since(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                  store: str, start_position: int | None = None,
                  batch_records: DataFrame | None = None,
                  every: str | None = None) -> StreamingQuery:
    """Follow only changes after a start position.  The start is chosen on the
    first run (``start_position``, or the largest position present in
    ``batch_records``) and saved in ``store``; a restart reuses it and
    continues from the checkpoint."""
    begin = snapshots.resolve_start(spark, store, batch_records if batch_records is not None
                                    else records, start_position)
    seen = SeenPositions(spark, f"{checkpoint}-seen")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.new_rows(snapshots.changes_since(batch, begin), batch_id) as new:
            write_batch(new, out, batch_id)

    return run(records.writeStream.foreachBatch(write), checkpoint, every)


def write_lines(stream: DataFrame, column: str, out: str, checkpoint: str,
                encoding: str = "raw",
                every: str | None = None) -> StreamingQuery:
    """Write a string column of a stream to a text folder, one record per
    line, through the exactly-once file sink: a restart from the same
    checkpoint neither loses nor repeats lines.  See ``sinks.encode_lines``
    for the encodings."""
    lines = encode_lines(stream, column, encoding).where(F.col("value").isNotNull())
    return run(lines.writeStream.format("text").option("path", out), checkpoint, every)
