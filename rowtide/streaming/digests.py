"""Alerts without storms: changes of one key that follow each other closely become one message.

The bursts that may still go on are a small table, written anew by every micro-batch.  A burst is over when the
messages of the stream, or the clock while none come, are more than the gap past its last change.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import alerts, envelopes
from rowtide.operators.alerts import Sender
from rowtide.session import run_dir
from rowtide.sinks import write_once
from rowtide.streaming.batches import batch_folder, batch_written, each_batch, run, write_batch
from rowtide.streaming.seen import SeenPositions

BURST = "msg_key string, started_at timestamp, ended_at timestamp, changes bigint, last_offset bigint, after string"


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Bursts of one key whose ends are at most ``gap`` apart become one, with the content of the last change."""
    # A session window ends where a next one would only touch it, and such neighbours are merged.
    session = F.session_window("ended_at", f"{gap // timedelta(microseconds=1)} microseconds")
    last = F.max_by(F.struct("last_offset", "after"), "last_offset")
    return (bursts.groupBy("msg_key", session)
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("changes").alias("changes"), last.alias("last"))
            .select("msg_key", "started_at", "ended_at", "changes", "last.last_offset", "last.after"))


class AlertDigests:
    """Posts one message for each burst of changes of source ``db``.``tbl`` and writes its status row once.

    Messages must arrive in the order of their times.  ``run`` takes what has landed and
    closes the bursts that are over by the clock; ``keep_running`` does so again and again.  After a stop, a burst
    whose status was not yet written may be posted twice."""

    def __init__(self, spark: SparkSession, out: str, checkpoint: str, sender: Sender, db: str, tbl: str,
                 gap: timedelta = timedelta(minutes=10), mentions: list[str] | tuple[str, ...] = alerts.DEFAULT_MENTIONS,
                 timeout: float = 10.0, clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc)):
        self.spark, self.out, self.checkpoint, self.sender = spark, out.rstrip("/"), checkpoint, sender
        self.db, self.tbl, self.gap, self.mentions = db, tbl, gap, mentions
        self.timeout, self.clock = timeout, clock
        self.seen = SeenPositions(spark, f"{checkpoint}-seen", position="source_ms", key="alert_id")

    def run(self, messages: DataFrame) -> None:
        now = self.clock()  # what is sent from here on may not be in this run
        run(messages.writeStream.foreachBatch(each_batch(self._take)), self.checkpoint)
        self._close_quiet(now)

    def keep_running(self, messages: DataFrame, pause: float, stopped: Callable[[], bool] = lambda: False) -> None:
        while not stopped():
            self.run(messages)
            time.sleep(pause)

    def statuses(self) -> DataFrame:
        """(msg_key, started_at, ended_at, changes, payload, status) of every burst that is over."""
        return self.spark.read.parquet(f"{self.out}/bursts").select(
            "msg_key", "started_at", "ended_at", "changes", "payload", "status")

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(envelopes.reject_corrupt_envelopes(batch), f"{self.out}/rejects", batch_id)
        with self.seen.new_rows(alerts.distinct_changes(batch, self.db, self.tbl), batch_id) as new:
            if not batch_written(self.spark, f"{self.out}/open", batch_id):
                fresh = new.select("msg_key", F.col("msg_ts").alias("started_at"), F.col("msg_ts").alias("ended_at"),
                                   F.lit(1).cast("bigint").alias("changes"), F.col("msg_offset").alias("last_offset"), "after")
                merged = write_once(merge_bursts(self._open(batch_id - 1).unionByName(fresh), self.gap),
                                    f"{run_dir(self.spark, 'bursts')}/merged")
                over = F.col("ended_at") + F.lit(self.gap) < F.lit(batch.agg(F.max("msg_ts")).first()[0])
                self._post(merged.where(over), batch_id)
                write_batch(merged.where(~over), f"{self.out}/open", batch_id)

    def _open(self, batch_id: int) -> DataFrame:
        """Bursts that went on after a micro-batch and were not closed before the next one."""
        try:
            left = self.spark.read.schema(BURST).parquet(batch_folder(f"{self.out}/open", batch_id))
        except AnalysisException:
            return self.spark.createDataFrame([], BURST)
        closed = (self.spark.read.parquet(f"{self.out}/bursts")
                  .where(F.col("batch").cast("string") != str(batch_id + 1)).select("msg_key", "started_at"))
        return left.join(closed, ["msg_key", "started_at"], "left_anti")

    def _close_quiet(self, now: datetime) -> None:
        try:
            last = self.spark.read.parquet(f"{self.out}/open").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return
        over = self._open(last).where(F.col("ended_at") + F.lit(self.gap) < F.lit(now))
        number = 0
        while batch_written(self.spark, f"{self.out}/bursts", f"{last}-{number}"):
            number += 1
        if not over.isEmpty():
            self._post(over, f"{last}-{number}")

    def _post(self, bursts: DataFrame, name: int | str) -> None:
        if batch_written(self.spark, f"{self.out}/bursts", name):
            return
        ident = F.sha2(F.to_json(F.struct("msg_key", "started_at")), 256)
        posts = bursts.select(ident.alias("alert_id"), alerts.payload(F.col("after"), self.mentions).alias("payload"),
                              "msg_key", "started_at", "ended_at", "changes")
        write_batch(alerts.deliver_alerts(posts, self.sender, self.timeout, keep=(
            "payload", "msg_key", "started_at", "ended_at", "changes")), f"{self.out}/bursts", name)
