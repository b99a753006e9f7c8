"""Alerts that are posted again after growing pauses until they arrive or every attempt has failed.

The stream only lands new alerts.  Posting goes on in rounds: each takes the alerts that are due, and writes what
came of them and which ones wait for how long.  A stopped job goes on with the last written round, and no
alert waits for another.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import alerts, envelopes
from rowtide.streaming.batches import batch_folder, batch_written, each_batch, run, write_batch
from rowtide.streaming.seen import SeenPositions

# Posts a payload with a timeout; the dict has the alert's msg_offset and the number of the attempt.
AttemptSender = Callable[[str, float, dict], int]

WAITING = "alert_id string, msg_offset bigint, payload string, attempt int, paused_ms bigint, due_ms bigint"


class RetriedAlerts:
    """Posts every change of source ``db``.``tbl``; a failed post is repeated up to ``retries`` times, first after
    ``pause`` seconds, then each time after twice the pause before.

    Each status row is written once: sent alerts to ``out/posts`` and those set aside to ``out/aside``.  After a
    stop in the middle of a round its posts may be repeated with the same alert ids."""

    def __init__(self, spark: SparkSession, out: str, checkpoint: str, sender: AttemptSender, db: str, tbl: str,
                 retries: int = 2, pause: float = 5.0, mentions: list[str] | tuple[str, ...] = alerts.DEFAULT_MENTIONS,
                 timeout: float = 10.0, clock: Callable[[], float] = time.time,
                 wait: Callable[[float], None] = time.sleep):
        self.spark, self.out, self.checkpoint, self.sender = spark, out.rstrip("/"), checkpoint, sender
        self.db, self.tbl, self.retries, self.pause_ms = db, tbl, retries, round(pause * 1000)
        self.mentions, self.timeout, self.clock, self.wait = mentions, timeout, clock, wait
        self.seen = SeenPositions(spark, f"{checkpoint}-seen", position="source_ms", key="alert_id")

    def run(self, messages: DataFrame) -> None:
        """Land what is there and post until no alert waits any more."""
        self.land(messages)
        while (due := self.post_due()) is not None:
            self.wait(max(0.0, due / 1000 - self.clock()))

    def keep_running(self, messages: DataFrame, every: float, stopped: Callable[[], bool] = lambda: False) -> None:
        """Take new messages at least ``every`` so many seconds, and post alerts when they are due."""
        while not stopped():
            self.land(messages)
            due = self.post_due()
            self.wait(every if due is None else min(every, max(0.0, due / 1000 - self.clock())))

    def statuses(self) -> DataFrame:
        """(msg_offset, payload, attempts, paused_ms, status) of every alert that was sent or set aside."""
        parts = [self.spark.read.parquet(f"{self.out}/{name}") for name in ("posts", "aside")]
        return parts[0].unionByName(parts[1]).select("msg_offset", "payload", "attempts", "paused_ms", "status")

    def land(self, messages: DataFrame) -> None:
        run(messages.writeStream.foreachBatch(each_batch(self._take)), self.checkpoint)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(envelopes.reject_corrupt_envelopes(batch), f"{self.out}/rejects", batch_id)
        with self.seen.new_rows(alerts.distinct_changes(batch, self.db, self.tbl), batch_id) as new:
            write_batch(new.select("alert_id", "msg_offset", alerts.payload(F.col("after"), self.mentions).alias("payload")),
                        f"{self.out}/alerts", batch_id)

    def post_due(self) -> int | None:
        """Post the alerts that are due; returns when the next one will be (epoch milliseconds), or None."""
        number, landed, waiting = self._waiting()
        now = round(self.clock() * 1000)
        due = waiting.where(F.col("due_ms") <= now)
        if due.isEmpty():
            return waiting.agg(F.min("due_ms")).first()[0]
        write_batch(self.spark.createDataFrame([(landed,)], "landed int"), f"{self.out}/rounds", number)
        posted = alerts.deliver_alerts(due, self.sender, self.timeout, keep=(
            "msg_offset", "payload", "attempt", "paused_ms"), context=("msg_offset", "attempt"))
        write_batch(posted, f"{self.out}/attempts", number)
        posted = self.spark.read.parquet(batch_folder(f"{self.out}/attempts", number))
        final = posted.select("alert_id", "msg_offset", "payload", F.col("attempt").alias("attempts"), "paused_ms", "error",
                              F.when(F.col("status") == "sent", "sent").otherwise("set aside").alias("status"))
        failed = (F.col("status") != "sent")
        write_batch(final.where(~failed), f"{self.out}/posts", number)
        write_batch(final.where(failed & (F.col("attempts") > self.retries)), f"{self.out}/aside", number)
        pause = F.lit(self.pause_ms) * F.pow(F.lit(2), F.col("attempt") - 1).cast("bigint")
        again = posted.where(failed & (F.col("attempt") <= self.retries)).select(
            "alert_id", "msg_offset", "payload", (F.col("attempt") + 1).alias("attempt"),
            (F.col("paused_ms") + pause).alias("paused_ms"), (F.lit(now) + pause).alias("due_ms"))
        rest = waiting.join(posted.select("alert_id"), "alert_id", "left_anti")
        write_batch(rest.unionByName(again), f"{self.out}/waiting", number)
        return self.spark.read.parquet(batch_folder(f"{self.out}/waiting", number)).agg(F.min("due_ms")).first()[0]

    def _waiting(self) -> tuple[int, int, DataFrame]:
        """The next round, the last micro-batch that it takes alerts from, and the alerts that wait for it."""
        before = self._last("rounds")
        number = before
        if before < 0 or batch_written(self.spark, f"{self.out}/waiting", before):
            number = before + 1
        # A round that was broken off takes the same alerts again.
        landed = self._last("alerts") if number > before else self._landed(number)
        new = (self.spark.read.parquet(f"{self.out}/alerts")
               .where((F.col("batch") > self._landed(number - 1)) & (F.col("batch") <= landed))
               .select("alert_id", "msg_offset", "payload", F.lit(1).alias("attempt"),
                       F.lit(0).cast("bigint").alias("paused_ms"), F.lit(0).cast("bigint").alias("due_ms")))
        if number > 0:
            new = new.unionByName(self.spark.read.schema(WAITING).parquet(batch_folder(f"{self.out}/waiting", number - 1)))
        return number, landed, new

    def _landed(self, number: int) -> int:
        if number < 0:
            return -1
        return self.spark.read.parquet(batch_folder(f"{self.out}/rounds", number)).first()["landed"]

    def _last(self, name: str) -> int:
        try:
            return self.spark.read.parquet(f"{self.out}/{name}").agg(F.max("batch")).first()[0]
        except AnalysisException:
            return -1
