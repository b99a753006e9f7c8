"""The alerting job as a stream: alerts for camera rows as envelopes land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators import alerts, envelopes
from rowtide.operators.alerts import Sender
from rowtide.plans.alerting import camera_alerts
from rowtide.streaming.batches import batch_written, read_batches, run, write_batch


def camera_alert_stream(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                        sender: Sender, start_offset: int = -1,
                        mentions: list[str] | tuple[str, ...] = alerts.DEFAULT_MENTIONS,
                        timeout: float = 10.0,
                        every: str | None = None) -> StreamingQuery:
    """Per micro-batch: quarantine unparseable messages into ``out/rejects``,
    build alerts for camera-status rows after ``start_offset``, post each
    once and write the status rows once to ``out/alerts``.

    Committed micro-batches are never replayed.  A batch whose statuses were
    already written before a stop is not posted again; one that stopped
    mid-post is posted again with the same alert ids."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_written(spark, f"{out}/alerts", batch_id):
            return
        write_batch(envelopes.reject_corrupt_envelopes(batch), f"{out}/rejects", batch_id)
        payloads = camera_alerts(batch, start_offset, list(mentions))
        statuses = alerts.deliver_alerts(payloads.select("msg_offset", "alert_id", "payload"),
                                         sender, timeout, keep=("msg_offset", "payload"))
        write_batch(statuses.select("msg_offset", "alert_id", "payload", "status", "error"),
                    f"{out}/alerts", batch_id)

    return run(messages.writeStream.foreachBatch(write), checkpoint, every)


def read_camera_alerts(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/alerts").select("msg_offset", "alert_id", "payload",
                                                       "status")
