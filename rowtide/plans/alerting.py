"""Jobs over landed standard envelopes: parsing, quarantine and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import alerts, envelopes, snapshots, state
from rowtide.operators.alerts import Sender
from rowtide.plans import defaults
from rowtide.session import run_dir
from rowtide.sinks import write_once
from rowtide.sources import read_envelope_messages

CAMERA_DB, CAMERA_TABLE = "monitor", "camera_status"


def parse_standard_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Landed envelope messages as change-log columns; unparseable values kept in ``corrupt``."""
    return envelopes.parse_standard_envelope(read_envelope_messages(spark, folder))


def envelope_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current rows of the tables in the landed envelope topic: the newest
    message per key wins and a final delete removes the key."""
    return state.current_state(envelopes.envelope_change_log(read_envelope_messages(spark, folder)))


def reject_corrupt_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Write unparseable envelope messages to their own table."""
    rejects = envelopes.reject_corrupt_envelopes(read_envelope_messages(spark, folder))
    return write_once(rejects, run_dir(spark, "envelope-rejects"))


def after_images(spark: SparkSession, folder: str) -> DataFrame:
    """The new row of each parseable envelope message, without null fields; deletes give
    nothing."""
    return envelopes.after_images(read_envelope_messages(spark, folder))


def alert_payloads(spark: SparkSession, folder: str,
                   mentions: list[str] | None = None) -> DataFrame:
    """Webhook text messages with a mention list for each new or changed row."""
    return alerts.alert_payloads(read_envelope_messages(spark, folder),
                                 mentions or defaults.ALERT_MENTIONS)


def deliver_alerts(spark: SparkSession, folder: str, sender: Sender,
                   timeout: float = 10.0, max_concurrency: int | None = None) -> DataFrame:
    """Post every alert once and write the status rows once."""
    payloads = alert_payloads(spark, folder)
    statuses = alerts.deliver_alerts(payloads, sender, timeout, max_concurrency)
    return write_once(statuses, run_dir(spark, "alert-statuses"))


def camera_alerts(messages: DataFrame, start_offset: int, mentions: list[str]) -> DataFrame:
    """Alerts for camera-status rows after ``start_offset``."""
    after_start = messages.where(F.col("msg_offset") > F.lit(start_offset))
    return alerts.alert_payloads(after_start, mentions, CAMERA_DB, CAMERA_TABLE)


def camera_alert_job(spark: SparkSession, folder: str, sender: Sender,
                     start_offset: int = -1, mentions: list[str] | None = None,
                     timeout: float = 10.0, offsets: str | None = None) -> DataFrame:
    """The alerting job in batch: quarantine unparseable messages, post one
    alert per new or changed camera row after the start position and write
    the statuses once.

    With an offset log ``offsets``, the start is the last offset a previous
    run saved there (``start_offset`` on the first run), and this run saves
    the largest offset it read, so a stopped job resumes after it."""
    messages = read_envelope_messages(spark, folder)
    if offsets is not None:
        saved = snapshots.saved_offset(spark, offsets)
        start_offset = start_offset if saved is None else saved
    out = run_dir(spark, "camera-alerts")
    write_once(envelopes.reject_corrupt_envelopes(messages), f"{out}/rejects")
    payloads = write_once(camera_alerts(messages, start_offset,
                                        mentions or defaults.ALERT_MENTIONS),
                          f"{out}/payloads")
    statuses = write_once(alerts.deliver_alerts(payloads, sender, timeout,
                                                keep=("msg_offset",)), f"{out}/statuses")
    if offsets is not None:
        last = messages.agg(F.max("msg_offset")).first()[0]
        if last is not None and last > start_offset:
            snapshots.save_offset(spark, offsets, last)
    return (payloads.join(statuses.select("msg_offset", "status"), "msg_offset")
            .select("msg_offset", "alert_id", "payload", "status"))
