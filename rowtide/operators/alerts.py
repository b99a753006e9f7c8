"""Webhook alerts: one text message per new or changed row, posted through an
injected sender, with a status row per alert.

Posting is a side effect, so it runs exactly where it must: inside
``mapInPandas`` on the executors, once per alert per run, with a timeout.
A failure becomes a 'failed' status row and never stops other alerts.
Retries can post an alert twice, so delivery is at least once and every
alert carries a stable ``alert_id``: the hash of the message key and the
source log position (file, pos, row), equal for a resent copy.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelopes import envelope_fields
from rowtide.session import ship_by_value

DEFAULT_MENTIONS = ("@all",)

# A sender posts one payload and returns the HTTP status, or raises.
Sender = Callable[[str, float], int]

STATUS_SCHEMA = "alert_id string, status string, error string"


def alert_id() -> F.Column:
    """Stable id of an alert: SHA-256 of the message key and source position."""
    ident = F.to_json(F.struct(F.col("msg_key").alias("k"), F.col("src_file").alias("f"),
                               F.col("src_pos").alias("p"), F.col("src_row").alias("r")))
    return F.sha2(ident, 256)


def payload(content: F.Column, mentions: tuple[str, ...] | list[str] = DEFAULT_MENTIONS) -> F.Column:
    """The webhook text message {msgtype: 'text', text: {content, mentioned_list}}.
    ``to_json`` escapes quotes, backslashes, newlines and control characters,
    so the payload parses and its content parses back to the same row."""
    mention_list = F.array(*[F.lit(m) for m in mentions]) if mentions else \
        F.array().cast("array<string>")
    return F.to_json(F.struct(
        F.lit("text").alias("msgtype"),
        F.struct(content.alias("content"), mention_list.alias("mentioned_list")).alias("text")))


def alert_payloads(messages: DataFrame, mentions=DEFAULT_MENTIONS,
                   db: str | None = None, tbl: str | None = None) -> DataFrame:
    """(msg_offset, alert_id, payload) for each parseable envelope message with
    an after image, optionally only those of source ``db``.``tbl``.  Deletes
    and tombstones raise no alert."""
    fields = envelope_fields(messages).where(F.col("after").isNotNull())
    if db is not None:
        fields = fields.where(F.col("db") == db)
    if tbl is not None:
        fields = fields.where(F.col("tbl") == tbl)
    return fields.select("msg_offset", alert_id().alias("alert_id"),
                         payload(F.col("after"), mentions).alias("payload"))


def distinct_changes(messages: DataFrame, db: str, tbl: str) -> DataFrame:
    """The changes of source ``db``.``tbl`` that raise alerts, resent copies removed: (alert_id, msg_key,
    msg_offset, msg_ts, after, source_ms), offset and time being those of the first copy.

    Copies share their source time; a change without one has 0."""
    fields = envelope_fields(messages, ("msg_ts",)).where(
        F.col("after").isNotNull() & (F.col("db") == db) & (F.col("tbl") == tbl))
    first = F.min_by(F.struct("msg_key", "msg_offset", "msg_ts", "after",
                              F.coalesce("source_ms", F.lit(0)).alias("source_ms")), "msg_offset")
    return fields.groupBy(alert_id().alias("alert_id")).agg(first.alias("first")).select("alert_id", "first.*")


def http_sender(url: str) -> Sender:
    """A sender that POSTs the payload as UTF-8 JSON to ``url``."""
    def send(body: str, timeout: float) -> int:
        request = urllib.request.Request(
            url, data=body.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json; charset=utf-8",
                     "Accept": "application/json"})
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return int(response.status)
    return send


def _post_partition(sender: Sender, timeout: float, keep: tuple[str, ...], context: tuple[str, ...] = ()):
    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, errors = [], []
            about = batch[list(context)].to_dict("records") if context else [None] * len(batch)
            for body, facts in zip(batch["payload"], about):
                try:
                    code = int(sender(body, timeout, facts) if context else sender(body, timeout))
                except Exception as exc:  # a failed post is reported, never raised
                    statuses.append("failed")
                    errors.append(str(exc) or type(exc).__name__)
                    continue
                if 200 <= code < 300:
                    statuses.append("sent")
                    errors.append(None)
                else:
                    statuses.append("failed")
                    errors.append(str(code))
            out = pd.DataFrame({"alert_id": batch["alert_id"].astype(object),
                                "status": statuses, "error": errors})
            for name in keep:
                out[name] = batch[name].values
            yield out
    return post


def deliver_alerts(alerts: DataFrame, sender: Sender, timeout: float = 10.0,
                   max_concurrency: int | None = None, keep: tuple[str, ...] = (),
                   context: tuple[str, ...] = ()) -> DataFrame:
    """Post each alert (alert_id, payload) once and return (alert_id, status,
    error): 'sent' for a 2xx reply, else 'failed' with the status code or the
    raised message.  ``keep`` names input columns copied to each status row.
    With ``context``, those of them that the sender gets as a third argument (a dict).

    Every action on the result posts again, so write it once (see
    ``sinks.write_once``).  ``max_concurrency`` caps the number of tasks
    posting at the same time, which bounds the request rate."""
    keep = tuple(k for k in keep if k not in ("alert_id", "status", "error"))
    extra = [k for k in keep if k != "payload"]
    source = alerts.select("alert_id", "payload", *extra)
    if max_concurrency:
        source = source.repartition(max_concurrency)
    ship_by_value(sender, _post_partition)
    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    schema = STATUS_SCHEMA + "".join(f", {k} {types[k]}" for k in keep)
    return source.mapInPandas(_post_partition(sender, timeout, keep, context), schema)


def parse_payload(text: str) -> dict:
    """Parse a payload and its content back into Python objects."""
    outer = json.loads(text)
    outer["text"]["content"] = json.loads(outer["text"]["content"])
    return outer
