"""Bursts of changes become one message, and failed posts are repeated, also across a stop."""

from __future__ import annotations

import json
import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rowtide.operators.alerts import parse_payload
from rowtide.plans import streams
from rowtide.streaming import digests
from tests.conftest import data_dir

SF = "sf0.001"
GAP = timedelta(minutes=10)


def changes_of(spark) -> list[dict]:
    """The alerting changes of the test topic in order, each once."""
    found = {}
    for r in spark.read.parquet(f"{data_dir(SF)}/envelope_messages.parquet").orderBy("msg_offset").collect():
        try:
            value = json.loads(r.msg_value or "null")
        except ValueError:
            continue
        source = value and value["source"]
        if value and (source["db"], source["table"]) == ("monitor", "camera_status") and value["after"]:
            after = {k: v for k, v in value["after"].items() if v is not None}
            found.setdefault((r.msg_key, source["file"], source["pos"], source["row"]),
                             {"key": r.msg_key, "offset": r.msg_offset, "ts": r.msg_ts, "after": after})
    return sorted(found.values(), key=lambda c: c["offset"])


def land(spark, folder: str, number: int, low: int, high: int) -> None:
    (spark.read.parquet(f"{data_dir(SF)}/envelope_messages.parquet")
     .where(F.col("msg_offset").between(low, high)).coalesce(1).write.parquet(f"{folder}/part-{number}"))


def sender(body: str, timeout: float) -> int:
    return 500 if len(body) % 5 == 0 else 200


def test_bursts_equal_a_plain_grouping_with_a_stop_in_a_burst(spark, scratch, monkeypatch):
    changes = changes_of(spark)
    want, last = [], {}
    for c in changes:
        burst = last.get(c["key"])
        if burst is None or c["ts"] - burst[2] > 36 * GAP:
            burst = last[c["key"]] = [c["key"], c["ts"], c["ts"], 0, None]
            want.append(burst)
        burst[2:] = [c["ts"], burst[3] + 1, c["after"]]
    # The second part begins inside the longest burst.
    longest = max(want, key=lambda b: b[3])
    inside = [c["offset"] for c in changes if c["key"] == longest[0] and longest[1] <= c["ts"] <= longest[2]]
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    land(spark, source, 0, 0, inside[len(inside) // 2])
    args = {"source": source, "max_files": 1, "out": out, "checkpoint": checkpoint, "gap": 36 * GAP}
    monkeypatch.setattr(digests.AlertDigests, "_close_quiet", lambda self, now: None)  # stopped before the bursts were over
    streams.camera_alert_digest_job(spark, scratch, sender, **args)
    monkeypatch.undo()
    land(spark, source, 1, inside[len(inside) // 2] + 1, 1 << 60)
    rows = streams.camera_alert_digest_job(spark, scratch, sender, **args).collect()
    got = [[r.msg_key, r.started_at, r.ended_at, r.changes, parse_payload(r.payload)["text"]["content"]] for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr) and longest[3] > 2
    assert all(r.status == ("failed" if len(r.payload) % 5 == 0 else "sent") for r in rows)


def test_changes_exactly_the_gap_apart_are_one_burst(spark):
    bursts = spark.sql("""SELECT k msg_key, timestamp'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) started_at,
        timestamp'2024-03-01 00:00:00' + make_dt_interval(0, 0, 0, s) ended_at, 1L changes, CAST(s AS BIGINT) last_offset, string(s) after
        FROM VALUES ('a', 0), ('a', 600), ('a', 1200.000001), ('b', 0), ('b', 599) AS t(k, s)""")
    got = digests.merge_bursts(bursts, GAP).orderBy("msg_key", "started_at").collect()
    assert [(r.msg_key, r.changes) for r in got] == [("a", 2), ("a", 1), ("b", 2)]


class Clock:
    """Time that passes only while a job waits."""

    def __init__(self):
        self.now, self.waits = 1000.0, []

    def wait(self, seconds: float) -> None:
        self.waits.append(seconds)
        self.now += seconds


def fails_first(body: str, timeout: float, alert: dict) -> int:
    return 503 if alert["attempt"] <= alert["msg_offset"] % 4 else 204


def test_failed_posts_are_repeated_after_growing_pauses(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    changes, clock = changes_of(spark), Clock()
    middle = changes[len(changes) // 2]["offset"]
    land(spark, source, 0, 0, middle)

    def stop(seconds: float) -> None:
        raise KeyboardInterrupt

    args = {"source": source, "out": out, "checkpoint": checkpoint, "clock": lambda: clock.now}
    with pytest.raises(KeyboardInterrupt):  # stopped while alerts wait for their second attempt
        streams.alert_retry_job(spark, scratch, fails_first, wait=stop, **args)
    land(spark, source, 1, middle + 1, 1 << 60)
    rows = streams.alert_retry_job(spark, scratch, fails_first, wait=clock.wait, **args).collect()
    want = {c["offset"]: [(1, 0, "sent"), (2, 5000, "sent"), (3, 15000, "sent"), (3, 15000, "set aside")][c["offset"] % 4]
            for c in changes}
    assert {r.msg_offset: (r.attempts, r.paused_ms, r.status) for r in rows} == want and len(rows) == len(want)
    assert {r.msg_offset: parse_payload(r.payload)["text"]["content"] for r in rows} == {c["offset"]: c["after"] for c in changes}
    assert sum(clock.waits) == 15
