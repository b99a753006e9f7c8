"""Webhook alerts with fake senders, and the text, topic and log writers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators import alerts, upserts
from rowtide.sinks import TopicSink, read_lines, read_topic_folder, write_lines, write_topic
from rowtide.sinks.writers import write_ordered_log


def envelope(op, after, before=None, pos=10, row=0):
    return json.dumps({"before": before, "after": after, "op": op, "ts_ms": 1,
                       "source": {"db": "monitor", "table": "camera_status", "file": "b.1",
                                  "pos": pos, "row": row, "ts_ms": 1}})


def messages(spark, values):
    rows = [(i, '{"camera_id":1}', v, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE_MESSAGES)


def test_payload_shape(spark):
    df = messages(spark, [envelope("c", {"id": 1})])
    payload = alerts.alert_payloads(df).collect()[0]["payload"]
    assert json.loads(payload) == {"msgtype": "text",
                                   "text": {"content": '{"id":1}', "mentioned_list": ["@all"]}}


def test_payload_escaping_and_deletes(spark):
    # Made up for the test: a camera row holding a quote, a backslash, a newline and
    # non-ASCII text, a delete, a tombstone and a truncated message.
    tricky = {"id": 2, "note": 'say "hi"\\ there\nnext ünï ☃', "gone": None}
    df = messages(spark, [envelope("u", tricky, {"id": 2}), envelope("d", None, {"id": 3}),
                          None, envelope("c", {"id": 4})[:30]])
    out = alerts.alert_payloads(df, ["@ops"]).collect()
    assert len(out) == 1
    body = alerts.parse_payload(out[0]["payload"])
    assert body["text"]["content"] == {"id": 2, "note": tricky["note"]}
    assert body["text"]["mentioned_list"] == ["@ops"]


def test_alert_ids_are_stable_and_follow_the_source_position(spark):
    values = [envelope("c", {"id": 1}, pos=5), envelope("c", {"id": 1}, pos=5),
              envelope("c", {"id": 1}, pos=6)]
    first = [r["alert_id"] for r in alerts.alert_payloads(messages(spark, values))
             .orderBy("msg_offset").collect()]
    again = [r["alert_id"] for r in alerts.alert_payloads(messages(spark, values))
             .orderBy("msg_offset").collect()]
    assert first == again and first[0] == first[1] != first[2]


def flaky_sender(body: str, timeout: float) -> int:
    if '"id\\":2' in body:
        raise ConnectionError("refused")
    if '"id\\":3' in body:
        return 500
    return 204


def test_delivery_statuses(spark):
    values = [envelope("c", {"id": i}) for i in (1, 2, 3, 4)]
    payloads = alerts.alert_payloads(messages(spark, values))
    statuses = alerts.deliver_alerts(payloads, flaky_sender, timeout=1.0,
                                     keep=("msg_offset",)).collect()
    by_offset = {r["msg_offset"]: (r["status"], r["error"]) for r in statuses}
    assert by_offset[0] == ("sent", None) and by_offset[3] == ("sent", None)
    assert by_offset[1][0] == "failed" and "refused" in by_offset[1][1]
    assert by_offset[2] == ("failed", "500")


@pytest.mark.parametrize("encoding", ["raw", "json"])
def test_lines_round_trip(spark, scratch, encoding):
    values = ['{"a":1}', '{"a":"ü"}', '{"a":1}', "x"]
    if encoding == "json":
        values += ["two\nlines", "back\\slash \"q\""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = os.path.join(scratch, "lines")
    write_lines(df, "v", out, encoding)
    assert sorted(r["line"] for r in read_lines(spark, out, encoding).collect()) == sorted(values)


def test_raw_lines_refuse_line_breaks(spark, scratch):
    df = spark.createDataFrame([("a\nb",)], "v string")
    with pytest.raises(Exception):
        write_lines(df, "v", os.path.join(scratch, "bad"), "raw")


def test_topic_folder_sink_appends(spark, scratch):
    sink = TopicSink(topic="t", folder=scratch)
    msgs = spark.createDataFrame([(None, "a"), ("k", "b")], "key string, value string")
    write_topic(msgs, sink)
    write_topic(msgs, sink)
    assert read_topic_folder(spark, sink).count() == 4


def test_ordered_upsert_log(spark, scratch):
    changes = spark.createDataFrame(
        [(3, "u", '{"id":1}', None, '{"id":1,"name":"b"}'),
         (1, "c", '{"id":1}', None, '{"id":1,"name":"a"}'),
         (2, "c", '{"id":2}', None, '{"id":2,"name":null}'),
         (4, "d", '{"id":2}', '{"id":2,"name":null}', None)],
        "seq long, op string, record_key string, before string, after string")
    log = write_ordered_log(upserts.to_upsert_log(changes), os.path.join(scratch, "log"))
    rows = {r["seq"]: (json.loads(r["key"]), r["value"]) for r in log.collect()}
    assert rows[2] == ({"id": 2}, '{"id":2,"name":null}')
    assert rows[4] == ({"id": 2}, None)
    files = sorted(f for f in os.listdir(os.path.join(scratch, "log")) if f.endswith(".parquet"))
    ordered = []
    for f in files:
        ordered += [(r["key"], r["seq"]) for r in
                    spark.read.parquet(os.path.join(scratch, "log", f)).collect()]
    assert ordered == sorted(ordered)


def test_append_log_fails_on_updates(spark, scratch):
    rows = [(1, "s.audit.login_log", "CREATE", 1, 1000, '{"log_id":1}', None, '{"log_id":1}'),
            (2, "s.audit.login_log", "UPDATE", 1, 1000, '{"log_id":1}', '{"log_id":1}',
             '{"log_id":1,"ok":true}')]
    df = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    good = upserts.append_messages(df.where("seq = 1")).collect()
    assert [json.loads(r["value"]) for r in good] == [{"log_id": 1}]
    with pytest.raises(Exception, match="UPDATE"):
        upserts.append_messages(df).write.parquet(os.path.join(scratch, "append"))
    assert not os.path.exists(os.path.join(scratch, "append", "_SUCCESS"))


def test_positional_copy(spark):
    df = spark.createDataFrame([(1, " A "), (None, None)], "id long, name string")
    out = upserts.replicate_positional(df, upserts.REPLICATED_MEMBERS)
    assert out.columns == ["user_id", "user_name"]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, " A "), (None, None)],
                                                                 key=repr)
    with pytest.raises(ValueError):
        upserts.replicate_positional(df.withColumn("x", F.lit(1)), upserts.REPLICATED_MEMBERS)
    bad = spark.createDataFrame([("x", "n")], "id string, name string")
    with pytest.raises(Exception):
        upserts.replicate_positional(bad, upserts.REPLICATED_MEMBERS).collect()


def test_processing_time_is_one_value_per_batch(spark):
    df = spark.range(50).withColumnRenamed("id", "k")
    stamped = upserts.with_processing_time(df)
    assert stamped.select("proc_time").distinct().count() == 1
    fixed = dt.datetime(2024, 1, 1, 12, 0)
    assert {r["proc_time"] for r in upserts.with_processing_time(df, fixed).collect()} == {fixed}


def test_camera_alert_job_resumes_after_its_saved_offset(spark, scratch):
    from rowtide.plans import alerting
    from tests.conftest import data_dir
    offsets = os.path.join(scratch, "offsets")
    first = alerting.camera_alert_job(spark, data_dir("sf0.001"), flaky_sender, offsets=offsets)
    assert first.count() > 0
    again = alerting.camera_alert_job(spark, data_dir("sf0.001"), flaky_sender, offsets=offsets)
    assert again.count() == 0


def test_delivery_with_capped_concurrency(spark):
    values = [envelope("c", {"id": i}) for i in range(1, 30)]
    payloads = alerts.alert_payloads(messages(spark, values))
    statuses = alerts.deliver_alerts(payloads, flaky_sender, timeout=1.0, max_concurrency=2)
    assert statuses.rdd.getNumPartitions() == 2
    rows = statuses.collect()
    expected_failures = 0
    for row in payloads.collect():
        try:
            code = flaky_sender(row["payload"], 1.0)
        except ConnectionError:
            code = None
        expected_failures += code is None or not 200 <= code < 300
    assert len(rows) == 29
    assert sum(r["status"] == "failed" for r in rows) == expected_failures > 0


def test_append_log_accumulates_batches(spark, scratch):
    from rowtide.plans import tables
    from tests.conftest import data_dir
    log = os.path.join(scratch, "append-log")
    first = tables.to_append_log(spark, data_dir("sf0.001"), log)
    tables.to_append_log(spark, data_dir("sf0.001"), log)
    assert spark.read.parquet(log).count() == 2 * first.count() > 0
