"""Compact and standard envelopes, quarantine, and parsing of landed
envelopes, on hand-written records."""

from __future__ import annotations

import json

from rowtide import schemas
from rowtide.operators import envelopes, feed
from tests.helpers import parsed

TOPIC = "srv.shop.users"
TS = 1700000000


def record(seq, operation, before=None, after=None, topic=TOPIC, ts_sec=TS, key='{"id":1}'):
    ts_ms = (ts_sec if ts_sec is not None else TS) * 1000 + 5
    return (seq, topic, operation, ts_sec, ts_ms, key, before, after)


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.CHANGE_RECORDS)


def test_compact_envelope_cases(spark):
    rows = [
        record(1, "READ", None, '{"id":1,"name":"Ann"}'),
        record(2, "CREATE", None, '{"id":3,"name":null}'),
        record(3, "UPDATE", '{"id":1}', '{"id":1,"table":"x"}'),
        record(4, "DELETE", '{"id":2}', None),
        record(5, "CREATE", None, '{"d":12345678901234567890.12}'),
        record(6, "CREATE", None, '{"id":7}'),
        record(6, "CREATE", None, '{"id":7}'),  # a redelivered copy stays
    ]
    out = {r["seq"]: r["envelope"] for r in
           envelopes.compact_envelope(records(spark, rows)).collect()}
    got = {seq: json.loads(text) for seq, text in out.items()}
    base = {"database": "shop", "table": "users", "ts": TS}
    assert got[1] == {**base, "op": "read", "before": {}, "after": {"id": 1, "name": "Ann"}}
    assert got[2] == {**base, "op": "c", "before": {}, "after": {"id": 3}}
    assert got[3] == {**base, "op": "u", "before": {"id": 1}, "after": {"id": 1, "table": "x"}}
    assert got[4] == {**base, "op": "d", "before": {"id": 2}, "after": {}}
    assert '12345678901234567890.12' in out[5]
    assert envelopes.compact_envelope(records(spark, rows)).where("seq = 6").count() == 2


def test_malformed_records_are_quarantined(spark):
    rows = [record(1, "CREATE", None, '{"id":1}', topic="srv.shop"),
            record(2, "CREATE", None, '{"id":1}', ts_sec=None),
            record(3, "CREATE", None, '{"id":1}', topic="srv", ts_sec=None),
            record(4, "CREATE", None, '{"id":1}')]
    df = records(spark, rows)
    rejects = {r["seq"]: r["reason"] for r in feed.malformed_records(df).collect()}
    assert rejects == {1: "topic", 2: "ts_sec", 3: "topic"}
    assert [r["seq"] for r in envelopes.compact_envelope(df).collect()] == [4]
    assert feed.valid_records(df).count() + feed.malformed_records(df).count() == df.count()


def test_standard_envelope_round_trip(spark):
    rows = [record(1, "READ", None, '{"id":1,"name":"Ann","v":null}'),
            record(2, "DELETE", '{"id":2,"amount":12345678901234567890.12}', None),
            record(2, "DELETE", '{"id":2,"amount":12345678901234567890.12}', None)]
    std = envelopes.standard_envelope(records(spark, rows))
    got = {r["seq"]: r["envelope"] for r in std.collect()}
    assert len(got) == 2
    first = json.loads(got[1])
    assert first["before"] is None and first["after"] == {"id": 1, "name": "Ann", "v": None}
    assert first["source"] == {"name": "srv", "db": "shop", "table": "users", "ts_ms": TS * 1000}
    assert first["op"] == "r" and first["ts_ms"] == TS * 1000 + 5
    assert json.loads(got[2])["after"] is None
    assert "12345678901234567890.12" in got[2]

    messages = std.selectExpr("seq AS msg_offset", "'k' AS msg_key", "envelope AS msg_value",
                              "current_timestamp() AS msg_ts")
    back = {r["msg_offset"]: r for r in envelopes.parse_standard_envelope(messages).collect()}
    assert back[1]["db"] == "shop" and back[1]["tbl"] == "users" and back[1]["op"] == "r"
    assert back[1]["before"] is None
    assert parsed(back[1]["after"]) == {"id": 1, "name": "Ann", "v": None}
    assert back[2]["after"] is None and "12345678901234567890.12" in back[2]["before"]
    assert all(r["corrupt"] is None for r in back.values())


def test_parse_rejects_and_tombstones(spark):
    value = json.dumps({"before": None, "after": {"id": 1, "s": "a\"b\\c\nd é"},
                        "source": {"db": "monitor", "table": "camera_status", "ts_ms": 5,
                                   "file": "binlog.1", "pos": 10, "row": 0},
                        "op": "c", "ts_ms": 6})
    # Made up for the test: a tombstone, a truncated message, a non-object value
    # and a resent copy.
    rows = [(1, '{"id":1}', value), (2, '{"id":1}', None), (3, '{"id":1}', value[:40]),
            (4, '{"id":1}', "[1, 2]"), (5, '{"id":1}', value)]
    messages = spark.createDataFrame(
        [(o, k, v, None) for o, k, v in rows], schemas.ENVELOPE_MESSAGES)
    parsed_rows = {r["msg_offset"]: r for r in
                   envelopes.parse_standard_envelope(messages).collect()}
    assert sorted(parsed_rows) == [1, 3, 4, 5]
    assert parsed_rows[3]["corrupt"] == value[:40] and parsed_rows[3]["op"] is None
    assert parsed_rows[4]["corrupt"] == "[1, 2]"
    assert parsed(parsed_rows[1]["after"]) == {"id": 1, "s": "a\"b\\c\nd é"}
    rejects = envelopes.reject_corrupt_envelopes(messages).collect()
    assert sorted(r["msg_offset"] for r in rejects) == [3, 4]
    images = {r["msg_offset"]: parsed(r["after"])
              for r in envelopes.after_images(messages).collect()}
    assert images == {1: {"id": 1, "s": "a\"b\\c\nd é"}, 5: {"id": 1, "s": "a\"b\\c\nd é"}}


def test_select_tables_is_case_sensitive_and_anchored(spark):
    rows = [record(1, "CREATE", topic="s.shop.orders"),
            record(2, "CREATE", topic="s.shop.order_items"),
            record(3, "CREATE", topic="s.shop.Promo_Codes"),
            record(4, "CREATE", topic="s.monitor.camera_status"),
            record(5, "CREATE", topic="s.monitor.camera_statusx"),
            record(6, "CREATE", topic="s.shop"),
            record(7, "CREATE", topic="s.crm.members", ts_sec=None)]
    df = records(spark, rows)
    picked = feed.select_tables(df, ["shop", "monitor"],
                                [r"shop\.order_.*", r"shop\.orders", r"monitor\.camera_status",
                                 r"shop\.promo_codes"])
    assert sorted(r["seq"] for r in picked.collect()) == [1, 2, 4]
    everything = feed.select_tables(df, ["shop", "crm"])
    assert sorted(r["seq"] for r in everything.collect()) == [1, 2, 3, 7]


def test_only_one_complete_object_is_a_message(spark):
    from rowtide.operators import envelopes
    # Made-up messages, some deliberately broken.
    good = ['{"op":"c"}', '\n {"op":"c"}', '{"op":"c"} \n']
    bad = ['{"op":"c"} x', '{"op":"c"}}', '{"op":"c"}]', '{"op":"c"},{"op":"c"}', '["op"]', '{"op":"c"', "7", ""]
    messages = spark.createDataFrame([(i, "k", v) for i, v in enumerate(good + bad)],
                                     "msg_offset long, msg_key string, msg_value string")
    parsed = {r.msg_offset: (r.op, r.corrupt) for r in envelopes.parse_standard_envelope(messages).collect()}
    assert parsed == {i: ("c", None) if v in good else (None, v) for i, v in enumerate(good + bad)}
    assert {r.msg_value for r in envelopes.reject_corrupt_envelopes(messages).collect()} == set(bad)


def test_a_blank_image_counts_as_absent(spark):
    import json

    from rowtide.operators import envelopes
    rows = spark.createDataFrame([(1, "s.d.t", "UPDATE", 1, 1, "{}", " ", '{"a":1}')],
                                 "seq long, topic string, operation string, ts_sec long, ts_ms long, "
                                 "record_key string, before string, after string")
    line = json.loads(envelopes.compact_envelope(rows).first()["envelope"])
    assert line["after"] == {"a": 1} and not line["before"]
