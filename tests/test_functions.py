"""Column rules: topic parts, validity, operation codes and images."""

from __future__ import annotations

import json

from rowtide.functions import (compact_op, image_object, image_object_or_empty, is_valid_record,
                               reject_reason, short_op, topic_db, topic_server, topic_tbl)


def test_topic_parts_and_validity(spark):
    rows = [("a.b.c", 1), ("a.b.c.d", 1), ("a..c", 1), ("a.b", 1), ("a", 1), ("a.b.c", None)]
    df = spark.createDataFrame(rows, "topic string, ts_sec long")
    out = df.select(topic_server().alias("s"), topic_db().alias("d"), topic_tbl().alias("t"),
                    is_valid_record().alias("ok"), reject_reason().alias("why")).collect()
    assert [(r["s"], r["d"], r["t"]) for r in out[:3]] == [("a", "b", "c"), ("a", "b", "c"),
                                                            ("a", "", "c")]
    assert [r["ok"] for r in out] == [True, True, True, False, False, False]
    assert [r["why"] for r in out] == [None, None, None, "topic", "topic", "ts_sec"]


def test_operation_codes(spark):
    df = spark.createDataFrame([(o,) for o in ["READ", "CREATE", "insert", "Update", "DELETE",
                                               "TRUNCATE"]], "operation string")
    out = df.select(compact_op().alias("c"), short_op().alias("s")).collect()
    assert [r["c"] for r in out] == ["read", "c", "c", "u", "d", "truncate"]
    assert [r["s"] for r in out] == ["r", "c", "c", "u", "d", "truncate"]


def test_images_drop_nulls_and_keep_digits(spark):
    texts = ['{"a":1,"b":null}', '{"a":1}', None, "null",
             '{"d":12345678901234567890.12,"n":null,"s":"x null y"}']
    df = spark.createDataFrame([(t,) for t in texts], "image string")
    out = df.select(image_object("image").alias("o"),
                    image_object_or_empty("image").alias("e")).collect()
    assert json.loads(out[0]["o"]) == {"a": 1}
    assert out[1]["o"] == '{"a":1}'
    assert out[2]["o"] is None and out[2]["e"] == "{}"
    assert out[3]["o"] is None and out[3]["e"] == "{}"
    assert "12345678901234567890.12" in out[4]["o"]
    assert json.loads(out[4]["o"]) == {"d": 12345678901234567890.12, "s": "x null y"}
