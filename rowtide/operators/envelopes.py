"""Change envelopes: the compact six-field line, the standard envelope, and
parsing of landed standard envelopes.

All JSON is built and read by Spark expressions.  Images go through
variants, which keep every digit of a number; compare envelopes as parsed
JSON, since key order follows the variant's sorted keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import (compact_op, image_object_or_empty, short_op,
                               topic_db, topic_server, topic_tbl)
from rowtide.operators.feed import dedupe_redelivered, valid_records


def _splice(head: Column, tail: list[tuple[str, Column]]) -> Column:
    """Append ``"name":<json text>`` members to the JSON object ``head``.

    The small fields are written by ``to_json``; images are spliced in as
    JSON text, so they are parsed at most once and never serialised twice."""
    parts = [F.substring(head, F.lit(1), F.length(head) - 1)]
    for name, text in tail:
        parts += [F.lit(f',"{name}":'), text]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def compact_line() -> Column:
    """The compact envelope of a connector record: database, table, before,
    after (image fields without nulls; an absent image is {}), op and ts
    (the commit second).  A delete is known by op, never by an empty image."""
    head = F.to_json(F.struct(
        topic_db().alias("database"),
        topic_tbl().alias("table"),
        compact_op().alias("op"),
        F.col("ts_sec").alias("ts"),
    ))
    return _splice(head, [("before", image_object_or_empty("before")),
                          ("after", image_object_or_empty("after"))])


def compact_envelope(records: DataFrame) -> DataFrame:
    """(seq, envelope) for every valid record, repeats kept."""
    return valid_records(records).select("seq", compact_line().alias("envelope"))


def standard_line() -> Column:
    """The standard change envelope of a connector record: before and after as
    objects or JSON null, source {name, db, table, ts_ms}, op and ts_ms.

    Images are embedded as the feed's JSON text, unchanged, so every digit
    and field (nulls included) is kept without parsing them."""
    head = F.to_json(F.struct(
        F.struct(topic_server().alias("name"), topic_db().alias("db"),
                 topic_tbl().alias("table"),
                 (F.col("ts_sec") * 1000).alias("ts_ms")).alias("source"),
        short_op().alias("op"),
        F.col("ts_ms").alias("ts_ms"),
    ), {"ignoreNullFields": "false"})

    def image(name: str) -> Column:
        text = F.trim(F.col(name))
        return F.when(F.col(name).isNull() | (F.length(text) == 0), F.lit("null")).otherwise(text)

    return _splice(head, [("before", image("before")), ("after", image("after"))])


def standard_envelope(records: DataFrame) -> DataFrame:
    """(seq, envelope) for each distinct valid change."""
    valid = dedupe_redelivered(valid_records(records).select(
        "seq", "topic", "operation", "ts_sec", "ts_ms", "before", "after"))
    return valid.select("seq", standard_line().alias("envelope"))


# Follows a message when it is parsed, to tell whether anything else came between.
END = "end of the message"


def _parsed_object(value: Column) -> Column:
    """The message value as a variant when it is one complete JSON object.

    The parser ignores what follows a complete value.  The message is therefore parsed as the first
    element of an array whose second one must be the end mark."""
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f', "{END}"]')))
    # The filter names the parsed message once; in a condition and its result it would be parsed twice.
    alone = F.filter(F.array(both), lambda v: F.try_variant_get(v, "$[1]", "string") == END)
    return F.when(value.rlike(r"\A[ \t\r\n]*\{"), F.try_variant_get(F.get(alone, F.lit(0)), "$[0]", "variant"))


def _image_text(v: Column, path: str) -> Column:
    image = F.try_variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(image), F.to_json(image))


def parse_standard_envelope(messages: DataFrame) -> DataFrame:
    """Landed envelope messages as change-log columns.

    Tombstones (null values) give no row.  A value that is not one complete
    JSON object keeps every parsed column null and is held in ``corrupt``.
    An image that is JSON null or missing is SQL NULL."""
    present = messages.where(F.col("msg_value").isNotNull())
    parsed = present.select("msg_offset", "msg_key", "msg_value",
                            _parsed_object(F.col("msg_value")).alias("_v"))
    v = F.col("_v")
    return parsed.select(
        "msg_offset", "msg_key",
        F.try_variant_get(v, "$.op", "string").alias("op"),
        F.try_variant_get(v, "$.source.db", "string").alias("db"),
        F.try_variant_get(v, "$.source.table", "string").alias("tbl"),
        F.try_variant_get(v, "$.source.ts_ms", "bigint").alias("source_ts_ms"),
        F.try_variant_get(v, "$.ts_ms", "bigint").alias("ts_ms"),
        _image_text(v, "$.before").alias("before"),
        _image_text(v, "$.after").alias("after"),
        F.when(v.isNull(), F.col("msg_value")).alias("corrupt"),
    )


def reject_corrupt_envelopes(messages: DataFrame) -> DataFrame:
    """Messages whose value is present but not one complete JSON object."""
    return (messages.where(F.col("msg_value").isNotNull()
                           & _parsed_object(F.col("msg_value")).isNull())
            .select("msg_offset", "msg_key", "msg_value"))


def envelope_fields(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parseable, non-tombstone messages with the fields alerting needs:
    msg_offset, msg_key, db, tbl, op, source file/pos/row and time, and the after
    image without null fields (null when absent or JSON null).  ``keep`` names
    further message columns."""
    parsed = (messages.where(F.col("msg_value").isNotNull())
              .select("msg_offset", "msg_key", *keep,
                      _parsed_object(F.col("msg_value")).alias("_v")))
    v = F.col("_v")
    after = F.try_variant_get(v, "$.after", "variant")
    after_fields = F.map_filter(after.try_cast("map<string,variant>"),
                                lambda k, x: ~F.is_variant_null(x))
    fields = F.struct(
        F.try_variant_get(v, "$.source.db", "string").alias("db"),
        F.try_variant_get(v, "$.source.table", "string").alias("tbl"),
        F.try_variant_get(v, "$.op", "string").alias("op"),
        F.try_variant_get(v, "$.source.file", "string").alias("src_file"),
        F.try_variant_get(v, "$.source.pos", "bigint").alias("src_pos"),
        F.try_variant_get(v, "$.source.row", "bigint").alias("src_row"),
        F.try_variant_get(v, "$.source.ts_ms", "bigint").alias("source_ms"),
        F.when(~F.is_variant_null(after), F.to_json(after_fields)).alias("after"),
    )
    # Conditions on generated columns stay above them.  On plain ones they would move down to the
    # messages and parse each once more for every condition.
    return parsed.select("msg_offset", "msg_key", *keep, F.inline(F.when(v.isNotNull(), F.array(fields))))


def after_images(messages: DataFrame) -> DataFrame:
    """(msg_offset, after) for each parseable message with an after image;
    deletes and tombstones give nothing.  Null fields are left out."""
    return (envelope_fields(messages).where(F.col("after").isNotNull())
            .select("msg_offset", "after"))


def envelope_change_log(messages: DataFrame) -> DataFrame:
    """Landed standard-envelope messages as the change log (seq, db, tbl, op,
    ts, record_key, before, after), so state jobs and reports run over a
    change topic as they do over a landed feed.

    seq is the message offset (all messages of a key share a partition, so
    offsets order each key's changes), ts the source commit time and
    record_key the message key.  Tombstones and unparseable messages give
    no row."""
    parsed = parse_standard_envelope(messages).where(
        F.col("corrupt").isNull() & F.col("op").isNotNull())
    return parsed.select(
        F.col("msg_offset").alias("seq"), "db", "tbl", "op",
        F.timestamp_millis("source_ts_ms").alias("ts"),
        F.col("msg_key").alias("record_key"), "before", "after")
