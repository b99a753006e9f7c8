"""Upsert logs: encoding keyed changes as (key, value) messages, decoding them
back, positional replication and processing-time columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide import schemas
from rowtide.functions import image_object, short_op


def read_upsert_log(messages: DataFrame) -> DataFrame:
    """Decode upsert messages into typed upserts and deletes:
    (seq, user_id, user_name, is_delete).  A null value is a delete; a value
    whose name is JSON null is an upsert with a null name.  Text is kept
    exactly."""
    key = F.from_json("msg_key", schemas.UPSERT_KEY)
    value = F.from_json("msg_value", schemas.UPSERT_VALUE)
    return messages.select(
        F.col("msg_offset").alias("seq"),
        key["user_id"].alias("user_id"),
        value["user_name"].alias("user_name"),
        F.col("msg_value").isNull().alias("is_delete"),
    )


def upsert_messages(changes: DataFrame, key_fields: list[tuple[str, str]],
                    value_fields: list[tuple[str, str]]) -> DataFrame:
    """Encode typed changes as upsert messages (key, value, seq).

    ``changes`` has ``seq``, ``op`` and the source columns.  ``key_fields``
    and ``value_fields`` map source columns to message field names.  The
    key is the JSON of the key fields; the value is the JSON of the value
    fields with nulls written as null, or SQL NULL for a delete."""
    key = F.to_json(F.struct(*[F.col(src).alias(dst) for src, dst in key_fields]))
    value = F.to_json(F.struct(*[F.col(src).alias(dst) for src, dst in value_fields]),
                      {"ignoreNullFields": "false"})
    return changes.select(key.alias("key"),
                          F.when(F.col("op") != "d", value).alias("value"),
                          "seq")


def keyed_member_changes(changes: DataFrame) -> DataFrame:
    """Changes of a members table (columns seq, op, record_key, before,
    after) as typed rows (seq, op, id, name): the key from the after image,
    or from the before image for a delete, and from the record key when that
    image is absent; the name from the after image."""
    after = F.from_json("after", schemas.MEMBER_IMAGE)
    before = F.from_json("before", schemas.MEMBER_IMAGE)
    image_id = F.when(F.col("op") == "d", before["id"]).otherwise(after["id"])
    return changes.select(
        "seq", "op",
        F.coalesce(image_id, F.from_json("record_key", schemas.MEMBER_IMAGE)["id"]).alias("id"),
        F.when(F.col("op") == "d", F.lit(None).cast("string"))
         .otherwise(after["name"]).alias("name"))


def to_upsert_log(member_changes: DataFrame) -> DataFrame:
    """Members changes (seq, op, record_key, before, after) as an upsert log keyed by the
    table's own id: key {id}, value {id, name} or null for a delete."""
    typed = keyed_member_changes(member_changes)
    return upsert_messages(typed, [("id", "id")], [("id", "id"), ("name", "name")])


def replicate_positional(df: DataFrame, target: T.StructType) -> DataFrame:
    """Copy rows into ``target`` by column position, never by name.

    A column count that differs from the target is an error raised before
    any row is read; a value that cannot be cast fails the job (ANSI casts),
    so a write of the result commits nothing."""
    if len(df.columns) != len(target.fields):
        raise ValueError(
            f"positional copy needs {len(target.fields)} columns, got {len(df.columns)}: "
            f"{df.columns}")
    return df.select(*[F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                       for src, field in zip(df.columns, target.fields)])


REPLICATED_MEMBERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])


def with_processing_time(df: DataFrame, clock: datetime | None = None,
                         name: str = "proc_time") -> DataFrame:
    """Add the time the batch is processed.  ``current_timestamp`` is fixed
    once per query, so every row of a batch or micro-batch gets the same
    value; an injected ``clock`` replaces it."""
    value = F.lit(clock).cast("timestamp") if clock is not None else F.current_timestamp()
    return df.withColumn(name, value)


def append_messages(changes: DataFrame) -> DataFrame:
    """Typed rows as plain JSON messages (seq, value) for an append-only log.

    Only snapshot reads and inserts can be appended; an update or delete
    raises an error naming the operation when the rows are computed, so a
    write of the result commits nothing."""
    op = short_op()
    bad = F.raise_error(F.concat(
        F.lit("append-only log cannot carry operation "), F.col("operation"),
        F.lit(" (seq "), F.col("seq").cast("string"), F.lit(")")))
    value = F.when(op.isin("r", "c"), image_object("after")).otherwise(bad.cast("string"))
    return changes.select("seq", value.alias("value"))
