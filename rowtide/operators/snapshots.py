"""Snapshots and start positions: a table's rows at a cutover followed by its
later changes, changes after a saved start, and which wanted tables need a
new snapshot on restart."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import short_op, topic_db, topic_tbl
from rowtide.operators.common import full_match
from rowtide.operators.feed import dedupe_redelivered, feed_tables, valid_records
from rowtide.session import table_exists

SNAPSHOT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def snapshot_as_changes(rows: DataFrame, key: str, cutover: int,
                        cutover_ts: datetime) -> DataFrame:
    """Snapshot rows as change-log rows: op 'r' at position ``cutover``, ts the
    snapshot time, before null, after the row as JSON with typed values
    (decimals with every digit, dates and times as ISO text, nulls kept)."""
    return rows.select(
        F.lit(cutover).cast("long").alias("seq"), F.lit("r").alias("op"),
        F.col(key).cast("long").alias(key),
        F.lit(cutover_ts).cast("timestamp").alias("ts"),
        F.lit(None).cast("string").alias("before"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]),
                  SNAPSHOT_JSON_OPTIONS).alias("after"))


def changes_after(table_changes: DataFrame, key: str, start: int) -> DataFrame:
    """Distinct changes of one table (from ``feed.table_changes``) after
    ``start``, as (seq, op, key, ts, before, after); the key is read from the
    after image, or from the before image for a delete, and from the record
    key when that image is absent."""
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    value = F.coalesce(F.get_json_object(image, f"$.{key}"),
                       F.get_json_object("record_key", f"$.{key}"))
    return (table_changes.where(F.col("seq") > F.lit(start))
            .select("seq", "op", value.cast("long").alias(key), "ts", "before", "after"))


def snapshot_then_changes(rows: DataFrame, table_changes: DataFrame, key: str,
                          cutover: int, cutover_ts: datetime) -> DataFrame:
    """A keyed table as one change log: its snapshot at ``cutover``, then every
    distinct change after it.  The last row per key, deletes removed, is the
    table now, whatever cutover the snapshot was taken at."""
    return snapshot_as_changes(rows, key, cutover, cutover_ts).unionByName(
        changes_after(table_changes, key, cutover))


def feed_position(records: DataFrame) -> int | None:
    """The largest feed position present: record it before reading a snapshot."""
    row = records.agg(F.max("seq").alias("p")).first()
    return None if row is None else row["p"]


def take_snapshot(records: DataFrame, read_rows) -> tuple[DataFrame, int]:
    """Record the feed position, then read the table with ``read_rows()``.

    The position is taken first, so every change the snapshot might miss
    lies after it and is replayed; images are whole rows, so replaying a
    change the snapshot already holds leaves the state unchanged."""
    position = feed_position(records)
    return read_rows(), (-1 if position is None else position)


def resolve_start(spark: SparkSession, store: str, records: DataFrame,
                  start: int | None = None) -> int:
    """The start position of a job that follows only new changes.

    A saved start in ``store`` wins.  On a first run the given ``start`` is
    saved, or, without one, the largest position present, so the first run
    yields nothing and later runs follow from there."""
    if table_exists(spark, store, "json"):
        return int(spark.read.schema("start long").json(store).first()["start"])
    if start is None:
        start = feed_position(records)
        start = -1 if start is None else start
    spark.createDataFrame([(int(start),)], "start long").coalesce(1) \
        .write.mode("errorifexists").json(store)
    return int(start)


def saved_offset(spark: SparkSession, store: str) -> int | None:
    """The newest position saved in an offset log, or None if there is none."""
    if not table_exists(spark, store, "json"):
        return None
    return spark.read.schema("offset long").json(store).agg(F.max("offset")).first()[0]


def save_offset(spark: SparkSession, store: str, offset: int) -> None:
    """Append a position to an offset log; earlier entries are kept."""
    spark.createDataFrame([(int(offset),)], "offset long").coalesce(1) \
        .write.mode("append").json(store)


def changes_since(records: DataFrame, start: int) -> DataFrame:
    """Distinct valid changes after ``start``, no snapshot reads: (seq, db,
    tbl, op, ts, record_key, before, after)."""
    valid = valid_records(records).where(
        (F.col("seq") > F.lit(start)) & (F.upper("operation") != "READ"))
    return dedupe_redelivered(valid).select(
        "seq", topic_db().alias("db"), topic_tbl().alias("tbl"), short_op().alias("op"),
        F.timestamp_seconds("ts_sec").alias("ts"), "record_key", "before", "after")


def backfill_plan(capture_list: DataFrame, records: DataFrame) -> DataFrame:
    """Which wanted tables need a snapshot on restart.

    One row per enabled capture-list entry and captured table it matches,
    needing a snapshot only when the entry never started capturing
    (first_seq null) and the feed holds no snapshot read of the table; an
    entry matching no captured table gives one row with tbl null that needs
    a snapshot.  Disabled entries give nothing."""
    shaped = records.where(F.size(F.split("topic", r"\.")) >= 3)
    tables = feed_tables(shaped)
    read_tables = (shaped.where(F.upper("operation") == "READ")
                   .select(F.split_part("topic", F.lit("."), F.lit(1)).alias("server"),
                           topic_db().alias("db"), topic_tbl().alias("tbl"))
                   .distinct()
                   .withColumn("has_read", F.lit(True)))
    tables = tables.join(read_tables, ["server", "db", "tbl"], "left")
    wanted = capture_list.where(F.col("enabled")).select(
        "entry_id", "server", "db_name", "table_pattern", "first_seq")
    matched = (wanted.join(tables.withColumnRenamed("server", "t_server"),
                           (F.col("server") == F.col("t_server"))
                           & (F.col("db_name") == F.col("db"))
                           & full_match("tbl", "table_pattern"),
                           "left"))
    needs = F.when(F.col("tbl").isNull(), F.lit(True)).otherwise(
        F.col("first_seq").isNull() & F.col("has_read").isNull())
    return matched.select("entry_id", "server", "db_name", "tbl", needs.alias("needs_snapshot"))


def backfill_snapshots(snapshots: dict[tuple[str, str], tuple[DataFrame, list[str], int]],
                       snapshot_ts: datetime) -> DataFrame | None:
    """Change-log rows (seq, db, tbl, op, ts, record_key, before, after) for
    newly wanted tables, ready to append to the landed change log.

    ``snapshots`` maps (db, tbl) to the table's rows, its key columns and the
    feed position recorded before the rows were read: each table gets its
    own cutover, and the key is written as the connector writes record keys."""
    parts = []
    for (db, tbl), (rows, key_cols, cutover) in sorted(snapshots.items()):
        record_key = F.to_json(F.struct(*[F.col(f"`{c}`") for c in key_cols]))
        image = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]),
                          SNAPSHOT_JSON_OPTIONS)
        parts.append(rows.select(
            F.lit(cutover).cast("long").alias("seq"), F.lit(db).alias("db"),
            F.lit(tbl).alias("tbl"), F.lit("r").alias("op"),
            F.lit(snapshot_ts).cast("timestamp").alias("ts"), record_key.alias("record_key"),
            F.lit(None).cast("string").alias("before"), image.alias("after")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def utc(dt_text: str) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' as a UTC datetime."""
    return datetime.fromisoformat(dt_text).replace(tzinfo=timezone.utc)
