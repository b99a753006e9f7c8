"""The raw feed: validity, quarantine, redelivery and table selection.

A connector record is *valid* when its topic has three or more
dot-separated parts and it carries a commit second; everything else is
quarantined with a reason.  Records replayed after connector restarts
share their feed position (``seq``) and are exact copies, so one record
per ``seq`` is kept wherever a job counts changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import (is_valid_record, reject_reason, short_op, topic_db,
                               topic_part_count, topic_server, topic_tbl)
from rowtide.operators.common import full_match


def valid_records(records: DataFrame) -> DataFrame:
    """Records an envelope can be built from (repeats kept)."""
    return records.where(is_valid_record())


def malformed_records(records: DataFrame) -> DataFrame:
    """Records quarantined for a short topic or a missing commit second, with
    the reason; repeats kept.  With ``valid_records`` every input row is
    accounted for exactly once."""
    return (records.where(~is_valid_record())
            .select("seq", "topic", "operation", "ts_sec",
                    reject_reason().alias("reason")))


def dedupe_redelivered(records: DataFrame) -> DataFrame:
    """One record per feed position.  Applying it twice changes nothing."""
    return records.dropDuplicates(["seq"])


def change_log(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid records as the change log (seq, db, tbl, op, ts, record_key,
    before, after), one row per feed position unless ``distinct`` is off."""
    valid = valid_records(records)
    if distinct:
        valid = dedupe_redelivered(valid)
    return valid.select(
        "seq", topic_db().alias("db"), topic_tbl().alias("tbl"),
        short_op().alias("op"), F.timestamp_seconds("ts_sec").alias("ts"),
        "record_key", "before", "after")


def landed_change_log(records: DataFrame) -> DataFrame:
    """The change log laid out for a table partitioned by db and tbl.

    One range exchange on (db, tbl, seq) both removes copies (they share
    their topic and position, so they meet in one task) and groups each
    table's changes into few tasks, so the partitioned write makes about one
    file per task instead of one per task and table, while a hot table is
    still split over many tasks by position."""
    log = change_log(records, distinct=False)
    return log.repartitionByRange("db", "tbl", "seq").dropDuplicates(["db", "tbl", "seq"])


def as_change_log(changes: DataFrame) -> DataFrame:
    """Change-log columns (seq, db, tbl, op, ts, record_key, before, after).

    Raw connector records are validated and reshaped (copies kept); a
    landed change log (from ``land_feed_by_table``) is used as it is."""
    if "topic" not in changes.columns:
        return changes
    return change_log(changes, distinct=False)


def table_changes(records: DataFrame, db: str, tbl: str, distinct: bool = True) -> DataFrame:
    """Valid records of one table (``db.tbl``), change-log columns plus ts_sec,
    ts_ms and operation; one per feed position unless ``distinct`` is off."""
    one = valid_records(records).where((topic_db() == db) & (topic_tbl() == tbl))
    return (dedupe_redelivered(one) if distinct else one).select(
        "seq", F.lit(db).alias("db"), F.lit(tbl).alias("tbl"), short_op().alias("op"),
        F.timestamp_seconds("ts_sec").alias("ts"), "ts_sec", "ts_ms", "operation",
        "record_key", "before", "after")


def select_tables(records: DataFrame, databases: list[str],
                  tables: list[str] | None = None) -> DataFrame:
    """Changes of the listed databases; with ``tables`` only those whose
    'db.table' fully matches one of the regular expressions (case-sensitive).
    A topic with fewer than three parts never passes."""
    db, tbl = topic_db(), topic_tbl()
    keep = (topic_part_count() >= 3) & db.isin(list(databases))
    if tables is not None:
        name = F.concat(db, F.lit("."), tbl)
        matches = [name.rlike(r"\A(?:" + p + r")\z") for p in tables]
        any_match = F.lit(False)
        for m in matches:
            any_match = any_match | m
        keep = keep & any_match
    return records.where(keep)


def feed_tables(records: DataFrame) -> DataFrame:
    """Distinct (server, db, tbl) of records with three or more topic parts.

    Aggregates the topic column only, map-side first, so its size is the
    number of tables, not of changes."""
    return (records.where(topic_part_count() >= 3)
            .select(topic_server().alias("server"), topic_db().alias("db"),
                    topic_tbl().alias("tbl"))
            .distinct())


def match_capture_list(tables: DataFrame, capture_list: DataFrame) -> DataFrame:
    """Pairs of an enabled capture-list entry and a table it names: same server
    and database, pattern matching the whole table name."""
    wanted = capture_list.where(F.col("enabled"))
    joined = tables.join(
        wanted,
        (tables["server"] == wanted["server"]) & (tables["db"] == wanted["db_name"]))
    return (joined.where(full_match("tbl", "table_pattern"))
            .select(tables["server"], tables["db"], tables["tbl"], "entry_id"))


def server_zones(records: DataFrame, capture_list: DataFrame) -> DataFrame:
    """(server, db, tbl, zone) of the captured tables in the feed: the zone of the enabled
    capture-list entry that names the table, the one with the smallest id if several do."""
    matched = match_capture_list(feed_tables(records), capture_list)
    return (matched.join(capture_list.select("entry_id", "server_zone"), "entry_id")
            .groupBy("server", "db", "tbl").agg(F.min_by("server_zone", "entry_id").alias("zone")))


def captured_records(records: DataFrame, capture_list: DataFrame) -> DataFrame:
    """Valid records of tables that some enabled capture-list entry names.

    The regular expressions are matched once per table, not per record: the
    feed's distinct tables are matched against the list, and a semi-join keeps
    the records of the tables found.  The tables go to the records, so a busy
    table stays spread over many tasks."""
    valid = valid_records(records)
    captured = (match_capture_list(feed_tables(valid), capture_list)
                .select(F.concat_ws(".", "server", "db", "tbl").alias("_topic"))
                .distinct())
    # A topic with more than three parts keeps its first three for matching.
    key = F.concat_ws(".", topic_server(), topic_db(), topic_tbl())
    return (valid.withColumn("_topic", key).join(F.broadcast(captured), "_topic", "left_semi")
            .drop("_topic"))
