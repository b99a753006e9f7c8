"""Per-table activity and feed health: window counts, approximate distinct
keys, capture delay, late arrivals, the table inventory and image schema
drift.

Every report is a grouped aggregate that Spark computes partially before
the shuffle, so a table or key holding a large share of the feed costs one
row per input partition in the exchange.  "Equal seq counts once" is
handled by first making rows distinct on (seq, group columns): copies of a
change share every such column, and the distinct step is itself a hash
aggregate with a map-side phase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions import (bracket_label, half_open_label, topic_db, topic_part_count,
                               topic_server, topic_tbl)
from rowtide.operators.feed import as_change_log, valid_records


def _distinct_changes(records: DataFrame, *cols) -> DataFrame:
    """Valid changes with the given columns, one row per seq."""
    return valid_records(records).select(
        "seq", topic_db().alias("db"), topic_tbl().alias("tbl"), *cols).distinct()


def _once_per_seq(changes: DataFrame, *cols) -> DataFrame:
    """(seq, db, tbl, *cols) one row per position.

    Raw records are made distinct on these narrow columns (copies share
    them); a landed change log already holds one row per position, so the
    shuffle is skipped."""
    log = as_change_log(changes)
    narrow = log.select("seq", "db", "tbl", *cols)
    return narrow.distinct() if "topic" in changes.columns else narrow


def window_counts(changes: DataFrame, time_col: str, size: str, slide: str | None = None,
                  keys: tuple[str, ...] = ("db", "tbl")) -> DataFrame:
    """Counts per window and key: (window_start, window_end, *keys, n).

    Windows are [start, start + size) with start a multiple of ``slide``
    since the epoch; a row belongs to every window containing it; empty
    windows give no row."""
    w = F.window(time_col, size, slide) if slide and slide != size else F.window(time_col, size)
    return (changes.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "n"))


def table_activity(records: DataFrame, size: str = "10 minutes",
                   slide: str | None = None) -> DataFrame:
    """Changes per table per window on commit time, each window labelled
    '[start-end]' in UTC.  The same table name in two databases gives two
    rows.  Takes raw records or a landed change log."""
    changes = _once_per_seq(records, "ts")
    counts = window_counts(changes, "ts", size, slide or size)
    return counts.withColumn("label", bracket_label(F.col("window_start"),
                                                    F.col("window_end")))


def daily_activity_half_open(records: DataFrame) -> DataFrame:
    """Changes per table per UTC day, labelled '窗口[ start,end ) '.  Takes raw
    records or a landed change log."""
    changes = _once_per_seq(records, "ts")
    counts = window_counts(changes, "ts", "1 day")
    return counts.select("window_start", "db", "tbl", "n",
                         half_open_label(F.col("window_start"),
                                         F.col("window_end")).alias("label"))


def distinct_keys_per_window(records: DataFrame, size: str = "1 hour",
                             precision: int = 14) -> DataFrame:
    """Approximate distinct record keys changed per table per window
    (a HyperLogLog sketch of 2**``precision`` registers, exact for small counts).  Copies of a change
    cannot change a distinct count, so no dedupe step is needed.  Takes raw
    records or a landed change log."""
    valid = as_change_log(records).select("ts", "db", "tbl", "record_key")
    return (valid.groupBy(F.window("ts", size).alias("w"), "db", "tbl")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("record_key", precision)).alias("keys"))
            .select(F.col("w.start").alias("window_start"), "db", "tbl", "keys"))


def arrival_lag_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Capture delay per table, lag_ms = ts_ms - ts_sec * 1000: exact count and
    maximum, approximate 50th and 99th percentiles (each an observed lag whose
    rank is within n / ``accuracy`` of the exact rank)."""
    lag = (F.col("ts_ms") - F.col("ts_sec") * 1000).alias("lag_ms")
    changes = _distinct_changes(records, lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.99], accuracy)
    return (changes.groupBy("db", "tbl")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms"))
            .select("db", "tbl", "n", F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p99_ms"),
                    F.col("max_lag_ms").cast("long").alias("max_lag_ms")))


def late_arrivals(records: DataFrame, threshold_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Changes that reached the feed more than ``threshold_ms`` after their
    commit: (seq, db, tbl, commit_ts, arrived_ts, lag_ms).  The filter runs
    before the distinct step, so only late rows are shuffled."""
    lag = F.col("ts_ms") - F.col("ts_sec") * 1000
    late = valid_records(records).where(lag > F.lit(threshold_ms))
    return late.select(
        "seq", topic_db().alias("db"), topic_tbl().alias("tbl"),
        F.timestamp_seconds("ts_sec").alias("commit_ts"),
        F.timestamp_millis("ts_ms").alias("arrived_ts"), lag.alias("lag_ms")).distinct()


def captured_tables(records: DataFrame) -> DataFrame:
    """Inventory of the tables in the feed: first and last position and change
    counts by operation, per (server, db, tbl).  Records need three or more
    topic parts; a missing commit second does not matter here."""
    shaped = (records.where(topic_part_count() >= 3)
              .select("seq", topic_server().alias("server"), topic_db().alias("db"),
                      topic_tbl().alias("tbl"), F.upper("operation").alias("operation"))
              .distinct())

    def count_of(name):
        return F.count(F.when(F.col("operation") == name, F.lit(1)))

    return shaped.groupBy("server", "db", "tbl").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        count_of("READ").alias("reads"), count_of("CREATE").alias("creates"),
        count_of("UPDATE").alias("updates"), count_of("DELETE").alias("deletes"))


def image_schema_drift(records: DataFrame) -> DataFrame:
    """Field names of each table's images over time: per (db, tbl, field) the
    first and last position of a change whose image has the field, and how
    many changes did.  The after image is used, or the before image of a
    delete; a field holding JSON null is present.  Copies are removed while
    each change is still one row (its field names as an array); the
    exploded rows are then aggregated map-side before the shuffle.  Takes
    raw records or a landed change log."""
    per_change = _once_per_seq(
        records, F.json_object_keys(F.coalesce("after", "before")).alias("fields"))
    fields = per_change.select("seq", "db", "tbl", F.explode("fields").alias("field"))
    return fields.groupBy("db", "tbl", "field").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("changes"))


def activity_by_operation(records: DataFrame, size: str = "10 minutes") -> DataFrame:
    """Changes per table per window split by operation: (window_start,
    window_end, db, tbl, reads, inserts, updates, deletes, n).  Spots delete
    storms and bulk updates that a plain count hides.  Takes raw records or
    a landed change log."""
    changes = _once_per_seq(records, "ts", "op")

    def count_of(op):
        return F.count(F.when(F.col("op") == op, F.lit(1)))

    return (changes.groupBy(F.window("ts", size).alias("w"), "db", "tbl")
            .agg(count_of("r").alias("reads"), count_of("c").alias("inserts"),
                 count_of("u").alias("updates"), count_of("d").alias("deletes"),
                 F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "db", "tbl", "reads", "inserts", "updates", "deletes", "n"))


def hot_keys(records: DataFrame, top: int = 10, salt_buckets: int = 64) -> DataFrame:
    """The ``top`` record keys with the most changes per table per UTC day:
    (window_start, db, tbl, record_key, changes, rank) with window_start the
    day's first instant, ties broken by key text.

    Exact top-k in two steps: keys are counted (map-side first), the best
    ``top`` are kept within each of ``salt_buckets`` hash buckets of the
    keys, and the final ranking runs over those candidates only, so a table
    with a huge number of keys never lands in one task.  The global top-k
    is always among the per-bucket top-k.  Takes raw records or a landed
    change log."""
    day = F.window("ts", "1 day")["start"].alias("window_start")
    changes = _once_per_seq(records, day, "record_key")
    counts = changes.groupBy("window_start", "db", "tbl", "record_key").agg(
        F.count(F.lit(1)).alias("changes"))
    order = [F.col("changes").desc(), F.col("record_key").asc()]
    salted = counts.withColumn("_b", F.abs(F.xxhash64("record_key")) % salt_buckets)
    local = Window.partitionBy("window_start", "db", "tbl", "_b").orderBy(*order)
    candidates = (salted.withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= top).drop("_r", "_b"))
    overall = Window.partitionBy("window_start", "db", "tbl").orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(overall))
            .where(F.col("rank") <= top)
            .select("window_start", "db", "tbl", "record_key", "changes", "rank"))


def noop_updates(records: DataFrame) -> DataFrame:
    """Updates that change nothing, per table: (db, tbl, updates, noop_updates,
    first_seq, last_seq), the last two over the no-op updates.  Images are
    compared as JSON values (key order and number spelling do not matter),
    so a resent identical row counts, a changed field does not.

    The comparison runs before the dedupe step (copies agree on it), so only
    a flag per change crosses the shuffle, and identical texts are not
    parsed at all.  Takes raw records or a landed change log."""
    before, after = F.col("before"), F.col("after")
    same_value = F.to_json(F.parse_json(before)).eqNullSafe(F.to_json(F.parse_json(after)))
    same = F.when(before.eqNullSafe(after), F.lit(True)).otherwise(same_value)
    # The filter on op is pushed below the dedupe step by the optimizer.
    updates = _once_per_seq(records, "op", same.alias("same")).where(F.col("op") == "u")
    return updates.groupBy("db", "tbl").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("same"), F.lit(1))).alias("noop_updates"),
        F.min(F.when(F.col("same"), F.col("seq"))).alias("first_seq"),
        F.max(F.when(F.col("same"), F.col("seq"))).alias("last_seq"))


def field_churn(records: DataFrame) -> DataFrame:
    """Per table and image field, how many updates changed its value:
    (db, tbl, field, updates, changed).  ``updates`` counts the updates whose
    images carry the field; a field present on one side only counts as
    changed.  Values are compared as JSON, so number spelling and key order
    inside nested values do not matter.  Takes raw records or a landed
    change log."""
    def fields(col):
        return F.parse_json(F.col(col)).try_cast("map<string,variant>")

    log = as_change_log(records).where(F.col("op") == "u").select(
        "seq", "db", "tbl", fields("before").alias("b"), fields("after").alias("a"))
    names = F.array_distinct(F.concat(F.coalesce(F.map_keys("b"), F.array().cast("array<string>")),
                                      F.coalesce(F.map_keys("a"), F.array().cast("array<string>"))))
    def compared(field):
        same = F.to_json(F.element_at("b", field)).eqNullSafe(F.to_json(F.element_at("a", field)))
        return F.struct(field.alias("field"), (~same).alias("changed"))

    # One small row per update is deduplicated, and only then split into fields.
    updates = log.select("seq", "db", "tbl", F.transform(names, compared).alias("fields"))
    updates = updates.dropDuplicates(["seq"]) if "topic" in records.columns else updates
    flags = updates.select("db", "tbl", F.explode("fields").alias("f")).select("db", "tbl", "f.*")
    return flags.groupBy("db", "tbl", "field").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("changed"))
