"""Keyed state from change logs: current state, state at a position,
compaction, and merging changes into typed mirrors.

The rule everywhere: per key the change with the largest position wins,
whatever the arrival order; a winning delete removes the key.  Each rule
is one ``groupBy(key).agg(max_by(..., position))``.  Spark aggregates
partially before the shuffle, so a key with millions of changes is
reduced to one row per input partition before it moves, and repeated
copies of a change collapse for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.feed import as_change_log


def last_change_per_key(df: DataFrame, keys: list[str], order: str,
                        carry: list[str]) -> DataFrame:
    """For each key, the ``carry`` columns and ``order`` of the row with the
    largest ``order``.  Ties only occur between copies of one change."""
    winner = F.max_by(F.struct(*[F.col(c) for c in [order] + carry]), F.col(order))
    return (df.groupBy(*keys).agg(winner.alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in [order] + carry]))


def _keyed_changes(records: DataFrame) -> DataFrame:
    """Raw records (validated) or a landed change log, keyed for state."""
    return as_change_log(records).select("db", "tbl", "record_key", "seq", "op", "before",
                                         "after")


def compact_change_log(records: DataFrame) -> DataFrame:
    """The last change per (db, tbl, record_key), deletes kept as tombstones.

    Current state over the compacted rows plus any later changes equals
    current state over the whole log, and a replayed older change cannot
    revive a deleted key, because the tombstone's position still wins."""
    last = last_change_per_key(_keyed_changes(records), ["db", "tbl", "record_key"], "seq",
                               ["op", "before", "after"])
    return last.select("db", "tbl", "record_key", "op", "seq", "before", "after")


def state_from_compacted(compacted: DataFrame) -> DataFrame:
    """Current rows from a compacted log: tombstones dropped, the after image
    as the row."""
    return (compacted.where(F.col("op") != "d")
            .select("db", "tbl", "record_key", "op", "seq", F.col("after").alias("row")))


def current_state(records: DataFrame) -> DataFrame:
    """The current rows of every captured table: (db, tbl, record_key, op,
    seq, row), from raw records or a landed change log.  Same table names in
    different databases stay apart.  Only op and the after image travel
    through the shuffle."""
    last = last_change_per_key(_keyed_changes(records), ["db", "tbl", "record_key"], "seq",
                               ["op", "after"])
    return (last.where(F.col("op") != "d")
            .select("db", "tbl", "record_key", "op", "seq", F.col("after").alias("row")))


def state_as_of(records: DataFrame, as_of: int) -> DataFrame:
    """The rows as they stood at feed position ``as_of`` (inclusive)."""
    return current_state(records.where(F.col("seq") <= F.lit(as_of)))


def merge_compacted(compacted: DataFrame, later: DataFrame) -> DataFrame:
    """Fold later connector records into a compacted log (tombstones kept).

    Idempotent: merging the same records again changes nothing."""
    later_rows = (_keyed_changes(later)
                  .select("db", "tbl", "record_key", "op", "seq", "before", "after"))
    both = compacted.select("db", "tbl", "record_key", "op", "seq", "before", "after") \
        .unionByName(later_rows)
    return last_change_per_key(both, ["db", "tbl", "record_key"], "seq",
                               ["op", "before", "after"]) \
        .select("db", "tbl", "record_key", "op", "seq", "before", "after")


def upsert_log_current_state(decoded: DataFrame) -> DataFrame:
    """What a replicated table holds now, from decoded upsert messages
    (seq, user_id, user_name, is_delete): the largest offset per user wins,
    a winning delete removes the user."""
    last = last_change_per_key(decoded, ["user_id"], "seq", ["user_name", "is_delete"])
    return (last.where(~F.col("is_delete"))
            .select("user_id", "user_name", F.col("seq").alias("msg_offset")))


def upsert_log_compaction(messages: DataFrame, drop_tombstones: bool = False) -> DataFrame:
    """Compact an upsert topic: the newest message per key (exact key text)
    survives; with ``drop_tombstones`` keys whose newest message is a delete
    vanish."""
    last = last_change_per_key(messages, ["msg_key"], "msg_offset",
                               ["msg_partition", "msg_value", "msg_ts"])
    if drop_tombstones:
        last = last.where(F.col("msg_value").isNotNull())
    return last.select("msg_offset", "msg_partition", "msg_key", "msg_value", "msg_ts")


def merge_mirror(mirror: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge typed changes into a typed mirror that keeps tombstones.

    Both inputs carry ``key``, ``seq``, ``op`` and the value columns; the
    result has one row per key, the one with the largest seq.  Rows with op
    'd' are tombstones: keep them in the stored mirror so a replayed older
    change cannot revive the key, and drop them with ``mirror_rows``."""
    cols = [c for c in mirror.columns if c not in (key, "seq")]
    both = mirror.unionByName(changes.select(*mirror.columns))
    merged = last_change_per_key(both, [key], "seq", cols)
    return merged.select(*mirror.columns)


def mirror_rows(mirror: DataFrame) -> DataFrame:
    """The live rows of a mirror: tombstones removed, op column dropped."""
    return mirror.where(F.col("op") != "d").drop("op")
