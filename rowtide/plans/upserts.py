"""Jobs over the replicated members upsert topic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import retract, state, upserts
from rowtide.session import run_dir
from rowtide.sinks import write_once
from rowtide.sources import read_member_rows, read_upsert_messages


def read_upsert_log(spark: SparkSession, folder: str) -> DataFrame:
    """The members upsert topic decoded into typed upserts and deletes ordered by offset."""
    return upserts.read_upsert_log(read_upsert_messages(spark, folder))


def upsert_log_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """What the replicated members table holds now, from its upsert topic."""
    return state.upsert_log_current_state(read_upsert_log(spark, folder))


def upsert_log_compaction(spark: SparkSession, folder: str,
                          drop_tombstones: bool = False) -> DataFrame:
    """Write the compacted topic and return it."""
    compacted = state.upsert_log_compaction(read_upsert_messages(spark, folder),
                                            drop_tombstones)
    return write_once(compacted, run_dir(spark, "compacted-upserts"))


def retract_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The upsert log as +I, -U, +U and -D rows."""
    decoded = write_once(read_upsert_log(spark, folder), run_dir(spark, "upserts"))
    rows = retract.retractions(decoded, ["user_id"], "seq", "user_name", "is_delete")
    return rows.select("kind", "user_id", "user_name", rows["seq"].alias("msg_offset"))


def read_replicated_members_job(spark: SparkSession, folder: str,
                                clock: datetime | None = None) -> DataFrame:
    """The replication job's read side: the retraction changelog with the time
    it was produced, written once to a folder."""
    rows = upserts.with_processing_time(retract_changelog(spark, folder), clock)
    return write_once(rows, run_dir(spark, "members-changelog"))


def replicate_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The members snapshot copied into (user_id, user_name) by column position."""
    return upserts.replicate_positional(read_member_rows(spark, folder),
                                        upserts.REPLICATED_MEMBERS)


def with_processing_time(spark: SparkSession, folder: str,
                         clock: datetime | None = None) -> DataFrame:
    """The members snapshot with the time the batch was processed."""
    return upserts.with_processing_time(read_member_rows(spark, folder), clock)
