"""Jobs over the raw change feed: quarantine, dedupe, landing, envelopes,
selection and the feed-health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import activity, envelopes, feed, state
from rowtide.plans import defaults
from rowtide.session import run_dir
from rowtide.sinks import read_lines, write_once, write_partitioned
from rowtide.sinks import write_lines as write_text
from rowtide.sources import read_capture_list, read_change_records
from rowtide.streaming.keyed import KeyedLog


def reject_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records with a short topic or no commit second into their
    own table."""
    rejects = feed.malformed_records(read_change_records(spark, folder))
    return write_once(rejects, run_dir(spark, "rejects"))


def dedupe_redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed with one record per position."""
    deduped = feed.dedupe_redelivered(read_change_records(spark, folder))
    return write_once(deduped, run_dir(spark, "deduped-feed"))


def land_feed_by_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land valid changes as a change-log table partitioned by db and tbl
    (``out/changes``), and quarantine malformed records beside it
    (``out/rejects``).  ``out`` must not exist yet; by default it is a new
    folder under the working folder."""
    records = read_change_records(spark, folder)
    out = out or run_dir(spark, "landed-feed")
    write_once(feed.malformed_records(records), f"{out}/rejects")
    landed = write_partitioned(feed.landed_change_log(records), f"{out}/changes", ["db", "tbl"])
    return landed.select("seq", "db", "tbl", "op", "ts", "record_key", "before", "after")


def compact_landed_files(spark: SparkSession, landed: str, out: str) -> DataFrame:
    """Rewrite a landed change log (for example the many small files a
    streaming landing leaves) into the new folder ``out``, partitioned by db
    and tbl with few files per table.  The source folder is only read."""
    log = spark.read.parquet(landed).select(
        "seq", "db", "tbl", "op", "ts", "record_key", "before", "after")
    packed = log.repartitionByRange("db", "tbl", "seq").sortWithinPartitions("db", "tbl", "seq")
    return write_partitioned(packed, out, ["db", "tbl"]).select(
        "seq", "db", "tbl", "op", "ts", "record_key", "before", "after")


def select_tables(spark: SparkSession, folder: str,
                  databases: list[str] | None = None,
                  tables: list[str] | None = defaults.SELECTED_TABLES) -> DataFrame:
    """Changes of the followed databases and table patterns."""
    chosen = feed.select_tables(read_change_records(spark, folder),
                                databases or defaults.SELECTED_DATABASES, tables)
    return chosen.select("seq", "topic")


def compact_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Compact six-field envelopes of every valid record; malformed records go
    to a rejects table."""
    records = read_change_records(spark, folder)
    write_once(feed.malformed_records(records), run_dir(spark, "envelope-rejects"))
    return envelopes.compact_envelope(records)


def standard_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Standard change envelopes (before, after, source, op, ts_ms), one per position, for
    consumers of the usual CDC message shape."""
    return envelopes.standard_envelope(read_change_records(spark, folder))


def _changes(spark: SparkSession, folder: str, landed: str | None) -> DataFrame:
    """The raw feed of ``folder``, or the landed change log at ``landed`` (one
    row per position, partitioned by db and tbl), which spares each report
    its own dedupe shuffle."""
    if landed:
        return spark.read.parquet(landed).select(
            "seq", "db", "tbl", "op", "ts", "record_key", "before", "after")
    return read_change_records(spark, folder)


def current_state(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """The current rows of every captured table: the last change per key wins and a final
    delete removes the key."""
    return state.current_state(_changes(spark, folder, landed))


def state_as_of(spark: SparkSession, folder: str,
                as_of: int = defaults.DEFAULT_AS_OF) -> DataFrame:
    """The rows of every captured table as they stood at feed position ``as_of``."""
    return state.state_as_of(read_change_records(spark, folder), as_of)


def compact_change_log(spark: SparkSession, folder: str, batch_id: int = 0) -> DataFrame:
    """Compact the log into a new folder named by batch, for later batches to
    merge into (``state.merge_compacted``); the folder being read is never
    overwritten."""
    compacted = state.compact_change_log(read_change_records(spark, folder))
    return write_once(compacted, f"{run_dir(spark, 'compacted-log')}/batch={batch_id}")


def compact_change_log_batch(spark: SparkSession, records: DataFrame, root: str,
                             batch_id: int, every: int = 100) -> DataFrame:
    """Fold a batch of records into the compacted log at ``root`` and return
    the compacted log after it.  The batch writes only the last change of its own keys;
    a batch id already there changes nothing."""
    log = KeyedLog(spark, root, ["db", "tbl", "record_key"], every)
    log.append(batch_id, state.compact_change_log(records))
    return log.read()


def captured_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the tables in the feed: first and last position and counts per operation."""
    return activity.captured_tables(read_change_records(spark, folder))


def image_schema_drift(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """Each table's image fields over time: first and last position and how many changes
    carried them."""
    return activity.image_schema_drift(_changes(spark, folder, landed))


def table_activity(spark: SparkSession, folder: str, size: str = "10 minutes",
                   slide: str | None = None, landed: str | None = None) -> DataFrame:
    """Changes per table per window (default ten minutes, tumbling) with a '[start-end]' label."""
    return activity.table_activity(_changes(spark, folder, landed), size, slide)


def sliding_table_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per table over ten-minute windows starting every five minutes."""
    return activity.table_activity(read_change_records(spark, folder),
                                   "10 minutes", "5 minutes")


def daily_activity_half_open_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Changes per table per UTC day with the half-open '窗口[ start,end ) ' label."""
    return activity.daily_activity_half_open(read_change_records(spark, folder))


def distinct_keys_per_window_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct keys changed per table per hour, for dashboards over large feeds."""
    return activity.distinct_keys_per_window(read_change_records(spark, folder))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Capture delay per table (commit second to connector time): count, p50, p99 and maximum."""
    return activity.arrival_lag_quantiles(read_change_records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str,
                  threshold_ms: int = defaults.LATE_THRESHOLD_MS) -> DataFrame:
    """Changes that reached the feed more than ``threshold_ms`` after their commit."""
    return activity.late_arrivals(read_change_records(spark, folder), threshold_ms)


def write_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the after images of the feed to a text folder and read it back."""
    records = read_change_records(spark, folder).where(F.col("after").isNotNull())
    out = run_dir(spark, "lines")
    write_text(records, "after", out, encoding="raw")
    return read_lines(spark, out, encoding="raw")


def change_feed_activity_job(spark: SparkSession, folder: str,
                             size: str = "10 minutes") -> DataFrame:
    """The change-feed job's window branch: changes per captured table per
    ten-minute window with a printable label, written to a table."""
    records = read_change_records(spark, folder)
    captured = feed.captured_records(records, read_capture_list(spark, folder))
    counts = activity.table_activity(captured, size)
    return write_once(counts, run_dir(spark, "change-feed-activity"))


def activity_by_operation(spark: SparkSession, folder: str, size: str = "10 minutes",
                          landed: str | None = None) -> DataFrame:
    """Changes per table per ten-minute window split into reads, inserts, updates and deletes."""
    return activity.activity_by_operation(_changes(spark, folder, landed), size)


def hot_keys_report(spark: SparkSession, folder: str, top: int = 10,
                    landed: str | None = None) -> DataFrame:
    """The ``top`` keys with the most changes per table per UTC day, to find skew early."""
    return activity.hot_keys(_changes(spark, folder, landed), top)


def noop_updates(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """Per table, the updates whose before and after images are equal, to find wasteful writers."""
    return activity.noop_updates(_changes(spark, folder, landed))


def field_churn(spark: SparkSession, folder: str, landed: str | None = None) -> DataFrame:
    """Per table and field, how many updates changed the field's value, to find noisy columns."""
    return activity.field_churn(_changes(spark, folder, landed))
