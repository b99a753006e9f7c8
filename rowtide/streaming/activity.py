"""Window counts as records arrive: on processing time, and on change time
with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions import bracket_label, topic_db, topic_tbl
from rowtide.operators import activity, feed
from rowtide.streaming.batches import read_batches, run, write_batch


COUNT_SCHEMA = "window_start timestamp, window_end timestamp, db string, tbl string, n bigint"


def processing_time_activity(records: DataFrame, out: str, checkpoint: str,
                             size: str = "10 milliseconds",
                             every: str | None = None) -> StreamingQuery:
    """Changes per table per window of processing time, as records arrive.

    The clock is read once per micro-batch, so a batch's records share one
    window; the counts say how many changes of each table each batch took.
    Updated counts go to ``out/batch=<id>``."""
    arrived = (feed.valid_records(records)
               .select(topic_db().alias("db"), topic_tbl().alias("tbl"),
                       F.current_timestamp().alias("proc_time")))
    counts = activity.window_counts(arrived, "proc_time", size)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, every)


def watermarked_activity(records: DataFrame, out: str, checkpoint: str,
                         size: str = "10 minutes", delay: str = "1 hour",
                         every: str | None = None) -> StreamingQuery:
    """Per-table window counts on change time with a watermark ``delay``
    behind the latest change seen.  State for windows behind the watermark
    is dropped, and so are changes arriving after it; copies of a position
    within the delay count once.  Final counts are appended to ``out`` once
    their window closes (the last windows stay open until later data moves
    the watermark)."""
    changes = (feed.valid_records(records)
               .select("seq", topic_db().alias("db"), topic_tbl().alias("tbl"),
                       F.timestamp_seconds("ts_sec").alias("ts"))
               .withWatermark("ts", delay)
               .dropDuplicatesWithinWatermark(["seq"]))
    counts = activity.window_counts(changes, "ts", size)
    return run(counts.writeStream.outputMode("append").format("parquet").option("path", out),
               checkpoint, every)


def read_window_counts(spark: SparkSession, out: str, batched: bool = True) -> DataFrame:
    """Counts written by the jobs above, latest value per window and table,
    with the '[start-end]' label."""
    rows = read_batches(spark, out) if batched else spark.read.schema(COUNT_SCHEMA).parquet(out)
    latest = rows.groupBy("window_start", "window_end", "db", "tbl").agg(F.max("n").alias("n"))
    return latest.withColumn("label", bracket_label(F.col("window_start"), F.col("window_end")))
