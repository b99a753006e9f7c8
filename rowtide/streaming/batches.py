"""Micro-batch plumbing: per-batch folders and query running."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery



def batch_folder(root: str, batch_id: int | str) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def committed(spark: SparkSession, folder: str) -> bool:
    """True if a write to ``folder`` committed (its _SUCCESS marker exists)."""
    try:
        spark.read.format("text").load(f"{folder.rstrip('/')}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def write_batch(df: DataFrame, root: str, batch_id: int | str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch to its own folder, so that a retry ends like one write.

    A replayed batch whose folder already committed is skipped: its inputs
    are the same, so is its output.  A write that failed leaves no rows that a reader sees,
    and the retry goes into the same folder.  If a write was cut off while it
    committed, some of its files are there; the retry then adds only the rows that are missing.
    Nothing is ever removed.  Returns whether anything was written."""
    folder = batch_folder(root, batch_id)
    if committed(df.sparkSession, folder):
        return False
    present = _rows_present(df, folder, fmt)
    if present is not None:
        df = df.exceptAll(present)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)
    return True


def _rows_present(df: DataFrame, folder: str, fmt: str) -> DataFrame | None:
    """The rows that an unfinished write left in ``folder``, or None."""
    try:
        present = df.sparkSession.read.format(fmt).schema(df.schema).load(folder)
        return None if present.isEmpty() else present
    except AnalysisException:
        return None


def batch_written(spark: SparkSession, root: str, batch_id: int | str) -> bool:
    return committed(spark, batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """All micro-batch folders under ``root`` as one table, with column batch."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(root)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.  ``available_now`` processes what is
    there in as many micro-batches as the source limits allow, then stops;
    otherwise the query runs on a ``processing_time`` trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run(writer: DataStreamWriter, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run a query over what is there and wait until it has finished.

    With ``every`` (a time such as '1 second') the query goes on with new data
    at that interval, and the running query is returned at once."""
    if every is not None:
        return start(writer, checkpoint, available_now=False, processing_time=every)
    query = start(writer, checkpoint)
    query.awaitTermination()
    return query


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a per-batch writer so the batch is computed once for all its writes."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return handle
