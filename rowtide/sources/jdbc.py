"""Table snapshots read over JDBC, split into parallel range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_snapshot(spark: SparkSession, url: str, table: str, partition_column: str,
                       lower_bound: int, upper_bound: int, num_partitions: int,
                       properties: dict[str, str] | None = None,
                       fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on an integer key.

    The bounds only decide the split points; rows outside them are still
    read by the first and last range.  A parallel read is not one
    consistent snapshot: record the feed position first and replay the
    changes after it (``snapshot_then_changes``), so the state converges."""
    options = {"fetchsize": str(fetch_size)}
    options.update(properties or {})
    return spark.read.jdbc(url=url, table=table, column=partition_column,
                           lowerBound=lower_bound, upperBound=upper_bound,
                           numPartitions=num_partitions, properties=options)
