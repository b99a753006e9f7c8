"""Feed positions that a stream has already taken, kept as a table beside its checkpoint.

Copies of a change can come at any time after it, so a stream that counts each change once would have
to keep every position in its state for ever.  Here each micro-batch writes its new positions to a table.  After every
hundred batches their positions are merged and sorted, and later batches look up only the ranges that their own
positions fall into: Parquet's row-group statistics skip the rest.  A late copy adds one small range to that.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.streaming.batches import batch_written, write_batch

# Batches whose positions are merged into one folder, and ranges that a lookup reads at most.
PERIOD = 100
RANGES = 256


class SeenPositions:
    """``position`` tells copies apart from other rows, or else ``key`` does; copies then share their position."""

    def __init__(self, spark: SparkSession, root: str, position: str = "seq", key: str | None = None,
                 period: int = PERIOD):
        self.spark, self.root, self.period = spark, root.rstrip("/"), period
        self.position, self.key = position, key or position
        self.columns = list(dict.fromkeys([self.position, self.key]))

    @contextmanager
    def new_rows(self, rows: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """The rows of a micro-batch whose positions no other batch had, one for each position.

        The positions count as seen once the block has ended.  If it fails, the batch
        comes again and gets the same rows."""
        period = batch_id // self.period
        if period and not batch_written(self.spark, f"{self.root}/merged", period - 1):
            write_batch(self._sorted(self._recent(period - 1)), f"{self.root}/merged", period - 1)
        new = rows.dropDuplicates([self.key]).join(self._near(rows, batch_id), self.key, "left_anti").persist()
        try:
            yield new
            write_batch(new.select(self.columns), f"{self.root}/recent/period={period}", batch_id)
        finally:
            new.unpersist()

    def add(self, rows: DataFrame, name: str) -> None:
        """Mark the positions of ``rows``, taken outside the stream, as seen."""
        write_batch(self._sorted(rows), f"{self.root}/merged", name)

    def known(self, rows: DataFrame) -> DataFrame:
        """Seen positions in the ranges that ``rows`` fall into."""
        return self._near(rows, None)

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.columns).repartitionByRange(self.position).sortWithinPartitions(self.position)

    def _recent(self, period: int) -> DataFrame:
        found = self._read(f"{self.root}/recent/period={period}")
        return self.spark.createDataFrame([], f"`{self.key}` string, batch int") if found is None else found

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:  # nothing written yet
            return None

    def _near(self, rows: DataFrame, batch_id: int | None) -> DataFrame:
        """Seen positions near those of ``rows``, without those of the batch itself."""
        if batch_id is None:
            found = self._read(f"{self.root}/recent")
            found = self._recent(0) if found is None else found
        else:
            found = self._recent(batch_id // self.period).where(F.col("batch") != batch_id)
        merged = self._read(f"{self.root}/merged")
        if merged is not None:
            found = found.select(self.key).unionByName(
                merged.where(in_ranges(F.col(self.position), position_ranges(rows, self.position))).select(self.key))
        return found.select(self.key)


def position_ranges(rows: DataFrame, position: str, ranges: int = RANGES) -> list[tuple[int, int]]:
    """At most ``ranges`` ranges that hold all positions of ``rows`` and leave out wide gaps."""
    low, high = rows.agg(F.min(position), F.max(position)).first()
    if low is None:
        return []
    width = (high - low) // ranges + 1
    offset = F.col(position) - F.lit(low)
    bins = rows.groupBy((offset - F.pmod(offset, F.lit(width))).alias("bin")).agg(F.min(position), F.max(position))
    found: list[tuple[int, int]] = []
    for _, first, last in sorted(tuple(r) for r in bins.where("bin is not null").collect()):
        if found and first - found[-1][1] <= width:
            found[-1] = (found[-1][0], last)
        else:
            found.append((first, last))
    return found


def in_ranges(value: Column, ranges: list[tuple[int, int]]) -> Column:
    inside = F.lit(False)
    for first, last in ranges:
        inside = inside | value.between(first, last)
    return inside
