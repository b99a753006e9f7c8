"""A keyed table kept as appended changes, resolved when it is read.

A micro-batch writes only its own changes.  After every ``every`` batches the last
change of each key is written to a new folder, and readers start from the
newest such folder, so a read takes as long after many batches as after few.  Deletes stay as rows,
so an older change that comes again can't revive a key.  Nothing is overwritten or removed; folders
that no reader needs any more can be cleared by age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.state import last_change_per_key
from rowtide.streaming.batches import batch_folder, committed, write_batch

# The snapshot that a table starts from.
START = -1


class KeyedLog:
    """``resolve`` makes one row of all rows of a key; by default the one with the largest seq."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], every: int = 100,
                 resolve: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.root, self.keys, self.every = spark, root.rstrip("/"), list(keys), every
        self.resolve = resolve or self._last_change

    def start(self, rows: DataFrame) -> None:
        """Write the rows the table starts with, once."""
        write_batch(rows, f"{self.root}/resolved", START)

    def append(self, batch_id: int, changes: DataFrame) -> None:
        """Write one batch; its columns are the keys, ``seq`` and the values."""
        period = batch_id // self.every
        if period and batch_id % self.every == 0:
            write_batch(self.read(before=period), f"{self.root}/resolved", period - 1)
        write_batch(changes, f"{self.root}/changes/period={period}", batch_id)

    def _resolved(self, before: int | None) -> int | None:
        """The newest resolved period, below ``before`` if given."""
        try:
            found = self.spark.read.format("binaryFile").load(f"{self.root}/resolved") \
                .select("batch").distinct().collect()
        except AnalysisException:
            return None
        for period in sorted((int(r[0]) for r in found), reverse=True):
            if (before is None or period < before - 1) and committed(
                    self.spark, batch_folder(f"{self.root}/resolved", period)):
                return period
        return None

    def read(self, before: int | None = None) -> DataFrame:
        """The last change of each key, deletes included, up to the period ``before``."""
        resolved = self._resolved(before)
        parts = [] if resolved is None else [
            self.spark.read.parquet(batch_folder(f"{self.root}/resolved", resolved))]
        period = START + 1 if resolved is None else resolved + 1
        while before is None or period < before:
            try:
                parts.append(self.spark.read.parquet(f"{self.root}/changes/period={period}").drop("batch"))
            except AnalysisException:
                break
            period += 1
        if not parts:
            raise FileNotFoundError(f"no table under {self.root}")
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return self.resolve(rows).select(*rows.columns)

    def _last_change(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, "seq")]
        return last_change_per_key(rows, self.keys, "seq", values)
