"""SHA-256 of texts that are too long to stand in one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.session import ship_by_value


def digest_lines(lines: DataFrame, key: str, text: str, name: str) -> DataFrame:
    """(key, name): the SHA-256 in hex of each key's texts, joined by newlines.

    The rows of a key must follow each other in one partition, in the order to be digested; null texts count
    as empty.  Lines pass through one at a time, so a key with very many lines needs no memory."""
    ship_by_value(digest_lines)
    kind = lines.schema[key].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, running, done = None, None, []
        column = None
        for batch in batches:
            column = batch.schema.field(0).type
            for k, line in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or k != held:
                    if running:
                        done.append((held, running.hexdigest()))
                    held, running = k, hashlib.sha256()
                else:
                    running.update(b"\n")
                running.update((line or "").encode())
            yield rows(done, column)
            done.clear()
        if running:
            yield rows([(held, running.hexdigest())], column)

    def rows(found: list[tuple], column: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], column),
                                           pa.array([d for _, d in found], pa.string())], [key, name])

    return lines.select(key, text).mapInArrow(digest, f"`{key}` {kind}, `{name}` string")
