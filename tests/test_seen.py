"""Streams count a change once without keeping all positions in their state."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.sources import stream_table
from rowtide.streaming import feed
from rowtide.streaming.seen import SeenPositions, position_ranges
from tests.helpers import rows_of


def record(seq: int) -> tuple:
    return (seq, "s.shop.orders", "UPDATE", 100 + seq, 1000, f'{{"id":{seq % 3}}}', None, "{}")


def deliver(spark, folder: str, number: int, positions: list[int]) -> None:
    spark.createDataFrame([record(p) for p in positions], schemas.CHANGE_RECORDS).coalesce(1) \
        .write.parquet(f"{folder}/delivery-{number:03d}")


def test_a_late_copy_counts_once_and_no_state_is_kept(spark, scratch):
    source, out, checkpoint = (os.path.join(scratch, n) for n in ("in", "out", "cp"))
    queries = []
    for number, positions in enumerate([[1, 2, 2, 3], [4, 5], [6, 1, 7], [7, 2, 8]]):
        deliver(spark, source, number, positions)
        queries.append(feed.table_activity(stream_table(spark, source, "change_records", 1), out, checkpoint))
    assert feed.read_table_activity(spark, out).agg(F.sum("n")).first()[0] == 8
    assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)


def test_positions_survive_the_merging_of_old_batches(spark, scratch):
    seen = SeenPositions(spark, scratch, period=2)
    taken = []
    for number, positions in enumerate([[1, 2], [3, 900], [2, 4], [900, 5], [1, 6, 6], [3, 4, 7]]):
        with seen.new_rows(spark.createDataFrame([(p,) for p in positions], "seq bigint"), number) as new:
            taken.append(sorted(r.seq for r in new.collect()))
    assert taken == [[1, 2], [3, 900], [4], [5], [6], [7]]
    # A batch that is repeated gets the same rows.
    with seen.new_rows(spark.createDataFrame([(3,), (7,)], "seq bigint"), 5) as new:
        assert rows_of(new) == [(7,)]


def test_a_lookup_leaves_out_wide_gaps(spark):
    rows = spark.range(1_000_000, 1_000_500).withColumnRenamed("id", "seq").union(spark.sql("SELECT 5L"))
    ranges = position_ranges(rows, "seq")
    assert ranges[0] == (5, 5) and ranges[-1][1] == 1_000_499
    assert sum(b - a + 1 for a, b in ranges) <= 501
    assert position_ranges(rows.limit(0), "seq") == []
