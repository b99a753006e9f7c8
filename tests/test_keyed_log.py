"""The keyed table of appended changes: periods, copies that come again and deletes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rowtide.operators import state
from rowtide.plans import feed
from rowtide.sources import read_change_records
from rowtide.streaming.keyed import KeyedLog
from tests.conftest import data_dir
from tests.helpers import rows_of

SCHEMA = "id long, name string, seq long, op string"


def live(table):
    return sorted((r["id"], r["name"], r["seq"]) for r in state.mirror_rows(table.read()).collect())


def test_batches_over_several_periods_equal_one_merge(spark, scratch):
    table = KeyedLog(spark, os.path.join(scratch, "t"), ["id"], every=2)
    rows = [(i, f"s{i}", 0, "r") for i in range(6)]
    table.start(spark.createDataFrame(rows, SCHEMA))
    for batch in range(7):
        changes = [((batch * 5 + k) % 8, f"b{batch}{k}", 10 * batch + k, "d" if (batch + k) % 4 == 0 else "u")
                   for k in range(1, 4)]
        rows += changes
        for _ in range(1 + batch % 2):  # some batches are replayed
            table.append(batch, spark.createDataFrame(changes, SCHEMA))
        last = {i: (name, seq, op) for i, name, seq, op in sorted(rows, key=lambda r: r[2])}
        assert live(table) == sorted((i, n, s) for i, (n, s, op) in last.items() if op != "d")
    # A read starts from the newest resolved period.
    files = table.read().inputFiles()
    assert any("resolved/batch=2" in f for f in files) and not any("period=2" in f for f in files)


def test_incremental_compaction_builds_on_earlier_batches(spark, scratch):
    records = read_change_records(spark, data_dir("odd"))
    cut = records.approxQuantile("seq", [0.3, 0.7], 0.0)
    root = os.path.join(scratch, "compacted")
    parts = [records.where(F.col("seq") <= cut[0]),
             records.where((F.col("seq") > cut[0]) & (F.col("seq") <= cut[1])),
             records.where(F.col("seq") > cut[1])]
    for batch_id, part in enumerate(parts):
        feed.compact_change_log_batch(spark, part, root, batch_id, every=2)
    compacted = feed.compact_change_log_batch(spark, parts[0], root, 1, every=2)
    assert rows_of(state.state_from_compacted(compacted)) == rows_of(state.current_state(records))
    assert rows_of(compacted) == rows_of(state.compact_change_log(records))
