"""Streaming jobs whose micro-batch fails midway end like an uninterrupted run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rowtide.plans import streams
from rowtide.streaming import alerts, batches
from rowtide.streaming.batches import write_batch
from tests.conftest import data_dir
from tests.helpers import rows_of
from tests.test_streaming import SF, land_table


def accepted(body, timeout):
    return 200


def camera_alerts(spark, folder, source, max_files, out, checkpoint):
    return streams.stream_camera_alerts(spark, folder, accepted, -1, source, max_files, out, checkpoint)


def run(job, spark, source, out, checkpoint):
    return job(spark, data_dir(SF), source=source, max_files=1, out=out, checkpoint=checkpoint)


@pytest.mark.parametrize("job, table", [
    (streams.change_feed_job, "change_records"), (streams.change_feed_publish_job, "change_records"),
    (streams.stream_current_state, "change_records"), (streams.stream_table_activity, "change_records"),
    (streams.stream_upsert_log, "change_records"), (streams.replicate_members_job, "change_records"),
    (streams.stream_orders_mirror, "change_records"), (streams.stream_snapshot_then_changes, "change_records"),
    (streams.table_activity_processing_time, "change_records"), (camera_alerts, "envelope_messages"),
])
def test_a_failed_batch_is_made_good_on_restart(spark, scratch, monkeypatch, job, table):
    source = land_table(spark, scratch, table, parts=2, order="msg_offset" if table != "change_records" else None)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    real, failures = batches._rows_present, []

    def failing(df, folder, fmt):
        """Lets one write of the second batch fail after some of its rows are written."""
        if folder.endswith("batch=1") and not failures and not df.isEmpty():
            failures.append(folder)
            df.withColumn(df.columns[0], F.when(F.rand(1) > 2, F.col(df.columns[0])).otherwise(
                F.raise_error(F.lit("disk full")).cast(df.schema[0].dataType))).write.mode("append").format(fmt).save(folder)
        return real(df, folder, fmt)

    monkeypatch.setattr(batches, "_rows_present", failing)
    with pytest.raises(Exception, match="disk full"):
        run(job, spark, source, out, checkpoint)
    assert failures
    resumed = run(job, spark, source, out, checkpoint)
    whole = run(job, spark, source, os.path.join(scratch, "whole"), os.path.join(scratch, "whole-cp"))
    if job is streams.table_activity_processing_time:  # its windows depend on when it runs
        resumed, whole = (df.groupBy("db", "tbl").agg(F.max("n") > 0) for df in (resumed, whole))
    if job is streams.change_feed_publish_job:  # delivery to a topic is at least once
        resumed, whole = resumed.distinct(), whole.distinct()
    assert rows_of(resumed) == rows_of(whole)


@pytest.mark.parametrize("fmt", ["parquet", "text"])
def test_a_write_cut_off_while_committing_is_completed(spark, scratch, fmt):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "value string")
    root = os.path.join(scratch, "out")
    # Made-up state after a crash: two of the rows are there, without the marker of a finished write.
    spark.createDataFrame([("a",), ("c",)], "value string").coalesce(1).write.format(fmt).save(f"{root}/batch=4")
    os.remove(f"{root}/batch=4/_SUCCESS")
    assert write_batch(rows, root, 4, fmt) and not write_batch(rows, root, 4, fmt)
    assert sorted(r.value for r in spark.read.format(fmt).load(root).collect()) == ["a", "a", "b", "c"]


def test_a_running_alert_job_picks_up_new_files(spark, scratch):
    messages = spark.read.parquet(os.path.join(data_dir(SF), "envelope_messages.parquet"))
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    middle = messages.approxQuantile("msg_offset", [0.5], 0.0)[0]
    messages.where(F.col("msg_offset") <= middle).coalesce(1).write.parquet(f"{source}/a")
    stream = spark.readStream.schema(messages.schema).option("recursiveFileLookup", "true").parquet(source)
    query = alerts.camera_alert_stream(spark, stream, out, os.path.join(scratch, "cp"), accepted, every="0 seconds")
    try:
        query.processAllAvailable()
        first = alerts.read_camera_alerts(spark, out).agg(F.max("msg_offset")).first()[0]
        messages.where(F.col("msg_offset") > middle).coalesce(1).write.parquet(f"{source}/b")
        query.processAllAvailable()
        assert query.isActive and first <= middle
        assert alerts.read_camera_alerts(spark, out).agg(F.max("msg_offset")).first()[0] > middle
    finally:
        query.stop()
