"""Window counts, labels and the feed-health reports on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.functions import bracket_label
from rowtide.operators import activity
from rowtide.operators.feed import valid_records

BASE = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def rec(seq, ts_sec, topic="s.db1.t", ts_ms=None, key='{"id":1}', after='{"id":1}'):
    return (seq, topic, "CREATE", ts_sec, ts_ms if ts_ms is not None else ts_sec * 1000,
            key, None, after)


def test_tumbling_and_sliding_windows(spark):
    df = spark.createDataFrame([rec(1, BASE), rec(2, BASE + 599), rec(3, BASE + 600),
                                rec(3, BASE + 600), rec(4, BASE + 420, "s.db2.t")],
                               schemas.CHANGE_RECORDS)
    tumbling = activity.table_activity(df).orderBy("db", "window_start").collect()
    assert [(r["db"], r["n"]) for r in tumbling] == [("db1", 2), ("db1", 1), ("db2", 1)]
    assert tumbling[0]["label"] == "[2024-01-01 00:00:00-2024-01-01 00:10:00]"
    assert sum(r["n"] for r in tumbling) == 4
    sliding = activity.table_activity(df.where("seq = 4"), "10 minutes", "5 minutes").collect()
    starts = sorted(r["window_start"].strftime("%H:%M") for r in sliding)
    assert starts == ["00:00", "00:05"]


def test_ten_millisecond_windows_share_a_label(spark):
    df = spark.createDataFrame([(1, BASE * 1000 + 9), (2, BASE * 1000 + 10)], "seq long, ms long")
    changes = df.select(F.timestamp_millis("ms").alias("ts"), F.lit("d").alias("db"),
                        F.lit("t").alias("tbl"))
    counts = activity.window_counts(changes, "ts", "10 milliseconds").collect()
    assert len(counts) == 2 and counts[0]["window_start"] != counts[1]["window_start"]

    labels = {r[0] for r in spark.createDataFrame(counts).select(
        bracket_label(F.col("window_start"), F.col("window_end"))).collect()}
    assert len(labels) == 1


def test_half_open_daily_label(spark):
    df = spark.createDataFrame([rec(1, BASE + 5)], schemas.CHANGE_RECORDS)
    row = activity.daily_activity_half_open(df).collect()[0]
    assert row["label"] == "窗口[ 2024-01-01 00:00:00,2024-01-02 00:00:00 ) "


def test_lag_reports(spark):
    rows = [rec(i, BASE + i, ts_ms=(BASE + i) * 1000 + lag)
            for i, lag in enumerate([5, -200, 700_000, 20, 1_000_000], start=1)]
    rows.append(rows[2])
    df = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    late = sorted((r["seq"], r["lag_ms"]) for r in activity.late_arrivals(df).collect())
    assert late == [(3, 700_000), (5, 1_000_000)]
    q = activity.arrival_lag_quantiles(df).collect()[0]
    assert q["n"] == 5 and q["max_lag_ms"] == 1_000_000 and q["p50_ms"] == 20


def test_distinct_keys_and_drift(spark):
    rows = [rec(i, BASE + i, key=f'{{"id":{i % 7}}}', after=f'{{"id":{i},"x":null}}')
            for i in range(1, 200)]
    rows.append(rec(500, BASE + 10, topic="s.db1.u", key='{"id":1}', after='{"id":1,"y":2}'))
    df = spark.createDataFrame(rows + rows[:5], schemas.CHANGE_RECORDS)
    keys = {r["tbl"]: r["keys"] for r in activity.distinct_keys_per_window(df).collect()}
    assert keys == {"t": 7, "u": 1}
    drift = {(r["tbl"], r["field"]): r["changes"]
             for r in activity.image_schema_drift(df).collect()}
    assert drift == {("t", "id"): 199, ("t", "x"): 199, ("u", "id"): 1, ("u", "y"): 1}
    assert valid_records(df).count() == 205


def test_hot_keys_two_step_top_k_is_exact(spark):
    # One key changes most; many keys tie below it; the top-k must not depend
    # on how keys fall into salt buckets.
    rows = [rec(i, BASE + i, key='{"id":0}') for i in range(1, 40)]
    rows += [rec(1000 + i, BASE + i, key=f'{{"id":{i}}}') for i in range(1, 300)]
    rows += [rec(5000 + i, BASE + i, key=f'{{"id":{i % 3 + 1}}}') for i in range(12)]
    df = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    for buckets in (1, 4, 64):
        top = activity.hot_keys(df, top=4, salt_buckets=buckets).orderBy("rank").collect()
        assert [(r["record_key"], r["changes"]) for r in top] == [
            ('{"id":0}', 39), ('{"id":1}', 5), ('{"id":2}', 5), ('{"id":3}', 5)]


def test_reports_over_the_landed_log_equal_reports_over_raw_records(spark, scratch):
    from rowtide.plans import feed
    from tests.conftest import data_dir
    from tests.helpers import rows_of
    raw = spark.read.schema(schemas.CHANGE_RECORDS).parquet(
        f"{data_dir('odd')}/change_records.parquet")
    landed = feed.land_feed_by_table(spark, data_dir("odd"))
    for report in (activity.table_activity, activity.daily_activity_half_open,
                   activity.distinct_keys_per_window, activity.image_schema_drift,
                   activity.activity_by_operation, activity.hot_keys):
        assert rows_of(report(landed)) == rows_of(report(raw)), report.__name__
