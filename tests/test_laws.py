"""Laws of the keyed-state operators, on generated logs and the test tables."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowtide import schemas
from rowtide.operators import activity, feed, state, upserts
from rowtide.plans import feed as feed_jobs
from rowtide.sources import read_change_records
from tests.conftest import data_dir

OPS = {"c": "CREATE", "u": "UPDATE", "d": "DELETE"}

steps = st.lists(st.tuples(st.integers(1, 5), st.sampled_from("cud"),
                           st.sampled_from(["x", "y", None]), st.integers(0, 3)),
                 min_size=1, max_size=30)


def log_rows(generated):
    rows = []
    for seq, (key, op, name, second) in enumerate(generated, start=1):
        image = json.dumps({"id": key, "name": name})
        rows.append((seq, "s.crm.members", OPS[op], 1000 + second, 0, json.dumps({"id": key}),
                     image if op == "d" else None, None if op == "d" else image))
    return rows


def state_rows(df):
    return sorted((r["record_key"], r["seq"], r["row"]) for r in state.current_state(df).collect())


@settings(max_examples=6, deadline=None)
@given(steps, st.randoms(use_true_random=False))
def test_state_ignores_order_and_copies(spark, generated, rnd):
    rows = log_rows(generated)
    shuffled = rows + rnd.sample(rows, k=min(3, len(rows)))
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    b = spark.createDataFrame(shuffled, schemas.CHANGE_RECORDS)
    assert state_rows(a) == state_rows(b)


@settings(max_examples=6, deadline=None)
@given(steps, st.integers(0, 30))
def test_state_does_not_depend_on_the_snapshot_cutover(spark, generated, cutover):
    rows = log_rows(generated)
    df = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    snapshot = state.compact_change_log(df.where(F.col("seq") <= cutover))
    later = df.where(F.col("seq") > cutover)
    merged = state.state_from_compacted(state.merge_compacted(snapshot, later))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, state.current_state(df)
                                                               .collect()))


@settings(max_examples=6, deadline=None)
@given(steps)
def test_upsert_log_round_trip_gives_current_state(spark, generated):
    rows = log_rows(generated)
    df = spark.createDataFrame(rows, schemas.CHANGE_RECORDS)
    changes = feed.table_changes(df, "crm", "members")
    log = upserts.to_upsert_log(changes)
    last = state.last_change_per_key(log, ["key"], "seq", ["value"])
    replayed = sorted(json.loads(r["value"])["id"] for r in last.collect()
                      if r["value"] is not None)
    current = sorted(json.loads(r["row"])["id"] for r in state.current_state(df).collect())
    assert replayed == current


def test_window_counts_sum_to_the_changes(spark):
    records = read_change_records(spark, data_dir("sf0.01"))
    distinct = feed.valid_records(records).select("seq").distinct().count()
    tumbling = activity.table_activity(records).agg(F.sum("n")).first()[0]
    sliding = activity.table_activity(records, "10 minutes", "5 minutes").agg(F.sum("n")).first()[0]
    daily = feed_jobs.daily_activity_half_open_labels(spark, data_dir("sf0.01")) \
        .agg(F.sum("n")).first()[0]
    assert tumbling == distinct == daily and sliding == 2 * distinct


def test_dedupe_is_idempotent_and_rejects_account_for_every_row(spark):
    records = read_change_records(spark, data_dir("odd"))
    once = feed.dedupe_redelivered(records)
    assert once.count() == feed.dedupe_redelivered(once).count()
    assert once.count() == records.select("seq").distinct().count()
    assert feed.valid_records(records).count() + feed.malformed_records(records).count() \
        == records.count()
