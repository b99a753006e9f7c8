"""Keyed state and retraction changelogs on a hand-written keyed log where
every change shares one commit second, so only the position orders it."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide import schemas
from rowtide.operators import retract, state, upserts

TS = 1700000000


def change(seq, op, key, name=None):
    operation = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}[op]
    image = json.dumps({"id": key, "name": name})
    before = image if op == "d" else None
    after = None if op == "d" else image
    return (seq, "srv.crm.members", operation, TS, TS * 1000, json.dumps({"id": key}),
            before, after)


# The keyed log: snapshot, null name, update, delete, re-insert, key change,
# delete of an unknown key, unchanged update.
LOG = [change(1, "r", 1, "Ann"), change(2, "r", 2, "Bo"), change(3, "c", 3, None),
       change(4, "u", 1, "Anna"), change(5, "d", 2, "Bo"), change(6, "c", 2, "Bob"),
       change(7, "d", 3, None), change(8, "c", 4, None), change(9, "d", 9, None),
       change(10, "u", 1, "Anna")]


def frame(spark, rows):
    shuffled = list(rows)
    random.Random(7).shuffle(shuffled)
    return spark.createDataFrame(shuffled, schemas.CHANGE_RECORDS)


def current(df):
    return sorted((json.loads(r["row"])["id"], json.loads(r["row"])["name"])
                  for r in state.current_state(df).collect())


def test_current_state_follows_position_only(spark):
    assert current(frame(spark, LOG)) == [(1, "Anna"), (2, "Bob"), (4, None)]


def test_replayed_change_does_not_revive_a_deleted_key(spark):
    compacted = state.compact_change_log(frame(spark, LOG[:7]))
    merged = state.merge_compacted(compacted, frame(spark, [LOG[2], *LOG[7:]]))
    rows = sorted((json.loads(r["row"])["id"], json.loads(r["row"])["name"])
                  for r in state.state_from_compacted(merged).collect())
    assert rows == [(1, "Anna"), (2, "Bob"), (4, None)]
    again = state.merge_compacted(merged, frame(spark, LOG))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_state_as_of(spark):
    df = frame(spark, LOG)
    as_of = sorted((json.loads(r["row"])["id"], json.loads(r["row"])["name"])
                   for r in state.state_as_of(df, 5).collect())
    assert as_of == [(1, "Anna"), (3, None)]
    assert current(df) == sorted((json.loads(r["row"])["id"], json.loads(r["row"])["name"])
                                 for r in state.state_as_of(df, 10 ** 18).collect())


def member_log(spark, rows):
    changes = frame(spark, rows).selectExpr(
        "seq", "CASE operation WHEN 'READ' THEN 'r' WHEN 'CREATE' THEN 'c' "
        "WHEN 'UPDATE' THEN 'u' ELSE 'd' END AS op", "record_key", "before", "after")
    typed = upserts.keyed_member_changes(changes)
    return typed.selectExpr("seq", "id", "name", "op = 'd' AS is_delete")


def retractions(spark, rows, cuts=None):
    out = retract.retractions(member_log(spark, rows), ["id"], "seq", "name", "is_delete",
                              cuts)
    return sorted((r["seq"], r["kind"], r["id"], r["name"]) for r in out.collect())


EXPECTED_RETRACTIONS = [
    (1, "+I", 1, "Ann"), (2, "+I", 2, "Bo"), (3, "+I", 3, None),
    (4, "+U", 1, "Anna"), (4, "-U", 1, "Ann"), (5, "-D", 2, "Bo"), (6, "+I", 2, "Bob"),
    (7, "-D", 3, None), (8, "+I", 4, None)]


def test_retractions_of_the_keyed_log(spark):
    assert retractions(spark, LOG) == EXPECTED_RETRACTIONS


def test_retractions_do_not_depend_on_the_buckets(spark):
    for cuts in ([1, 2, 3, 4, 5, 6, 7, 8], [1, 3, 5], [0], [4]):
        assert retractions(spark, LOG, cuts) == EXPECTED_RETRACTIONS


def fold(rows):
    table = {}
    for seq, kind, key, name in sorted(rows, key=lambda r: (r[0], r[1] != "-U")):
        if kind in ("+I", "+U"):
            table[key] = name
        elif kind == "-D":
            del table[key]
    return sorted(table.items(), key=lambda kv: kv[0])


ops = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["c", "u", "d"]),
                         st.sampled_from(["a", "b", None])), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(ops, st.sets(st.integers(1, 25)))
def test_folding_retractions_gives_current_state(spark, steps, cuts):
    rows = [change(i + 1, op, key, name) for i, (key, op, name) in enumerate(steps)]
    rows += rows[:3]  # redelivered copies
    folded = fold(retractions(spark, rows, sorted(cuts | {1})))
    expected = sorted((json.loads(r["row"])["id"], json.loads(r["row"])["name"])
                      for r in state.current_state(frame(spark, rows)).collect())
    assert folded == expected


def test_upsert_log_current_state_and_compaction(spark):
    msgs = [(0, 0, '{"user_id":1}', '{"user_id":1,"user_name":"A"}', None),
            (1, 0, '{"user_id":2}', '{"user_id":2,"user_name":null}', None),
            (2, 0, '{"user_id":1}', None, None),
            (3, 0, '{"user_id":3}', '{"user_id":3,"user_name":" x "}', None),
            (4, 0, '{"user_id":1}', '{"user_id":1,"user_name":"B"}', None),
            (5, 0, '{"user_id":3}', None, None)]
    df = spark.createDataFrame(msgs, schemas.UPSERT_MESSAGES)
    decoded = upserts.read_upsert_log(df)
    now = sorted(tuple(r) for r in state.upsert_log_current_state(decoded).collect())
    assert now == [(1, "B", 4), (2, None, 1)]
    kept = sorted(r["msg_offset"] for r in state.upsert_log_compaction(df).collect())
    assert kept == [1, 4, 5]
    dropped = sorted(r["msg_offset"] for r in state.upsert_log_compaction(df, True).collect())
    assert dropped == [1, 4]
    compacted_now = state.upsert_log_current_state(
        upserts.read_upsert_log(state.upsert_log_compaction(df)))
    assert sorted(tuple(r) for r in compacted_now.collect()) == now


def test_current_state_over_the_landed_log(spark):
    from rowtide.plans import feed
    from tests.conftest import data_dir
    from tests.helpers import rows_of
    landed = feed.land_feed_by_table(spark, data_dir("odd"))
    assert rows_of(state.current_state(landed)) == rows_of(feed.current_state(spark,
                                                                              data_dir("odd")))
