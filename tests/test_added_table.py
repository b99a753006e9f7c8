"""A table added to a running feed gets its snapshot once, and the others resume."""

from __future__ import annotations

import json
import os
import re

from rowtide.plans import streams
from rowtide.schemas import CHANGE_RECORDS
from rowtide.sources import read_capture_list, read_table, stream_table
from rowtide.streaming import captured
from tests.conftest import data_dir
from tests.helpers import parsed

SF = "sf0.001"
OFF, CUTOVER = 170959680000000000, 170985600000000000
OPS = {"READ": "r", "CREATE": "c", "UPDATE": "u", "DELETE": "d"}


def test_restart_with_an_added_table(spark, scratch):
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    got = streams.restart_with_added_table_job(spark, data_dir(SF), out=out, checkpoint=checkpoint)
    rows = got.collect()
    entries = [r for r in read_capture_list(spark, data_dir(SF)).collect() if r.enabled]
    want = {}
    for r in spark.read.parquet(f"{data_dir(SF)}/change_records.parquet").collect():
        parts = r.topic.split(".")[:3]
        if r.ts_sec is None or len(parts) < 3 or not any(
                (e.server, e.db_name) == tuple(parts[:2]) and re.fullmatch(e.table_pattern, parts[2]) for e in entries):
            continue
        if parts != ["dbsrv1", "shop", "orders"] or r.seq > CUTOVER:
            want[r.seq] = (*parts, OPS[r.operation], r.seq, r.record_key, r.before, r.after)
    snapshot = {r.order_id: r for r in read_table(spark, data_dir(SF), "order_rows_later").collect()}
    changes = [tuple(r) for r in rows if not (r.tbl == "orders" and r.seq == CUTOVER)]
    assert sorted(changes, key=repr) == sorted(want.values(), key=repr)
    taken = [r for r in rows if r.tbl == "orders" and r.seq == CUTOVER]
    assert len(taken) == len(snapshot) and {json.loads(r.record_key)["order_id"] for r in taken} == set(snapshot)
    for r in taken:
        image, row = parsed(r.after), snapshot[parsed(r.record_key)["order_id"]]
        assert (r.op, r.before) == ("r", None) and len(image) == len(row)
        assert (image["status"], image["note"], image["pickup_time"]) == (row.status, row.note, row.pickup_time)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", image["updated_at"])
        assert image["order_date"] == (row.order_date.toordinal() - 719163)
    # Another start with the same list adds nothing.
    again = streams.follow_captured_tables(spark, data_dir(SF), out, checkpoint, position=CUTOVER + 5, snapshots_of={
        ("dbsrv1", "shop", "orders"): spark.createDataFrame([("k", "v")], "record_key string, after string")})
    assert again.count() == len(rows)


def deliveries(spark, folder, cuts):
    """The feed delivered up to each cut, then the rest."""
    records = spark.read.parquet(f"{data_dir(SF)}/change_records.parquet")
    for i, (low, high) in enumerate(zip([-1, *cuts], [*cuts, 1 << 62])):
        records.where(f"seq > {low} AND seq <= {high}").coalesce(2).write.parquet(f"{folder}/part-{i}")
        yield folder


def test_a_table_taken_off_the_list_and_put_back(spark, scratch):
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    source = os.path.join(scratch, "in")
    rows = streams.recapture_table_job(spark, data_dir(SF), deliveries(spark, source, [OFF, CUTOVER]),
                                       out=out, checkpoint=checkpoint).collect()
    entries = [r for r in read_capture_list(spark, data_dir(SF)).collect() if r.enabled]
    want, last = {}, {}
    for r in sorted(spark.read.parquet(f"{data_dir(SF)}/change_records.parquet").collect(), key=lambda r: r.seq):
        parts = r.topic.split(".")[:3]
        if r.ts_sec is None or len(parts) < 3 or not any(
                (e.server, e.db_name) == tuple(parts[:2]) and re.fullmatch(e.table_pattern, parts[2]) for e in entries):
            continue
        orders = parts == ["dbsrv1", "shop", "orders"]
        if not orders or r.seq <= OFF or r.seq > CUTOVER:
            want[r.seq] = (*parts, OPS[r.operation], r.seq, r.record_key, r.before, r.after)
        if orders and r.seq <= OFF:
            last[r.record_key] = r
    gap = [r for r in rows if r.tbl == "orders" and r.seq == CUTOVER]
    changes = [tuple(r) for r in rows if not (r.tbl == "orders" and r.seq == CUTOVER)]
    assert sorted(changes, key=repr) == sorted(want.values(), key=repr)
    snapshot = {r.order_id for r in read_table(spark, data_dir(SF), "order_rows_later").collect()}
    assert {json.loads(r.record_key)["order_id"] for r in gap if r.op == "r"} == snapshot
    deleted = {k: r.after for k, r in last.items() if r.operation != "DELETE" and json.loads(k)["order_id"] not in snapshot}
    assert {r.record_key: r.before for r in gap if r.op == "d"} == deleted and deleted
    assert len(gap) == len(snapshot) + len(deleted)
    again = streams.follow_captured_tables(spark, data_dir(SF), out, checkpoint, source=source)
    assert again.count() == len(rows)


def test_one_reader_serves_all_restarts(spark, scratch):
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    cameras = ("dbsrv2", "monitor", "camera_status")
    whole = streams.follow_captured_tables(spark, data_dir(SF), os.path.join(scratch, "whole"), checkpoint + "-whole")
    streams.follow_captured_tables(spark, data_dir(SF), out, checkpoint, without=cameras)
    streams.follow_captured_tables(spark, data_dir(SF), out, checkpoint, without=("dbsrv1", "shop", "orders"))
    got = streams.follow_captured_tables(spark, data_dir(SF), out, checkpoint)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert sorted(n for n in os.listdir(checkpoint) if not n.startswith(".")) == ["commits", "metadata", "offsets", "sources"]


def test_a_changed_list_reads_the_feed_once(spark, scratch):
    rows = [(n, f"s.shop.t{n % 2}", "CREATE", 1, 1000, f'{{"id":{n}}}', None, "{}") for n in range(10)]
    spark.createDataFrame(rows, CHANGE_RECORDS).coalesce(1).write.parquet(f"{scratch}/in")
    names, feed = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def counted(df, total):
        def count(batches):
            for batch in batches:
                total.add(len(batch))
                yield batch
        return df.mapInPandas(count, df.schema)

    history = counted(spark.read.schema(CHANGE_RECORDS).parquet(f"{scratch}/in"), feed)
    for listed in (["t0"], ["t0", "t1"]):
        names.value = feed.value = 0
        tables = spark.createDataFrame([("s", "shop", t) for t in listed], "server string, db string, tbl string")
        captured.follow_tables(spark, stream_table(spark, f"{scratch}/in", "change_records"), history,
                               counted(tables.coalesce(1), names), f"{scratch}/out", f"{scratch}/cp", position=9)
    assert (names.value, feed.value) == (2, 10)
    assert sorted(r.seq for r in captured.read_followed(spark, f"{scratch}/out").collect()) == list(range(10))
