"""Backfilling newly wanted tables into a landed feed, and the streaming
text-lines writer across a restart."""

from __future__ import annotations

import datetime as dt
import os

from rowtide.plans import feed, tables
from rowtide.sinks import read_lines
from rowtide.sources import stream_table
from rowtide.streaming.feed import write_lines
from tests.conftest import data_dir

SF = "sf0.001"


def test_backfill_appends_only_tables_needing_a_snapshot(spark, scratch):
    landed = feed.land_feed_by_table(spark, data_dir(SF))
    path = os.path.join(scratch, "landed")
    landed.write.partitionBy("db", "tbl").parquet(path)
    invoices = spark.createDataFrame([(1, "a", 10.5), (2, None, 3.0)],
                                     "invoice_id long, customer string, total double")
    members = spark.read.parquet(os.path.join(data_dir(SF), "member_rows.parquet"))
    server = spark.read.parquet(os.path.join(data_dir(SF), "capture_list.parquet")) \
        .where("db_name = 'billing'").first()["server"]
    offered = {(server, "billing", "invoices"): (invoices, ["invoice_id"]),
               ("dbsrv2", "crm", "members"): (members, ["id"])}
    when = dt.datetime(2024, 3, 12, tzinfo=dt.timezone.utc)
    appended = tables.backfill_landed_feed(spark, data_dir(SF), path, offered, when)
    assert appended is not None
    tables_added = {(r["db"], r["tbl"]) for r in appended.select("db", "tbl").distinct().collect()}
    assert tables_added == {("billing", "invoices")}
    after = spark.read.parquet(path)
    part = after.where("db = 'billing' AND tbl = 'invoices'").collect()
    assert sorted(r["record_key"] for r in part) == ['{"invoice_id":1}', '{"invoice_id":2}']
    assert {r["op"] for r in part} == {"r"}
    position = spark.read.parquet(os.path.join(data_dir(SF), "change_records.parquet")) \
        .agg({"seq": "max"}).first()[0]
    assert {r["seq"] for r in part} == {position}
    assert after.count() == landed.count() + 2
    # The same start again appends nothing, nor does a table of that name on another server.
    assert tables.backfill_landed_feed(spark, data_dir(SF), path, offered, when) is None
    other = {("elsewhere", "billing", "invoices"): (invoices, ["invoice_id"])}
    assert tables.backfill_landed_feed(spark, data_dir(SF), os.path.join(scratch, "new"), other, when) is None


def test_the_cutover_of_a_snapshot_is_saved(spark, scratch):
    store = os.path.join(scratch, "cutover")
    cut = 170985600000000000
    first = tables.snapshot_then_changes(spark, data_dir(SF), cut, store=store)
    again = tables.snapshot_then_changes(spark, data_dir(SF), cut + 10**12, store=store)
    assert {r["seq"] for r in again.where("op = 'r'").select("seq").distinct().collect()} == {cut}
    assert first.count() == again.count()


def test_streaming_lines_survive_a_restart(spark, scratch):
    source = os.path.join(scratch, "landing")
    records = spark.read.parquet(os.path.join(data_dir(SF), "change_records.parquet"))
    records.where("seq % 2 = 0").coalesce(1).write.parquet(os.path.join(source, "a"))
    out, checkpoint = os.path.join(scratch, "lines"), os.path.join(scratch, "cp")
    write_lines(stream_table(spark, source, "change_records", 1), "after", out, checkpoint)
    records.where("seq % 2 = 1").coalesce(1).write.parquet(os.path.join(source, "b"))
    write_lines(stream_table(spark, source, "change_records", 1), "after", out, checkpoint)
    got = sorted(r["line"] for r in read_lines(spark, out).collect())
    want = sorted(r["after"] for r in records.where("after IS NOT NULL").collect())
    assert got == want
