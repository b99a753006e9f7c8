"""Change-feed lines with dates and times as text in each server's zone, against plain Python."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from rowtide.operators.temporals import IMAGE_FIELDS
from rowtide.plans import streams
from rowtide.sources import read_capture_list
from tests.conftest import data_dir
from tests.helpers import parsed

SF = "sf0.001"
EPOCH = datetime(1970, 1, 1)


def clock(value):
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return text + f".{value.microsecond:06d}".rstrip("0") if value.microsecond else text


def local(kind, value, zone):
    if kind == "DATE":
        return (EPOCH + timedelta(days=value)).strftime("%Y-%m-%d")
    if kind == "TIME":
        return clock(EPOCH + timedelta(microseconds=value))[11:] if 0 <= value < 86_400_000_000 else None
    if kind == "DATETIME":
        return clock(EPOCH + timedelta(milliseconds=value))
    return clock(datetime.fromisoformat(value).astimezone(ZoneInfo(zone)))


def test_lines_equal_the_plain_lines_with_times_rewritten(spark):
    entries = sorted((r for r in read_capture_list(spark, data_dir(SF)).collect() if r.enabled), key=lambda r: r.entry_id)
    topics = {r.seq: r.topic for r in spark.read.parquet(f"{data_dir(SF)}/change_records.parquet").collect()}
    want = []
    for r in streams.change_feed_job(spark, data_dir(SF)).collect():
        line = parsed(r.line)
        server, db, tbl = topics[r.seq].split(".")[:3]
        zone = next(e.server_zone for e in entries if (e.server, e.db_name) == (server, db)
                    and re.fullmatch(e.table_pattern, tbl))
        for image in ("before", "after"):
            for field, value in list(line[image].items()):
                if kind := IMAGE_FIELDS.get(f"{db}.{tbl}.{field}"):
                    line[image][field] = local(kind, value, zone)
                    if line[image][field] is None:
                        del line[image][field]
        want.append((r.seq, line))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = streams.change_feed_local_times_job(spark, data_dir(SF)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    by_seq = lambda pair: pair[0]  # copies of a record are equal
    assert want and sorted(want, key=by_seq) == sorted(((r.seq, parsed(r.line)) for r in got), key=by_seq)


def test_change_feed_captures_exactly_the_listed_tables(spark):
    entries = [r for r in read_capture_list(spark, data_dir(SF)).collect() if r.enabled]
    records = spark.read.parquet(f"{data_dir(SF)}/change_records.parquet").collect()

    def captured(topic):
        parts = topic.split(".")
        return len(parts) >= 3 and any((e.server, e.db_name) == (parts[0], parts[1]) and re.fullmatch(
            e.table_pattern, parts[2]) for e in entries)

    want = sorted(r.seq for r in records if r.ts_sec is not None and captured(r.topic))
    assert sorted(r.seq for r in streams.change_feed_job(spark, data_dir(SF)).collect()) == want
