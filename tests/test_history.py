"""Row versions, lost changes, snapshot audits and the order report, against plain Python."""

from __future__ import annotations

import collections
import json
from decimal import Decimal

import pytest

from rowtide.operators import feed, retract
from rowtide.sources import read_change_records
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def keyed(spark, folder):
    """The changes of each row in feed order."""
    rows = {r.seq: r for r in feed.change_log(read_change_records(spark, folder)).collect()}
    out = collections.defaultdict(list)
    for seq in sorted(rows):
        out[rows[seq].db, rows[seq].tbl, rows[seq].record_key].append(rows[seq])
    return out


def parsed(image, nulls=True):
    value = json.loads(image, parse_float=Decimal) if image and image.strip() else None
    return value if nulls or value is None else {k: v for k, v in value.items() if v is not None}


def test_buckets_stay_even_when_changes_come_in_bursts(spark):
    # One key; most rows lie in a short burst.
    order = [*range(0, 10**9, 10**6), *range(5 * 10**8 + 1, 5 * 10**8 + 9000)]
    rows = spark.createDataFrame([(1, i) for i in order], "key int, seq long")
    cuts = retract.bucket_cuts(rows, "seq", rows_per_bucket=1000)
    sizes = rows.select(retract.range_number(rows.seq, cuts).alias("b")).groupBy("b").count().collect()
    assert len(sizes) >= 9 and max(r["count"] for r in sizes) <= 1500
    found = retract.previous_row(rows, ["key"], "seq", ["seq"], cuts).collect()
    order.sort()
    assert {r.seq: r._prev and r._prev.seq for r in found} == dict(zip(order, [None, *order]))
