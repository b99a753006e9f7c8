"""Jobs that join captured tables on order and ranges, against plain Python."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from rowtide.functions import image_digest
from rowtide.sources import read_table
from tests.conftest import data_dir

OPS = {"READ": "r", "CREATE": "c", "UPDATE": "u", "DELETE": "d"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def changes(spark, folder: str, db: str, tbl: str) -> list:
    """Valid changes of one table in order, each position once."""
    found = {r.seq: r for r in read_table(spark, folder, "change_records").collect()
             if r.ts_sec is not None and r.topic.split(".")[1:3] == [db, tbl]}
    return [found[s] for s in sorted(found)]


def image(text: str | None) -> dict:
    return json.loads(text or "null", parse_float=Decimal) or {}


def test_spellings_of_numbers_are_equal(spark):
    images = ['{"a":10,"b":"1e1"}', '{"b":"1e1","a":1e1}', '{"a":10.0,"b":"1e1"}', '{"a":10,"b":"10"}', '{"a":1e25}', '{"a":10000000000000000000000000}']
    rows = spark.createDataFrame(list(enumerate(images)), "i int, j string").select("i", image_digest("j").alias("d")).orderBy("i").collect()
    digests = [r.d for r in rows]
    assert digests[0] == digests[1] == digests[2] != digests[3] and digests[4] == digests[5]
