"""Temporal columns as standard text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from rowtide.functions import date_from_days, date_text, instant_text, time_text
from rowtide.operators.temporals import normalize_temporals

UTC = dt.timezone.utc


def test_connector_encodings(spark):
    df = spark.createDataFrame([(19276, 0), (0, 42600120000), (-1, 86399999999),
                                (None, -1), (None, 86400000000), (None, None)],
                               "days int, micros bigint")
    out = df.select(date_text(date_from_days("days")).alias("d"),
                    time_text("micros").alias("t")).collect()
    assert [r["d"] for r in out] == ["2022-10-11", "1970-01-01", "1969-12-31", None, None, None]
    assert [r["t"] for r in out] == ["00:00:00", "11:50:00.12", "23:59:59.999999",
                                     None, None, None]


def test_instants_shift_to_a_zone(spark):
    rows = [(dt.datetime(2022, 10, 11, 20, 50, tzinfo=UTC),),
            (dt.datetime(2022, 11, 6, 8, 30, tzinfo=UTC),),
            (dt.datetime(2022, 11, 6, 9, 30, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    shanghai = [r[0] for r in df.select(instant_text("ts", "Asia/Shanghai")).collect()]
    assert shanghai[0] == "2022-10-12 04:50:00"
    la = [r[0] for r in df.select(instant_text("ts", "America/Los_Angeles")).collect()]
    assert la[1] == la[2] == "2022-11-06 01:30:00"


def test_normalize_temporals_by_schema(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("d", T.DateType()),
        T.StructField("t", T.LongType()), T.StructField("dt", T.TimestampNTZType()),
        T.StructField("ts", T.TimestampType()), T.StructField("s", T.StringType()),
        T.StructField("iv", T.DayTimeIntervalType()),
        T.StructField("img", T.StructType([T.StructField("d", T.DateType())]))])
    rows = [(1, dt.date(2022, 10, 11), 42600120000, dt.datetime(2022, 10, 11, 11, 50),
             dt.datetime(2022, 10, 11, 20, 50, tzinfo=UTC), "2022-10-11T11:50:00",
             dt.timedelta(hours=11, minutes=50), (dt.date(2022, 1, 2),)),
            (2, None, None, dt.datetime(2022, 10, 11, 11, 50, 0, 120000), None, None,
             None, None)]
    out = normalize_temporals(spark.createDataFrame(rows, schema), "Asia/Shanghai",
                              {"t": "TIME"}).orderBy("id").collect()
    assert out[0]["d"] == "2022-10-11" and out[0]["t"] == "11:50:00.12"
    assert out[0]["dt"] == "2022-10-11 11:50:00" and out[0]["ts"] == "2022-10-12 04:50:00"
    assert out[0]["s"] == "2022-10-11T11:50:00" and out[0]["iv"] == "11:50:00"
    assert out[0]["img"]["d"] == "2022-01-02"
    assert out[1]["dt"] == "2022-10-11 11:50:00.12"
    assert out[1]["d"] is None and out[1]["t"] is None and out[1]["img"] is None
    assert out[0]["id"] == 1


def test_intervals_do_not_depend_on_the_session_zone(spark):
    from rowtide.operators.temporals import normalize_temporals
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT INTERVAL '0 11:50:00.12' DAY TO SECOND a, INTERVAL '01:00:00' HOUR TO SECOND b, "
                     "INTERVAL '1 00:00:00' DAY TO SECOND c")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert tuple(normalize_temporals(rows).first()) == ("11:50:00.12", "01:00:00", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
