"""Rewrite every date and time column of a table as standard text.

Rules by column type: DATE as yyyy-MM-dd; TIMESTAMP_NTZ (a wall clock) as
yyyy-MM-dd HH:mm:ss[.fraction] with no shift; TIMESTAMP (an instant)
shifted to ``zone`` and printed the same way, with no offset; a day-time
interval, or an integer column declared as TIME in microseconds, as
HH:mm:ss[.fraction], null outside [0, 24 h).  Integer columns can also be
declared as DATE (epoch days) or DATETIME (epoch milliseconds).  Null stays
null, strings and other columns pass through, and structs are rewritten
field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import (date_from_days, date_text, image_variant, instant_text,
                               instant_wall_clock, time_text, topic_db, topic_server, topic_tbl,
                               wall_clock_from_millis, wall_clock_text)

DECLARED_KINDS = ("TIME", "DATE", "DATETIME")


def _rewrite(col: Column, dtype: T.DataType, zone: str, declared: str | None) -> Column:
    if declared == "TIME":
        return time_text(col)
    if declared == "DATE":
        return date_text(date_from_days(col))
    if declared == "DATETIME":
        return wall_clock_text(wall_clock_from_millis(col))
    if isinstance(dtype, T.DateType):
        return date_text(col)
    if isinstance(dtype, T.TimestampNTZType):
        return wall_clock_text(col)
    if isinstance(dtype, T.TimestampType):
        return instant_text(col, zone)
    if isinstance(dtype, T.DayTimeIntervalType):
        span = col.cast("interval day to second")
        part = lambda unit: F.extract(F.lit(unit), span)
        seconds = (part("DAY") * 24 + part("HOUR")) * 3600 + part("MINUTE") * 60 + part("SECOND")
        return time_text((seconds * 1_000_000).cast("bigint"))
    if isinstance(dtype, T.StructType):
        return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*[
            _rewrite(col[f.name], f.dataType, zone, None).alias(f.name)
            for f in dtype.fields]))
    return col


def normalize_temporals(df: DataFrame, zone: str = "UTC",
                        declared: dict[str, str] | None = None) -> DataFrame:
    """One schema-driven select rewriting temporal columns (see module doc).

    ``declared`` maps a column name to 'TIME', 'DATE' or 'DATETIME' for
    integer encodings that the type alone cannot reveal."""
    declared = {k: v.upper() for k, v in (declared or {}).items()}
    for name, kind in declared.items():
        if kind not in DECLARED_KINDS:
            raise ValueError(f"unknown declared kind {kind!r} for column {name!r}")
    return df.select(*[
        _rewrite(F.col(f"`{f.name}`"), f.dataType, zone, declared.get(f.name)).alias(f.name)
        for f in df.schema.fields])


# Date and time fields in the row images, by db.table.field, with the connector's encoding.
IMAGE_FIELDS = {
    "shop.orders.order_date": "DATE",
    "shop.orders.pickup_time": "TIME",
    "shop.orders.created_at": "DATETIME",
    "shop.orders.updated_at": "TIMESTAMP",
    "shop.Promo_Codes.valid_until": "DATE",
    "audit.login_log.at": "DATETIME",
    "monitor.camera_status.last_seen": "TIMESTAMP",
}


def temporal_text(kind: Column, value: Column, zone: Column) -> Column:
    """A variant value of the connector as standard text; ``kind`` is DATE, TIME, DATETIME or else an instant,
    which is shifted to ``zone``.  A TIME outside [0, 24 h) gives null."""
    number = value.try_cast("bigint")
    utc = instant_wall_clock(F.try_to_timestamp(value.try_cast("string")))
    return (F.when(kind == "DATE", date_text(date_from_days(number)))
            .when(kind == "TIME", time_text(number))
            .when(kind == "DATETIME", wall_clock_text(wall_clock_from_millis(number)))
            .otherwise(wall_clock_text(F.convert_timezone(F.lit("UTC"), zone, utc))))


def local_time_images(records: DataFrame, zones: DataFrame,
                      fields: dict[str, str] | None = None) -> DataFrame:
    """Raw records whose images hold dates and times as standard text.

    Instants are shifted to the zone of the source server: ``zones`` has (server, db, tbl, zone), a row for each
    table, and goes to the records, so a busy table stays spread over many tasks.  A TIME
    outside [0, 24 h) is left out.  Other fields stay as they are."""
    kinds = F.create_map(*[F.lit(x) for pair in (fields or IMAGE_FIELDS).items() for x in pair])
    place = (F.col("_server") == F.col("server")) & (F.col("_db") == F.col("db")) & (F.col("_tbl") == F.col("tbl"))

    def text(field: Column, value: Column) -> Column:
        kind = kinds[F.concat_ws(".", "_db", "_tbl", field)]
        shown = temporal_text(kind, value, F.col("zone"))
        return F.when(kind.isNull(), value).otherwise(
            F.parse_json(F.coalesce(F.concat(F.lit('"'), shown, F.lit('"')), F.lit("null"))))

    def image(name: str) -> Column:
        values = image_variant(F.when(F.trim(name) != "", F.col(name))).cast("map<string,variant>")
        return F.to_json(F.transform_values(values, text))

    named = records.withColumns({"_server": topic_server(), "_db": topic_db(), "_tbl": topic_tbl()})
    return (named.join(F.broadcast(zones), place, "left").withColumns({"before": image("before"), "after": image("after")})
            .select(*records.columns))
