"""Comparison helpers for tests."""

from __future__ import annotations

import datetime
import decimal
import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["change_records", "envelope_messages", "upsert_messages", "member_rows",
          "order_rows", "capture_list"]


def normalize(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return str(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(normalize(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    picked = ", ".join(f'"{c}"' for c in columns)
    rows = con.execute(f"SELECT {picked} FROM ({sql}) AS q").fetchall()
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def parsed(text):
    return None if text is None else json.loads(text)
