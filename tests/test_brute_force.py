"""Jobs whose results are JSON or approximate, compared with plain-Python
versions of their definitions over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pandas as pd
import pytest

from rowtide.plans import alerting, feed, tables
from tests.conftest import data_dir
from tests.helpers import rows_of

SF = "sf0.01"
EPOCH = dt.datetime(1970, 1, 1)
CUTOVER = 170925120000000000


def load(name):
    frame = pd.read_parquet(os.path.join(data_dir(SF), f"{name}.parquet"))
    return [{k: (None if v is pd.NA or (isinstance(v, float) and pd.isna(v)) else v)
             for k, v in row.items()} for row in frame.to_dict("records")]


def exact(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def valid(r):
    return len(r["topic"].split(".")) >= 3 and r["ts_sec"] is not None


def once_per_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return list(seen.values())


def without_nulls(image):
    return {} if image is None else {k: v for k, v in image.items() if v is not None}


def compact_op(operation):
    low = operation.lower()
    return {"insert": "c", "create": "c", "update": "u", "delete": "d"}.get(low, low)


def short_op(operation):
    op = compact_op(operation)
    return "r" if op == "read" else op


@pytest.fixture(scope="module")
def records():
    return load("change_records")


def compact_expected(r):
    parts = r["topic"].split(".")
    return {"database": parts[1], "table": parts[2],
            "before": without_nulls(exact(r["before"])), "after": without_nulls(exact(r["after"])),
            "op": compact_op(r["operation"]), "ts": int(r["ts_sec"])}


def _numbers_by_value(obj):
    if isinstance(obj, bool) or obj is None or isinstance(obj, str):
        return obj
    if isinstance(obj, (int, float, Decimal)):
        return "#" + format(Decimal(obj).normalize(), "f")
    if isinstance(obj, dict):
        return {k: _numbers_by_value(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_numbers_by_value(v) for v in obj]
    return obj


def canon(obj):
    """Parsed JSON as canonical text: keys sorted, numbers compared by value."""
    return json.dumps(_numbers_by_value(obj), sort_keys=True)


def test_compact_envelope(spark, records):
    got = Counter((r["seq"], canon(exact(r["envelope"])))
                  for r in feed.compact_envelope(spark, data_dir(SF)).collect())
    want = Counter((r["seq"], canon(compact_expected(r))) for r in records if valid(r))
    assert got == want


def test_publish_changes_is_keyless_compact_lines(spark, records):
    got = Counter((r["key"], canon(exact(r["value"])))
                  for r in tables.publish_changes(spark, data_dir(SF)).collect())
    want = Counter((None, canon(compact_expected(r))) for r in records if valid(r))
    assert got == want
    keyed = tables.publish_changes(spark, data_dir(SF), key_by="record").collect()
    assert Counter(r["key"] for r in keyed) == Counter(r["record_key"] for r in records
                                                       if valid(r))


def test_standard_envelope(spark, records):
    got = {r["seq"]: exact(r["envelope"])
           for r in feed.standard_envelope(spark, data_dir(SF)).collect()}
    want = {}
    for r in once_per_seq([r for r in records if valid(r)]):
        server, db, tbl = r["topic"].split(".")[:3]
        want[r["seq"]] = {"before": exact(r["before"]), "after": exact(r["after"]),
                          "source": {"name": server, "db": db, "table": tbl,
                                     "ts_ms": int(r["ts_sec"]) * 1000},
                          "op": short_op(r["operation"]), "ts_ms": int(r["ts_ms"])}
    assert {k: canon(v) for k, v in got.items()} == {k: canon(v) for k, v in want.items()}


def test_write_lines_reads_back_the_after_images(spark, records):
    lines = Counter(r["line"] for r in feed.write_lines(spark, data_dir(SF)).collect())
    assert lines == Counter(r["after"] for r in records if r["after"] is not None)


@pytest.fixture(scope="module")
def messages():
    return load("envelope_messages")


def parse_object(text):
    if text is None or not text.lstrip().startswith("{"):
        return None
    try:
        return json.loads(text, parse_float=Decimal)
    except ValueError:
        return None


def test_parse_standard_envelope(spark, messages):
    got = {r["msg_offset"]: r for r in
           alerting.parse_standard_envelope(spark, data_dir(SF)).collect()}
    assert set(got) == {m["msg_offset"] for m in messages if m["msg_value"] is not None}
    for m in messages:
        if m["msg_value"] is None:
            continue
        row, env = got[m["msg_offset"]], parse_object(m["msg_value"])
        if env is None:
            assert row["corrupt"] == m["msg_value"] and row["op"] is None
            continue
        assert row["corrupt"] is None and row["op"] == env["op"]
        assert row["db"] == env["source"]["db"] and row["tbl"] == env["source"]["table"]
        assert row["ts_ms"] == env["ts_ms"] and row["source_ts_ms"] == env["source"]["ts_ms"]
        assert exact(row["before"]) == env.get("before")
        assert exact(row["after"]) == env.get("after")


def test_alert_payloads(spark, messages):
    got = {r["msg_offset"]: r for r in alerting.alert_payloads(spark, data_dir(SF)).collect()}
    want, ident = {}, {}
    for m in messages:
        env = parse_object(m["msg_value"])
        if env is None or env.get("after") is None:
            continue
        want[m["msg_offset"]] = without_nulls(env["after"])
        src = env["source"]
        ident[m["msg_offset"]] = (m["msg_key"], src.get("file"), src.get("pos"), src.get("row"))
    assert set(got) == set(want)
    for offset, row in got.items():
        body = json.loads(row["payload"])
        assert body["msgtype"] == "text" and body["text"]["mentioned_list"] == ["@all"]
        assert exact(body["text"]["content"]) == want[offset]
    groups = defaultdict(set)
    for offset, row in got.items():
        groups[ident[offset]].add(row["alert_id"])
    assert all(len(ids) == 1 for ids in groups.values())
    assert len({next(iter(ids)) for ids in groups.values()}) == len(groups)


def order_changes(records):
    return once_per_seq([r for r in records if valid(r)
                         and r["topic"].split(".")[1:3] == ["shop", "orders"]])


def decode(image):
    if image is None:
        return {}
    out = dict(image)
    if out.get("amount") is not None:
        out["amount"] = Decimal(out["amount"]).quantize(Decimal("0.01"))
    if out.get("order_date") is not None:
        out["order_date"] = (EPOCH + dt.timedelta(days=out["order_date"])).date()
    if out.get("created_at") is not None:
        out["created_at"] = EPOCH + dt.timedelta(milliseconds=out["created_at"])
    if out.get("updated_at") is not None:
        out["updated_at"] = dt.datetime.fromisoformat(
            out["updated_at"].replace("Z", "+00:00")).replace(tzinfo=None)
    return out


def test_typed_changes(spark, records):
    got = {r["seq"]: r for r in tables.typed_changes(spark, data_dir(SF)).collect()}
    changes = order_changes(records)
    assert set(got) == {r["seq"] for r in changes}
    for r in changes:
        b, a, row = decode(exact(r["before"])), decode(exact(r["after"])), got[r["seq"]]
        key = json.loads(r["record_key"])["order_id"]
        assert row["op"] == short_op(r["operation"])
        assert row["order_id"] == a.get("order_id", b.get("order_id", key))
        assert (row["b_status"], row["b_amount"], row["b_updated_at"]) == (
            b.get("status"), b.get("amount"), b.get("updated_at"))
        assert (row["a_customer_id"], row["a_status"], row["a_amount"], row["a_order_date"],
                row["a_pickup_time"], row["a_created_at"], row["a_updated_at"], row["a_note"],
                row["a_channel"]) == (
            a.get("customer_id"), a.get("status"), a.get("amount"), a.get("order_date"),
            a.get("pickup_time"), a.get("created_at"), a.get("updated_at"), a.get("note"),
            a.get("channel"))


def test_orders_mirror_merge(spark, records):
    table = {}
    for o in load("order_rows"):
        table[o["order_id"]] = (CUTOVER, "r", {**o, "channel": None})
    for r in sorted(order_changes(records), key=lambda r: r["seq"]):
        if r["seq"] <= CUTOVER:
            continue
        image = decode(exact(r["after"] if r["operation"] != "DELETE" else r["before"]))
        key = image.get("order_id", json.loads(r["record_key"])["order_id"])
        if key not in table or r["seq"] > table[key][0]:
            table[key] = (r["seq"], short_op(r["operation"]), image)
    want = {k: v for k, v in table.items() if v[1] != "d"}
    got = {r["order_id"]: r for r in tables.orders_mirror_merge(spark, data_dir(SF)).collect()}
    assert set(got) == set(want)
    for key, (seq, _, image) in want.items():
        row = got[key]
        assert row["seq"] == seq
        for col in ("customer_id", "status", "amount", "order_date", "pickup_time",
                    "created_at", "note", "channel"):
            value = image.get(col)
            if isinstance(value, pd.Timestamp):
                value = value.to_pydatetime()
            assert row[col] == value, (key, col)


def time_text(micros):
    if micros is None or micros < 0 or micros >= 86_400_000_000:
        return None
    seconds, fraction = divmod(int(micros), 1_000_000)
    text = (EPOCH + dt.timedelta(seconds=seconds)).strftime("%H:%M:%S")
    return text + (f".{fraction:06d}".rstrip("0") if fraction else "")


def clock_text(value: dt.datetime):
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return text + (f".{value.microsecond:06d}".rstrip("0") if value.microsecond else "")


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_normalize_temporals(spark, zone):
    from zoneinfo import ZoneInfo
    got = {r["order_id"]: r for r in tables.normalize_temporals(spark, data_dir(SF), zone)
           .collect()}
    for o in load("order_rows"):
        row = got[o["order_id"]]
        assert row["order_date"] == o["order_date"].isoformat()
        assert row["pickup_time"] == time_text(o["pickup_time"])
        assert row["created_at"] == clock_text(pd.Timestamp(o["created_at"]).to_pydatetime())
        instant = pd.Timestamp(o["updated_at"]).to_pydatetime()
        shifted = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
        assert row["updated_at"] == clock_text(shifted)
        assert (row["status"], row["amount"], row["note"]) == (o["status"], o["amount"], o["note"])


def test_snapshot_then_changes(spark, records):
    got = tables.snapshot_then_changes(spark, data_dir(SF)).collect()
    snaps = [r for r in got if r["op"] == "r"]
    rows = {o["order_id"]: o for o in load("order_rows")}
    assert sorted(r["order_id"] for r in snaps) == sorted(rows)
    for r in snaps:
        image = exact(r["after"])
        o = rows[r["order_id"]]
        assert r["seq"] == CUTOVER and r["before"] is None
        assert r["ts"] == dt.datetime(2024, 3, 1)
        assert Decimal(image["amount"]) == o["amount"] and image["note"] == o["note"]
        assert image["order_date"] == o["order_date"].isoformat()
    changes = {r["seq"]: r for r in got if r["op"] != "r"}
    want = [r for r in order_changes(records) if r["seq"] > CUTOVER]
    assert set(changes) == {r["seq"] for r in want}
    for r in want:
        row = changes[r["seq"]]
        assert (row["before"], row["after"]) == (r["before"], r["after"])
        assert row["ts"] == EPOCH + dt.timedelta(seconds=int(r["ts_sec"]))


def test_to_upsert_log_and_append_log(spark, records):
    members = once_per_seq([r for r in records if valid(r)
                            and r["topic"].split(".")[1:3] == ["crm", "members"]])
    got = {r["seq"]: r for r in tables.to_upsert_log(spark, data_dir(SF)).collect()}
    assert set(got) == {r["seq"] for r in members}
    for r in members:
        image = exact(r["before"] if r["operation"] == "DELETE" else r["after"]) or {}
        key = image.get("id", json.loads(r["record_key"])["id"])
        assert json.loads(got[r["seq"]]["key"]) == {"id": key}
        if r["operation"] == "DELETE":
            assert got[r["seq"]]["value"] is None
        else:
            assert json.loads(got[r["seq"]]["value"]) == {"id": key, "name": image.get("name")}
    logins = once_per_seq([r for r in records if valid(r)
                           and r["topic"].split(".")[1:3] == ["audit", "login_log"]])
    appended = {r["seq"]: exact(r["value"])
                for r in tables.to_append_log(spark, data_dir(SF)).collect()}
    assert appended == {r["seq"]: without_nulls(exact(r["after"])) for r in logins}


def test_approximate_reports(spark, records):
    exact_keys = defaultdict(set)
    lags = defaultdict(list)
    for r in once_per_seq([r for r in records if valid(r)]):
        db, tbl = r["topic"].split(".")[1:3]
        hour = int(r["ts_sec"]) // 3600 * 3600
        exact_keys[(EPOCH + dt.timedelta(seconds=hour), db, tbl)].add(r["record_key"])
        lags[(db, tbl)].append(int(r["ts_ms"]) - int(r["ts_sec"]) * 1000)
    got = {(r["window_start"], r["db"], r["tbl"]): r["keys"] for r in
           feed.distinct_keys_per_window_approx(spark, data_dir(SF)).collect()}
    assert set(got) == set(exact_keys)
    for key, keys in exact_keys.items():
        n = len(keys)
        assert got[key] == n if n == 1 else abs(got[key] - n) <= 0.05 * n
    for row in feed.arrival_lag_quantiles(spark, data_dir(SF)).collect():
        values = sorted(lags[(row["db"], row["tbl"])])
        n = len(values)
        assert row["n"] == n and row["max_lag_ms"] == values[-1]
        for q, got_value in ((0.5, row["p50_ms"]), (0.99, row["p99_ms"])):
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_noop_updates(spark, records):
    want = defaultdict(lambda: [0, 0, None, None])
    for r in once_per_seq([r for r in records if valid(r) and r["operation"] == "UPDATE"]):
        db, tbl = r["topic"].split(".")[1:3]
        entry = want[(db, tbl)]
        entry[0] += 1
        if canon(exact(r["before"])) == canon(exact(r["after"])):
            entry[1] += 1
            entry[2] = r["seq"] if entry[2] is None else min(entry[2], r["seq"])
            entry[3] = r["seq"] if entry[3] is None else max(entry[3], r["seq"])
    got = {(r["db"], r["tbl"]): [r["updates"], r["noop_updates"], r["first_seq"], r["last_seq"]]
           for r in feed.noop_updates(spark, data_dir(SF)).collect()}
    assert got == dict(want)
    assert sum(v[1] for v in got.values()) > 0


def test_reports_read_the_landed_log(spark, scratch):
    landed = os.path.join(scratch, "landed")
    feed.land_feed_by_table(spark, data_dir(SF)).write.partitionBy("db", "tbl").parquet(landed)
    for job in (feed.current_state, feed.table_activity, feed.image_schema_drift,
                feed.activity_by_operation, feed.hot_keys_report, feed.noop_updates,
                feed.field_churn):
        assert rows_of(job(spark, data_dir(SF), landed=landed)) == \
            rows_of(job(spark, data_dir(SF))), job.__name__


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_normalize_image_temporals(spark, records, zone):
    from zoneinfo import ZoneInfo
    got = {r["seq"]: r for r in tables.normalize_image_temporals(spark, data_dir(SF), zone)
           .collect()}
    changes = order_changes(records)
    assert set(got) == {r["seq"] for r in changes}

    def shifted(image):
        if image.get("updated_at") is None:
            return None
        instant = image["updated_at"].replace(tzinfo=dt.timezone.utc)
        return clock_text(instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None))

    for r in changes:
        a, b, row = decode(exact(r["after"])), decode(exact(r["before"])), got[r["seq"]]
        assert row["op"] == short_op(r["operation"])
        assert row["order_date"] == (a["order_date"].isoformat() if a.get("order_date") else None)
        assert row["pickup_time"] == time_text(a.get("pickup_time"))
        assert row["created_at"] == (clock_text(a["created_at"]) if a.get("created_at") else None)
        assert row["updated_at"] == shifted(a) and row["b_updated_at"] == shifted(b)


def test_reject_corrupt_envelopes(spark, messages):
    got = sorted((r["msg_offset"], r["msg_value"]) for r in
                 alerting.reject_corrupt_envelopes(spark, data_dir(SF)).collect())
    want = sorted((m["msg_offset"], m["msg_value"]) for m in messages
                  if m["msg_value"] is not None and parse_object(m["msg_value"]) is None)
    assert got == want and got


def test_publish_job_sends_each_captured_line_without_a_key(spark, records):
    from rowtide.plans import streams
    published = streams.change_feed_publish_job(spark, data_dir(SF)).collect()
    ledger = streams.change_feed_job(spark, data_dir(SF)).collect()
    assert {r["key"] for r in published} == {None}
    assert Counter(r["value"] for r in published) == Counter(r["line"] for r in ledger)
    captured = [r for r in records if valid(r) and r["topic"].split(".")[1] != "billing"]
    assert len(published) <= len(captured)


def test_field_churn(spark, records):
    want = defaultdict(lambda: [0, 0])
    for r in once_per_seq([r for r in records if valid(r) and r["operation"] == "UPDATE"]):
        db, tbl = r["topic"].split(".")[1:3]
        before, after = exact(r["before"]) or {}, exact(r["after"]) or {}
        for field in set(before) | set(after):
            entry = want[(db, tbl, field)]
            entry[0] += 1
            missing = field not in before or field not in after
            entry[1] += missing or canon(before[field]) != canon(after[field])
    got = {(r["db"], r["tbl"], r["field"]): [r["updates"], r["changed"]]
           for r in feed.field_churn(spark, data_dir(SF)).collect()}
    assert got == dict(want)


def test_envelope_current_state(spark, messages):
    latest = {}
    for m in sorted(messages, key=lambda m: m["msg_offset"]):
        env = parse_object(m["msg_value"])
        if env is None or env.get("op") is None:
            continue
        db, tbl = env["source"]["db"], env["source"]["table"]
        latest[(db, tbl, m["msg_key"])] = (m["msg_offset"], env["op"], env.get("after"))
    want = {k: v for k, v in latest.items() if v[1] != "d"}
    got = {(r["db"], r["tbl"], r["record_key"]): (r["seq"], r["op"], exact(r["row"]))
           for r in alerting.envelope_current_state(spark, data_dir(SF)).collect()}
    assert set(got) == set(want)
    for key, (offset, op, after) in want.items():
        assert got[key][:2] == (offset, op) and canon(got[key][2]) == canon(after)
