"""Versions of rows over time, and audits of a feed against itself and against snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions import image_digest
from rowtide.operators.orders import ORDER_COLUMNS
from rowtide.operators.feed import change_log
from rowtide.operators.lookups import last_before
from rowtide.operators.retract import previous_row
from rowtide.operators.state import last_change_per_key
from rowtide.schemas import CAMERA_IMAGE, EVENT_IMAGE
from rowtide.sinks import write_once

KEYS = ["db", "tbl", "record_key"]


def lost_changes(records: DataFrame, out: str) -> DataFrame:
    """Changes whose before image is not what the row's previous change left: (db, tbl,
    record_key, op, prev_seq, seq).

    Digests are taken of the raw ``records`` before anything is shuffled, and written once to ``out``.  A
    row's first change has nothing to be compared with."""
    log = change_log(records, distinct=False)
    digests = log.select(*KEYS, "seq", "op", image_digest("before", nulls=False).alias("found"),
                         F.when(F.col("op") != "d", image_digest("after", nulls=False)).alias("left"))
    previous = previous_row(write_once(digests.dropDuplicates(["seq"]), out), KEYS, "seq", ["seq", "left"])
    return (previous.where((F.col("op") != "r") & F.col("_prev").isNotNull()
                           & ~F.col("found").eqNullSafe(F.col("_prev.left")))
            .select(*KEYS, "op", F.col("_prev.seq").alias("prev_seq"), "seq"))


def row_versions(records: DataFrame, out: str) -> DataFrame:
    """Every version of every row with the positions and times between which it was valid: (db,
    tbl, record_key, from_seq, to_seq, valid_from, valid_to, row).

    A change that leaves the row as it was opens no version.  ``to_seq`` and ``valid_to`` are null while a
    version is open.  Versions are found on narrow rows with digests, written to ``out``; the images are
    fetched at the end in one join."""
    log = change_log(records, distinct=False)
    changes = write_once(log.select(*KEYS, "seq", "ts", (F.col("op") == "d").alias("gone"), image_digest("after").alias("image"))
                         .dropDuplicates(["seq"]), f"{out}/changes")
    before = previous_row(changes, KEYS, "seq", ["gone", "image"])
    same = (F.col("_prev").isNotNull() & ~F.col("_prev.gone")
            & F.col("image").eqNullSafe(F.col("_prev.image")))
    ends = write_once(before.where(F.col("gone") | ~same).select(*KEYS, "seq", "ts", "gone", (-F.col("seq")).alias("back")),
                      f"{out}/ends")
    # Backwards, the previous event is the one that ended a version.
    versions = previous_row(ends, KEYS, "back", ["seq", "ts"]).where(~F.col("gone"))
    images = log.where("op != 'd'").groupBy("seq").agg(F.first("after").alias("row"))
    return versions.join(images, "seq").select(
        *KEYS, F.col("seq").alias("from_seq"), F.col("_prev.seq").alias("to_seq"),
        F.col("ts").alias("valid_from"), F.col("_prev.ts").alias("valid_to"), "row")


def event_context(events: DataFrame, statuses: DataFrame, out: str) -> DataFrame:
    """Each new camera event with its camera's status at that moment: the last status change below the event's
    position.  The status is null if there was none, if it was a delete, or if the event names no camera.

    Both inputs are changes of one table (see ``feed.table_changes``); decoded statuses are written to ``out``."""
    image = F.from_json("after", EVENT_IMAGE)
    happened = events.where(F.col("op").isin("r", "c")).select(
        "seq", F.get_json_object("record_key", "$.event_id").cast("bigint").alias("event_id"),
        *[image[f].alias(f) for f in ("camera_id", "kind", "level")])
    known = write_once(statuses.select(
        F.get_json_object("record_key", "$.camera_id").cast("bigint").alias("camera_id"), "seq", "op",
        F.from_json("after", CAMERA_IMAGE).alias("image")), out)
    found = last_before(happened, known, ["camera_id"], "seq", "status")
    there = lambda c: F.when(F.col("status.op") != "d", F.col(f"status.{c}"))
    return found.select("seq", "event_id", "camera_id", "kind", "level", there("seq").alias("status_seq"),
                        *[there(f"image.{f}").alias(f) for f in ("site", "state", "temp_c")])


def orphaned_lines(orders: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Lines that outlived their order: (item_id, order_id, order_deleted_seq, line_deleted_seq).

    A line ends at each of its deletes, or not at all if its last change is none.  Its order is gone if the order's last
    change before that end is a delete.  Both inputs are changes of one table; narrow copies are written to ``out``."""
    key = lambda name: F.get_json_object("record_key", f"$.{name}").cast("bigint")
    changed = write_once(orders.select(key("order_id").alias("order_id"), "seq", (F.col("op") == "d").alias("gone")), f"{out}/orders")
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    items = write_once(lines.select(key("item_id").alias("item_id"), "seq", (F.col("op") == "d").alias("ended"),
                                    F.get_json_object(image, "$.order_id").cast("bigint").alias("order_id")), f"{out}/lines")
    deleted = last_before(items.where("ended AND order_id IS NOT NULL"), changed, ["order_id"], "seq", "last")
    # Lines that still exist are compared with the orders' last changes, which are one row each.
    alive = last_change_per_key(items, ["item_id"], "seq", ["ended", "order_id"]).where("NOT ended AND order_id IS NOT NULL")
    last = last_change_per_key(changed, ["order_id"], "seq", ["gone"]).where("gone").select(
        "order_id", F.col("seq").alias("order_deleted_seq"))
    return (deleted.where("last.gone").select("item_id", "order_id", F.col("last.seq").alias("order_deleted_seq"),
                                              F.col("seq").alias("line_deleted_seq"))
            .unionByName(alive.join(last, "order_id").select(
                "item_id", "order_id", "order_deleted_seq", F.lit(None).cast("bigint").alias("line_deleted_seq"))))


def snapshot_drift(snapshot: DataFrame, expected: DataFrame) -> DataFrame:
    """Orders in which a snapshot differs from the rows expected at its position: (order_id, kind,
    fields, seq).

    ``expected`` has the orders columns and the seq of each row's last change.  Text counts exactly,
    and two nulls are equal."""
    a = snapshot.select(F.col("order_id").alias("a_id"), F.struct(*ORDER_COLUMNS[1:]).alias("a"))
    b = expected.select(F.col("order_id").alias("b_id"), F.struct(*ORDER_COLUMNS[1:]).alias("b"), "seq")
    fields = F.array_join(F.array(*[
        F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in ORDER_COLUMNS[1:]]), ",")
    kind = F.when(F.col("a_id").isNull(), "missing").when(F.col("b_id").isNull(), "extra").otherwise("changed")
    return (a.join(b, F.col("a_id") == F.col("b_id"), "full")
            .select(F.coalesce("a_id", "b_id").alias("order_id"), kind.alias("kind"), fields.alias("fields"), "seq")
            .where((F.col("kind") != "changed") | (F.col("fields") != ""))
            .withColumn("fields", F.when(F.col("kind") == "changed", F.col("fields"))))


def order_report(orders: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each order with the number, units and value of its lines, and the lines without an order.

    ``lines`` has order_id, qty and price.  A missing quantity or price adds nothing to the sums
    that need it."""
    sums = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("qty").alias("units"),
        F.sum((F.col("qty") * F.col("price")).cast("decimal(38,2)")).alias("lines_total"))
    report = orders.join(sums, "order_id", "left").select(
        "order_id", "customer_id", "status", "amount", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("lines_total", F.lit(0)).cast("decimal(38,2)").alias("lines_total"))
    return report, lines.join(orders, "order_id", "left_anti")
