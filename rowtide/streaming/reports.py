"""The order report kept current while orders and order lines change in any order.

The last state of every line is kept in the stream's state.  A newer change of a line takes its old values off
the order it named and adds the new ones to the order it names now, so a micro-batch touches only the lines
and orders that it changes, whichever comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from rowtide.functions import topic_db, topic_tbl
from rowtide.operators import feed
from rowtide.schemas import LINE_IMAGE, ORDER_IMAGE
from rowtide.session import keyed_state, ship_by_value
from rowtide.streaming.batches import each_batch, run
from rowtide.streaming.keyed import KeyedLog

VALUES = "seq bigint, gone boolean, order_id bigint, qty bigint, price decimal(22,2)"
ORDER = "customer_id bigint, status string, amount decimal(22,2)"
CHANGE = f"item_id bigint, {VALUES}, {ORDER}, sign int"
FIELDS = [f.split()[0] for f in VALUES.split(", ")]


class LastLines(StatefulProcessor):
    """Gives a line's old values with sign -1 and its new ones with sign 1; orders pass through with sign 0.

    Of many changes of one line only the last is held, so a line that changes often needs no memory."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", VALUES)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timers: object) -> Iterator[Row]:
        newest = max(rows, key=lambda r: r.seq)
        if key[0] is None:  # an order
            yield Row(**newest.asDict(), sign=0)
            return
        old = self.last.get()
        if old is None or old[0] < newest.seq:
            if old is not None:
                yield Row(**(newest.asDict() | dict(zip(FIELDS, old))), sign=-1)
            yield Row(**newest.asDict(), sign=1)
            self.last.update(tuple(newest[f] for f in FIELDS))

    def close(self) -> None:
        pass


def order_sums(rows: DataFrame) -> DataFrame:
    """Sums of lines, units and value for each order."""
    return rows.groupBy("order_id").agg(
        F.max("seq").alias("seq"), *[F.sum(c).cast(t).alias(c) for c, t in (
            ("lines", "bigint"), ("units", "bigint"), ("lines_total", "decimal(38,2)"))])


class OrderReport:
    """Tables under ``out``: the orders, the lines, and the sums of lines by order."""

    def __init__(self, spark: SparkSession, out: str):
        self.orders = KeyedLog(spark, f"{out}/orders", ["order_id"])
        self.lines = KeyedLog(spark, f"{out}/lines", ["item_id"])
        self.sums = KeyedLog(spark, f"{out}/sums", ["order_id"], resolve=order_sums)

    def follow(self, order_rows: DataFrame, records: DataFrame, checkpoint: str, cutover: int,
               every: str | None = None) -> StreamingQuery:
        """Start with ``order_rows`` as of position ``cutover`` and follow the feed."""
        ship_by_value(LastLines)
        self.orders.start(order_rows.select("order_id", F.lit(cutover).cast("bigint").alias("seq"), F.lit(False).alias("gone"),
                                            "customer_id", "status", "amount"))
        changes = self._changes(records, cutover).groupBy("item_id", "own_order").transformWithState(
            LastLines(), CHANGE, "append", "none")
        with keyed_state(records.sparkSession):
            return run(changes.writeStream.foreachBatch(each_batch(self._write)), checkpoint, every)

    def report(self) -> DataFrame:
        """(order_id, customer_id, status, amount, lines, units, lines_total) of every current order."""
        zero = lambda c: F.coalesce(c, F.lit(0))
        return (self.orders.read().where("NOT gone").join(self.sums.read().drop("seq"), "order_id", "left")
                .select("order_id", "customer_id", "status", "amount", zero("lines").alias("lines"),
                        zero("units").alias("units"), zero("lines_total").cast("decimal(38,2)").alias("lines_total")))

    def orphans(self) -> DataFrame:
        """Current lines that name no current order."""
        return self.lines.read().where("NOT gone").join(self.orders.read().where("NOT gone"), "order_id", "left_anti")

    def _changes(self, records: DataFrame, cutover: int) -> DataFrame:
        """Changes of both tables in one form; ``own_order`` is set for orders, ``item_id`` for lines."""
        shop = feed.valid_records(records).where((topic_db() == "shop") & topic_tbl().isin("orders", "order_items"))
        is_order = topic_tbl() == "orders"
        key = lambda name: F.get_json_object("record_key", f"$.{name}").cast("bigint")
        line, order = F.from_json("after", LINE_IMAGE), F.from_json("after", ORDER_IMAGE)
        of_line = lambda c: F.when(~is_order, line[c]).alias(c)
        return shop.where(~is_order | (F.col("seq") > cutover)).select(
            F.when(~is_order, key("item_id")).alias("item_id"), F.when(is_order, key("order_id")).alias("own_order"),
            "seq", (F.upper("operation") == "DELETE").alias("gone"),
            F.when(is_order, key("order_id")).otherwise(line["order_id"]).alias("order_id"), of_line("qty"), of_line("price"),
            *[F.when(is_order, order[c]).alias(c) for c in ("customer_id", "status", "amount")])

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.append(batch_id, batch.where("sign = 0").select("order_id", "seq", "gone", "customer_id", "status", "amount"))
        self.lines.append(batch_id, batch.where("sign = 1").select("item_id", *FIELDS))
        signed = batch.where("sign != 0 AND NOT gone AND order_id IS NOT NULL").select(
            "order_id", "seq", F.col("sign").cast("bigint").alias("lines"), (F.col("sign") * F.col("qty")).alias("units"),
            (F.col("sign") * F.col("qty") * F.col("price")).cast("decimal(38,2)").alias("lines_total"))
        self.sums.append(batch_id, order_sums(signed))
