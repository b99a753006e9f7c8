"""A landed feed that follows a changing list of tables with one reader.

What is landed of a table is set by spans of feed positions.  A table put on the list opens a span, one taken
off closes it, and a late change still lands if its position lies in a span.  So the reader resumes
where it was whatever happens to the list.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions import short_op, topic_db, topic_server, topic_tbl
from rowtide.operators import feed, snapshots
from rowtide.operators.state import last_change_per_key
from rowtide.streaming.batches import each_batch, read_batches, run, write_batch
from rowtide.streaming.seen import SeenPositions

FEED_ROW = ["server", "db", "tbl", "op", "seq", "record_key", "before", "after"]
NAMES = ["server", "db", "tbl"]
SPANS = "server string, db string, tbl string, first bigint, last bigint, since int"


def follow_tables(spark: SparkSession, records: DataFrame, history: DataFrame, tables: DataFrame, out: str,
                  checkpoint: str, snapshots_of: dict[tuple[str, str, str], DataFrame] | None = None,
                  position: int | None = None, every: str | None = None) -> StreamingQuery:
    """Land the changes of the listed ``tables`` (server, db, tbl) in one feed.

    Each start compares the list with the one before.  The feed ``position`` (by default the largest in
    ``history``) is saved first:

    * A table taken off the list lands no change after it.
    * A table in ``snapshots_of`` that is new on the list begins with its rows (record_key, after) at that
      position.  If it was on the list before, rows that are gone since then are landed as deletes.
    * Any other new table begins with the feed itself.

    Changes that the reader has already passed are taken from ``history``, the feed as a batch
    table, once.  Starting again with the same list adds nothing."""
    snapshots_of = snapshots_of or {}
    seen = SeenPositions(spark, f"{checkpoint}-seen")
    listed = tables.select(NAMES).distinct().persist()  # a few rows, often found by a scan of the whole feed
    try:
        spans, number = _update_spans(spark, history, listed, out, list(snapshots_of), position)
    finally:
        listed.unpersist()
    for table, rows in snapshots_of.items():
        _land_snapshot(spark, spans, table, rows, out)
    if number > 0:
        # Read from the history once; its positions are looked up before it is written.
        passed = _inside(feed.valid_records(history), spans.where(F.col("since") == number)).dropDuplicates(["seq"]).persist()
        try:
            new = passed.join(seen.known(passed.select("seq")), "seq", "left_anti").select(FEED_ROW)
            write_batch(new, f"{out}/feed", f"added-{number}")
        finally:
            passed.unpersist()
        landed = read_followed(spark, out, f"added-{number}")
        seen.add(landed, f"added-{number}")

    def write(batch: DataFrame, batch_id: int) -> None:
        with seen.new_rows(_inside(feed.valid_records(batch), spans), batch_id) as new:
            write_batch(new.select(FEED_ROW), f"{out}/feed", batch_id)

    return run(records.writeStream.foreachBatch(each_batch(write)), checkpoint, every)


def read_followed(spark: SparkSession, out: str, batch: str | None = None) -> DataFrame:
    """The landed feed, or one part of it."""
    rows = read_batches(spark, f"{out}/feed")
    return (rows if batch is None else rows.where(F.col("batch").cast("string") == batch)).select(FEED_ROW)


def _update_spans(spark: SparkSession, history: DataFrame, listed: DataFrame, out: str,
                  with_snapshot: list[tuple[str, str, str]], position: int | None) -> tuple[DataFrame, int]:
    """All spans under the present list, and the number of the start that last changed them."""
    path = f"{out}/spans"
    try:
        saved = spark.read.parquet(path)
        number = saved.agg(F.max("batch")).first()[0]
        spans = saved.where(F.col("batch") == number).drop("batch")
    except AnalysisException:
        number, spans = -1, spark.createDataFrame([], SPANS)
    opened = spans.where("last is null")
    added, removed = listed.join(opened, NAMES, "left_anti"), opened.join(listed, NAMES, "left_anti")
    if number >= 0 and added.isEmpty() and removed.isEmpty():
        return spans, number
    if position is None:
        position = snapshots.feed_position(history)
    begin = F.when(F.struct(*NAMES).isin([F.struct(*map(F.lit, t)) for t in with_snapshot]), F.lit(position)) \
        if with_snapshot else F.lit(None)
    gone = removed.select(NAMES).withColumn("gone", F.lit(True))
    ended = (F.col("gone") & F.col("last").isNull())
    now = (spans.join(gone, NAMES, "left")
           .withColumn("last", F.when(ended, F.lit(position).cast("bigint")).otherwise(F.col("last"))).drop("gone")
           .unionByName(added.select(*NAMES, F.coalesce(begin, F.lit(-1)).cast("bigint").alias("first"),
                                     F.lit(None).cast("bigint").alias("last"), F.lit(number + 1).alias("since"))))
    write_batch(now, path, number + 1)
    return spark.read.parquet(path).where(F.col("batch") == number + 1).drop("batch"), number + 1


def _inside(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Feed rows of the records that lie in a span."""
    changes = records.select(topic_server().alias("server"), topic_db().alias("db"), topic_tbl().alias("tbl"),
                             short_op().alias("op"), "seq", "record_key", "before", "after")
    return (changes.join(spans, NAMES)
            .where((F.col("seq") > F.col("first")) & (F.col("last").isNull() | (F.col("seq") <= F.col("last")))))


def _land_snapshot(spark: SparkSession, spans: DataFrame, table: tuple[str, str, str], rows: DataFrame,
                   out: str) -> None:
    """Land a table's snapshot, and deletes for the rows that the feed still has but the snapshot has not."""
    of_table = F.struct(*NAMES) == F.struct(*map(F.lit, table))
    span = spans.where(of_table & F.col("last").isNull() & (F.col("first") >= 0)).first()
    if span is None:
        return
    start = span["first"]
    null = F.lit(None).cast("string")
    landed = rows.select(F.lit("r").alias("op"), "record_key", null.alias("before"), "after")
    if not spans.where(of_table & F.col("last").isNotNull()).isEmpty():
        before = read_followed(spark, out).where(of_table & (F.col("seq") < start))
        last = last_change_per_key(before, ["record_key"], "seq", ["op", "after"]).where("op != 'd'")
        landed = landed.unionByName(last.join(rows, "record_key", "left_anti").select(
            F.lit("d").alias("op"), "record_key", F.col("after").alias("before"), null.alias("after")))
    named = landed.select(*[F.lit(v).alias(n) for n, v in zip(NAMES, table)], "op",
                          F.lit(start).cast("bigint").alias("seq"), "record_key", "before", "after")
    write_batch(named, f"{out}/feed", f"snapshot-{'.'.join(table)}-{start}")
