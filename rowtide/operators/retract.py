"""Retraction changelogs: upserts and deletes turned into +I, -U, +U and -D
rows by recalling each key's last value.

The state after a message depends only on that message (a value makes the
key present with it, a delete makes it absent), so each message needs only
its predecessor in the key's order.  The predecessor is found without
sending a whole key to one task: rows are cut into buckets of the order
column, the previous row is looked up inside each (key, bucket), and the
first row of a bucket takes the last row of the key's previous non-empty
bucket from a per-bucket summary.  A key with a third of all rows is then
spread over many tasks, and the summary has one row per (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.operators.common import even_cuts, range_number

# Target rows per range of the order column.
ROWS_PER_BUCKET = 1_000_000


def bucket_cuts(df: DataFrame, order: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> list[int]:
    """Cuts over ``order`` giving about ``rows_per_bucket`` rows per bucket, even if all rows
    had one key and came in bursts."""
    return even_cuts(df, order, -(-df.count() // rows_per_bucket))


def previous_row(df: DataFrame, keys: list[str], order: str, carry: list[str],
                 cuts: list[int] | None = None) -> DataFrame:
    """Adds ``_prev``: a struct of ``carry`` from the row before, in ``order``,
    within the same key; null for a key's first row.

    The key columns travel as one struct, which is never null and compares
    null fields as equal, so null keys group like any other key and the
    join back reuses the rows' partitioning on (key, bucket)."""
    if cuts is None:
        cuts = bucket_cuts(df, order)
    bucket = range_number(F.col(order), cuts)
    rows = (df.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
            .withColumn("_bucket", bucket)
            .withColumn("_row", F.struct(*[F.col(c) for c in carry])))

    in_bucket = Window.partitionBy("_key", "_bucket").orderBy(order)
    rows = rows.withColumn("_prev_in_bucket", F.lag("_row").over(in_bucket))

    summary = (rows.groupBy("_key", "_bucket")
               .agg(F.max_by("_row", F.col(order)).alias("_last")))
    by_key = Window.partitionBy("_key").orderBy("_bucket")
    carried = (summary.withColumn("_carry", F.lag("_last").over(by_key))
               .select("_key", "_bucket", "_carry"))

    joined = rows.join(carried, ["_key", "_bucket"], "left")
    return (joined.withColumn("_prev", F.coalesce("_prev_in_bucket", "_carry"))
            .drop("_key", "_bucket", "_row", "_prev_in_bucket", "_carry"))


def retractions(df: DataFrame, keys: list[str], order: str, value: str,
                is_delete: str, cuts: list[int] | None = None) -> DataFrame:
    """Retraction rows (kind, *keys, value, order) from upserts and deletes.

    Per key, in ``order``: a value for an absent key gives +I; a different
    value gives -U(old) then +U(new); an equal value (null equals null)
    gives nothing; a delete of a present key gives -D(old); a delete of an
    absent key gives nothing."""
    with_prev = previous_row(df, keys, order, [value, is_delete], cuts)
    prev_present = F.col("_prev").isNotNull() & ~F.col("_prev")[is_delete]
    old = F.col("_prev")[value]
    new = F.col(value)

    def change(kind: str, v):
        return F.struct(F.lit(kind).alias("kind"), v.cast("string").alias("v"))

    emitted = (
        F.when(F.col(is_delete),
               F.when(prev_present, F.array(change("-D", old))))
         .when(~prev_present, F.array(change("+I", new)))
         .when(~old.eqNullSafe(new), F.array(change("-U", old), change("+U", new)))
    )
    exploded = with_prev.select(*keys, order, F.explode(emitted).alias("_e"))
    return exploded.select(F.col("_e.kind").alias("kind"), *keys,
                           F.col("_e.v").alias(value), order)
