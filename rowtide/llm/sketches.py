"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted array of the ``size`` smallest different hashes of a text's shingles.
From two sketches follow estimates of resemblance (shingles in both over shingles in either) and
containment (shingles in both over shingles of the first), and from one the number of different
shingles.  The sketch of a text in parts is the merged sketch of its parts.  Everything is built
from SQL functions.

A null text counts as empty.  A text of fewer words than a shingle has one shingle of all
its words; one without a word has the empty sketch, which resembles only other empty ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.words import WORD
from rowtide.operators.common import even_cuts, range_number

SIZE, SHINGLE = 256, 5
# Hashes have 48 bits.
SPAN = 2.0 ** 48
# Documents in order are cut into at most this many ranges for each shuffle partition.
RANGES = 4
FIRST, LAST = -2**63, 2**63 - 1


def sketch(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The sketch of a text (array of bigint)."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)),
                        lambda w: F.xxhash64(w))

    def of(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - shingle, F.lit(0))
        every = F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftrightunsigned(
            F.xxhash64(*[F.get(hashes, i + k) for k in range(shingle)]), 16))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
            F.slice(F.sort_array(F.array_distinct(every)), 1, size))

    # A one-element transform names the array of word hashes, which is then built once.
    return F.transform(F.array(words), of)[0]


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two texts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merged(sketches: DataFrame, by: str, column: str = "sketch", size: int = SIZE) -> DataFrame:
    """One sketch (``by``, ``column``) for all rows with the same ``by``."""
    smallest = Window.partitionBy(by).orderBy("_hash")
    return (sketches.select(by, F.explode(column).alias("_hash")).distinct()
            .withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= size)
            .groupBy(by).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """About how many different shingles a text has; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * SPAN / F.element_at(a, -1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """About how large a part of the shingles in either text is in both (0 to 1)."""
    both = merge(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """About how large a part of the first text's shingles is in the second (0 to 1)."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as text: eight characters for each hash."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 12, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def with_next(docs: DataFrame, key: str, columns: dict[str, Column]) -> DataFrame:
    """``docs`` with the next row's value of some columns, in order of ``key``.

    ``columns`` maps new names to expressions.  The first row follows the last.  Rows are cut into ranges of keys, and the
    first row of each range is also put at the end of the range before, so every
    range is ordered by itself and texts are shuffled once.  Rows without a key come first."""
    at = F.coalesce(F.col(key), F.lit(FIRST))
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = even_cuts(docs.select(at.alias("at")), "at", ranges) or [FIRST]
    own = F.struct(F.col("_range"), F.col("_at").alias("_order"), F.lit(True).alias("_own"))
    end = F.struct(F.when(F.col("_range") > 1, F.col("_range") - 1).otherwise(len(cuts)).alias("_range"),
                   F.lit(LAST).alias("_order"), F.lit(False).alias("_own"))
    first = F.get(F.lit(cuts), F.col("_range") - 1) == F.col("_at")
    placed = (docs.withColumn("_at", at).withColumn("_range", range_number(F.col("_at"), cuts))
              .withColumn("_place", F.explode(F.when(first, F.array(own, end)).otherwise(F.array(own))))
              .drop("_at", "_range").select("*", "_place.*").drop("_place"))
    order = Window.partitionBy("_range").orderBy("_order", F.desc("_own"))
    for name, value in columns.items():
        placed = placed.withColumn(name, F.lead(value).over(order))
    return placed


def compare_with_edit(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Sketches of each text and of an edited copy, whose second half gives way to the beginning of the
    next text in order of ``key``.

    Returns ``key``, ``n_chars``, ``edited_text``, ``sketch``, ``edited_sketch`` and ``next_sketch``."""
    docs = docs.select(key, F.coalesce(text, F.lit("")).alias("_text"))
    placed = with_next(docs, key, {"_next": F.col("_text")})
    half = F.floor(F.length("_text") / 2).cast("int")
    edited = F.concat(F.substr("_text", F.lit(1), F.length("_text") - half),
                      F.substr("_next", F.lit(1), half))
    order = Window.partitionBy("_range").orderBy("_order", F.desc("_own"))
    return (placed.withColumn("edited_text", edited)
            .withColumn("sketch", sketch(F.col("_text")))
            .withColumn("next_sketch", F.lead("sketch").over(order)).where("_own")
            .withColumn("edited_sketch", sketch(F.col("edited_text")))
            .select(key, F.length("_text").cast("bigint").alias("n_chars"), "edited_text",
                    "sketch", "edited_sketch", "next_sketch"))
