"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in over half the hashes
of the text's word shingles.  Documents link when their fingerprints differ in few
bits.

Pairs within that distance are found without comparing all pairs.  A
fingerprint is cut into 32 segments of two bits, and the number of set bits
in each gives a point with 32 coordinates from 0 to 2.  The Manhattan distance
of two points never exceeds the number of differing bits.  If that distance is
at most d, then of d + 2 groups of coordinates at least two agree fully, so
points meet in a cell of one of the grids that two groups span.  Within a cell, pairs too far apart in
Manhattan distance are dropped, and the rest are verified on all bits.  The fingerprints of a crowded cell
are dealt into blocks, and every two blocks meet in a task of their own.

Null texts and texts without a word have fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import smallest_reachable, spanning_links
from rowtide.llm.words import find_words, mixed, parts
from rowtide.session import ship_by_value

HASH_SEED = 42
# A cell of more fingerprints is dealt into blocks of half as many.
CELL = 8192
# Links of cells that are held before they are reduced to those that connect the same groups.
HELD = 1 << 20


def _fold(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def text_fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit numbers."""
    from xxhash import xxh64_intdigest
    words = find_words(texts)
    counts = np.diff(words.texts)
    sizes = words.ends - words.starts
    data, _ = words.joined(np.ones(len(sizes), bool))
    data = memoryview(_fold(data))
    # Words are followed by one space, but for the last of a text.
    last_of_text = np.zeros(len(sizes), np.int64)
    last_of_text[words.texts[1:][counts > 0] - 1] = 1
    begins = np.append(0, np.cumsum(sizes + 1 - last_of_text))[:-1]
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    owners = np.repeat(np.arange(len(counts)), shingles)
    first = words.texts[owners] + np.arange(len(owners)) - (np.cumsum(shingles) - shingles)[owners]
    last = np.minimum(first + shingle, words.texts[owners + 1]) - 1
    hashes = np.fromiter((xxh64_intdigest(data[a:b], HASH_SEED) for a, b in
                          zip(begins[first].tolist(), (begins[last] + sizes[last]).tolist())),
                         np.uint64, len(first))
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(shingles)
    if len(some):
        at = (np.cumsum(shingles) - shingles)[some]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.int64) & 1, at)
            out[some] |= (2 * ones > shingles[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(text: Column, shingle: int) -> Column:
    """Fingerprint (a signed 64-bit number with the same bits) of a text."""
    ship_by_value(find_words, text_fingerprints)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [text_fingerprints(part, shingle) for part in parts(batch)]
            yield pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "bigint")(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment, every count in two bits of the result."""
    low = np.uint64(0x5555555555555555)
    return prints - ((prints >> np.uint64(1)) & low)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of points in the form of ``segment_counts``.

    Counts 0, 1, 2 become 00, 01, 11, whose differing bits are their distance."""
    return np.bitwise_count(_unary(a) ^ _unary(b))


def _unary(counts: np.ndarray) -> np.ndarray:
    return counts | ((counts >> np.uint64(1)) & np.uint64(0x5555555555555555))


def _groups(number: int) -> list[int]:
    """Masks that share the 32 segments out among ``number`` groups."""
    cuts = [round(32 * i / number) * 2 for i in range(number + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def cells(prints: np.ndarray, distance: int) -> np.ndarray:
    """The grid cells of each fingerprint, one column for each grid."""
    points = segment_counts(prints)
    grids = combinations(_groups(distance + 2), 2)
    return np.stack([mixed((points & np.uint64(a | b)) ^ np.uint64(a * 3 + b * 5 & 2**64 - 1))
                     for a, b in grids], axis=1)


def _cell_links(distance: int):
    """A function for ``mapInArrow`` over rows (cell, print) sorted by cell: links
    between fingerprints that are near, enough to connect every group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            cell = held["cell"].to_numpy()
            whole = int(np.max(np.flatnonzero(cell != cell[-1]), initial=-1)) + 1
            if whole:
                yield from linked(held.slice(0, whole))
                held = held.slice(whole).combine_chunks()
        if held is not None:
            yield from linked(held)

    def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        cell, node = (rows[c].to_numpy() for c in ("cell", "print"))
        prints = node.view(np.uint64)
        points = segment_counts(prints)
        pairs, held = [(np.zeros(0, np.int64),) * 2], 0
        at, step = np.arange(len(cell)), 1
        while len(at):  # every row with the step-th row after it
            at = at[at + step < len(cell)]
            at = at[cell[at] == cell[at + step]]
            near = at[manhattan(points[at], points[at + step]) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
            pairs.append((near, near + step))
            held += len(near)
            if held > HELD + len(cell):
                pairs = [spanning_links(*map(np.concatenate, zip(*pairs)))]
                held = len(pairs[0][0])
            step += 1
        a, b = spanning_links(*map(np.concatenate, zip(*pairs)))
        yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return run


def split_crowded(met: DataFrame, most: int) -> DataFrame:
    """``met`` (cell, print) with every cell of more than ``most`` fingerprints replaced by one cell for
    every two of its blocks, so that any two of its fingerprints still meet."""
    crowded = (met.groupBy("cell").count().where(F.col("count") > most)
               .select("cell", F.ceil(F.col("count") * 2 / most).alias("blocks")))
    own = F.pmod(F.xxhash64("print"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: other != own)
    return (met.join(crowded, "cell", "left")
            .withColumn("cells", F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(F.transform(
                others, lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))))
            .select(F.explode("cells").alias("cell"), "print"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, print, component) for every document: its fingerprint and the smallest key
    that it reaches over links between fingerprints at most ``distance`` bits apart.

    Equal fingerprints are one node, so a large group of copies costs one row in the search.
    Keys are of any type with an order.  Documents with a null key take part and can't name a component; it is
    null where no document of a group has a key."""
    ship_by_value(_cell_links, find_words, spanning_links)
    prints = docs.select(F.col(key).alias("key"),
                         fingerprint(F.col(text), shingle).alias("print")).checkpoint()
    nodes = prints.groupBy("print").agg(F.min("key").alias("least")).checkpoint()

    def grids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = cells(batch.to_numpy(zero_copy_only=False).view(np.uint64), distance).view(np.int64)
            yield pa.ListArray.from_arrays(
                np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    grids.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    met = nodes.select(F.explode(F.arrow_udf(grids, "array<bigint>")("print")).alias("cell"), "print")
    met = split_crowded(met, CELL).repartition("cell").sortWithinPartitions("cell")
    links = met.mapInArrow(_cell_links(distance), "a bigint, b bigint")
    groups = smallest_reachable(links).toDF("print", "group")
    grouped = nodes.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    named = (grouped.join(grouped.groupBy("group").agg(F.min("least").alias("component")), "group")
             .select(F.col("print").alias("_print"), "component"))
    return (prints.join(named, F.col("print") == F.col("_print"))
            .select(F.col("key").alias(key), "print", "component"))
