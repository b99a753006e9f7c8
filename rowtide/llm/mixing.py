"""Mixing sources to target weights.

Every source is cut into blocks of documents in a random but repeatable order.  A source whose
target exceeds its size is passed over several times.  The number of blocks that each
source gives is fixed first; a tree of multivariate hypergeometric draws then
splits these quotas among the output shards: the root holds all blocks, each node
draws without replacement how many blocks of each source go to its left half, and
the leaves are the shards.  A shard takes its next blocks from each source's order and
orders its documents anew, so no global shuffle of texts is needed.

The last block of a source is taken in part, up to the document at which the source comes nearest to its
target.

A mix has one weight per source, so the summary of sources, and of their fixed number of
blocks, has a size that the caller sets; only these summaries reach the driver.
Null and empty texts have size 0 and are taken with their block.  A null source is a source
of its own and comes last.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.words import WORD

# Blocks of each source.
BLOCKS = 256
# Random parts of a shard; as many tasks can work on it.
SHARD_PARTS = 1024
# The largest place in a source's order.
LAST = 2**63 - 1


def word_count(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def target_sizes(sizes: Sequence[float], weights: Sequence[float], most: float) -> np.ndarray:
    """Shares of the total size by weight, none above ``most`` times its source's size.

    What a full source can't take is shared among the others by weight, until none is above."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, left, open_ = np.zeros(len(sizes)), sizes.sum(), np.ones(len(sizes), bool)
    while open_.any():
        share = np.where(open_, left * weights / weights[open_].sum(), 0)
        full = open_ & (share > most * sizes)
        if not full.any():
            return np.where(open_, share, targets)
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        open_ &= ~full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard (one row per shard).

    Shards get equal numbers of blocks, to within one."""
    rng = np.random.default_rng(seed)

    def split(held: np.ndarray, number: int) -> list[np.ndarray]:
        if number == 1:
            return [held]
        left = number // 2
        draws = int(held.sum()) * left // number
        taken = np.zeros_like(held)
        rest, wanted = int(held.sum()), draws
        for s, blocks in enumerate(held.tolist()):  # one source after the other, given those before
            rest -= blocks
            taken[s] = rng.hypergeometric(blocks, rest, wanted) if wanted and blocks + rest else 0
            wanted -= int(taken[s])
        return split(taken, left) + split(held - taken, number - left)

    return np.stack(split(quotas.astype(np.int64), shards))


def draw(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
         shards: int = 64, seed: int = 17, blocks: int = BLOCKS, key: str = "doc_id",
         text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with the draw of each document:

    * ``mix_size``, ``mix_source_size``: words of the document and of its source;
    * ``mix_target``: words wanted from its source;
    * ``mix_shards``: the output shard of each use of the document; empty if it isn't taken.

    Sources take the weights in order of their names by code point, starting over after the last
    weight.  Columns of these names that ``docs`` already has are replaced."""
    def placed(size: Column) -> DataFrame:
        return (docs.withColumn("mix_size", size)
                .withColumn("_place", F.xxhash64(F.lit(seed), F.col(key)))
                .withColumn("_block", F.pmod("_place", F.lit(blocks)).cast("int"))
                .withColumn("_null", F.col(source).isNull())
                .withColumn("_name", F.coalesce(source, F.lit(""))))

    sized = placed(word_count(F.col(text)))
    narrow = sized.select("_null", "_name", "_block", "_place", "mix_size").checkpoint()
    summary = narrow.groupBy("_null", "_name", "_block").agg(F.sum("mix_size")).collect()
    names = sorted({(r[0], r[1]) for r in summary}, key=lambda n: (n[0], n[1].encode("utf-32-be")))
    number = {name: i for i, name in enumerate(names)}
    words = np.zeros((len(names), blocks), dtype=np.int64)
    for null, name, block, size in summary:
        words[number[null, name], block] = size
    sizes = words.sum(axis=1)
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(names))], most)

    # Whole passes first, then whole blocks, then a part of the next block.
    passes = np.floor(targets / np.maximum(sizes, 1)).astype(int)
    rest = np.where(passes >= most, -1, targets - passes * sizes)
    upto = np.cumsum(words, axis=1)
    whole = np.minimum((upto <= rest[:, None]).sum(axis=1), blocks - 1)
    part = rest - (upto - words)[np.arange(len(names)), whole]
    cuts = _cuts(narrow, [(*name, int(b), float(left)) for name, b, left in zip(names, whole, part)])
    quotas = np.where(rest < 0, passes * blocks, passes * blocks + whole + 1)
    given = split_quotas(quotas, shards, seed)
    plan = []
    for s, name in enumerate(names):
        dealt = np.random.default_rng([seed, s]).permutation(np.repeat(np.arange(shards), given[:, s]))
        for b in range(blocks):
            uses = dealt[b::blocks].tolist()
            last = cuts.get(name) if b == whole[s] and rest[s] >= 0 else LAST
            plan.append((*name, b, int(sizes[s]), float(targets[s]), uses, last))
    # One row for each source and block, so its size is known here.
    plan = docs.sparkSession.createDataFrame(
        plan, "_null boolean, _name string, _block int, mix_source_size bigint, mix_target double, "
              "_uses array<int>, _last bigint")
    # Documents after the cut of the block that is taken in part lack its last use.
    taken = F.when(F.coalesce(F.col("_place") <= F.col("_last"), F.lit(False)), F.col("_uses")) \
        .otherwise(F.slice("_uses", 1, F.greatest(F.size("_uses") - 1, F.lit(0))))
    return (sized.drop("mix_source_size", "mix_target", "mix_shards")
            .join(F.broadcast(plan), ["_null", "_name", "_block"]).withColumn("mix_shards", taken)
            .drop("_null", "_name", "_block", "_place", "_uses", "_last"))


def _cuts(narrow: DataFrame, parts: list[tuple]) -> dict[tuple[bool, str], int]:
    """The last place taken from the one block of each source that is taken in part."""
    parts = narrow.sparkSession.createDataFrame(
        parts, "_null boolean, _name string, _block int, _left double")
    so_far = Window.partitionBy("_null", "_name").orderBy("_place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ended = (narrow.join(F.broadcast(parts), ["_null", "_name", "_block"])
             .groupBy("_null", "_name", "_place", "_left").agg(F.sum("mix_size").alias("size"))
             .withColumn("upto", F.sum("size").over(so_far))
             .where(F.col("upto") - F.col("size") / 2 <= F.col("_left")))
    return {(r[0], r[1]): r[2] for r in ended.groupBy("_null", "_name").agg(F.max("_place")).collect()}


def deal(drawn: DataFrame, seed: int = 17, key: str = "doc_id") -> DataFrame:
    """The mixed corpus: one row for each use of a document, its shard in ``mix_shard``.

    Every shard is dealt in random parts, so a large one is spread over many partitions, each in an order of
    its own."""
    place = F.xxhash64(F.lit(seed + 1), F.col(key), "_use")
    return (drawn.select("*", F.posexplode("mix_shards").alias("_use", "mix_shard"))
            .repartition("mix_shard", F.pmod(place, F.lit(SHARD_PARTS)))
            .sortWithinPartitions("mix_shard", place).drop("_use", "mix_shards"))
