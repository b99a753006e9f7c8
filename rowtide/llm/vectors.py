"""Near-duplicate vectors by NN-descent.

Equal vectors are one node.  Every node gets a list of its nearest nodes: first from
chunks of vectors that random hyperplanes put side by side, then round by round from the neighbours of its
neighbours, until rounds find no more links at the threshold.  Nodes that are close enough link.

A list whose entries all link is full and may lack others.  Full lists are made longer, and searched on, until
their last entries no longer link.  Nodes with more links than the longest list holds are gathered around leaders from
their lists.  The angle between two leaders then tells for most pairs of such groups that all of their
members link, or none; only the members of the other pairs are compared.

The recall is audited against brute force on a fixed number of nodes, as the mean over nodes with few, some and many
links apart, of which the lowest counts: crowded groups can't hide the loss of small ones.  While it is below the wanted
recall, the search starts again with more random chunks.

Vectors that are null, zero or empty, or have a null or non-finite component, link with
nothing.  Vectors of different length don't link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.components import smallest_reachable, spanning_links
from rowtide.session import ship_by_value

CHUNK = 256
# Nodes in a block, about; two blocks are compared at once.
BLOCK = 1024
AUDITED = 1000
WANTED_RECALL = 0.95
ATTEMPTS = 4
# Length of lists that were full.
LONGEST = 128
# Rounds go on while they find this many times the links of the round before.
GAIN = 1.01
# Rounding errors of angles are far smaller.
MARGIN = 1e-6
PAIRS = "node bigint, other bigint, cosine double"


def unit(vectors: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of length one, padded with zeros, and their numbers of components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks() if vectors.num_chunks != 1 else vectors.chunk(0)
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    values = np.asarray(vectors.flatten(), np.float64)
    out = np.zeros((len(sizes), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)
    return out / np.linalg.norm(out, axis=1, keepdims=True), sizes


def cosines(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """All cosines of two groups of vectors; -2 where the lengths differ."""
    width = min(a[0].shape[1], b[0].shape[1])
    return np.where(a[1][:, None] == b[1], a[0][:, :width] @ b[0][:, :width].T, -2.0)


def _best(node: np.ndarray, near: np.ndarray, number: int, bar: np.ndarray) -> pa.Table:
    """For each row of the square ``near``, its largest ``number`` entries above the row's ``bar``."""
    np.fill_diagonal(near, -2)
    number = min(number, len(node))
    at = np.argpartition(-near, number - 1, axis=1)[:, :number]
    found = np.take_along_axis(near, at, axis=1)
    i, j = np.nonzero((found > bar[:, None]) & (node[at] != node[:, None]))
    return pa.table({"node": node[i], "other": node[at[i, j]], "cosine": found[i, j]})


def _first_pairs(nodes: DataFrame, threshold: float, length: int, tables: int, seed: int) -> DataFrame:
    """Neighbours among vectors on the same side of random hyperplanes: the nearest, and more
    of them for nodes with many links."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, _ = unit(batch.column(1))
            for t in range(tables):
                planes = np.random.default_rng([seed, t]).standard_normal((points.shape[1], 32))
                code = ((points @ planes > 0) << np.arange(32)[::-1]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(code), t)), pa.array(code), *batch.columns],
                    ["part", "code", "node", "vector"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                rows = batch.slice(at, CHUNK)
                points = unit(rows.column(3))
                node = rows.column(2).to_numpy()
                near = cosines(points, points)
                yield from _best(node, near, length, np.full(len(node), -1.0)).to_batches()
                yield from _best(node, near, LONGEST, np.full(len(node), threshold - MARGIN)).to_batches()

    kind = nodes.schema["vector"].dataType.simpleString()
    sides = nodes.select("node", "vector").mapInArrow(
        coded, f"part bigint, code bigint, node bigint, vector {kind}")
    # Ranges of (part, code) are even however many vectors lie on one side.
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sides.repartitionByRange(partitions, "part", "code", "node")
            .sortWithinPartitions("part", "code", "node").mapInArrow(compared, PAIRS))


def _lists(pairs: DataFrame, length: int) -> DataFrame:
    """The ``length`` nearest others of each node, best first."""
    entries = F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False)
    return pairs.groupBy("node").agg(F.slice(entries, 1, length).alias("near"))


def _entries(lists: DataFrame) -> DataFrame:
    return lists.select("node", F.explode("near").alias("n")).select("node", "n.other", "n.cosine")


def _parts(pairs: DataFrame) -> DataFrame:
    """(part, other) for distinct pairs (node, other): any two others of a node meet in a part, and a
    part has at most two blocks, however many others a node has."""
    large = (pairs.groupBy("node").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .where("blocks > 1"))
    mine = F.pmod(F.xxhash64("other"), F.col("blocks")).cast("int")
    partners = F.when(F.col("blocks") > 1, F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("mine")))
    return (pairs.join(large, "node", "left").withColumn("mine", F.coalesce(mine, F.lit(0)))
            .withColumn("with", F.explode(F.coalesce(partners, F.array(F.lit(0)))))
            # One column, so that the parts of a node don't stay in the task of the node.
            .select(F.struct("node", F.least("mine", "with").alias("i"), F.greatest("mine", "with").alias("j"))
                    .alias("part"), "other"))


def _round(nodes: DataFrame, lists: DataFrame, length: int) -> DataFrame:
    """Pairs of neighbours of one node that are nearer to each other than their lists' last entries."""
    def compared(rows: pa.Table) -> pa.Table:
        points = unit(rows["vector"])
        return _best(rows["other"].to_numpy(), cosines(points, points), length, rows["bar"].to_numpy())

    entries = _entries(lists).select("node", "other")
    both = entries.unionByName(entries.select(F.col("other").alias("node"), F.col("node").alias("other")))
    bars = lists.select(F.col("node").alias("other"), F.when(
        F.size("near") < length, -1.0).otherwise(F.element_at("near", -1)["cosine"]).alias("bar"))
    members = nodes.select(F.col("node").alias("other"), "vector").join(bars, "other")
    return _parts(both.distinct()).join(members, "other").groupBy("part").applyInArrow(compared, PAIRS)


def _search(nodes: DataFrame, first: DataFrame, threshold: float, length: int) -> DataFrame:
    """The neighbour lists when rounds find hardly any more links, starting from the pairs ``first``."""
    lists, links = _lists(first, length).checkpoint(), 0
    while (now := _entries(lists).where(F.col("cosine") >= threshold).count()) > links * GAIN:
        links = now
        lists = _lists(_entries(lists).unionByName(_round(nodes, lists, length)), length).checkpoint()
    return lists


def _full(lists: DataFrame, length: int, threshold: float) -> DataFrame:
    return lists.where((F.size("near") >= length) & (F.element_at("near", -1)["cosine"] >= threshold))


def _enlarged(nodes: DataFrame, lists: DataFrame, first: DataFrame, threshold: float,
              length: int) -> tuple[DataFrame, DataFrame]:
    """The lists with full ones made longer, and those that are still full at the longest.

    Longer lists start from the ``first`` pairs again, which also lead to groups that the short ones had no room for."""
    full = _full(lists, length, threshold).select("node").checkpoint()
    if full.isEmpty():
        return lists, lists.limit(0)
    short = _entries(lists).join(full, "node", "left_semi")
    longer = _search(nodes, short.unionByName(first.join(full, "node", "left_semi")), threshold, LONGEST)
    return lists.join(full, "node", "left_anti").unionByName(longer), _full(longer, LONGEST, threshold)


def _crowded_links(nodes: DataFrame, full: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Links among the nodes of ``full``: how many each has, copies included, as (node, links), and
    enough of them to connect every group, as (node, other)."""
    # The leader is the listed node with the smallest hash, so neighbours mostly have the same one.
    entry = lambda other, cosine: F.struct(F.xxhash64(other).alias("hash"), other.alias("leader"), cosine.alias("cosine"))
    own = F.array(entry(F.col("node"), F.lit(1.0)))
    least = F.array_min(F.concat(own, F.transform("near", lambda n: entry(n["other"], n["cosine"]))))
    members = (full.select("node", least.alias("least")).join(nodes, "node")
               .select("node", "copies", "vector", "least.leader", F.acos(F.least("least.cosine", F.lit(1.0))).alias("angle"))
               .checkpoint())
    groups = (members.groupBy("leader").agg(F.max("angle").alias("radius"), F.sum("copies").alias("copies"), F.count("*").alias("size"))
              .join(nodes.select(F.col("node").alias("leader"), "vector"), "leader").checkpoint())
    pairs = _group_pairs(groups, threshold).checkpoint()
    both = pairs.select("a", "b", "whole").union(pairs.where("a != b").select("b", "a", "whole"))
    sizes = groups.select(F.col("leader").alias("b"), "copies", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    whole = (both.where("whole").join(sizes, "b").groupBy(F.col("a").alias("leader"))
             .agg(F.sum("copies").alias("links"), F.max(F.col("a") == F.col("b")).alias("own")))
    counts = members.join(whole, "leader").select(
        "node", (F.col("links") - F.when(F.col("own"), F.col("copies")).otherwise(0)).alias("links"))
    # Members of the other pairs meet block by block.
    blocks = sizes.select(F.col("b").alias("leader"), "blocks")
    some = (pairs.where("NOT whole").select("a", "b").join(blocks.toDF("a", "a_blocks"), "a").join(blocks.toDF("b", "b_blocks"), "b"))
    rows = members.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).drop("blocks", "angle")
    sides = [some.select(F.struct("a", "b").alias("pair"), F.col(own_side).alias("leader"), F.lit(own_side == "a").alias("first"),
                         F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias("with"))
             for own_side, other in (("a", "b"), ("b", "a"))]
    met = (sides[0].union(sides[1]).join(rows, "leader")
           .withColumn("i", F.when(F.col("first"), F.col("block")).otherwise(F.col("with")))
           .withColumn("j", F.when(F.col("first"), F.col("with")).otherwise(F.col("block"))))

    def compared(table: pa.Table) -> pa.Table:
        node, copies, first = (table[c].to_numpy() for c in ("node", "copies", "first"))
        points, sizes = unit(table["vector"])
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
        near = cosines((points[a], sizes[a]), (points[b], sizes[b])) >= threshold
        near &= node[a][:, None] != node[b]
        u, v = spanning_links(*(side[at] for side, at in zip((a, b), np.nonzero(near))))
        same = table["pair"][0].as_py()
        # Within one group both sides hold all members, so one side's counts are enough.
        other = copies[a] @ near if same["a"] != same["b"] else np.zeros(len(b), int)
        return pa.table({"node": np.concatenate([node[a], node[b], node[u]]), "other": np.concatenate([node[a], node[b], node[v]]),
                         "links": np.concatenate([near @ copies[b], other, np.zeros(len(u), int)])})

    found = (met.select("pair", "i", "j", "first", "node", "copies", "vector").groupBy("pair", "i", "j")
             .applyInArrow(compared, "node bigint, other bigint, links bigint").checkpoint())
    edges = (members.select("node", F.col("leader").alias("other")).union(pairs.where("whole").select("a", "b"))
             .union(found.select("node", "other")))
    return counts.unionByName(found.select("node", "links")), edges


def _group_pairs(groups: DataFrame, threshold: float) -> DataFrame:
    """(a, b, whole) for pairs of groups, a <= b, whose members may link; all of them do if ``whole``.

    Leaders are compared block by block; there is one for many crowded nodes."""
    number = -(-groups.count() // BLOCK) or 1
    block = F.pmod(F.xxhash64("leader"), F.lit(number)).cast("int")
    dealt = groups.select("leader", "radius", "vector", block.alias("own")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.lit(number - 1)))).select(
        F.struct(F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")).alias("part"), "leader", "radius", "vector", "own")

    def compared(table: pa.Table) -> pa.Table:
        leader, radius, own = (table[c].to_numpy() for c in ("leader", "radius", "own"))
        part = table["part"][0].as_py()
        points, sizes = unit(table["vector"])
        a, b = np.flatnonzero(own == part["i"]), np.flatnonzero(own == part["j"])
        angle = np.arccos(np.clip(cosines((points[a], sizes[a]), (points[b], sizes[b])), -1, 1))
        angle[leader[a][:, None] == leader[b]] = 0
        reach, limit = radius[a][:, None] + radius[b], np.arccos(threshold)
        i, j = np.nonzero((angle - reach <= limit + MARGIN)
                          & ((leader[a][:, None] <= leader[b]) | (part["i"] != part["j"])))
        low, high = np.minimum(leader[a[i]], leader[b[j]]), np.maximum(leader[a[i]], leader[b[j]])
        return pa.table({"a": low, "b": high, "whole": (angle + reach)[i, j] <= limit - MARGIN})

    return dealt.groupBy("part").applyInArrow(compared, "a bigint, b bigint, whole boolean")


def _audit(nodes: DataFrame, counts: DataFrame, threshold: float) -> float:
    """The part of the links of some nodes, found by brute force, that ``counts`` has."""
    asked = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).select("node", "vector").toArrow()
    if not len(asked):
        return 1.0
    queries = unit(asked["vector"])
    names = asked["node"].to_numpy()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = cosines(queries, unit(batch.column(1))) >= threshold
            near &= names[:, None] != batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(near @ batch.column(2).to_numpy())], ["node", "true_links"])

    true = (nodes.select("node", "vector", "copies").mapInArrow(counted, "node bigint, true_links bigint")
            .groupBy("node").agg(F.sum("true_links").alias("true_links")).where("true_links > 0"))
    share = F.least(F.coalesce("links", F.lit(0)), "true_links") / F.col("true_links")
    # Nodes with few, some and many links are judged apart.
    kind = F.when(F.col("true_links") < 8, 0).when(F.col("true_links") < LONGEST, 1).otherwise(2)
    found = (true.join(counts, "node", "left").groupBy(kind.alias("kind")).agg(F.avg(share).alias("recall"))
             .agg(F.min("recall")).first()[0])
    return 1.0 if found is None else found


def near_vectors(rows: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding",
                 length: int = 8, tables: int = 8, seed: int = 11) -> DataFrame:
    """(key, n_links, component, recall) for every row: how many other rows have a cosine of at least
    ``threshold`` with it, the smallest key it reaches over such links, and the audited recall."""
    ship_by_value(near_vectors, spanning_links)
    values = F.col(vector)
    sound = F.coalesce(F.size(values) > 0, F.lit(False)) & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        values, lambda x: x != 0)
    rows = rows.select(F.col(key).alias("key"), values.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"),
                       F.xxhash64(values).alias("d1"), F.xxhash64(F.lit(1), values).alias("d2"))
    nodes = (rows.where(F.col("sound") & F.col("key").isNotNull()).groupBy("d1", "d2").agg(
        F.min("key").alias("node"), F.first("vector").alias("vector"), F.count("*").alias("copies"))
        .checkpoint())
    for attempt in range(ATTEMPTS):
        first = _first_pairs(nodes, threshold, length, tables << attempt, seed + attempt).checkpoint()
        lists, full = _enlarged(nodes, _search(nodes, first, threshold, length), first, threshold, length)
        links = _entries(lists).where(F.col("cosine") >= threshold)
        links = links.select("node", "other").unionByName(
            links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct()
        among, edges = _crowded_links(nodes, full, threshold)
        groups = smallest_reachable(links.unionByName(edges.toDF("node", "other")).toDF("a", "b"))
        # Links between two crowded nodes are counted already.
        crowded = full.select("node", F.lit(True).alias("crowded"))
        listed = (links.join(crowded, "node", "left").join(crowded.toDF("other", "other_crowded"), "other", "left")
                  .where("crowded IS NULL OR other_crowded IS NULL")
                  .join(nodes.select(F.col("node").alias("other"), "copies"), "other")
                  .select("node", F.col("copies").alias("links")))
        counts = listed.unionByName(among).groupBy("node").agg(F.sum("links").alias("links")).checkpoint()
        recall = _audit(nodes, counts, threshold)
        if recall >= WANTED_RECALL:
            break
    named = (nodes.select("d1", "d2", "node", "copies").join(counts, "node", "left").join(groups, "node", "left")
             .select("d1", "d2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component"), F.lit(True).alias("sound")))
    return (rows.drop("vector").join(named, ["d1", "d2", "sound"], "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "key").alias("component"), F.lit(recall).alias("recall")))
