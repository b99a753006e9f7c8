"""Repair of chat conversations whose turns are lost, repeated, cut off or out of turn.

A sound conversation is empty or has an optional system turn followed by pairs of a user and an
assistant turn.  Every row gets one symbol for its role and its first fault, so a conversation becomes a
short *signature*, and the cheapest repair depends on the signature alone:

=======  ====  ==========================================================================
edit     cost  effect
=======  ====  ==========================================================================
Keep     0     the row stays
Rerole   2     the row becomes a user or assistant turn
Delete   3     the row goes; required for blank and duplicate rows
Insert   2     an empty user or assistant turn is put in
=======  ====  ==========================================================================

A truncated row that stays adds 1.  All different signatures are merged from their ends into an automaton
that shares equal suffixes; the cost to go and the best next edits are computed once for every node and grammar
state, however many conversations pass through it.

Rows of one conversation are ordered by turn (null turns first), then by role and text.  Null roles and texts
count as empty.  A role's first character decides; a row whose role is empty or begins with another letter than s, u or
a is never kept as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import ship_by_value

BLANKS = " \t\n\x0b\x0c\r"
# Symbols of a signature: the role's initial, upper case if truncated, a dot for any other role
# (a comma if truncated) and a minus for a row that must be deleted.
SYMBOLS = "suaSUA.,-"
# Grammar states: nothing so far, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant turn leads to, where only one of the two is allowed.
NEXT = np.array([USER, USER, ASSISTANT, USER])
NEVER = 1 << 40  # above any cost
# Symbols of a long conversation are joined in blocks, then the blocks.
BLOCK_ROWS = 65536
# Signatures with equal endings of this length meet in one task.
ENDING = 6


def repair(rows: DataFrame) -> DataFrame:
    """Faults of every conversation in ``rows`` (conv_id, turn, role, text) and its cheapest repair.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit): missing turn numbers, rows by
    their first fault, neighbours whose roles may not follow each other, and the cost and the initials
    of the cheapest edits in order (of equally cheap ones, the first in ASCII order).  A conversation without
    rows has no row here."""
    signed = _signatures(rows)
    fixes = _cheapest(signed.select("signature").distinct())
    return (signed.join(fixes, "signature")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that the audits of ``repairs`` leave or put in.

    All turns of a conversation stand in one partition and in order.  They pass through one at a
    time, so a long conversation takes time but no memory."""
    ship_by_value(_apply_audits)
    turns = _ordered(rows).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", "text")
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("bigint").alias("turn"),
                            F.lit("").alias("role"), F.lit("").alias("digest"), F.col("audit").alias("text"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return (audits.unionByName(turns).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "role", "digest")
            .select("conv_id", "kind", "role", "text")
            .mapInArrow(_apply_audits, f"conv_id {kind}, place bigint, role string, text string"))


def _ordered(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                       F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("digest"), text.alias("text"))


def _signatures(rows: DataFrame) -> DataFrame:
    """One row per conversation with its fault counts and signature.  Texts stay where they are:
    one shuffle of digests and flags by conversation serves all windows and sums."""
    ending = F.rtrim("text", F.lit(BLANKS))
    narrow = _ordered(rows).select(
        "conv_id", "turn", "role", "digest", (ending == "").alias("is_blank"),
        (~F.right(ending, F.lit(1)).isin(".", "!", "?")).alias("is_cut")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "digest", "copy")
    initial = F.left("role", F.lit(1))
    placed = (narrow.withColumn("copy", F.row_number().over(copies))
              .withColumn("initial", initial)
              .select("*", F.row_number().over(order).alias("place"),
                      F.lag("initial").over(order).alias("previous"), F.lag("turn").over(order).alias("last_turn")))
    fault = (F.when(F.col("is_blank"), "blank").when(F.col("copy") > 1, "duplicate")
             .when(F.col("is_cut"), "truncated").otherwise(""))
    parts = (placed.withColumn("fault", fault).withColumn("symbol", _symbol())
             .groupBy("conv_id", F.floor(F.col("place") / BLOCK_ROWS).alias("block"))
             .agg(F.min("turn").alias("low"), F.max("turn").alias("high"),
                  F.count_if(F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("last_turn"))).alias("turns"),
                  *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
                  F.count_if(F.col("previous").isNotNull()
                             & ~F.concat("previous", "initial").isin("su", "ua", "au")).alias("illegal"),
                  _joined("place", "symbol").alias("signature")))
    return (parts.groupBy("conv_id")
            .agg(F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).cast("bigint").alias("gaps"),
                 *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")],
                 _joined("block", "signature").alias("signature")))


def _symbol() -> Column:
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(".")
    return (F.when(F.col("fault").isin("blank", "duplicate"), "-")
            .when(F.col("fault") == "truncated", F.translate(role, "sua.", "SUA,")).otherwise(role))


def _joined(order: str, text: str) -> Column:
    """The texts of a group, joined in ``order``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda x: x[text]), "")


def _cheapest(signatures: DataFrame) -> DataFrame:
    """Cost and audit of every signature.  Equal endings meet in one task, where they share their nodes."""
    ship_by_value(_repair_batches)
    return (signatures.repartition(F.right("signature", F.lit(ENDING)))
            .mapInArrow(_repair_batches, "signature string, cost bigint, audit string"))


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(0).to_pylist()
        # Longer signatures first, so that those still running at a level come first.
        texts.sort(key=len, reverse=True)
        cost, audits = cheapest_repairs([t.encode() for t in texts]) if texts else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), pa.array(cost, pa.int64()),
                                          pa.array(audits, pa.string())], ["signature", "cost", "audit"])


def cheapest_repairs(signatures: list[bytes]) -> tuple[np.ndarray, list[str]]:
    """Cost and audit of each signature; the longest must come first.

    Level k of the automaton holds the different suffixes of k symbols.  A node is its first symbol and the node
    of the rest, so equal suffixes are one node."""
    sizes = np.array([len(s) for s in signatures])
    code = np.zeros(256, np.int64)
    code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
    ends = np.cumsum(sizes)
    symbols = code[np.frombuffer(b"".join(signatures), np.uint8)]
    costs, piece = _end_of_rows()
    last_piece, levels, node = piece, [], np.zeros(len(sizes), np.int64)
    for k in range(1, int(sizes[0]) + 1):
        alive = int(np.searchsorted(-sizes, -k, side="right"))
        keys, node = np.unique(node[:alive] * len(SYMBOLS) + symbols[ends[:alive] - k], return_inverse=True)
        # Shorter signatures end here, so their first node is at their own level.
        costs, piece, state = _before_row(keys % len(SYMBOLS), costs[keys // len(SYMBOLS)])
        levels.append((node, piece, state, costs[:, START]))
    cost = np.zeros(len(sizes), np.int64)
    state, written = np.full(len(sizes), START), [[] for _ in signatures]
    for k in range(len(levels), 0, -1):
        node, piece, after, total = levels[k - 1]
        begin = np.flatnonzero(sizes[:len(node)] == k)
        cost[begin] = total[node[begin]]
        now = state[:len(node)]
        for texts, p in zip(written, piece[node, now].tolist()):
            texts.append(PIECES[p])
        state[:len(node)] = after[node, now]
    return cost, ["".join(texts) + PIECES[p] for texts, p in zip(written, last_piece[0, state].tolist())]


# What is written for a row: up to three inserted turns, then the edit of the row (none at the end).
PIECES = ["I" * inserts + edit for inserts in range(4) for edit in ("D", "K", "R", "")]


def _end_of_rows() -> tuple[np.ndarray, np.ndarray]:
    """Cost to go and piece for each state when no row is left."""
    inserts = np.array([0, 2, 1, 0])
    return 2 * inserts[None], inserts[None] * 4 + 3


def _before_row(symbol: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost to go, piece and next state for nodes that begin with ``symbol``; ``after`` holds
    the costs to go of the rest by state."""
    # An edit's value is its cost times four plus its place in ASCII order: D, I, K, R.
    states = np.arange(4)
    cut = np.isin(symbol, [3, 4, 5, 7]).astype(np.int64)[:, None]
    stays = (symbol != 8)[:, None]
    role = np.where(symbol < 6, symbol % 3, 3)[:, None]
    kept = np.where(role == 0, SYSTEM, np.where(role == 1, USER, ASSISTANT))
    fits = stays & np.where(role == 0, states == START, (role < 3) & (NEXT[states] == kept))
    keep = np.where(fits, np.take_along_axis(after, np.broadcast_to(kept, after.shape), 1) + cut, NEVER)
    rerole = np.where(stays, after[:, NEXT] + 2 + cut, NEVER)
    choices = np.stack([(after + 3) * 4, keep * 4 + 2, rerole * 4 + 3])
    edit = choices.argmin(0)
    best = choices.min(0)
    follow = np.where(edit == 0, states, np.where(edit == 1, kept, NEXT[states]))
    cost = best // 4
    for _ in range(3):
        cost = np.minimum(cost, cost[:, NEXT] + 2)
    inserts = (cost[:, NEXT] + 2) * 4 + 1 < best
    count = np.zeros_like(best)
    for _ in range(3):
        # A state that inserts first goes on like the next state.
        count = np.where(inserts, count[:, NEXT] + 1, 0)
        edit, follow = np.where(inserts, edit[:, NEXT], edit), np.where(inserts, follow[:, NEXT], follow)
    return cost, count * 4 + edit, follow


def _apply_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order, each conversation's audit before its turns."""
    audit, at, place, first = "", 0, 0, ""
    held, last = None, None  # the conversation whose audit is being followed, and the type of its id
    out: list[tuple] = []

    def put(role: str | None, text: str) -> None:
        # A system turn can only come first; from then on user and assistant take turns.
        nonlocal place, first
        if role is None:
            role = "assistant" if (place - (first == "s")) % 2 else "user"
        if place == 0:
            first = role[:1]
        out.append((held, place, role, text))
        place += 1

    def insert() -> None:
        nonlocal at
        while at < len(audit) and audit[at] == "I":
            put(None, "")
            at += 1

    for batch in batches:
        last = batch.schema.field(0).type
        for conv, kind, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if kind == 0:
                insert()
                held, audit, at, place, first = conv, text, 0, 0, ""
                continue
            insert()
            edit = audit[at]
            at += 1
            if edit != "D":
                put(role if edit == "K" else None, text)
        yield _turn_batch(out, last)
        out.clear()
    if last is not None:
        insert()
        yield _turn_batch(out, last)


def _turn_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()))],
                                      ["conv_id", "place", "role", "text"])
