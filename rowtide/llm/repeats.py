"""Passages that repeat exactly anywhere in a corpus.

Every window of ``window`` words whose words also stand somewhere else, in another text or the same one,
is a repeat, and the words it covers can be removed.

A window of 2b - 1 words always holds one whole block of b words that begins at a multiple of b.  So the
non-overlapping blocks of all texts are indexed, and every rolling run of b words probes the index.  Only
around blocks that occur more than once are windows extended to full length and
compared.  Overlapping repeats join into maximal ones.

Texts are dealt into groups by their key.  A group sends each slot of the hash range its own
hashes, sorted and without repetitions, and gets one bit back for each.  A passage in a third of all
texts therefore costs a slot one hash for each group, not one for each text.

A null text has no words.  A text shorter than a window has no repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import Words, find_words, mixed
from rowtide.session import ship_by_value

# A group of texts has about this many bytes, and a slot about this many hashes.  Every group
# sends every slot one row, so slots are large.
GROUP_BYTES, SLOT_HASHES = 4 << 20, 4_000_000
MULTIPLIER = np.array([0x9E3779B97F4A7C15], np.uint64)
SENT = "slot bigint, grp bigint, step int, hashes binary, asked binary"
ANSWERED = "grp bigint, step int, slot bigint, hits binary"


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    out, done = np.zeros(len(words) - size + 1, np.uint64), 0
    power, run = MULTIPLIER, words  # run: the hash of 1, 2, 4, ... words from each position
    for bit in range(size.bit_length()):
        width = 1 << bit
        if size & width:
            out = out * power + run[done:done + len(out)]
            done += width
        run = run[:-width] * power + run[width:] if len(run) > width else run[:0]
        power = power * power
    return mixed(out)


class Passages:
    """The words of a group of texts and the hashes of their runs."""

    def __init__(self, texts: pa.ChunkedArray, window: int, slots: int):
        self.words: Words = find_words(pa.concat_arrays(texts.chunks) if texts.num_chunks
                                       else pa.array([], pa.string()))
        self.window, self.block, self.slots = window, (window + 1) // 2, slots
        self.hashes = self.words.hashes(1)
        begins, counts = self.words.texts[:-1], np.diff(self.words.texts)
        self.place = np.arange(len(self.hashes)) - np.repeat(begins, counts)
        self.left = np.repeat(counts, counts) - self.place

    def blocks(self) -> Question:
        """All rolling runs of a block's length, asking for those that are blocks."""
        at = np.flatnonzero(self.left >= self.block)
        return Question(at, window_hashes(self.hashes, self.block)[at],
                        self.place[at] % self.block == 0, self.slots, np.dtype("<u4"))

    def windows(self, blocks: np.ndarray) -> Question:
        """Windows around the repeated blocks that begin at ``blocks``, asking for all of them."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, blocks - np.minimum(self.place[blocks], self.block - 1), 1)
        np.add.at(change, blocks + 1, -1)
        at = np.flatnonzero((np.cumsum(change)[:-1] > 0) & (self.left >= self.window))
        return Question(at, window_hashes(self.hashes, self.window)[at], np.ones(len(at), bool),
                        self.slots, np.dtype("<u8"))

    def covered(self, windows: np.ndarray) -> np.ndarray:
        """Whether each word lies in one of the windows that begin at ``windows``."""
        change = np.zeros(len(self.hashes) + 1, np.int64)
        np.add.at(change, windows, 1)
        np.add.at(change, windows + self.window, -1)
        return np.cumsum(change)[:-1] > 0


class Question:
    """Which of the runs of words that begin at ``at`` stand anywhere else?

    A hash's upper half picks the slot that answers for it; ``kind`` is how much of the hash is sent."""

    def __init__(self, at: np.ndarray, hashes: np.ndarray, asked: np.ndarray, slots: int, kind: np.dtype):
        self.at, self.wanted = at, asked
        self.unique, self.inverse, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)
        self.asked = np.zeros(len(self.unique), bool)
        self.asked[self.inverse[asked]] = True
        slot = ((self.unique >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)
        self.slot, first = np.unique(slot, return_index=True)
        self.bounds, self.kind = np.append(first, len(slot)), kind

    def rows(self, group: int, step: int) -> pa.Table:
        parts = list(zip(self.bounds, self.bounds[1:]))
        sent = self.unique.astype(self.kind)
        return pa.table({
            "slot": pa.array(self.slot.astype(np.int64)), "grp": pa.array([group] * len(parts), pa.int64()),
            "step": pa.array([step] * len(parts), pa.int32()),
            "hashes": pa.array([sent[a:b].tobytes() for a, b in parts], pa.binary()),
            "asked": pa.array([np.packbits(self.asked[a:b]).tobytes() for a, b in parts], pa.binary())})

    def repeated(self, answers: pa.Table, step: int) -> np.ndarray:
        """Where the runs begin that were asked for and stand elsewhere, in this group or another."""
        found = self.counts > 1
        bounds = dict(zip(self.slot.tolist(), zip(self.bounds.tolist(), self.bounds[1:].tolist())))
        for s, slot, hits in zip(*(answers[c].to_pylist() for c in ("step", "slot", "hits"))):
            if s == step:
                a, b = bounds[slot]
                at = a + np.flatnonzero(self.asked[a:b])
                found[at] |= np.unpackbits(np.frombuffer(hits, np.uint8), count=len(at)).astype(bool)
        return self.at[self.wanted & found[self.inverse]]


def answer(rows: pa.Table) -> pa.Table:
    """For one slot: which of the hashes that each group asks for another group has too."""
    step = rows["step"][0].as_py()
    sent = [np.frombuffer(h, "<u4" if step == 1 else "<u8") for h in rows["hashes"].to_pylist()]
    asked = [h[np.unpackbits(np.frombuffer(bits, np.uint8), count=len(h)).astype(bool)]
             for h, bits in zip(sent, rows["asked"].to_pylist())]
    index = np.unique(np.concatenate(asked))
    groups = np.zeros(len(index) + 1, np.int64)
    for probes in sent:
        at = np.searchsorted(index, probes)
        at[index[np.minimum(at, len(index) - 1)] != probes] = len(index)
        groups += np.bincount(at, minlength=len(groups)) if len(index) else 0
    hits = [np.packbits(groups[np.searchsorted(index, a)] > 1).tobytes() for a in asked]
    return pa.table({"grp": rows["grp"], "step": rows["step"], "slot": rows["slot"],
                     "hits": pa.array(hits, pa.binary())})


def remove_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``kept_text`` (the words left, joined by single spaces) and
    ``removed`` (first word and number of words of each maximal repeat) for every text.

    Windows are judged on the input, so all copies of a repeated passage go."""
    ship_by_value(find_words, remove_repeats)
    size = docs.agg(F.count("*"), F.sum(F.octet_length(text))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max((size[1] or 0) // GROUP_BYTES, partitions)
    slots = max((size[1] or 0) // 6 // SLOT_HASHES, partitions)
    dealt = docs.select(F.pmod(F.xxhash64(key), F.lit(groups)).alias("grp"),
                        F.col(key).alias("key"), F.col(text).alias("text"))

    def ask_blocks(rows: pa.Table) -> pa.Table:
        return Passages(rows["text"], window, slots).blocks().rows(rows["grp"][0].as_py(), 1)

    def ask_windows(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Passages(rows["text"], window, slots)
        question = own.windows(own.blocks().repeated(answers, 1))
        return question.rows(rows["grp"][0].as_py() if len(rows) else 0, 2)

    def remove(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = Passages(rows["text"], window, slots)
        question = own.windows(own.blocks().repeated(answers, 1))
        gone = own.covered(question.repeated(answers, 2))
        texts = own.words.texts
        data, bounds = own.words.joined(~gone)
        kept = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(bounds.astype(np.int64)),
                                                pa.py_buffer(data))
        begins = np.flatnonzero(gone & (own.place == 0) | gone & ~np.append(False, gone[:-1])[:len(gone)])
        ends = np.flatnonzero(gone & (own.left == 1) | gone & ~np.append(gone[1:], False)[:len(gone)])
        spans = pa.StructArray.from_arrays([pa.array(own.place[begins]), pa.array(ends - begins + 1)],
                                           ["first", "words"])
        return pa.table({
            "key": rows["key"], "n_words": pa.array(np.diff(texts)),
            "n_removed": pa.array(np.diff(np.append(0, np.cumsum(gone))[texts])),
            "kept_text": kept.cast(pa.string()),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, texts), pa.int32()), spans)})

    def answered(sent: DataFrame) -> DataFrame:
        return sent.groupBy("slot").applyInArrow(answer, ANSWERED)

    blocks = answered(dealt.groupBy("grp").applyInArrow(ask_blocks, SENT))
    grouped = dealt.groupBy("grp")
    windows = answered(grouped.cogroup(blocks.groupBy("grp")).applyInArrow(ask_windows, SENT))
    kind = docs.schema[key].dataType.simpleString()
    found = grouped.cogroup(blocks.unionByName(windows).groupBy("grp")).applyInArrow(
        remove, f"key {kind}, n_words bigint, n_removed bigint, kept_text string, "
                "removed array<struct<first: bigint, words: bigint>>")
    return found.withColumnRenamed("key", key)
