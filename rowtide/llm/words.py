"""Words of many texts at once, as positions in one array of bytes.

A word is a longest run of characters other than space and the control
characters tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

# The same words as a regular expression, for SQL.
WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text that are worked on at once; one longer text is taken whole.
PART_BYTES = 4 << 20


@dataclass
class Words:
    """The words of a batch: word k is data[starts[k]:ends[k]], and text t has
    the words texts[t] to texts[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray

    def hashes(self, seed: int) -> np.ndarray:
        """A 64-bit hash of every word."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        left = self.ends - self.starts
        out = mixed(left.astype(np.uint64) + np.uint64(seed))
        live, at = np.arange(len(left)), self.starts
        while len(live):
            lane = eight[at]
            short = left < 8
            lane[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
            out[live] = mixed(out[live] ^ lane)
            more = left > 8
            live, at, left = live[more], at[more] + 8, left[more] - 8
        return out

    def joined(self, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the words of each text that are ``kept``, joined by single spaces, and
        where each text begins in them."""
        at = np.flatnonzero(kept)
        text = np.searchsorted(self.texts, at, side="right") - 1
        gap = np.append(False, text[1:] == text[:-1])[:len(at)]
        sizes = self.ends[at] - self.starts[at]
        ends = np.cumsum(sizes + gap)
        total = int(ends[-1]) if len(ends) else 0
        out = np.full(total, 32, np.uint8)
        step = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(ends - sizes, sizes) + step] = self.data[np.repeat(self.starts[at], sizes) + step]
        return out, np.append(0, ends)[np.searchsorted(text, np.arange(len(self.texts)))]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def find_words(texts: pa.Array) -> Words:
    """The words of an Arrow array of strings; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    data = (np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if size
            else np.zeros(0, np.uint8))
    bounds = bounds - bounds[0]
    inside = (data != 32) & ((data < 9) | (data > 13))
    before = np.append(False, inside[:-1])[:size]
    before[bounds[:-1][bounds[:-1] < size]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.append(inside[1:], False)[:size]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def parts(texts: pa.Array, rows: int = 1 << 30) -> Iterator[pa.Array]:
    """``texts`` in slices of about PART_BYTES and at most ``rows`` texts."""
    if not len(texts):
        return
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // PART_BYTES
    cuts = sorted({0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), *range(0, len(texts), rows), len(texts)})
    for begin, end in zip(cuts, cuts[1:]):
        yield texts.slice(begin, end - begin)
