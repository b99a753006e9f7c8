"""SentencePiece encoding and decoding of whole texts.

Words are encoded by byte-pair merges in vectorised rounds.  All new words
of a batch lie in one flat array of symbols.  A round looks up the merge
rank of every adjacent pair, finds the lowest rank of each word, merges the
leftmost pair with that rank in all words at once and closes the gaps.
Words without a mergeable pair leave the array.  The result is what the
sentencepiece library gives for the same BPE model, without begin or end
ids and without sampling.

A null text counts as empty and gives no ids.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import ship_by_value

SPACE = "▁"
# Runs of symbols longer than this are merged one by one with a heap: a round
# of the flat array makes one merge in each run.
LONG_RUN = 200
# Encoded words that a worker keeps before it starts afresh.
KEPT_WORDS = 200_000
# Rank of a pair that no piece joins.
NEVER = np.iinfo(np.int64).max


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer file.  They travel to the executors with the job,
    which need no such file."""
    return Path(path).read_bytes()


def default_model(name: str) -> str:
    """Path of the tokenizer file ``name`` in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes words with the merges of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        reserved = [i for i in range(size) if sp.is_control(i) or sp.is_byte(i) or sp.is_unknown(i)]
        self.bytes = {int(sp.id_to_piece(i)[3:5], 16): i for i in reserved if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        ids = {sp.id_to_piece(i): i for i in sorted(set(range(size)) - set(reserved))}
        if any(SPACE in piece.lstrip(SPACE) for piece in ids):
            raise ValueError("a piece of this model spans several words")
        # Characters that occur only inside longer pieces are symbols too.
        inside = sorted({c for piece in ids for c in piece} - set(ids))
        symbols = ids | {c: size + i for i, c in enumerate(inside)}
        self.first_extra = size
        ranks = {s: r for r, s in enumerate(sorted({-sp.get_score(i) for i in ids.values()}))}
        pairs, bigrams = {}, set()
        for piece, i in ids.items():
            rank = ranks[-sp.get_score(i)]
            bigrams.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = (rank, i)
        keys = sorted(pairs)
        self.pair_keys = np.array(keys, dtype=np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in keys], dtype=np.int64)
        self.pair_ids = np.array([pairs[k][1] for k in keys], dtype=np.int64)
        self.bigrams = np.array(sorted(ord(a) << 32 | ord(b) for a, b in bigrams), dtype=np.int64)
        chars = sorted(c for c in symbols if len(c) == 1)
        self.chars = np.array([ord(c) for c in chars], dtype=np.int64)
        self.char_symbols = np.array([symbols[c] for c in chars], dtype=np.int64)
        # A line feed that no longer piece holds ends a word, as a space does.
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if any("\n" in p for p in ids)
                                else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.pairs: dict[int, tuple[int, int]] | None = None
        self._forget()

    def _forget(self) -> None:
        """Start the table of known words afresh: word k has ids[begins[k]:begins[k + 1]]."""
        self.known: dict[str, int] = {}
        self.begins = np.zeros(1, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins in it."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > KEPT_WORDS:
            self._forget()
        known = self.known
        flat = list(chain.from_iterable(split))
        new = [w for w in set(flat) if w not in known]
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            sizes, ids = self._encode_words(new)
            self.begins = np.append(self.begins, self.begins[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, ids)
        words = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        begins = self.begins[words]
        sizes = self.begins[words + 1] - begins
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], sizes)]
        return ids, ends[np.append(0, np.cumsum([len(words) for words in split], dtype=np.int64))]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols = _found(self.chars, self.char_symbols, points, -1 - points)
        # No merge crosses two characters that are neighbours in no piece.
        apart = np.ones(len(points), dtype=bool)
        apart[1:] = (owner[1:] != owner[:-1]) | (
            _found(self.bigrams, self.bigrams, points[:-1] << 32 | points[1:], -1) < 0)
        run, merged = self._merge_rounds(symbols, np.cumsum(apart) - 1)
        owner = owner[np.flatnonzero(apart)[run]]
        bare = np.flatnonzero((merged < 0) | (merged >= self.first_extra))
        if len(bare):
            fallback = [self._fallback(int(s)) for s in merged[bare]]
            sizes = np.ones(len(merged), dtype=np.int64)
            sizes[bare] = [len(f) for f in fallback]
            wide = np.repeat(np.isin(np.arange(len(merged)), bare), sizes)
            merged, owner = np.repeat(merged, sizes), np.repeat(owner, sizes)
            merged[wide] = [i for f in fallback for i in f]
        return np.bincount(owner, minlength=len(words)), merged.astype(np.int32)

    def _fallback(self, symbol: int) -> list[int]:
        """Ids of a character without a piece: its bytes."""
        if symbol >= 0:
            symbol = -1 - int(self.chars[self.char_symbols == symbol][0])
        if not self.bytes:
            return [self.unknown]
        return [self.bytes[b] for b in chr(-1 - symbol).encode()]

    def _merge_rounds(self, symbols: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols with their runs, in order of the runs."""
        lengths = np.bincount(run)
        finished = []
        for r in np.flatnonzero(lengths > LONG_RUN):
            at = slice(*np.searchsorted(run, [r, r + 1]))
            merged = self._merge_long(symbols[at].tolist())
            finished.append((np.full(len(merged), r), np.array(merged, dtype=np.int64)))
        short = lengths[run] <= LONG_RUN
        symbols, run = symbols[short], run[short]
        rank, into = self._look_up(symbols, run, np.arange(len(symbols)))
        while len(symbols):
            begins = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
            sizes = np.diff(np.append(begins, len(run)))
            least = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            over = least == NEVER
            finished.append((run[over], symbols[over]))
            best = np.flatnonzero((rank == least) & ~over)
            best = best[np.append(True, run[best[1:]] != run[best[:-1]])[:len(best)]]
            symbols[best] = into[best]
            keep = ~over
            keep[best + 1] = False
            changed = (np.cumsum(keep) - 1)[best]
            symbols, run, rank, into = symbols[keep], run[keep], rank[keep], into[keep]
            changed = np.append(changed, changed[changed > 0] - 1)
            rank[changed], into[changed] = self._look_up(symbols, run, changed)
        runs = np.concatenate([r for r, _ in finished])
        order = np.argsort(runs, kind="stable")
        return runs[order], np.concatenate([s for _, s in finished])[order]

    def _look_up(self, symbols: np.ndarray, run: np.ndarray,
                 at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that begin at the positions ``at``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        pair = (after > at) & (run[at] == run[after]) & (left >= 0) & (right >= 0)
        found = np.minimum(np.searchsorted(self.pair_keys, np.where(pair, left << 32 | right, -1)),
                           len(self.pair_keys) - 1)
        pair &= self.pair_keys[found] == (left << 32 | right)
        return np.where(pair, self.pair_ranks[found], NEVER), self.pair_ids[found]

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same merges for one long run, in n log n steps."""
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int, int]] = []
        if self.pairs is None:
            self.pairs = dict(zip(self.pair_keys.tolist(),
                                  zip(self.pair_ranks.tolist(), self.pair_ids.tolist())))

        def offer(left: int, right: int) -> None:
            if left >= 0 and right >= 0 and symbols[left] >= 0 and symbols[right] >= 0:
                found = self.pairs.get(symbols[left] << 32 | symbols[right])
                if found:
                    heapq.heappush(heap, (found[0], left, symbols[left], symbols[right], found[1]))

        gone = set()
        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while heap:
            _, left, was_left, was_right, merged = heapq.heappop(heap)
            right = after[left]
            if left in gone or right < 0 or symbols[left] != was_left or symbols[right] != was_right:
                continue
            symbols[left] = merged
            gone.add(right)
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [s for i, s in enumerate(symbols) if i not in gone]


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    """values[i] where keys[i] is the wanted key, else the default; keys are sorted."""
    if not len(keys):
        return np.broadcast_to(default, wanted.shape).copy()
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _slices(array: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    for at in range(0, len(array), rows):
        yield array.slice(at, rows)


def encode(text: Column, model: bytes) -> Column:
    """Ids (array of int) of a text column under the BPE model ``model``."""
    return _coded(text, model, decoded=False)["ids"]


def _coded(text: Column, model: bytes, decoded: bool = True) -> Column:
    """A struct of the ids of each text and, if wanted, the text that they decode to.

    One Python worker does both, so a task holds one copy of the model."""
    ship_by_value(PieceEncoder)
    encoder = PieceEncoder(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_proto=model)

        def coded(part: pa.Array) -> pa.Array:
            values, begins = encoder.encode(part.to_pylist())
            ids = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values, pa.int32()))
            texts = [library.decode(values[a:b].tolist()) if decoded and a < b else ""
                     for a, b in zip(begins.tolist(), begins[1:].tolist())]
            return pa.StructArray.from_arrays([ids, pa.array(texts, pa.string())], ["ids", "decoded"])

        for batch in batches:
            yield from map(coded, _slices(batch))  # never a whole batch's ids at once

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "ids array<int>, decoded string")(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of a column of ids; null or empty ids give an empty text."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([library.decode(i) if i else "" for part in _slices(batch)
                            for i in part.to_pylist()], pa.string())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "string")(ids)


def encode_and_decode(docs: DataFrame, model: bytes, text: str = "text",
                      ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the ids of each text and the text those ids give back.

    Columns of these two names that ``docs`` already has are replaced."""
    return (docs.withColumn("_coded", _coded(F.col(text), model))
            .withColumns({ids: F.col("_coded.ids"), decoded: F.col("_coded.decoded")}).drop("_coded"))
