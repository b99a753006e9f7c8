"""Finding the passages of test sets that stand verbatim in a corpus.

Documents are worked on in shards of a few megabytes.  Each shard gets a suffix array of its words, in which
every suffix of every test item is found by binary search: its neighbours give the longest verbatim match and
its place, and the run of suffixes that agree in a whole window gives all occurrences.  A window is a number of
consecutive words of an item; a shorter item is one window.

Passages without any phrase of up to three words that test items and shard share can hold no match, so they
are cut out before suffixes are sorted.  Words are compared by 64-bit hashes.

A word is a run of letters and digits, and capitals A to Z count as small letters; every character beyond ASCII
is a letter.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.words import Words, find_words, mixed, parts
from rowtide.session import ship_by_value

HASH_SEED = 7
# Test items are broadcast in blocks of about this many bytes of text, so they take bounded memory.
BLOCK_BYTES = 16 << 20
# Size of the table that shows quickly which phrases can't be in the other text.
SLOTS = 1 << 22

LEAKS = ("n_words bigint, n_hit bigint, items array<string>, "
         "passages array<struct<item:string,item_word:bigint,word:bigint,n_words:bigint>>")


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
               found: str = "leaks") -> DataFrame:
    """``docs`` with a struct ``found`` that tells what of ``items`` (item_id, text) each text holds.

    n_words      words of the text
    n_hit        words inside any occurrence of a window
    items        ids of the items with an occurring window, as strings in order, each once
    passages     longest verbatim matches: the item, where the match begins in it and in the text
                 (counted in words from 0) and how many words it has

    An item without an id has the id ''.  Every document is compared with every item; documents are not
    shuffled.  One pass over each shard serves a block of 16 MB of test texts."""
    ship_by_value(find_words, find_leaks)
    blocks = [docs.sparkSession.sparkContext.broadcast(b) for b in _item_blocks(items, window)]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in parts(batch):
                yield search(part, [b.value for b in blocks])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(found, F.arrow_udf(run, LEAKS)(F.col(text)))


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """The documents that hold no window of any item."""
    return find_leaks(docs, items, window, text, "_leaks").where("_leaks.n_hit = 0").drop("_leaks")


def _item_blocks(items: DataFrame, window: int) -> Iterator[list[tuple]]:
    """The items as suffixes to search for, one block after the other."""
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text != ''")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // BLOCK_BYTES)
    for block in range(count):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()
        yield suffixes_of(rows["item_id"].to_pylist(), rows["text"].combine_chunks(), window)


def plain_words(texts: pa.Array) -> Words:
    """Words of letters and digits, in small letters."""
    table = np.full(256, 32, np.uint8)
    kept = np.r_[48:58, 97:123, 128:256]
    table[kept] = kept
    table[65:91] = np.arange(97, 123)
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    own = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    return find_words(pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[own])]))


class Side(NamedTuple):
    """Words of the texts of one side: hashes, and how many words of its text follow from each on."""

    hashes: np.ndarray
    left: np.ndarray

    def phrases(self, words: int) -> np.ndarray:
        """A hash of the ``words`` words from each place on."""
        out = self.hashes.copy()
        for k in range(1, words):
            out[:-k] = mixed(out[:-k] + np.uint64(k)) ^ self.hashes[k:]
        return out


def suffixes_of(ids: list[str], texts: pa.Array, window: int) -> list[tuple]:
    """Items in groups of equal window length: (window, ids, item of each word, hashes, left, phrases)."""
    words = plain_words(texts)
    sizes = np.diff(words.texts)
    hashes, owner = words.hashes(HASH_SEED), np.repeat(np.arange(len(sizes)), sizes)
    left = words.texts[1:][owner] - np.arange(len(owner))
    groups = []
    for size in np.unique(np.minimum(sizes, window)):
        if size:
            own = np.minimum(sizes, window)[owner] == size
            side = Side(hashes[own], left[own])
            lead = min(3, int(size))
            phrases = np.unique(side.phrases(lead)[side.left >= lead])
            groups.append((int(size), np.array(ids, object), owner[own], *side, phrases))
    return groups


def search(texts: pa.Array, blocks: list[list[tuple]]) -> pa.Array:
    """What each text holds of the items in ``blocks``, in the form of LEAKS."""
    words = plain_words(texts)
    sizes = np.diff(words.texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    side = Side(words.hashes(HASH_SEED), words.texts[1:][owner] - np.arange(len(owner)))
    change = np.zeros(len(owner) + 1, np.int64)
    items: list[set] = [set() for _ in sizes]
    passages: list[list] = [[] for _ in sizes]
    looked_up = {n: side.phrases(n) for n in {min(3, group[0]) for block in blocks for group in block}}
    for block in blocks:
        for window, ids, item_of, hashes, left, phrases in block:
            tests = Side(hashes, left)
            at, pairs, longest = occurrences(side, looked_up[min(3, window)], tests, phrases, window)
            np.add.at(change, at, 1)
            np.add.at(change, at + window, -1)
            hits = np.unique(np.stack([owner[pairs[0]], item_of[pairs[1]]]), axis=1)
            for text, item in zip(hits[0].tolist(), ids[hits[1]].tolist()):
                items[text].add(item)
            begins = np.flatnonzero(np.append(True, np.diff(item_of) != 0))
            first = begins[np.searchsorted(begins, longest[1], side="right") - 1]
            for text, *passage in zip(owner[longest[0]].tolist(), ids[item_of[longest[1]]].tolist(),
                                      (longest[1] - first).tolist(), (longest[0] - words.texts[owner[longest[0]]]).tolist(),
                                      longest[2].tolist()):
                passages[text].append(dict(zip(("item", "item_word", "word", "n_words"), passage)))
    hit = np.append(0, np.cumsum(np.cumsum(change[:-1]) > 0))
    return pa.StructArray.from_arrays(
        [pa.array(sizes.astype(np.int64)), pa.array(np.diff(hit[words.texts])), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
         pa.array([sorted(p, key=lambda x: (x["word"], x["item"])) for p in passages],
                  pa.list_(pa.struct([("item", pa.string()), ("item_word", pa.int64()), ("word", pa.int64()), ("n_words", pa.int64())])))],
        ["n_words", "n_hit", "items", "passages"])


def occurrences(corpus: Side, corpus_phrases: np.ndarray, tests: Side, test_phrases: np.ndarray,
                window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in the corpus where a window of the tests begins; pairs of such a place and a place
    in the tests, at least one for each text and item; and longest matches (place, test place, words)."""
    lead = min(3, window)
    starts = _possible(corpus, corpus_phrases, test_phrases, lead, window)
    shared = np.unique(corpus_phrases[_covered(starts, window)])
    test_starts = _possible(tests, tests.phrases(lead), shared, lead, window) if len(starts) else starts
    if not len(test_starts):
        return np.zeros(0, np.int64), np.zeros((2, 0), np.int64), np.zeros((3, 0), np.int64)
    ranks, place, test_place = _suffix_ranks(corpus, starts, tests, test_starts, window)
    order = np.argsort(ranks[-1][place], kind="stable")
    starts, place = starts[order], place[order]
    # Suffixes that agree in a whole window follow each other in the suffix array.
    keys, wanted = _window_keys(ranks, place, window), _window_keys(ranks, test_place, window)
    low, high = np.searchsorted(keys, wanted), np.searchsorted(keys, wanted, side="right")
    hit = np.zeros(len(keys) + 1, np.int64)
    np.add.at(hit, low, 1)
    np.add.at(hit, high, -1)
    hits = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    # Each window's occurrences are paired with the items that have it; repeats within a text or item count once.
    _, one = np.unique(np.stack([wanted, _ends(tests, test_starts)]), axis=1, return_index=True)
    first, last = np.searchsorted(wanted[one], keys[hits]), np.searchsorted(wanted[one], keys[hits], side="right")
    _, own = np.unique(np.stack([first, _ends(corpus, starts[hits])]), axis=1, return_index=True)
    count = (last - first)[own]
    at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count - first[own], count)
    pairs = np.stack([np.repeat(starts[hits][own], count), test_starts[one][at]])
    return starts[hits], pairs, _longest(ranks, starts[hits], place[hits], test_starts, test_place)


def _possible(side: Side, phrases: np.ndarray, others: np.ndarray, lead: int, window: int) -> np.ndarray:
    """Places from which a window of words has only phrases that are among ``others`` (sorted)."""
    table = np.zeros(SLOTS, bool)
    table[others & np.uint64(SLOTS - 1)] = True
    at = np.flatnonzero(table[phrases & np.uint64(SLOTS - 1)] & (side.left >= lead))
    if not len(others) or not len(at):
        return at[:0]
    at = at[others[np.minimum(np.searchsorted(others, phrases[at]), len(others) - 1)] == phrases[at]]
    ends = np.flatnonzero(np.append(np.diff(at) != 1, True)[:len(at)])
    run = at[ends[np.searchsorted(ends, np.arange(len(at)))]] - at + lead if len(at) else at
    return at[(run >= window) & (side.left[at] >= window)]


def _covered(starts: np.ndarray, window: int) -> np.ndarray:
    """All places inside the windows that begin at ``starts`` (sorted)."""
    if not len(starts):
        return starts
    new = np.minimum(np.diff(starts, append=starts[-1] + window), window)
    return np.repeat(starts - np.cumsum(new) + new, new) + np.arange(int(new.sum()))


def _suffix_ranks(corpus: Side, starts: np.ndarray, tests: Side, test_starts: np.ndarray,
                  window: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Ranks of the suffixes of both sides by their first 1, 2, 4, ... words, up to the longest
    passage of the tests, and where the starts of each side are in them."""
    texts, places, longest, size = [], [], 0, 0
    for side, begin in ((corpus, starts), (tests, test_starts)):
        at = _covered(begin, window)
        ends = (np.diff(at, append=-1) != 1) | (side.left[at] == 1)
        moved = np.arange(len(at)) + np.cumsum(ends) - ends  # a separator follows every passage
        text = np.zeros(len(at) + int(ends.sum()), np.uint64)
        text[moved] = side.hashes[at]
        texts.append((text, moved[ends] + 1))
        places.append(size + moved[np.searchsorted(at, begin)])
        size += len(text)
        longest = int(np.diff(np.append(-1, moved[ends] + 1)).max()) - 1  # the tests come last
    rank = np.unique(np.concatenate([t for t, _ in texts]), return_inverse=True)[1].astype(np.int64)
    separators = np.concatenate([texts[0][1], texts[1][1] + len(texts[0][0])])
    rank[separators] = size + np.arange(len(separators))  # no two are equal, so no match goes beyond one
    ranks, step = [rank], 1
    while step < longest:
        after = rank[np.minimum(np.arange(size) + step, size - 1)]
        rank = np.unique(rank * (2 * size) + after, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
        step *= 2
    return ranks, places[0], places[1]


def _window_keys(ranks: list[np.ndarray], place: np.ndarray, window: int) -> np.ndarray:
    """Numbers that are equal when the next ``window`` words are, and in the order of the suffixes."""
    level = min(window.bit_length() - 1, len(ranks) - 1)
    return ranks[level][place] * (2 * len(ranks[0])) + ranks[level][place + window - (1 << level)]


def _ends(side: Side, places: np.ndarray) -> np.ndarray:
    """Where the texts of ``places`` end, which tells them apart."""
    return places + side.left[places]


def _longest(ranks: list[np.ndarray], starts: np.ndarray, place: np.ndarray,
             test_starts: np.ndarray, test_place: np.ndarray) -> np.ndarray:
    """The longest match with any test suffix at each start, less those inside the one before."""
    order = np.argsort(ranks[-1][test_place], kind="stable")
    found = np.searchsorted(ranks[-1][test_place[order]], ranks[-1][place])
    best, test = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
    for neighbour in (found - 1, found):
        near = order[np.clip(neighbour, 0, len(order) - 1)]
        a, b, size = place.copy(), test_place[near], np.zeros(len(starts), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = (ranks[level][a] == ranks[level][b]) * (1 << level)
            size, a, b = size + same, np.minimum(a + same, len(ranks[0]) - 1), np.minimum(b + same, len(ranks[0]) - 1)
        test, best = np.where(size > best, test_starts[near], test), np.maximum(size, best)
    order = np.argsort(starts)
    starts, test, best = starts[order], test[order], best[order]
    inside = np.append(False, (np.diff(starts) == 1) & (np.diff(best) == -1))[:len(starts)]
    return np.stack([starts, test, best])[:, ~inside]
