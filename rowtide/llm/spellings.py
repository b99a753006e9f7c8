"""Grouping the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one into the other.  One error leaves at
least one half of a word intact, so each word is searched twice: its first half must match exactly and the
error may lie in the second, or the other way round.  The searches run on FM-indexes, one for each direction: a pattern
is an interval in the sorted suffixes of all words, and every character put before it narrows the interval.

Words that share an intact half share three characters at that end, so the vocabulary is dealt out by its
beginnings for one search and by its endings for the other.  Each task indexes one part of bounded size.  Where
many words have the same ending, their part is cut into blocks, and every word of the part is looked up in each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import ship_by_value

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Both halves of a word must hold the characters by which words are dealt out.
ENDS, SHORTEST = 3, 6
# Words of one index, and intervals that a search extends at once.
INDEX_WORDS = 50_000
STEPS = 1 << 19


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """(key, word): every run of Latin letters of at least ``shortest`` characters, with A to Z as small letters."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(key, F.explode(runs).alias("word"))


def group_variants(words: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """The common spelling of each word in ``words`` (word), which has a row for every occurrence.

    Takes words of six characters or more with at least ``least`` occurrences.  Returns

    word, n          the word and its occurrences
    n_near           how many other words are near
    form, form_n     the near word with most occurrences (of equal ones the first in code-point order), if
                     it has at least ``ratio`` times as many, else null
    root             the word that following forms ends at; the word itself if it has no form"""
    vocabulary = (words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
                  .where(F.col("n") >= least)).checkpoint()
    total, most = vocabulary.agg(F.count("*"), F.coalesce(F.max("n"), F.lit(1))).first()
    near = near_words(vocabulary, total)
    formed = (vocabulary.join(near, "word")
              .withColumn("fits", F.col("best.n") >= ratio * F.col("n"))
              .select("word", "n", "n_near", F.when(F.col("fits"), F.col("best.word")).alias("form"),
                      F.when(F.col("fits"), F.col("best.n")).alias("form_n"))).checkpoint()
    # Occurrences grow by the ratio from form to form, which bounds the way to the root; each step doubles it.
    longest = math.log(max(most, 1), max(ratio, 2)) + 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest)) if total else 0):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def near_words(vocabulary: DataFrame, total: int) -> DataFrame:
    """(word, n_near, best) for every row of ``vocabulary`` (word, n); ``best`` is the near word with most occurrences."""
    ship_by_value(search_part)
    parts = -(-2 * total // INDEX_WORDS) or 1
    sides = F.array(F.struct(F.lit(True).alias("ahead"), F.left("word", F.lit(ENDS)).alias("end")),
                    F.struct(F.lit(False).alias("ahead"), F.right("word", F.lit(ENDS)).alias("end")))
    dealt = (vocabulary.select("word", "n", F.explode(sides).alias("side"))
             .select("word", "n", "side.ahead", F.pmod(F.xxhash64("side"), F.lit(parts)).alias("part")))
    blocks = dealt.groupBy("part", "ahead").agg(F.ceil(F.count("*") / INDEX_WORDS).alias("blocks"))
    looked_up = (dealt.join(blocks, ["part", "ahead"])
                 .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
                 .withColumn("indexed", F.pmod(F.xxhash64("word"), "blocks") == F.col("block")))
    found = (looked_up.select("part", "ahead", "block", "word", "n", "indexed").groupBy("part", "ahead", "block")
             .applyInArrow(search_part, "word string, n_near bigint, best_n bigint, best_word string"))
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.when(F.col("n_near") > 0, F.struct((-F.col("best_n")).alias("less"), F.col("best_word").alias("word")))).alias("best")
    ).select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best"))


def search_part(rows: pa.Table) -> pa.Table:
    """Near words of every row among the indexed rows, by one of the two searches."""
    words, counts = rows["word"].to_pylist(), np.asarray(rows["n"])
    ahead = rows["ahead"][0].as_py()
    index = np.flatnonzero(np.asarray(rows["indexed"]))
    # Searches run from the last character to the first, so the first half is matched on reversed words.
    texts = [w[::-1] for w in words] if ahead else words
    exact = np.array([len(w) // 2 if ahead else len(w) - len(w) // 2 for w in words])
    query, found = near_by_ending([texts[i] for i in index], texts, exact)
    found = index[found]
    if not ahead:  # pairs with an intact first half belong to the other search
        new = np.array([not words[t].startswith(words[q][:len(words[q]) // 2])
                        for q, t in zip(query.tolist(), found.tolist())], bool)
        query, found = query[new], found[new]
    place = np.empty(len(words), np.int64)  # in code-point order
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((place[found], -counts[found], query))
    query, found = query[order], found[order]
    first = np.flatnonzero(np.append(True, np.diff(query) != 0)[:len(query)])
    best = np.full(len(words), -1)
    best[query[first]] = found[first]
    has = best >= 0
    return pa.table({"word": rows["word"], "n_near": np.bincount(query, minlength=len(words)),
                     "best_n": pa.array(np.where(has, counts[best], 0), pa.int64(), mask=~has),
                     "best_word": pa.array([words[b] if b >= 0 else None for b in best.tolist()], pa.string())})


class SuffixIndex:
    """An FM-index over the suffixes of ``words``, each closed by a delimiter.

    Delimiters come before all characters and in the order of their words."""

    def __init__(self, words: list[str]):
        codes, sizes = code_points(words)
        self.letters, letter = np.unique(codes, return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        self.begins = ends - sizes
        text = np.zeros(len(codes) + len(words), np.int64)
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = letter + 1
        rank = np.where(inside, text + len(words), 0)
        rank[ends] = np.arange(len(words))
        step = 1
        while step <= sizes.max(initial=0):
            rank = rank * (2 * len(text)) + rank[np.minimum(np.arange(len(text)) + step, len(text) - 1)]
            rank = np.unique(rank, return_inverse=True)[1]
            step *= 2
        suffixes = np.argsort(rank)
        before = np.append(0, text)[suffixes]  # the character before each suffix, or a delimiter
        self.size = len(text)
        # For each character, the rows that it comes before.
        self.rows = np.sort(before * (self.size + 1) + np.arange(self.size))
        self.first = np.searchsorted(np.sort(text), np.arange(len(self.letters) + 1))
        self.base = np.searchsorted(self.rows, np.arange(len(self.letters) + 1) * (self.size + 1))
        self.word = np.cumsum(np.append(0, ~inside))[suffixes]
        self.whole = np.flatnonzero(before == 0)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with ``letter`` put before them."""
        shift = self.first[letter] - self.base[letter]
        key = letter * (self.size + 1)
        return np.searchsorted(self.rows, key + low) + shift, np.searchsorted(self.rows, key + high) + shift


def code_points(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def near_by_ending(words: list[str], queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, word) one edit apart that agree in the query's last ``exact`` characters."""
    found = [np.zeros((2, 0), np.int64)]
    if words:
        index = SuffixIndex(words)
        step = max(1, STEPS // (len(index.letters) + 1))
        for at in range(0, len(queries), step):
            pairs = _search(index, queries[at:at + step], exact[at:at + step])
            found.append(pairs + np.array([[at], [0]]))
    return tuple(np.concatenate(found, axis=1))


def _search(index: SuffixIndex, queries: list[str], exact: np.ndarray) -> np.ndarray:
    codes, sizes = code_points(queries)
    begins = np.cumsum(sizes) - sizes
    letters = np.searchsorted(index.letters, codes)
    known = index.letters[np.minimum(letters, len(index.letters) - 1)] == codes
    letters = np.where(known, letters + 1, -1)

    def extended(state: np.ndarray, letter: np.ndarray, left: np.ndarray) -> np.ndarray:
        """States (query, characters left, low, high) after ``letter``, without empty intervals."""
        low, high = index.extend(state[2], state[3], np.maximum(letter, 0))
        return np.stack([state[0], left, low, high])[:, (high > low) & (letter > 0)]

    def matched(state: np.ndarray) -> np.ndarray:
        return extended(state, letters[begins[state[0]] + state[1] - 1], state[1] - 1)

    some = np.arange(len(queries))
    state = np.stack([some, sizes, np.zeros_like(some), np.full_like(some, len(index.begins))])
    alphabet = np.arange(1, len(index.letters) + 1)
    mistaken, done = np.zeros((4, 0), np.int64), []
    # One round for each character, and one in which a character may still come before the first.
    for _ in range(int(sizes.max(initial=0)) + 1):
        free = state[:, sizes[state[0]] - state[1] >= exact[state[0]]]
        more = free[:, free[1] > 0]
        wide = np.repeat(free, len(alphabet), axis=1)
        added = extended(wide, np.tile(alphabet, free.shape[1]), wide[1])
        changed = np.repeat(more, len(alphabet), axis=1)
        letter = np.tile(alphabet, more.shape[1])
        other = letter != letters[begins[changed[0]] + changed[1] - 1]
        changed = extended(changed[:, other], letter[other], changed[1, other] - 1)
        dropped = more - np.array([[0], [1], [0], [0]])
        # States with an error go on without another one.
        mistaken = np.concatenate([matched(mistaken[:, mistaken[1] > 0]), added, changed, dropped], axis=1)
        done.append(mistaken[:, mistaken[1] == 0])
        mistaken = mistaken[:, mistaken[1] > 0]
        state = matched(state[:, state[1] > 0])
    while mistaken.shape[1]:
        mistaken = matched(mistaken)
        done.append(mistaken[:, mistaken[1] == 0])
        mistaken = mistaken[:, mistaken[1] > 0]
    query, _, low, high = np.concatenate(done, axis=1)
    # Of each interval, the suffixes that are whole words.
    first, last = np.searchsorted(index.whole, low), np.searchsorted(index.whole, high)
    count = last - first
    at = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count - first, count)
    pairs = np.unique(np.repeat(query, count) * len(index.begins) + index.word[index.whole[at]])
    return np.stack([pairs // len(index.begins), pairs % len(index.begins)])
