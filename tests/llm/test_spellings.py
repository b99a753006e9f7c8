"""Spelling variants against a comparison of all words, on made-up vocabularies."""

from __future__ import annotations

import random

import pyarrow as pa

from rowtide.llm import spellings


def apart_by_one(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def made_up(seed: int) -> dict[str, int]:
    """Few letters and small changes, so that many words are near each other."""
    rng = random.Random(seed)
    words = {}
    for _ in range(150):
        word = "".join(rng.choice("abéÿ") for _ in range(rng.choice([4, 5, 6, 7, 8, 13])))
        for _ in range(5):
            words[word] = rng.choice([1, 4, 5, 6, 25, 26, 130, 700])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bb", "éa"]) + word[at + 1:]
    words["aaaaaa" * 40] = words["aaaaaa" * 40 + "a"] = 9
    return words


def expected(words: dict[str, int]) -> dict:
    words = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    out = {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if apart_by_one(w, v))
        form = near[0][1] if near and -near[0][0] >= 5 * n else None
        out[w] = [form, None, n, len(near), words.get(form)]
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w][1] = root
    return out


def check(spark, seed: int) -> None:
    words = made_up(seed)
    rows = spark.createDataFrame(list(words.items()), "word string, n int").selectExpr(
        "word", "explode(sequence(1, n)) AS n_near").union(spark.sql("SELECT null, 1"))
    found = spellings.group_variants(rows)
    got = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in found.collect()}
    assert got == expected(words)


def test_variants_equal_a_comparison_of_all_words(spark):
    check(spark, 1)


def test_a_crowded_ending_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(spellings, "INDEX_WORDS", 60)
    check(spark, 2)


def test_searches_find_each_pair_once():
    words = ["garden", "gardens", "gardn", "gerden", "ggarden", "rgarden", "gardenx", "grden", "other"]
    rows = {"word": words, "n": list(range(9, 0, -1)), "indexed": [True] * 9}
    near = [spellings.search_part(pa.table(rows | {"ahead": [side] * 9})).to_pylist()[0] for side in (True, False)]
    assert sum(r["n_near"] for r in near) == 7


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Übergang, ÜBERGANG und_weiter9Weiteres x"), (2, None), (3, "")], "doc_id bigint, text string")
    found = spellings.letter_runs(docs).collect()
    assert [tuple(r) for r in found] == [(1, "Übergang"), (1, "ÜbergANG".lower().replace("ü", "Ü")), (1, "weiter"), (1, "weiteres")]


def test_no_words(spark):
    assert spellings.group_variants(spark.createDataFrame([], "word string")).count() == 0
