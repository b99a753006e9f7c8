"""Leaked test passages against a plain search, on made-up texts."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from rowtide.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text: str | None, items: list[tuple], window: int) -> tuple:
    own, hit, found = words(text), set(), set()
    for name, item in items:
        test = words(item)
        size = min(window, len(test))
        windows = {tuple(test[i:i + size]) for i in range(len(test) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at:at + size]) in windows:
                hit.update(range(at, at + size))
                found.add("" if name is None else str(name))
    return len(own), len(hit), sorted(found)


def made_up(seed: int) -> tuple[list, list]:
    rng = random.Random(seed)
    some = ["a", "B", "über", "x9", "to"]

    def prose(size: int) -> str:
        return "".join(rng.choice(some) + rng.choice([" ", " ", ", ", "\n", "-"]) for _ in range(size))

    items = [(i, prose(rng.choice([1, 2, 3, 5, 9, 10, 11, 30]))) for i in range(25)]
    items += [(None, prose(12)), (3, prose(14)), (70, None), (71, ""), (72, "..."), (73, items[7][1]), (74, "to " * 40)]
    texts = [None, "", "?!", "to", "to " * 300, prose(2000)]
    texts += [prose(rng.choice([0, 3, 9, 40])) + (rng.choice(items)[1] or "") + prose(rng.choice([0, 5])) for _ in range(60)]
    return texts + texts[-3:], items


def test_hits_and_items_equal_a_plain_search(spark):
    for seed, window in ((1, 10), (2, 4)):
        texts, items = made_up(seed)
        docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id bigint, text string, items string")
        tests = spark.createDataFrame(items, "item_id bigint, text string")
        rows = contamination.find_leaks(docs, tests, window=window).collect()
        assert len(rows) == len(texts)
        for row in rows:
            leaks = row.leaks
            assert (leaks.n_words, leaks.n_hit, leaks["items"]) == plain(row.text, items, window), row.text
            inside = {w for p in leaks.passages for w in range(p.word, p.word + p.n_words)}
            assert len(inside) == leaks.n_hit


def test_longest_passages_have_their_places():
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    text = "Zero. One, two three four five six seven eight nine ten eleven TWELVE end. two three four five six"
    tests = [contamination.suffixes_of(["a"], pa.array([item]), 5)]
    found = contamination.search(pa.array([text]), tests).to_pylist()[0]
    assert found["passages"] == [{"item": "a", "item_word": 0, "word": 1, "n_words": 12},
                                 {"item": "a", "item_word": 1, "word": 14, "n_words": 5}]


def test_blocks_of_items_give_the_same(spark, monkeypatch):
    texts, items = made_up(3)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    whole = contamination.find_leaks(docs, tests).select("doc_id", "leaks.n_hit", "leaks.items").collect()
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    assert len(list(contamination._item_blocks(tests, 10))) > 5
    assert contamination.find_leaks(docs, tests).select("doc_id", "leaks.n_hit", "leaks.items").collect() == whole


def test_clean_documents_stay(spark):
    docs = spark.createDataFrame([(1, "A text of its own that no test holds, but with the words of one.", 5), (2, None, 5),
                                  (3, "It says: what is the capital of the moon and why is it not on the map?", 5)],
                                 "doc_id bigint, text string, n_hit int")
    tests = spark.createDataFrame([("q", "What is the capital of the moon, and why is it not on the map?")], "item_id string, text string")
    kept = contamination.without_leaks(docs, tests)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert contamination.without_leaks(docs, tests.limit(0)).count() == 3
