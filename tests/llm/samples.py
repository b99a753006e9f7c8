"""Small tables of made-up texts, odd rows included."""

from __future__ import annotations

import random

WORDS = ["river", "stone", "Quiet", "lamp", "über", "naïve", "seven", "glass", "wind", "A", "to", "the"]


def prose(seed: int, words: int, end: str = " ") -> str:
    rng = random.Random(seed)
    return end.join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, odd separators and one very long text."""
    return [None, "", "   ", "\t\x0b\n", "one", "one", "two\x0bwords\tand  more \n", prose(1, 60), prose(1, 60),
            prose(2, 120) + " " + prose(1, 60), "x" * 5000, prose(3, 20_000), "日本語 のテキスト 😀", "!!! 123"]


def documents(spark, texts=None):
    """Documents with extra columns whose names operators might use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "a" if i % 3 else None, i, "p", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, line bigint, place string, key string")
