"""Language identification by nearest centroid.

A text is a vector of letter trigrams, hashed to a fixed number of dimensions, weighted by TF-IDF
and scaled to length one.  The training texts of a language are clustered, so that it has
several centroids, and a text gets the language of the centroid with the largest cosine.
A text that lies much further from every centroid than texts of its length do is rejected: the training
texts of each language are halved, and each half is compared with the centroids of the other to see how near a text
comes that was not learned.

A null text, or one without a letter, is rejected with the language ``und`` and score 0.
Without any labelled text there is no language to learn: every text is ``und``, and those with letters are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.words import parts
from rowtide.session import ship_by_value

UNKNOWN = "und"
DIMENSIONS = 4096
# A text is rejected if its largest cosine is below SHARE of what all but LOWEST of the texts of its size reach.
SHARE, LOWEST = 0.4, 0.05
# Where fewer than ENOUGH texts have that size, the limit is that of shorter ones, and at least FLOOR for FULL or more
# different trigrams; a shorter text shares fewer with any centroid, so this falls with the root of their number.
ENOUGH, FLOOR, FULL = 10, 0.1, 256
# A cluster with a smaller part of a language's texts has no centroid: it may be texts with a wrong label.
LEAST_PART = 0.05
# Texts turned into vectors at once.
ROWS = 500


@dataclass
class LanguageModel:
    languages: list[str]      # the language of each centroid
    centroids: np.ndarray     # one row each
    weights: np.ndarray       # inverse document frequency of each dimension
    limits: np.ndarray        # least cosine of a text with 1, 2 to 3, 4 to 7, ... different trigrams


def trigrams(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text: one row for a text.

    Capitals count as small letters, and ASCII characters that are no letters as one separator."""
    space = pa.scalar(" ", pa.large_string())
    lower = pa.compute.binary_join_element_wise(
        space, pa.compute.utf8_lower(texts.cast(pa.large_string()).fill_null("")), space,
        pa.scalar("", pa.large_string()))
    _, offsets, data = lower.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lower.offset:lower.offset + len(lower) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if bounds[-1] > bounds[0] \
        else np.zeros(0, np.uint8)
    codes = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    owner = np.repeat(np.arange(len(lower), dtype=np.int32), np.diff(bounds))
    same = (owner[2:] == owner[:-2]) & (codes[1:-1] != 32)
    grams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[same] * np.uint32(2654435761)
    cells = owner[2:][same].astype(np.int64) * DIMENSIONS + (grams >> np.uint32(20))
    return np.bincount(cells, minlength=len(lower) * DIMENSIONS).reshape(
        len(lower), DIMENSIONS).astype(np.float32)


def vectors(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; a text without trigrams has the zero vector."""
    found = np.log1p(trigrams(texts)) * weights
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, number: int, steps: int = 10) -> np.ndarray:
    """Centroids of length one of at most ``number`` clusters by cosine, without very small clusters."""
    picked = [0]
    for _ in range(1, min(number, len(points))):  # start from points far apart
        picked.append(int(np.argmin((points @ points[picked].T).max(axis=1))))
    centroids = points[picked]
    for _ in range(steps):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.stack([points[nearest == c].sum(axis=0) for c in range(len(centroids))])
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 0, sums / np.maximum(length, 1e-12), centroids)
    members = np.bincount((points @ centroids.T).argmax(axis=1), minlength=len(centroids))
    return centroids[members >= min(LEAST_PART * len(points), members.max())].astype(np.float32)


def size_class(points: np.ndarray) -> np.ndarray:
    """0 for vectors of one trigram at most, 1 for two or three, 2 for four to seven, and so on."""
    return np.log2(np.maximum((points > 0).sum(axis=1), 1)).astype(int)


def unlearned(points: np.ndarray, number: int) -> np.ndarray:
    """The cosine of each point to the nearest of the centroids that points of the other half have."""
    found = np.zeros(len(points), np.float32)
    for half in (0, 1) if len(points) > 1 else ():
        found[half::2] = (points[half::2] @ cluster(points[1 - half::2], number).T).max(axis=1)
    return found


def cosine_limits(classes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """The least cosine accepted for texts of each size class, from texts that were not learned."""
    limits = FLOOR * np.sqrt(np.minimum(2.0 ** np.arange(DIMENSIONS.bit_length()), FULL) / FULL)
    shorter = 0.0
    for k in range(len(limits)):
        reached = cosines[classes == k]
        if len(reached) >= ENOUGH:
            shorter = SHARE * np.quantile(reached, LOWEST)
        limits[k] = max(limits[k], shorter)
    return limits


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn from the rows of ``docs`` with a text and a language.

    Document frequencies come from all of them; the centroids from at most ``per_language``
    texts of each language, picked by a hash of their key."""
    ship_by_value(trigrams, parts)
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(F.col(key)).alias("place"))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(DIMENSIONS, np.int64), 0
        for batch in batches:
            for part in parts(batch.column(0), ROWS):
                total += (trigrams(part) > 0).sum(axis=0)
                rows += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, DIMENSIONS)),
                                          pa.array(np.append(rows, total))], ["dimension", "texts"])

    frequencies = (docs.select("text").mapInArrow(seen, "dimension bigint, texts bigint")
                   .groupBy("dimension").agg(F.sum("texts")).toPandas().set_index("dimension").iloc[:, 0])
    frequencies = frequencies.reindex(range(-1, DIMENSIONS), fill_value=0).to_numpy()
    weights = np.log((1 + frequencies[0]) / (1 + frequencies[1:])).astype(np.float32) + 1

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate([vectors(part, weights) for part in parts(pa.array(rows["text"]), ROWS)])
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "centroids": [list(cluster(points, clusters))],
                             "classes": [size_class(points)], "cosines": [unlearned(points, clusters)]})

    # Only the texts with the smallest places can be picked, so the others stay where they are.
    ranked = Window.partitionBy("lang").orderBy("place")
    below = F.lit(False)
    for lang, number in docs.groupBy("lang").count().collect():
        part = min(1.0, 4 * per_language / number)
        below |= (F.col("lang") == lang) & (F.col("place") <= min(int((2 * part - 1) * 2**63), 2**63 - 1))
    learned = (docs.where(below).withColumn("rank", F.row_number().over(ranked))
               .where(F.col("rank") <= per_language)
               .groupBy("lang").applyInPandas(
                   centroids, "lang string, centroids array<array<float>>, classes array<int>, cosines array<float>")
               .orderBy("lang").collect())
    return LanguageModel(
        [row.lang for row in learned for _ in row.centroids],
        np.array([c for row in learned for c in row.centroids], np.float32).reshape(-1, DIMENSIONS), weights,
        cosine_limits(*(np.array([x for row in learned for x in row[column]]) for column in ("classes", "cosines"))))


def nearest(text: Column, model: LanguageModel) -> Column:
    """A struct of the language of the nearest centroid, the cosine to it, and whether that is too small for a
    text of its size."""
    ship_by_value(trigrams, parts)
    languages, centroids, weights, limits = model.languages, model.centroids, model.weights, model.limits

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            at, cosine, far = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0, bool)]
            for part in parts(batch, ROWS):
                found = vectors(part, weights)
                near = found @ centroids.T
                at.append(near.argmax(axis=1))
                cosine.append(near.max(axis=1))
                far.append((cosine[-1] < limits[size_class(found)]) | ~found.any(axis=1))
            names = pa.array(languages, pa.string()).take(pa.array(np.concatenate(at)))
            yield pa.StructArray.from_arrays(
                [names, pa.array(np.clip(np.concatenate(cosine), 0, 1), pa.float64()),
                 pa.array(np.concatenate(far))], ["lang", "cosine", "far"])

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "lang string, cosine double, far boolean")(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (the cosine, 0 to 1) and ``lang_rejected``.

    A text with letters keeps the nearest language even if it is rejected."""
    letters = F.coalesce(F.regexp_like(F.col(text), F.lit(r"\p{L}")), F.lit(False))
    if not model.languages:
        return (docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("lang_score", F.lit(0.0))
                .withColumn("lang_rejected", ~letters))
    return (docs.withColumn("_near", nearest(F.col(text), model)).withColumn("_letters", letters)
            .withColumn("lang_pred", F.when(F.col("_letters"), F.col("_near.lang")).otherwise(UNKNOWN))
            .withColumn("lang_score", F.when(F.col("_letters"), F.col("_near.cosine")).otherwise(0.0))
            .withColumn("lang_rejected", ~F.col("_letters") | F.col("_near.far"))
            .drop("_near", "_letters"))
