"""Token counts with a cache keyed by content.

The cache is a Parquet table of (tokenizer digest, content digest, tokens).
A run digests every text, looks the digests up, encodes only one copy of each
text that the cache lacks and appends the new counts.  A later run over an
overlapping corpus then encodes only what is new.

A null text counts as empty.  The cache may miss, be empty, or hold counts of
other tokenizers; runs that append the same count twice do no harm.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import ship_by_value

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"
# Texts are handed to the tokenizer in groups of about this many characters.
GROUP_CHARS = 500_000


def content_digest(text: Column) -> Column:
    """SHA-256 of a text; null and empty texts share one digest."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _counter(tokenizer: bytes, is_json: bool):
    """A function from a list of texts to their token counts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if is_json:
        from tokenizers import Tokenizer
        library = Tokenizer.from_str(tokenizer.decode())
        library.no_truncation()
        library.no_padding()
        return lambda texts: [len(e) for e in library.encode_batch_fast(texts, add_special_tokens=False)]
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=tokenizer)
    return lambda texts: [len(ids) for ids in library.encode(texts, num_threads=1)]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def encode_counts(text: Column, tokenizer: bytes, is_json: bool = True) -> Column:
    """Tokens of each text, without begin, end or other added tokens."""
    ship_by_value(_counter)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(tokenizer, is_json)
        for batch in batches:
            yield pa.array([n for group in _groups([t or "" for t in batch.to_pylist()])
                            for n in count(group)], pa.int64())

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, "bigint")(text)


def count_tokens(docs: DataFrame, tokenizer: bytes, cache: str, is_json: bool = True,
                 text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each text in column ``into``.

    ``cache`` is the folder of the cache table; it is made on first use and
    only ever appended to.  ``is_json`` tells a file of the tokenizers library
    from a SentencePiece model."""
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.max("n_tokens").alias(into)))

    texts = docs.select(content_digest(F.col(text)).alias("content"), F.col(text).alias("text"))
    # The first copy of a text is picked before the shuffle and again after it.
    misses = (texts.groupBy("content").agg(F.first("text").alias("text"))
              .join(known(), "content", "left_anti"))
    (misses.select(F.lit(version).alias("tokenizer"), "content",
                   encode_counts(F.col("text"), tokenizer, is_json).alias("n_tokens"))
     .write.mode("append").parquet(cache))
    counts = known().withColumnRenamed("content", "_content")
    return (docs.drop(into).withColumn("_content", content_digest(F.col(text)))
            .join(counts, "_content").drop("_content"))
