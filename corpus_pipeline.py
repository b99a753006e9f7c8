"""From raw documents to encoded training text, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes what a stage returns as a
Parquet table in the session's working folder and hands that table to the next stage, so
a lost executor costs part of one stage.  All stages but the last return the columns of
``documents``.

    spark-submit --py-files rowtide.zip corpus_pipeline.py /data/corpus /data/encoded
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import languages, mixing, near_lines, pieces, simhash
from rowtide.session import build_session, run_dir

MODEL = "piece_bpe_32k.model"


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those unlike every language of the labelled documents."""
    found = languages.identify(docs, languages.fit(docs))
    return found.where(~F.col("lang_rejected")).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents that have no other lines."""
    found = near_lines.drop_repeated_lines(docs)
    emptied = (F.col("n_lines_removed") > 0) & (F.trim("text") == "")
    return (found.where(~emptied).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id.

    Documents without an id come after all others, in the order of a digest of their text."""
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                                            F.xxhash64("text").alias("digest")))
    groups = simhash.near_duplicates(rows, shingle=4, distance=4, key="_row")
    kept = groups.where(F.col("_row") == F.col("component")).select("_row").distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights; a document can be used up to three times."""
    return mixing.deal(mixing.draw(docs)).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids of every text and the text that they decode to."""
    model = pieces.read_model(pieces.default_model(MODEL))
    return pieces.encode_and_decode(docs, model)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
