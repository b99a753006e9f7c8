"""The corpus operators applied to the tables of one folder.

Each function takes a session and the folder that holds the input tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import contamination, conversations, languages, mixing, near_lines, pieces, repeats, simhash, sketches, spellings, token_counts, url_rules, vectors
from rowtide.llm.digests import digest_lines
from rowtide.session import run_dir

TOKEN_LIMIT = 512


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def piece_round_trip(spark: SparkSession, folder: str,
                     model: str = "piece_bpe_32k.model") -> DataFrame:
    """Digests of the SentencePiece ids of every text and of the text decoded from them."""
    proto = pieces.read_model(pieces.default_model(model))
    coded = pieces.encode_and_decode(documents(spark, folder).select("doc_id", "text"), proto)
    return coded.select(
        "doc_id", F.size("piece_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str = "byte_bpe_50k.json",
                    cache: str | None = None) -> DataFrame:
    """Tokens of every text, and whether they exceed the model's context of 512."""
    content = pieces.read_model(pieces.default_model(tokenizer))
    # Sizes are taken first, so that no text has to follow its count through the join.
    sized = documents(spark, folder).select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    counted = token_counts.count_tokens(sized, content, cache or run_dir(spark, "token-counts"),
                                        is_json=tokenizer.endswith(".json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it is in:
    shingles of four words, at most four differing bits."""
    found = simhash.near_duplicates(documents(spark, folder), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix with source weights 1, 2, 3, ..., none
    used more than three times."""
    drawn = mixing.draw(documents(spark, folder).select("doc_id", "source", "text"))
    return drawn.select("doc_id", F.col("mix_size").alias("size"),
                        F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
                        (F.col("mix_size") * F.size("mix_shards")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    The rest (``held_out``) measure how often the prediction is right."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.fit(docs.where(~held_out))
    return languages.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


# Hosts with the beginning of a path, and what becomes of the pages below it.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
              ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site rules on every page's URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and of an edited copy, and how much each text resembles its
    edited copy and the next document."""
    found = sketches.compare_with_edit(documents(spark, folder))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that also stand elsewhere."""
    found = repeats.remove_repeats(documents(spark, folder), window=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, but for one character at most."""
    docs = documents(spark, folder).select("doc_id", "text")
    return near_lines.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_lines_removed", "text")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9 or more, and one vector kept of each group."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vectors.near_vectors(rows, threshold=0.9).select(
        "vec_id", "n_links", F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"), "recall")


def conversation_repairs(turns: DataFrame, wanted: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every ``wanted`` conversation, with a digest of the repaired turns.

    A conversation of which no turn is left has no faults and an empty repair."""
    repairs = conversations.repair(turns).checkpoint()
    repaired = conversations.repaired_turns(turns, repairs).select(
        "conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = digest_lines(repaired, "conv_id", "line", "repaired_sha256")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (wanted.join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
            .na.fill(0, counts).na.fill("", ["audit"])
            .select("conv_id", *counts, "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in ten or more consecutive words of a benchmark item, and
    the items concerned."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = contamination.find_leaks(documents(spark, folder).select("doc_id", "text"), items, window=10)
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Near words and common spelling of every word with five occurrences or more."""
    return spellings.group_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
