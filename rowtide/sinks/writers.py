"""Folder, text and topic writers.

File writes commit through Spark's output committer, so a failed job leaves
no partial output, and a retried task never writes a row twice.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_once(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``df`` once into a new table at ``path`` and return the table.

    Use it for results with side effects (posted alerts) and to cut long
    lineage: later reads use the written rows, never recompute them."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      fmt: str = "parquet") -> DataFrame:
    """Write a table partitioned by ``partition_by`` and return it.

    No repartition by the partition columns first: that would send a hot
    table to one task.  Each task writes its own file per partition value,
    sorted locally by Spark's writer."""
    return write_once(df, path, fmt, partition_by)


# Line encodings of ``write_lines``:
#   raw  - the value as it is; a value holding a line break is an error.
#   json - the value as a JSON string literal ("..." with \n, \", \\ escaped),
#          so any text reads back as one record.
LINE_ENCODINGS = ("raw", "json")


def encode_lines(df: DataFrame, column: str, encoding: str = "raw") -> DataFrame:
    """One text column ``value`` per record in the given line encoding."""
    if encoding not in LINE_ENCODINGS:
        raise ValueError(f"encoding must be one of {LINE_ENCODINGS}")
    c = F.col(column)
    if encoding == "json":
        literal = F.to_json(F.array(c))
        value = F.expr("substring(`_lit`, 2, length(`_lit`) - 2)")
        return df.select(literal.alias("_lit")).select(value.alias("value"))
    broken = F.raise_error(F.concat(F.lit("value holds a line break; use encoding='json': "),
                                    F.substring(c, 1, 80)))
    value = F.when(c.rlike("[\r\n]"), broken.cast("string")).otherwise(c)
    return df.select(value.alias("value"))


def write_lines(df: DataFrame, column: str, path: str, encoding: str = "raw") -> None:
    """Write one record per line of UTF-8 text to a new folder."""
    encode_lines(df, column, encoding).where(F.col("value").isNotNull()) \
        .write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, encoding: str = "raw") -> DataFrame:
    """Read a folder written by ``write_lines`` back as column ``line``."""
    text = spark.read.text(path)
    if encoding == "json":
        return text.select(F.from_json(F.concat(F.lit("["), "value", F.lit("]")),
                                       "array<string>")[0].alias("line"))
    return text.select(F.col("value").alias("line"))


@dataclass
class TopicSink:
    """Where messages (key, value) go: a Kafka topic, or a folder standing in
    for one (Parquet files of key and value, appended per write)."""
    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def write_topic(messages: DataFrame, sink: TopicSink) -> None:
    """Send (key, value) messages to one topic.  Delivery is at least once:
    a retried task may resend its messages."""
    df = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if sink.bootstrap_servers:
        writer = (df.write.format("kafka")
                  .option("kafka.bootstrap.servers", sink.bootstrap_servers)
                  .option("topic", sink.topic))
        for key, value in sink.options.items():
            writer = writer.option(key, value)
        writer.save()
        return
    if not sink.folder:
        raise ValueError("a topic sink needs bootstrap_servers or a folder")
    df.write.mode("append").parquet(f"{sink.folder.rstrip('/')}/{sink.topic}")


def read_topic_folder(spark: SparkSession, sink: TopicSink) -> DataFrame:
    return spark.read.schema("key string, value string").parquet(
        f"{sink.folder.rstrip('/')}/{sink.topic}")


def write_ordered_log(log: DataFrame, path: str, key: str = "key", order: str = "seq",
                      fmt: str = "parquet") -> DataFrame:
    """Write a keyed log so that each key's messages are in ``order`` order.

    Range partitioning on (key, order) keeps a key's messages in consecutive
    files in file-name order, and splits a hot key over several files
    instead of one task; each file is sorted by (key, order)."""
    ordered = log.repartitionByRange(key, order).sortWithinPartitions(key, order)
    return write_once(ordered, path, fmt)
