"""Parquet tables and landing folders, always read with a declared schema.

A table named ``name`` lives in ``<folder>/<name>.parquet`` (one file or a
folder of files).  Streaming reads take a landing folder; a single-file
table is streamed from its parent folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowtide import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "change_records": schemas.CHANGE_RECORDS,
    "envelope_messages": schemas.ENVELOPE_MESSAGES,
    "upsert_messages": schemas.UPSERT_MESSAGES,
    "member_rows": schemas.MEMBER_ROWS,
    "order_rows": schemas.ORDER_ROWS,
    "order_rows_later": schemas.ORDER_ROWS,
    "capture_list": schemas.CAPTURE_LIST,
    "new_table_records": schemas.CHANGE_RECORDS,
    "order_chunks": schemas.ORDER_CHUNKS,
    "source_columns": schemas.SOURCE_COLUMNS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_change_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_records")


def read_envelope_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "envelope_messages")


def read_upsert_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upsert_messages")


def read_member_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "member_rows")


def read_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows")


def read_capture_list(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "capture_list")


def stream_table(spark: SparkSession, source: str, name: str,
                 max_files_per_trigger: int | None = None,
                 single_file: bool = False) -> DataFrame:
    """Stream table ``name`` from a landing folder.

    ``source`` is a landing folder holding rows of table ``name`` in Parquet
    files, directly or in subfolders (one per delivery); files are taken in
    order of arrival.  With ``single_file`` it is instead the folder that
    holds ``<name>.parquet`` as one file, which is then read as one
    micro-batch.  Each trigger takes at most ``max_files_per_trigger`` new
    files."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    else:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(source)
