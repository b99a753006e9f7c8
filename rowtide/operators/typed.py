"""Images of any captured table, typed by the column types of the source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import image_variant, short_op, topic_db, topic_server, topic_tbl
from rowtide.operators.feed import valid_records
from rowtide.operators.temporals import temporal_text

TABLE = ["server", "db", "tbl"]
TEMPORAL = ("DATE", "TIME", "DATETIME", "TIMESTAMP")


def temporal_columns(columns: DataFrame) -> DataFrame:
    """(server, db, tbl, kinds): the date and time columns of each source table, by name.

    ``columns`` lists column_id, server, db_name, table_name, column_name and sql_type; of
    several rows for a column the smallest column_id counts."""
    one = columns.groupBy("server", F.col("db_name").alias("db"), F.col("table_name").alias("tbl"), "column_name").agg(
        F.upper(F.min_by("sql_type", "column_id")).alias("kind"))
    return one.where(F.col("kind").isin(*TEMPORAL)).groupBy(*TABLE).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "kind"))).alias("kinds"))


def typed_rows(records: DataFrame, columns: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each valid change of any table once: (server, db, tbl, seq, op, row).

    ``row`` is the new row as JSON, or the old one for a delete, with dates and times as standard text, instants in
    ``zone``.  Null fields and times outside a day are left out; other values keep every digit."""
    one = valid_records(records).dropDuplicates(["topic", "seq"])
    changes = one.select(topic_server().alias("server"), topic_db().alias("db"), topic_tbl().alias("tbl"), "seq",
                         short_op().alias("op"), "before", "after")
    image = image_variant(F.when(F.trim(F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))) != "",
                                 F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))))

    def text(field: Column, value: Column) -> Column:
        kind = F.col("kinds")[field]
        shown = temporal_text(kind, value, F.lit(zone))
        return F.when(kind.isNull(), value).otherwise(
            F.parse_json(F.coalesce(F.concat(F.lit('"'), shown, F.lit('"')), F.lit("null"))))

    fields = F.map_filter(F.transform_values(image.cast("map<string,variant>"), text), lambda k, v: ~F.is_variant_null(v))
    return (changes.join(temporal_columns(columns), TABLE, "left")
            .select(*TABLE, "seq", "op", F.to_json(fields).alias("row")))


def write_typed_tables(rows: DataFrame, out: str) -> dict[tuple[str, str, str], str]:
    """Write a table for each source table in ``rows`` (see ``typed_rows``), with the columns and types found in its
    rows, the position and the operation; returns the folders.

    ``rows`` should be a table partitioned by server, db and tbl, as each is read on its own.  One aggregate finds
    all schemas, so a table that no code names gets its own."""
    schemas = rows.groupBy(*TABLE).agg(F.schema_of_variant_agg(F.parse_json("row")).alias("schema")).collect()
    folders = {}
    for server, db, tbl, schema in schemas:
        kind = schema.replace("OBJECT<", "STRUCT<").replace("VOID", "STRING")
        own = rows.where((F.col("server") == server) & (F.col("db") == db) & (F.col("tbl") == tbl))
        folder = folders[server, db, tbl] = f"{out}/{server}/{db}/{tbl}"
        typed = F.variant_get(F.parse_json("row"), "$", kind) if kind.startswith("STRUCT") else F.struct(F.col("row"))
        own.select(F.struct("seq", "op").alias("change"), typed.alias("row")).write.mode("errorifexists").parquet(folder)
    return folders
