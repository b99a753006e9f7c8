"""Declared schemas of the inputs and of the change log.

Feeds are always read with these schemas, never inferred, so a new or
missing file cannot change a job's types.
"""

from pyspark.sql import types as T

# Raw connector records, one per captured row change.
CHANGE_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),          # feed position, orders a key's changes
    T.StructField("topic", T.StringType()),      # server.database.table
    T.StructField("operation", T.StringType()),  # READ, CREATE, UPDATE, DELETE
    T.StructField("ts_sec", T.LongType()),       # commit time, epoch seconds
    T.StructField("ts_ms", T.LongType()),        # connector time, epoch milliseconds
    T.StructField("record_key", T.StringType()), # primary key as JSON
    T.StructField("before", T.StringType()),     # row image before, JSON
    T.StructField("after", T.StringType()),      # row image after, JSON
])

# Landed topic messages holding standard change envelopes.
ENVELOPE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

# Upsert topic of a replicated keyed table.
UPSERT_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

MEMBER_ROWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

ORDER_ROWS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(22, 2)),
    T.StructField("order_date", T.DateType()),
    T.StructField("pickup_time", T.LongType()),        # TIME, microseconds since midnight
    T.StructField("created_at", T.TimestampNTZType()), # DATETIME, wall clock
    T.StructField("updated_at", T.TimestampType()),    # TIMESTAMP, instant
    T.StructField("note", T.StringType()),
])

CAPTURE_LIST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_pattern", T.StringType()),  # regex over the whole table name
    T.StructField("enabled", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("server_zone", T.StringType()),
])

# Key ranges in which a table's snapshot was read.
ORDER_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("first_order_id", T.LongType()),
    T.StructField("last_order_id", T.LongType()),
    T.StructField("start_seq", T.LongType()),
])

# Columns of the source tables.
SOURCE_COLUMNS = T.StructType([
    T.StructField("column_id", T.LongType()),
    T.StructField("server", T.StringType()),
    T.StructField("db_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("sql_type", T.StringType()),
])

# The change log every operator works on: one row per change.
CHANGE_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("db", T.StringType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("op", T.StringType()),          # r, c, u, d
    T.StructField("ts", T.TimestampType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
])

# Decoded images of shop.orders change records.
ORDER_IMAGE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("amount", T.DecimalType(22, 2)),
    T.StructField("order_date", T.IntegerType()),   # days since 1970-01-01
    T.StructField("pickup_time", T.LongType()),     # microseconds since midnight
    T.StructField("created_at", T.LongType()),      # epoch milliseconds of the wall clock
    T.StructField("updated_at", T.StringType()),    # ISO instant ending in Z
    T.StructField("trace_id", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("channel", T.StringType()),
])

LINE_IMAGE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("price", T.DecimalType(22, 2)),
])

CAMERA_IMAGE = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
])

EVENT_IMAGE = T.StructType([
    T.StructField("camera_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("level", T.LongType()),
])

MEMBER_IMAGE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

UPSERT_KEY = T.StructType([T.StructField("user_id", T.LongType())])
UPSERT_VALUE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
])
