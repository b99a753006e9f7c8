"""DuckDB SQL stating what some jobs return, over the input tables
registered as views under their own names.  Tests compare each job with its
statement.  Copies of a feed position are exact, so SELECT DISTINCT over a
record's columns keeps one per position."""

# Valid records (three or more topic parts and a commit second), one per seq,
# with their source parts.
_VALID = """
SELECT DISTINCT seq, split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
       split_part(topic, '.', 3) AS tbl, operation, ts_sec, ts_ms, record_key, before, after
FROM change_records
WHERE len(string_split(topic, '.')) >= 3 AND ts_sec IS NOT NULL
"""

_SHORT_OP = """CASE upper(operation) WHEN 'READ' THEN 'r' WHEN 'CREATE' THEN 'c'
     WHEN 'INSERT' THEN 'c' WHEN 'UPDATE' THEN 'u' WHEN 'DELETE' THEN 'd' END"""

CAPTURED_TABLES = """
WITH t AS (
  SELECT DISTINCT seq, split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
         split_part(topic, '.', 3) AS tbl, upper(operation) AS operation
  FROM change_records WHERE len(string_split(topic, '.')) >= 3)
SELECT server, db, tbl, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (WHERE operation = 'READ') AS reads,
       count(*) FILTER (WHERE operation = 'CREATE') AS creates,
       count(*) FILTER (WHERE operation = 'UPDATE') AS updates,
       count(*) FILTER (WHERE operation = 'DELETE') AS deletes
FROM t GROUP BY server, db, tbl
"""

_LAST_PER_KEY = """
WITH v AS (""" + _VALID + """),
r AS (SELECT *, row_number() OVER (PARTITION BY db, tbl, record_key ORDER BY seq DESC) AS rn
      FROM v {where})
"""

CURRENT_STATE = _LAST_PER_KEY.format(where="") + f"""
SELECT db, tbl, record_key, {_SHORT_OP} AS op, seq, after AS row
FROM r WHERE rn = 1 AND upper(operation) <> 'DELETE'
"""

STATE_AS_OF = _LAST_PER_KEY.format(where="WHERE seq <= 170985600000000000") + f"""
SELECT db, tbl, record_key, {_SHORT_OP} AS op, seq, after AS row
FROM r WHERE rn = 1 AND upper(operation) <> 'DELETE'
"""

COMPACT_CHANGE_LOG = _LAST_PER_KEY.format(where="") + f"""
SELECT db, tbl, record_key, {_SHORT_OP} AS op, seq, before, after FROM r WHERE rn = 1
"""

_WINDOWED = """
WITH v AS (""" + _VALID + """)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + {size}) * 1000000) AS window_end, db, tbl, count(*) AS n,
       '[' || strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') || '-' ||
       strftime(make_timestamp((ws + {size}) * 1000000), '%Y-%m-%d %H:%M:%S') || ']' AS label
FROM (SELECT *, (ts_sec // {slide}) * {slide} - k * {slide} AS ws
      FROM v, range(0, {size} // {slide}) AS t(k))
GROUP BY ws, db, tbl
"""

TABLE_ACTIVITY = _WINDOWED.format(size=600, slide=600)

SLIDING_TABLE_ACTIVITY = _WINDOWED.format(size=600, slide=300)

DAILY_ACTIVITY_HALF_OPEN = """
WITH v AS (""" + _VALID + """)
SELECT make_timestamp(ws * 1000000) AS window_start, db, tbl, count(*) AS n,
       '窗口[ ' || strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') || ',' ||
       strftime(make_timestamp((ws + 86400) * 1000000), '%Y-%m-%d %H:%M:%S') || ' ) ' AS label
FROM (SELECT *, (ts_sec // 86400) * 86400 AS ws FROM v)
GROUP BY ws, db, tbl
"""

LATE_ARRIVALS = """
WITH v AS (""" + _VALID + """)
SELECT seq, db, tbl, make_timestamp(ts_sec * 1000000) AS commit_ts,
       make_timestamp(ts_ms * 1000) AS arrived_ts, ts_ms - ts_sec * 1000 AS lag_ms
FROM v WHERE ts_ms - ts_sec * 1000 > 600000
"""

REJECT_MALFORMED_RECORDS = """
SELECT seq, topic, operation, ts_sec,
       CASE WHEN len(string_split(topic, '.')) < 3 THEN 'topic' ELSE 'ts_sec' END AS reason
FROM change_records
WHERE len(string_split(topic, '.')) < 3 OR ts_sec IS NULL
"""

DEDUPE_REDELIVERED_RECORDS = """
SELECT DISTINCT seq, topic, operation, ts_sec, ts_ms, record_key, before, after
FROM change_records
"""

_CHANGE_LOG_ROWS = f"""
SELECT seq, db, tbl, {_SHORT_OP} AS op, make_timestamp(ts_sec * 1000000) AS ts,
       record_key, before, after
"""

LAND_FEED_BY_TABLE = "WITH v AS (" + _VALID + ")" + _CHANGE_LOG_ROWS + "FROM v"

CHANGES_SINCE = "WITH v AS (" + _VALID + ")" + _CHANGE_LOG_ROWS + """FROM v
WHERE upper(operation) <> 'READ' AND seq > (SELECT max(seq) FROM change_records)
"""

SELECT_TABLES = r"""
SELECT seq, topic FROM change_records
WHERE len(string_split(topic, '.')) >= 3
  AND split_part(topic, '.', 2) IN ('shop', 'monitor')
  AND (regexp_full_match(split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3), 'shop\.order_.*')
    OR regexp_full_match(split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3), 'shop\.orders')
    OR regexp_full_match(split_part(topic, '.', 2) || '.' || split_part(topic, '.', 3), 'monitor\.camera_status'))
"""

IMAGE_SCHEMA_DRIFT = """
WITH v AS (""" + _VALID + """),
f AS (SELECT DISTINCT seq, db, tbl, unnest(json_keys(coalesce(after, before))) AS field FROM v)
SELECT db, tbl, field, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS changes
FROM f GROUP BY db, tbl, field
"""

_DECODED_UPSERTS = """
SELECT msg_offset AS seq, CAST(json_extract(msg_key, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(msg_value, '$.user_name') AS user_name,
       msg_value IS NULL AS is_delete
FROM upsert_messages
"""

READ_UPSERT_LOG = _DECODED_UPSERTS

UPSERT_LOG_CURRENT_STATE = """
WITH d AS (""" + _DECODED_UPSERTS + """),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM d)
SELECT user_id, user_name, seq AS msg_offset FROM r WHERE rn = 1 AND NOT is_delete
"""

UPSERT_LOG_COMPACTION = """
SELECT msg_offset, msg_partition, msg_key, msg_value, msg_ts
FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC) AS rn
      FROM upsert_messages)
WHERE rn = 1
"""

_RETRACTIONS = """
l AS (SELECT *, lag(name) OVER w AS prev_name, lag(is_delete) OVER w AS prev_delete,
             lag(seq) OVER w AS prev_seq
      FROM d WINDOW w AS (PARTITION BY id ORDER BY seq)),
p AS (SELECT *, prev_seq IS NOT NULL AND NOT prev_delete AS prev_present FROM l)
SELECT '+I' AS kind, id, name, seq FROM p WHERE NOT is_delete AND NOT prev_present
UNION ALL
SELECT '-U', id, prev_name, seq FROM p
WHERE NOT is_delete AND prev_present AND prev_name IS DISTINCT FROM name
UNION ALL
SELECT '+U', id, name, seq FROM p
WHERE NOT is_delete AND prev_present AND prev_name IS DISTINCT FROM name
UNION ALL
SELECT '-D', id, prev_name, seq FROM p WHERE is_delete AND prev_present
"""

RETRACT_CHANGELOG = (
    "SELECT kind, id AS user_id, name AS user_name, seq AS msg_offset FROM ("
    "WITH d AS (SELECT seq, user_id AS id, user_name AS name, is_delete FROM ("
    + _DECODED_UPSERTS + "))," + _RETRACTIONS + ")")

_MEMBER_LOG = """
WITH v AS (""" + _VALID + """),
m AS (SELECT seq, upper(operation) = 'DELETE' AS is_delete,
             CAST(coalesce(json_extract(CASE WHEN upper(operation) = 'DELETE' THEN before
                                                             ELSE after END, '$.id'),
                           json_extract(record_key, '$.id')) AS BIGINT) AS id,
             CASE WHEN upper(operation) = 'DELETE' THEN NULL
                  ELSE json_extract_string(after, '$.name') END AS name
      FROM v WHERE db = 'crm' AND tbl = 'members' AND seq > 170925120000000000),
d AS (SELECT CAST(170925120000000000 AS BIGINT) AS seq, id, name, FALSE AS is_delete
      FROM member_rows
      UNION ALL SELECT seq, id, name, is_delete FROM m)
"""

MEMBERS_RETRACTIONS = _MEMBER_LOG + "," + _RETRACTIONS

MEMBERS_MIRROR_MERGE = _MEMBER_LOG + """
SELECT id, name, seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM d)
WHERE rn = 1 AND NOT is_delete
"""

REPLICATE_POSITIONAL = "SELECT id AS user_id, name AS user_name FROM member_rows"

BACKFILL_NEW_TABLES = """
WITH shaped AS (SELECT * FROM change_records WHERE len(string_split(topic, '.')) >= 3),
t AS (SELECT split_part(topic, '.', 1) AS server, split_part(topic, '.', 2) AS db,
             split_part(topic, '.', 3) AS tbl,
             bool_or(upper(operation) = 'READ') AS has_read
      FROM shaped GROUP BY 1, 2, 3),
w AS (SELECT * FROM capture_list WHERE enabled)
SELECT w.entry_id, w.server, w.db_name, t.tbl,
       CASE WHEN t.tbl IS NULL THEN TRUE ELSE w.first_seq IS NULL AND NOT t.has_read END
         AS needs_snapshot
FROM w LEFT JOIN t
  ON t.server = w.server AND t.db = w.db_name AND regexp_full_match(t.tbl, w.table_pattern)
"""

CHANGE_FEED_ACTIVITY = """
WITH v AS (""" + _VALID + """),
c AS (SELECT v.* FROM v
      WHERE EXISTS (SELECT 1 FROM capture_list w
                    WHERE w.enabled AND w.server = v.server AND w.db_name = v.db
                      AND regexp_full_match(v.tbl, w.table_pattern)))
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 600) * 1000000) AS window_end, db, tbl, count(*) AS n,
       '[' || strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') || '-' ||
       strftime(make_timestamp((ws + 600) * 1000000), '%Y-%m-%d %H:%M:%S') || ']' AS label
FROM (SELECT *, (ts_sec // 600) * 600 AS ws FROM c)
GROUP BY ws, db, tbl
"""

ACTIVITY_BY_OPERATION = """
WITH v AS (""" + _VALID + """)
SELECT make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 600) * 1000000) AS window_end, db, tbl,
       count(*) FILTER (WHERE upper(operation) = 'READ') AS reads,
       count(*) FILTER (WHERE upper(operation) IN ('CREATE', 'INSERT')) AS inserts,
       count(*) FILTER (WHERE upper(operation) = 'UPDATE') AS updates,
       count(*) FILTER (WHERE upper(operation) = 'DELETE') AS deletes,
       count(*) AS n
FROM (SELECT *, (ts_sec // 600) * 600 AS ws FROM v)
GROUP BY ws, db, tbl
"""

HOT_KEYS_REPORT = """
WITH v AS (""" + _VALID + """),
c AS (SELECT make_timestamp((ts_sec // 86400) * 86400 * 1000000) AS window_start, db, tbl,
             record_key, count(*) AS changes
      FROM v GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start, db, tbl
                                   ORDER BY changes DESC, record_key ASC) AS rank FROM c)
SELECT window_start, db, tbl, record_key, changes, rank FROM r WHERE rank <= 10
"""
