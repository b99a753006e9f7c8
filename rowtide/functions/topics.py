"""Topic names of the form ``server.database.table``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_part_count(topic="topic") -> Column:
    """Number of parts when the topic is split on '.'."""
    return F.size(F.split(_col(topic), r"\."))


def topic_server(topic="topic") -> Column:
    return F.split_part(_col(topic), F.lit("."), F.lit(1))


def topic_db(topic="topic") -> Column:
    return F.split_part(_col(topic), F.lit("."), F.lit(2))


def topic_tbl(topic="topic") -> Column:
    return F.split_part(_col(topic), F.lit("."), F.lit(3))


def is_valid_record(topic="topic", ts_sec="ts_sec") -> Column:
    """A record an envelope can be built from: three or more topic parts and a
    commit second."""
    return (topic_part_count(topic) >= 3) & _col(ts_sec).isNotNull()


def reject_reason(topic="topic", ts_sec="ts_sec") -> Column:
    """'topic' for a short topic (checked first), 'ts_sec' for a missing commit
    second, null for a valid record."""
    return (F.when(topic_part_count(topic) < 3, F.lit("topic"))
             .when(_col(ts_sec).isNull(), F.lit("ts_sec")))
