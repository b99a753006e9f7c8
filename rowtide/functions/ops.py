"""Operation names of connector records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compact_op(operation="operation") -> Column:
    """The compact envelope's op: the lower-cased name, with insert and create
    written as c, update as u and delete as d; any other name passes through,
    so a snapshot read stays 'read'."""
    low = F.lower(_col(operation))
    return (F.when(low.isin("insert", "create"), F.lit("c"))
             .when(low == "update", F.lit("u"))
             .when(low == "delete", F.lit("d"))
             .otherwise(low))


def short_op(operation="operation") -> Column:
    """The change log's op: r for a snapshot read, else as ``compact_op``."""
    op = compact_op(operation)
    return F.when(op == "read", F.lit("r")).otherwise(op)
