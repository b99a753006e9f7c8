"""Printable labels of time windows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.functions.temporal import utc_second_text

# Prefix of the half-open window label: the word "window" in Chinese, as
# existing dashboards of this label style expect it.
HALF_OPEN_PREFIX = "窗口"


def bracket_label(start, end) -> Column:
    """'[start-end]', both ends as yyyy-MM-dd HH:mm:ss UTC."""
    return F.concat(F.lit("["), utc_second_text(start), F.lit("-"),
                    utc_second_text(end), F.lit("]"))


def half_open_label(start, end) -> Column:
    """'窗口[ start,end ) ', both ends as yyyy-MM-dd HH:mm:ss UTC."""
    return F.concat(F.lit(HALF_OPEN_PREFIX + "[ "), utc_second_text(start), F.lit(","),
                    utc_second_text(end), F.lit(" ) "))
