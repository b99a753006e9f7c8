"""Date and time rules for temporal columns and connector encodings.

Formatting is independent of the session time zone: instants are first
turned into UTC wall clocks (``TIMESTAMP_NTZ``), then shifted to a zone
by name, then cast to text.  Spark's cast to string prints seconds and
trims trailing zeros of the fraction (``11:50:00.12``).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ntz() -> Column:
    """The wall clock 1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_days(days) -> Column:
    """DATE from days since 1970-01-01."""
    return F.date_from_unix_date(_col(days).cast("int"))


def date_text(date) -> Column:
    """A DATE as yyyy-MM-dd."""
    return _col(date).cast("string")


def time_text(micros) -> Column:
    """A TIME given as microseconds since midnight, as HH:mm:ss with a
    trimmed fraction only when non-zero; null outside [0, 24 h)."""
    m = _col(micros).cast("long")
    clock = F.timestamp_add("MICROSECOND", m, epoch_ntz()).cast("string")
    return F.when((m >= 0) & (m < MICROS_PER_DAY), F.substring(clock, 12, 64))


def wall_clock_from_millis(millis) -> Column:
    """TIMESTAMP_NTZ from epoch milliseconds of a wall clock, with no zone shift."""
    return F.timestamp_add("MILLISECOND", _col(millis).cast("long"), epoch_ntz())


def instant_wall_clock(instant, zone: str = "UTC") -> Column:
    """The wall clock (TIMESTAMP_NTZ) that an instant shows in ``zone``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch_ntz())
    if zone.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def wall_clock_text(ntz) -> Column:
    """A TIMESTAMP_NTZ as yyyy-MM-dd HH:mm:ss[.fraction], trailing zeros trimmed."""
    return _col(ntz).cast("string")


def instant_text(instant, zone: str = "UTC") -> Column:
    """An instant shifted to ``zone`` and printed without an offset."""
    return wall_clock_text(instant_wall_clock(instant, zone))


def utc_second_text(instant) -> Column:
    """An instant as yyyy-MM-dd HH:mm:ss in UTC (whole seconds)."""
    return F.date_format(instant_wall_clock(instant, "UTC"), "yyyy-MM-dd HH:mm:ss")
