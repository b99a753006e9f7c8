"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def full_match(value, pattern) -> Column:
    """True when the regular expression ``pattern`` (a column) matches all of
    ``value``, case-sensitive."""
    return F.rlike(F.col(value), F.concat(F.lit(r"\A(?:"), F.col(pattern), F.lit(r")\z")))


def even_cuts(df: DataFrame, order: str, ranges: int) -> list[int]:
    """Values of ``order`` that cut the rows into about ``ranges`` even ranges,
    the smallest value first."""
    if ranges <= 1:
        least = df.agg(F.min(order)).first()[0]
        return [] if least is None else [least]
    found = df.agg(F.percentile_approx(order, [i / ranges for i in range(ranges)],
                                       20 * ranges)).first()[0]
    return sorted(set(found or []))


def range_number(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, found by halving."""
    if not cuts:
        return F.lit(0)
    edges = F.lit(cuts)
    steps = [1 << s for s in range(len(cuts).bit_length() - 1, -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(
        F.coalesce(F.get(edges, low + step - 1) <= value, F.lit(False)), low + step).otherwise(low))
