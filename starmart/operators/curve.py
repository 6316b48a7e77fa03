"""Clustering by several columns at once, along a space-filling curve.

Sorting by one column lets lookups by that column alone skip stored data. Here each column's
values are dealt into ranges of about equally many values, and the bits of the range numbers
take turns in one number (a Z-order). Rows near each other by this number agree roughly in every
column, so files and row groups sorted by it have narrow ranges in all of them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLED = 64  # values looked at for each range


def range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Values that part the distinct values of ``column`` into about equal ``ranges``.

    They are estimated from a sample of ``ranges`` * 64 distinct values, chosen by hash.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    sampled = values.orderBy(F.xxhash64(column), column).limit(ranges * SAMPLED)
    # Gathered by a task: collecting the limited rows would bring a sample of every partition to the driver.
    sample = sorted(sampled.agg(F.collect_list(column)).collect()[0][0])
    return sorted({sample[len(sample) * k // ranges] for k in range(1, ranges)}) if sample else []


def _range_number(column: str, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are not above the value, found by halving; 0 for NULL."""
    def within(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low).cast("long")
        middle = (low + high) // 2
        return F.when(F.col(column) >= F.lit(bounds[middle]), within(middle + 1, high)).otherwise(within(low, middle))

    return within(0, len(bounds))


def curve_position(df: DataFrame, columns: list[str], bits: int = 5, listed: Mapping[str, DataFrame] | None = None) -> Column:
    """The place of a row on the curve through ``columns``, each with 2 ** ``bits`` ranges; NULL is in the first range.

    ``listed`` may name smaller tables that hold the values of a column, to be read in place of ``df``.
    """
    listed = listed or {}
    place = F.lit(0).cast("long")
    numbers = [_range_number(column, range_bounds(listed.get(column, df), column, 1 << bits)) for column in columns]
    for level in reversed(range(bits)):
        for number in numbers:
            place = F.shiftleft(place, 1) + F.shiftright(number, level).bitwiseAND(F.lit(1))
    return place
