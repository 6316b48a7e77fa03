"""Exact decimal money arithmetic.

Spark's ``round`` on decimals rounds half away from zero, the rounding the
reports use. Sums of ``decimal(12,2)`` are ``decimal(22,2)``; results are cast
back to the report types so that schemas stay stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schema import MONEY_SUM, RATIO


def money(col: Column | str, dtype: T.DecimalType = MONEY_SUM) -> Column:
    """Round to cents, half away from zero, as ``decimal(22,2)`` by default."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 2).cast(dtype)


def safe_ratio(num: Column, den: Column, places: int = 4) -> Column:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0 or NULL.

    Operands should be single sums (``decimal(22,2)``) so the quotient keeps
    16 decimal places before the final rounding.
    """
    return F.when(den != 0, F.round(num / den, places)).cast(RATIO)


def growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous, to 4 places; the base keeps its sign."""
    return safe_ratio(current - previous, previous)


def exact_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of whole numbers ``total / count`` rounded half away from zero, exactly.

    Works on integers scaled by ``10**places`` so no intermediate rounding occurs;
    NULL when ``count`` is 0.
    """
    scale = 10 ** places
    t = total.cast(T.DecimalType(38, 0))
    c = count.cast(T.DecimalType(38, 0))
    rounded = F.floor((F.abs(t) * (2 * scale) + c) / (c * 2))
    signed = F.when(t < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed / scale).cast(T.DecimalType(12, places)))
