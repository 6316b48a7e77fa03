"""Discount bands of the margin reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band labels in band order; the dash is an en dash (U+2013).
DISCOUNT_BANDS = ["0%", "0–10%", "10–20%", "20–30%", "30%+"]
# Upper edges of the middle bands, each included in its band.
DEFAULT_EDGES = ("0.10", "0.20", "0.30")


def discount_band(col: Column | str = "discount", edges=DEFAULT_EDGES) -> Column:
    """First matching band: exactly 0, then up to each edge (inclusive), else the top band.

    Negative discounts fall in the first edge band and NULL in the top band.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c == 0, F.lit(DISCOUNT_BANDS[0]))
    for label, edge in zip(DISCOUNT_BANDS[1:-1], edges):
        expr = expr.when(c <= F.lit(edge).cast("decimal(6,4)"), F.lit(label))
    return expr.otherwise(F.lit(DISCOUNT_BANDS[-1]))


def band_order(col: Column | str = "discount_bucket") -> Column:
    """Position of a band label, for sorting reports in band order."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, label in enumerate(DISCOUNT_BANDS):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(len(DISCOUNT_BANDS)))
