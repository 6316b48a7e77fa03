"""Merging one-row reports without a cross join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_rows(*frames: DataFrame) -> DataFrame:
    """Place the columns of several one-row DataFrames side by side in one row.

    The frames are stacked with their columns aligned (absent columns NULL) and
    folded by ``max``, which ignores the NULLs. Each input must have exactly one
    row and its own column names.
    """
    columns = [c for f in frames for c in f.columns]
    if len(set(columns)) != len(columns):
        raise ValueError("combine_rows needs distinct column names")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
