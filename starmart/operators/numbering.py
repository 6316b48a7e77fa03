"""Dense 1..N numbering in a global sort order without a single-task window.

A window with no partition moves every row to one task. Instead the rows are
range-partitioned and sorted on the order keys, each row takes its position
within its partition, and a tiny table of per-partition counts (one row per
partition, so its size is bounded by the partition count) supplies the
offsets. The positioned rows are written once before the counts are taken,
because range boundaries come from sampling and must not change between the
two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.store import materialize


def dense_number(df: DataFrame, order: list[Column], id_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order`` (which must be a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    pid = F.spark_partition_id()
    positioned = ranged.select(
        "*",
        pid.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_pos"),
    )
    positioned = materialize(positioned, "numbering")
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = positioned.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns], (F.col("_offset") + F.col("_pos") + 1).cast("long").alias(id_col)
    )
