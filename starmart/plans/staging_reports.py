"""Reports on the landed lines themselves, before and after the change feed.

profile_order_lines
    One row per staging column: missing, empty and distinct values, range and most
    frequent value. Rows are turned into (column, value) pairs that are counted before
    they are shuffled, so a value on a third of all rows costs one row per task.
sales_restatement
    How merging the change feed alters each month's lines and revenue. Lines are unique
    by row_id on both sides, so one join on it finds revised, added and removed lines. It
    carries a SHA-256 digest of each line in place of the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import month_start
from starmart.functions.money import money
from starmart.plans.changes import apply_line_changes
from starmart.plans.cleaning import clean_order_lines, kept_lines
from starmart.schema import LINE_COLUMNS, STAGING_FIELDS
from starmart.sources.store import materialize

ORDERED = T.DecimalType(28, 4)  # holds every number and day of the staging columns exactly


def _value(name: str, kind: T.DataType) -> Column:
    """A column's value as (order, text): numbers and dates sort by ``order``, texts by ``text``."""
    column = F.col(name)
    if isinstance(kind, T.StringType):
        order = F.lit(None)
    else:
        order = F.unix_date(column) if isinstance(kind, T.DateType) else column
    return F.when(column.isNotNull(), F.struct(order.cast(ORDERED).alias("order"), column.cast("string").alias("text")))


def profile_order_lines(staging: DataFrame) -> DataFrame:
    """Profile of the 21 staging columns over all rows, repeats included."""
    spark = staging.sparkSession
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), _value(name, kind).alias("value")) for name, kind in STAGING_FIELDS])
    counts = staging.select(F.explode(pairs).alias("p")).groupBy("p.column_name", "p.value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    # The smallest of (-n, value) is the most frequent value, and the smallest of those that tie.
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("n"), F.col("value"))))
    profile = counts.groupBy("column_name").agg(
        F.sum(F.when(~present, F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value.text") == "", F.col("n"))).alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.min("value")["text"].alias("min_value"),
        F.max("value")["text"].alias("max_value"),
        top.alias("top"),
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(name) for name, _ in STAGING_FIELDS])).alias("column_name"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return names.join(profile, "column_name", "left").select(
        "column_name", number(F.col("null_count")).alias("null_count"), number(F.col("empty_count")).alias("empty_count"),
        number(F.col("distinct_count")).alias("distinct_count"), "min_value", "max_value",
        F.col("top.value.text").alias("top_value"), number(-F.col("top.n")).alias("top_count"))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines and sales per month of two sets of lines with unique row_ids, and what changed between them."""
    placed = F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("region").isNotNull()
    line = F.struct("order_date", "sales", F.unhex(F.sha2(F.to_json(F.struct(*LINE_COLUMNS)), 256)).alias("digest"))
    both = before.where(placed).select("row_id", line.alias("old")).join(
        after.where(placed).select("row_id", line.alias("new")), "row_id", "full")
    changed = ~F.col("old").eqNullSafe(F.col("new"))

    def side(name: str, is_new: bool) -> Column:
        return F.when(F.col(name).isNotNull(), F.struct(
            month_start(F.col(name)["order_date"]).alias("month"), F.col(name)["sales"].alias("sales"),
            F.lit(is_new).alias("is_new"), changed.alias("changed")))

    lines = both.select(F.explode(F.array(side("old", False), side("new", True))).alias("line")).where("line IS NOT NULL").select("line.*")
    new, old = F.col("is_new"), ~F.col("is_new")
    sums = lines.groupBy("month").agg(
        F.count_if(old).alias("lines_before"), F.count_if(new).alias("lines_after"),
        F.count_if(old & F.col("changed")).alias("removed_lines"), F.count_if(new & F.col("changed")).alias("added_lines"),
        money(F.sum(F.when(old, F.col("sales")))).alias("sales_before"),
        money(F.sum(F.when(new, F.col("sales")))).alias("sales_after"))
    zero = F.lit(0).cast("decimal(22,2)")
    change = F.coalesce("sales_after", zero) - F.coalesce("sales_before", zero)
    return sums.withColumn("sales_change", money(change))


def sales_restatement(kept: DataFrame, changes: DataFrame) -> DataFrame:
    """Each month's lines and revenue before and after ``changes`` are merged into the ``kept`` lines and cleaned again."""
    merged = materialize(apply_line_changes(kept, changes), "merged_lines")
    return restated_months(kept, kept_lines(clean_order_lines(merged)))
