"""What held when: past labels, past order lines, and lines repaired for loading.

sales_by_valid_segment
    Revenue by the segment that a customer had on the order day, beside the segment of now.
    Each customer's versions and daily sums are put in one row by date, and every sum takes
    the version before it; so no version is multiplied, and a customer with very many lines
    has one sum per day.
order_line_history
    Dated versions of every order line, from one window over its changes.
repaired_lines, recover_quarantined_lines
    Lines that failed the cleaning for reasons that can be mended, mended and loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import money
from starmart.plans.build import build_warehouse, materialized_warehouse
from starmart.plans.changes import distinct_changes
from starmart.plans.extras import customer_history
from starmart.plans.warehouse import WAREHOUSE_CTES_SQL as _W
from starmart.schema import KEPT, STAGING_COLUMNS
from starmart.sources.store import materialize

REPAIRABLE = ["customer_conflict", "empty_postal_code"]


def sales_by_valid_segment(order_lines: DataFrame, cleaned: DataFrame) -> DataFrame:
    """month, segment, lines_then, sales_then, lines_latest, sales_latest.

    ``order_lines`` give the customers' history, ``cleaned`` (with status) the lines that count.
    """
    counted = cleaned.where(F.col("status").isin(KEPT, *REPAIRABLE) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = counted.groupBy("customer_id", F.col("order_date").alias("day")).agg(F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"))
    version = F.struct("segment").alias("version")  # never NULL itself, whatever the segment is
    versions = customer_history(order_lines).select("customer_id", F.col("valid_from").alias("day"), F.lit(0).alias("sums"), version)
    both = versions.unionByName(days.withColumn("sums", F.lit(1)), allowMissingColumns=True)
    by_day = Window.partitionBy("customer_id").orderBy("day", "sums")
    known = F.last("version", ignorenulls=True)
    dated = both.select(
        month_start("day").alias("month"), "sums", "lines", "sales",
        known.over(by_day.rowsBetween(Window.unboundedPreceding, 0))["segment"].alias("segment_then"),
        known.over(by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["segment"].alias("segment_latest"),
    ).where(F.col("sums") == 1)
    sense = lambda name: F.struct(F.col(f"segment_{name}").alias("segment"), *[
        (F.col(c) if name == own else F.lit(None).cast(kind)).alias(f"{c}_{own}")
        for own in ("then", "latest") for c, kind in (("lines", "long"), ("sales", "decimal(22,2)"))])
    parts = dated.select("month", F.explode(F.array(sense("then"), sense("latest"))).alias("s")).select("month", "s.*")
    return parts.groupBy("month", "segment").agg(
        F.coalesce(F.sum("lines_then"), F.lit(0)).alias("lines_then"), money(F.sum("sales_then")).alias("sales_then"),
        F.coalesce(F.sum("lines_latest"), F.lit(0)).alias("lines_latest"), money(F.sum("sales_latest")).alias("sales_latest"),
    ).orderBy("month", F.col("segment").asc_nulls_last())


def order_line_history(kept: DataFrame, changes: DataFrame) -> DataFrame:
    """The staging columns of every version of every line, with valid_from (NULL: from the start) and valid_to (NULL: now)."""
    made = distinct_changes(changes).withColumnRenamed("changed_at", "valid_from")
    first = kept.withColumn("op", F.lit("upsert"))
    rows = first.unionByName(made.select("row_id", "op", "change_id", "valid_from", *STAGING_COLUMNS[1:]), allowMissingColumns=True)
    following = F.lead("valid_from").over(Window.partitionBy("row_id").orderBy(F.col("valid_from").asc_nulls_first(), "change_id"))
    dated = rows.withColumn("valid_to", following)
    # Of changes made at one moment only the last one counts: the one before another moment.
    counts = ~F.coalesce(F.col("valid_from") == F.col("valid_to"), F.lit(False))
    return dated.where(counts & (F.col("op") == "upsert")).select(*STAGING_COLUMNS, "valid_from", "valid_to")


def repaired_lines(cleaned: DataFrame) -> DataFrame:
    """The quarantined lines that can be repaired, after repair, with the status that they had.

    Conflicting customer labels become the customer's latest ones, an empty postal code NULL.
    """
    broken = cleaned.where(F.col("status").isin(REPAIRABLE))
    conflicts = broken.where(F.col("status") == "customer_conflict")
    when = F.struct("order_date", "row_id")  # NULL dates come first
    latest = conflicts.groupBy(F.col("customer_id").alias("_customer")).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), when)).alias(f"_{c}") for c in ("customer_name", "segment")])
    joined = broken.join(latest, (F.col("customer_id") == F.col("_customer")) & (F.col("status") == "customer_conflict"), "left")
    label = lambda c: F.when(F.col("status") == "customer_conflict", F.col(f"_{c}")).otherwise(F.col(c))
    mended = {"customer_name": label("customer_name"), "segment": label("segment"), "postal_code": F.when(F.col("postal_code") != "", F.col("postal_code"))}
    return joined.select(*[mended.get(c, F.col(c)).alias(c) for c in STAGING_COLUMNS], "status")


def recover_quarantined_lines(cleaned: DataFrame, location: str, database: str) -> DataFrame:
    """Build the warehouse under ``location`` from kept and repaired lines together; return the repaired ones.

    The lines are cleaned again by the same rules. All keys are checked before any table is
    replaced, and lines that can't be repaired stay in quarantine.
    """
    repaired = materialize(repaired_lines(cleaned), "repaired_lines")
    lines = cleaned.where(F.col("status") == KEPT).unionByName(repaired).select(*STAGING_COLUMNS)
    build_warehouse(lines, location, database, materialized_warehouse(lines))
    return repaired


# DuckDB statements giving an independent answer (see ``WAREHOUSE_CTES_SQL``).
_LINES = ", ".join(STAGING_COLUMNS)

SALES_BY_VALID_SEGMENT_SQL = _W + """,
days AS (SELECT customer_id, order_date AS day, max(segment) AS s FROM order_lines
         WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
labels AS (SELECT customer_id, day, last_value(s IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY day) AS seg_then,
                  last_value(s IGNORE NULLS) OVER (PARTITION BY customer_id ORDER BY day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS seg_latest FROM days),
l AS (SELECT CAST(date_trunc('month', u.order_date) AS DATE) AS month, u.sales, seg_then, seg_latest
      FROM unmarked u JOIN labels b ON b.customer_id = u.customer_id AND b.day = u.order_date),
a AS (SELECT month, seg_then AS segment, count(*) AS n, sum(sales) AS s FROM l GROUP BY 1, 2),
b AS (SELECT month, seg_latest AS segment, count(*) AS n, sum(sales) AS s FROM l GROUP BY 1, 2)
SELECT coalesce(a.month, b.month) AS month, CASE WHEN a.month IS NULL THEN b.segment ELSE a.segment END AS segment,
       coalesce(a.n, 0) AS lines_then, a.s AS sales_then, coalesce(b.n, 0) AS lines_latest, b.s AS sales_latest
FROM a FULL JOIN b ON a.month = b.month AND a.segment IS NOT DISTINCT FROM b.segment"""

ORDER_LINE_HISTORY_SQL = _W + f""",
c AS (SELECT DISTINCT ON (change_id) * FROM order_line_changes ORDER BY change_id, received_at),
counted AS (SELECT DISTINCT ON (row_id, changed_at) * FROM c ORDER BY row_id, changed_at, change_id DESC),
v AS (SELECT {_LINES}, 'upsert' AS op, NULL AS valid_from FROM kept
      UNION ALL SELECT {_LINES}, op, changed_at FROM counted)
SELECT {_LINES}, valid_from,
       (SELECT min(n.changed_at) FROM counted n WHERE n.row_id = v.row_id
        AND (v.valid_from IS NULL OR n.changed_at > v.valid_from)) AS valid_to
FROM v WHERE op = 'upsert'"""
