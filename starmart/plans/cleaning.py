"""Cleaning landed order lines so that the warehouse's key checks pass.

Each distinct staging row (all 21 columns equal, NULL equal to NULL) gets one
status, the first rule that applies:

    null_row_id         row_id is NULL
    conflicting_row_id  another distinct row has the same row_id
    customer_conflict   among rows not yet marked, the row's customer_id occurs
                        with more than one (customer_name, segment) pair
    empty_postal_code   postal_code is the empty string
    kept                otherwise

Kept lines have unique row_ids and one name and segment per customer, so the
dimensions built from them satisfy their primary keys.

Scale notes: most lines are alone with their row_id, so only lines that share one, or
have none, are compared as whole rows. The row_ids and customers in question are found
from narrow columns and stored first. While they are few they are broadcast, and the
other lines go from the scan to the result without a shuffle; beyond that the joins
shuffle, and adaptive execution can split a customer with very many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schema import KEPT, STAGING_COLUMNS
from starmart.sources.store import materialize

# Keys that a join may broadcast: ids are short, so a million of them take under 100 MB.
BROADCAST_KEY_LIMIT = 1_000_000


def _stored_keys(keys: DataFrame, name: str) -> DataFrame:
    """``keys`` written once, to be broadcast if they are few."""
    stored = materialize(keys, name)
    return F.broadcast(stored) if stored.count() <= BROADCAST_KEY_LIMIT else stored


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)


def clean_order_lines(stg: DataFrame) -> DataFrame:
    """Distinct staging rows with their cleaning ``status``."""
    lines = stg.select(*STAGING_COLUMNS)
    with_id = lines.where(F.col("row_id").isNotNull())
    shared_ids = _stored_keys(_repeated(with_id, "row_id"), "shared_row_ids")
    alone = with_id.join(shared_ids, "row_id", "left_anti").withColumn("_early", F.lit(None).cast("string"))

    # Copies of one row collapse here; what still shares a row_id are different rows.
    others = with_id.join(shared_ids, "row_id", "left_semi").unionByName(lines.where(F.col("row_id").isNull()))
    others = materialize(others.distinct(), "shared_row_id_lines")
    twins = _stored_keys(_repeated(others.where(F.col("row_id").isNotNull()), "row_id"), "conflicting_row_ids")
    early = F.when(F.col("row_id").isNull(), F.lit("null_row_id")).when(F.col("_twin"), F.lit("conflicting_row_id"))
    marked = alone.unionByName(
        others.join(twins.withColumn("_twin", F.lit(True)), "row_id", "left").withColumn("_early", early).drop("_twin"))

    labels = marked.where(F.col("_early").isNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_name", "segment").distinct()
    conflicts = _stored_keys(_repeated(labels, "customer_id"), "conflicting_customers")
    checked = marked.join(conflicts.withColumn("_conflict", F.lit(True)), "customer_id", "left")

    status = F.coalesce(
        F.col("_early"),
        F.when(F.col("_conflict"), F.lit("customer_conflict"))
        .when(F.col("postal_code") == "", F.lit("empty_postal_code"))
        .otherwise(F.lit(KEPT)),
    )
    return checked.select(*STAGING_COLUMNS, status.alias("status"))


def kept_lines(cleaned: DataFrame) -> DataFrame:
    """The 21 staging columns of the rows marked kept."""
    return cleaned.where(F.col("status") == KEPT).select(*STAGING_COLUMNS)


def quarantined_lines(cleaned: DataFrame) -> DataFrame:
    """Rows that failed a cleaning rule, with their status."""
    return cleaned.where(F.col("status") != KEPT)


# DuckDB statement: every distinct staging row with its cleaning status.
CLEAN_ORDER_LINES_SQL = """
WITH distinct_rows AS (SELECT DISTINCT * FROM order_lines),
versions AS (SELECT row_id, count(*) AS n FROM distinct_rows GROUP BY row_id),
marked AS (
  SELECT d.*, CASE WHEN d.row_id IS NULL THEN 'null_row_id'
                   WHEN v.n > 1 THEN 'conflicting_row_id' END AS early
  FROM distinct_rows d LEFT JOIN versions v ON d.row_id = v.row_id
),
conflicts AS (
  SELECT customer_id FROM marked WHERE early IS NULL AND customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, postal_code, region, product_id, category, sub_category, product_name,
       sales, quantity, discount, profit,
       CASE WHEN early IS NOT NULL THEN early
            WHEN customer_id IN (SELECT customer_id FROM conflicts) THEN 'customer_conflict'
            WHEN postal_code = '' THEN 'empty_postal_code'
            ELSE 'kept' END AS status
FROM marked
"""
