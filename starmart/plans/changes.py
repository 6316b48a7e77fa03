"""Batch jobs over the change feed: merge, audit and pre-merge key checks.

A change is identified by its change_id; rows sharing one are deliveries of
the same change and differ only in received_at. Its arrival is the earliest
delivery.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.combine import combine_rows
from starmart.operators.merge import base_rows, change_rows, live_lines, merge_into
from starmart.plans.warehouse import WAREHOUSE_CTES_SQL as _W
from starmart.plans.warehouse import Warehouse, place_match, prefixed_geo
from starmart.schema import PLACE_COLUMNS

LATE_AFTER_SECONDS = 24 * 3600


def apply_line_changes(kept: DataFrame, changes: DataFrame) -> DataFrame:
    """Clean staging lines with the change feed merged in: latest change per row_id wins."""
    return live_lines(merge_into(base_rows(kept), change_rows(changes)))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: its earliest delivery, which stands for the change."""
    cols = [c for c in changes.columns if c != "change_id"]
    first = changes.groupBy("change_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("received_at")).alias("_first")
    )
    return first.select("change_id", "_first.*").select(*changes.columns)


def change_feed_audit(changes: DataFrame, order_lines: DataFrame) -> DataFrame:
    per_change = distinct_changes(changes).select(
        "change_id", F.col("received_at").alias("arrival"), "changed_at", "op", "row_id"
    )
    deliveries = changes.agg(F.count(F.lit(1)).alias("deliveries"))
    late = (F.unix_micros("arrival") - F.unix_micros("changed_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    summary = per_change.agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"),
        F.count_distinct("row_id").alias("rows_changed"),
        F.count_if(late).alias("late_changes"),
    )
    known = (
        order_lines.where(F.col("row_id").isNotNull()).select("row_id")
        .unionByName(changes.where(F.col("op") == "upsert").select("row_id"))
        .distinct()
    )
    unknown = per_change.join(known, "row_id", "left_anti").agg(F.count(F.lit(1)).alias("unknown_row_changes"))
    out = combine_rows(deliveries, summary, unknown)
    return out.select(
        "deliveries", "changes", (F.col("deliveries") - F.col("changes")).alias("redeliveries"),
        "upserts", "deletes", "rows_changed", "late_changes", "unknown_row_changes",
    )


def _missing_keys(upserts: DataFrame, name: str, key, parent_keys: DataFrame) -> DataFrame:
    rows = upserts.select("change_id", key.alias("_key")).where(F.col("_key").isNotNull())
    missing = rows.join(parent_keys.select(F.col(parent_keys.columns[0]).alias("_key")).distinct(), "_key", "left_anti")
    return missing.groupBy("_key").agg(F.count_distinct("change_id").alias("n")).select(
        F.lit(name).alias("fk_name"), F.col("_key").cast("string").alias("key_value"), "n"
    )


def upsert_foreign_key_violations(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Keys of upserted lines that the current dimensions lack, per key and check.

    NULL keys are exempt, as is a place with a NULL country, state, city or region.
    """
    upserts = distinct_changes(changes).where(F.col("op") == "upsert")
    customers = _missing_keys(upserts, "customer", F.col("customer_id"), wh.dim_customer.select("customer_id"))
    products = _missing_keys(upserts, "product", F.col("product_id"), wh.dim_product.select("product_id"))
    dates = _missing_keys(
        upserts, "order_date", F.col("order_date"), wh.dim_date.select("date_day")
    ).withColumn("key_value", F.date_format(F.col("key_value").cast("date"), "yyyy-MM-dd"))
    placed = upserts.where(
        F.col("country").isNotNull() & F.col("state").isNotNull() & F.col("city").isNotNull() & F.col("region").isNotNull()
    )
    geo = prefixed_geo(wh.geo())
    unmatched = placed.join(geo, place_match(placed, geo), "left_anti")
    place_key = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in PLACE_COLUMNS])
    places = unmatched.groupBy(place_key.alias("key_value")).agg(F.count_distinct("change_id").alias("n")).select(
        F.lit("geo").alias("fk_name"), "key_value", "n"
    )
    return reduce(DataFrame.unionByName, [customers, products, dates, places])


def uncleaned_key_violations(staging: DataFrame) -> DataFrame:
    """Primary-key violations of dim_customer and the fact when built from uncleaned staging.

    dim_customer: customer ids with more than one (name, segment). Fact: row_ids
    that are NULL or held by more than one fact row, where a line yields one fact
    row per matching place (two when its place has both a NULL and an empty
    postal code). Both are computed from per-key counts; nothing is expanded.
    """
    customers = (
        staging.where(F.col("customer_id").isNotNull())
        .select("customer_id", "customer_name", "segment").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("dim_customer").alias("table_name"), F.col("customer_id").alias("key_value"), "n")
    )
    parts = ["country", "state", "city", "region"]
    norm = F.coalesce(F.col("postal_code"), F.lit("")).alias("_postal")
    located = staging.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in parts]))
    places = located.select(*PLACE_COLUMNS).distinct()
    matches = places.groupBy(*parts, norm).agg(F.count(F.lit(1)).alias("_m"))
    lines = located.groupBy("row_id", *parts, norm).agg(F.count(F.lit(1)).alias("_l"))
    fact_rows = lines.join(matches, [*parts, "_postal"]).groupBy("row_id").agg(
        F.sum(F.col("_l") * F.col("_m")).cast("long").alias("n")
    )
    facts = fact_rows.where(F.col("row_id").isNull() | (F.col("n") > 1)).select(
        F.lit("fact_sales").alias("table_name"), F.col("row_id").cast("string").alias("key_value"), "n"
    )
    return customers.unionByName(facts)


# DuckDB statements giving an independent answer (see ``WAREHOUSE_CTES_SQL``).
_LINE_LIST = ", ".join(["order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
                        "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
                        "sub_category", "product_name", "sales", "quantity", "discount", "profit"])

APPLY_LINE_CHANGES_SQL = _W + f""",
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id
             ORDER BY changed_at DESC, change_id DESC, received_at ASC) AS rn FROM order_line_changes),
winners AS (SELECT * FROM ranked WHERE rn = 1)
SELECT row_id, {_LINE_LIST} FROM kept WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT row_id, {_LINE_LIST} FROM winners WHERE op = 'upsert'"""

CHANGE_FEED_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) change_id, received_at AS arrival, changed_at, op, row_id
           FROM order_line_changes ORDER BY change_id, received_at),
known AS (SELECT row_id FROM order_lines WHERE row_id IS NOT NULL
          UNION SELECT row_id FROM order_line_changes WHERE op = 'upsert')
SELECT (SELECT count(*) FROM order_line_changes) AS deliveries, count(*) AS changes,
       (SELECT count(*) FROM order_line_changes) - count(*) AS redeliveries,
       count(*) FILTER (WHERE op = 'upsert') AS upserts, count(*) FILTER (WHERE op = 'delete') AS deletes,
       count(DISTINCT row_id) AS rows_changed,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(changed_at) > 86400000000) AS late_changes,
       count(*) FILTER (WHERE row_id NOT IN (SELECT row_id FROM known)) AS unknown_row_changes
FROM c"""

FOREIGN_KEY_VIOLATIONS_SQL = _W + """,
u AS (SELECT * FROM (SELECT DISTINCT ON (change_id) * FROM order_line_changes ORDER BY change_id, received_at)
      WHERE op = 'upsert'),
miss AS (
  SELECT 'customer' AS fk_name, customer_id AS key_value, change_id FROM u
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer)
  UNION ALL
  SELECT 'product', product_id, change_id FROM u
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)
  UNION ALL
  SELECT 'order_date', strftime(order_date, '%Y-%m-%d'), change_id FROM u
  WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date_day FROM dim_date)
  UNION ALL
  SELECT 'geo', concat_ws('|', coalesce(country, ''), coalesce(state, ''), coalesce(city, ''),
                          coalesce(postal_code, ''), coalesce(region, '')), change_id FROM u
  WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dim_geo g WHERE g.country = u.country AND g.state = u.state AND g.city = u.city
                    AND g.region = u.region AND coalesce(g.postal_code, '') = coalesce(u.postal_code, ''))
)
SELECT fk_name, key_value, count(DISTINCT change_id) AS n FROM miss GROUP BY 1, 2"""

PRIMARY_KEY_VIOLATIONS_SQL = """
WITH geo AS (SELECT DISTINCT country, state, city, postal_code, region FROM order_lines),
fact AS (SELECT s.row_id FROM order_lines s JOIN geo g ON s.country = g.country AND s.state = g.state
         AND s.city = g.city AND s.region = g.region AND coalesce(s.postal_code, '') = coalesce(g.postal_code, '')),
cust AS (SELECT DISTINCT customer_id, customer_name, segment FROM order_lines WHERE customer_id IS NOT NULL)
SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*) AS n FROM cust
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_sales', CAST(row_id AS VARCHAR), count(*) FROM fact GROUP BY row_id
HAVING row_id IS NULL OR count(*) > 1"""

UNIQUE_KEY_VIOLATIONS_SQL = _W + """
SELECT country, state, city, postal_code, region, count(*) AS n FROM dim_geo
WHERE country IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
  AND region IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1"""
