"""The star schema: four dimensions and the sales fact, built from kept lines.

Dimensions
    dim_customer  distinct (customer_id, customer_name, segment), non-NULL id
    dim_product   one row per product_id; each attribute is its own maximum
                  (binary string order), so the row may appear on no line
    dim_geo       distinct five-column places, NULLs included, numbered 1..N in
                  (country, state, city, postal_code, region) order, NULLs last
    dim_date      every day from the first to the last order date
Fact
    fact_sales    kept lines whose place matches a dim_geo row: country, state,
                  city and region equal (non-NULL), postal codes equal with NULL
                  read as the empty string; the five place columns become geo_id

Joins against dim_geo and dim_date broadcast them only after their row counts
are checked against a bound; beyond it the join falls back to a shuffle join
(with adaptive skew handling), so no unbounded table is ever broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts
from starmart.operators.numbering import dense_number
from starmart.schema import FACT_COLUMNS, PLACE_COLUMNS

# Largest dimension (in rows) that joins may broadcast: place and calendar rows are
# under 100 bytes, so this keeps a broadcast table near 20 MB.
BROADCAST_ROW_LIMIT = 200_000


def dim_customer(kept: DataFrame) -> DataFrame:
    return (
        kept.where(F.col("customer_id").isNotNull())
        .select("customer_id", "customer_name", "segment")
        .distinct()
    )


def dim_product(kept: DataFrame) -> DataFrame:
    # String maxima need a sort-based aggregate; a hash-based distinct first reduces
    # the lines to the few spellings of each product.
    return (
        kept.where(F.col("product_id").isNotNull())
        .select("product_id", "category", "sub_category", "product_name")
        .distinct()
        .groupBy("product_id")
        .agg(
            F.max("category").alias("category"),
            F.max("sub_category").alias("sub_category"),
            F.max("product_name").alias("product_name"),
        )
    )


def dim_geo(kept: DataFrame) -> DataFrame:
    places = kept.select(*PLACE_COLUMNS).distinct()
    order = [F.col(c).asc_nulls_last() for c in PLACE_COLUMNS]
    numbered = dense_number(places, order, "geo_id")
    return numbered.select(*PLACE_COLUMNS, "geo_id")


def dim_date(kept: DataFrame) -> DataFrame:
    bounds = kept.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date_day"))
    return days.select("date_day", *calendar_parts("date_day"))


def place_match(lines: DataFrame, geo: DataFrame) -> list:
    """The fact's place-matching condition between staging-shaped lines and dim_geo."""
    return [
        lines["country"] == geo["g_country"],
        lines["state"] == geo["g_state"],
        lines["city"] == geo["g_city"],
        lines["region"] == geo["g_region"],
        F.coalesce(lines["postal_code"], F.lit("")) == F.coalesce(geo["g_postal_code"], F.lit("")),
    ]


def prefixed_geo(geo: DataFrame) -> DataFrame:
    return geo.select(*[F.col(c).alias(f"g_{c}") for c in PLACE_COLUMNS], "geo_id")


def bounded(df: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the known row count is within ``limit``."""
    if rows is not None and rows <= limit:
        return F.broadcast(df)
    return df


def fact_sales(kept: DataFrame, geo: DataFrame, geo_rows: int | None = None) -> DataFrame:
    g = bounded(prefixed_geo(geo), geo_rows)
    joined = kept.join(g, place_match(kept, g), "inner")
    return joined.select(*FACT_COLUMNS)


@dataclass
class Warehouse:
    """The built tables plus the raw staging rows some reports read."""

    staging: DataFrame
    kept: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_geo: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    counts: dict = field(default_factory=dict)
    fact_layout: DataFrame | None = None  # fact with its order_year layout column, when stored so
    cleaned: DataFrame | None = None  # distinct staging rows with their cleaning status, when kept
    location: str | None = None  # folder the tables were written to, when written

    def geo(self) -> DataFrame:
        """dim_geo, broadcast when its checked row count allows."""
        return bounded(self.dim_geo, self.counts.get("dim_geo"))

    def calendar(self) -> DataFrame:
        return bounded(self.dim_date, self.counts.get("dim_date"))

    def fact_in_range(self, start, end) -> DataFrame:
        """Fact lines with order_date in [start, end]; prunes year partitions when stored by year."""
        cond = F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        if self.fact_layout is not None:
            years = F.col("order_year").between(F.year(F.lit(start).cast("date")), F.year(F.lit(end).cast("date")))
            return self.fact_layout.where(years & cond).select(*FACT_COLUMNS)
        return self.fact.where(cond)


def build_model(staging: DataFrame, kept: DataFrame) -> Warehouse:
    """Lazily composed warehouse (no data written). Use for tests and small inputs."""
    geo = dim_geo(kept)
    return Warehouse(
        staging=staging,
        kept=kept,
        dim_customer=dim_customer(kept),
        dim_product=dim_product(kept),
        dim_geo=geo,
        dim_date=dim_date(kept),
        fact=fact_sales(kept, geo),
    )


# DuckDB statement prefix that rebuilds the kept lines, the dimensions and the
# fact from a view named ``order_lines``; each report's DuckDB statement appends
# its own final SELECT. Used by the tests as an independent second answer.
WAREHOUSE_CTES_SQL = """
WITH staging AS (SELECT * FROM order_lines),
distinct_rows AS (SELECT DISTINCT * FROM order_lines),
versions AS (
  SELECT row_id, count(*) AS n FROM distinct_rows WHERE row_id IS NOT NULL GROUP BY row_id
),
unmarked AS (
  SELECT d.* FROM distinct_rows d JOIN versions v ON d.row_id = v.row_id WHERE v.n = 1
),
conflicts AS (
  SELECT customer_id FROM unmarked WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING count(DISTINCT (customer_name, segment)) > 1
),
kept AS (
  SELECT u.* FROM unmarked u
  WHERE (u.customer_id IS NULL OR u.customer_id NOT IN (SELECT customer_id FROM conflicts))
    AND (u.postal_code IS NULL OR u.postal_code <> '')
),
dim_customer AS (
  SELECT DISTINCT customer_id, customer_name, segment FROM kept WHERE customer_id IS NOT NULL
),
dim_product AS (
  SELECT product_id, max(category) AS category, max(sub_category) AS sub_category,
         max(product_name) AS product_name
  FROM kept WHERE product_id IS NOT NULL GROUP BY product_id
),
places AS (SELECT DISTINCT country, state, city, postal_code, region FROM kept),
dim_geo AS (
  SELECT country, state, city, postal_code, region,
         CAST(row_number() OVER (ORDER BY country ASC NULLS LAST, state ASC NULLS LAST,
              city ASC NULLS LAST, postal_code ASC NULLS LAST, region ASC NULLS LAST) AS BIGINT) AS geo_id
  FROM places
),
bounds AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM kept),
dim_date AS (
  SELECT CAST(t.gs AS DATE) AS date_day, CAST(year(t.gs) AS INTEGER) AS year,
         CAST(month(t.gs) AS INTEGER) AS month, strftime(t.gs, '%Y-%m') AS year_month,
         CAST(quarter(t.gs) AS INTEGER) AS quarter, CAST(dayofweek(t.gs) AS INTEGER) AS day_of_week
  FROM bounds b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(gs)
  WHERE b.lo IS NOT NULL
),
fact AS (
  SELECT k.row_id, k.order_id, k.order_date, k.ship_date, k.ship_mode, k.customer_id, k.product_id,
         g.geo_id, k.sales, k.quantity, k.discount, k.profit
  FROM kept k JOIN dim_geo g
    ON k.country = g.country AND k.state = g.state AND k.city = g.city AND k.region = g.region
   AND coalesce(k.postal_code, '') = coalesce(g.postal_code, '')
)
"""


def sql_ratio(num: str, den: str, places: int = 4) -> str:
    """DuckDB text for round(num / den, places) half away from zero, computed exactly
    on cents as integers; NULL when den is 0 or NULL. num and den have scale 2."""
    scale = 10 ** places
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) * CAST(0.{'0' * (places - 1)}1 AS DECIMAL(38,{places})) END"
    )


DIM_CUSTOMER_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM dim_customer"
DIM_PRODUCT_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM dim_product"
DIM_GEO_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM dim_geo"
DIM_DATE_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM dim_date"
FACT_SALES_SQL = WAREHOUSE_CTES_SQL + "SELECT * FROM fact"
