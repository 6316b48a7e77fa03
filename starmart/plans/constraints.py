"""Key checks of the warehouse, run before anything is stored.

primary keys   NULL or repeated keys (``primary_key_violations``)
unique keys    repeated composite keys; keys with a NULL part are exempt
foreign keys   non-NULL child keys with no parent row

Every check is a partial aggregation or an anti join, so a hot key costs one
partial row per map task rather than one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: str, n_col: str = "n") -> DataFrame:
    """Key values (NULL included) that are NULL or held by more than one row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(n_col))
    return counts.where(F.col(key).isNull() | (F.col(n_col) > 1))


def unique_key_violations(df: DataFrame, cols: list[str], n_col: str = "n") -> DataFrame:
    """Fully non-NULL composite keys held by more than one row."""
    counts = df.dropna(subset=cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(n_col))
    return counts.where(F.col(n_col) > 1)


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str, n_col: str = "n") -> DataFrame:
    """Non-NULL child keys with no parent row, with the number of child rows holding each."""
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias(n_col))
    parents = parent.select(F.col(pk).alias("_pk")).distinct()
    return keys.join(parents, keys[fk] == parents["_pk"], "left_anti")


class ValidationError(RuntimeError):
    """A key check found violations; nothing was written."""


def warehouse_checks(wh) -> dict[str, DataFrame]:
    """Every key check of the warehouse, by name; each frame is empty when the check passes."""
    geo = wh.dim_geo
    fact = wh.fact
    place_parts = ["country", "state", "city", "postal_code", "region"]
    return {
        "dim_customer.pk": primary_key_violations(wh.dim_customer, "customer_id"),
        "dim_product.pk": primary_key_violations(wh.dim_product, "product_id"),
        "dim_geo.pk": primary_key_violations(geo, "geo_id"),
        "dim_geo.uk": unique_key_violations(geo, place_parts),
        "dim_date.pk": primary_key_violations(wh.dim_date, "date_day"),
        "fact_sales.pk": primary_key_violations(fact, "row_id"),
        "fact_sales.fk_customer": foreign_key_violations(fact, "customer_id", wh.dim_customer, "customer_id"),
        "fact_sales.fk_product": foreign_key_violations(fact, "product_id", wh.dim_product, "product_id"),
        "fact_sales.fk_date": foreign_key_violations(fact, "order_date", wh.dim_date, "date_day"),
        "fact_sales.fk_geo": foreign_key_violations(fact, "geo_id", geo, "geo_id"),
    }


def validate(wh) -> None:
    """Raise ``ValidationError`` naming every failing check and a sample of its keys."""
    failures = {}
    for name, violations in warehouse_checks(wh).items():
        sample = violations.limit(5).collect()
        if sample:
            failures[name] = [r.asDict() for r in sample]
    if failures:
        raise ValidationError(f"key checks failed: {failures}")
