"""Entry points that run whole script sets and store their results.

publish_kpi_results
    Runs the basic, intermediate and window KPI sets with their default
    parameters and stores each result under its query name (all replaced
    together on rerun). Returns the stored row count per query.
refresh_from_changes
    Merges the change feed into the clean lines, re-cleans the merged lines
    (quarantining failures), rebuilds and validates the warehouse before
    replacing it, and stores the audit row of the refreshed warehouse.
load_warehouse_from_sources
    The whole load: lands text records, adds them to staging, cleans, merges the
    change feed, cleans again and replaces the warehouse. Returns rows per stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import with_mark
from starmart.plans import kpis_basic as basic
from starmart.plans import kpis_intermediate as inter
from starmart.plans import kpis_windows as windows
from starmart.plans.build import build_warehouse, materialized_warehouse
from starmart.plans.changes import apply_line_changes
from starmart.plans.cleaning import clean_order_lines, kept_lines, quarantined_lines
from starmart.plans.quality import audit_warehouse
from starmart.plans.warehouse import Warehouse
from starmart.schema import STAGING_COLUMNS
from starmart.sources import landing
from starmart.sources.store import TableStore, materialize

KPI_SET = {
    "line_counts": basic.line_counts,
    "join_fanout_rows": basic.join_fanout_rows,
    "order_count": basic.order_count,
    "inflated_customer_sales": basic.inflated_customer_sales,
    "top_customers_by_sales": basic.top_customers_by_sales,
    "top_customers_by_profit": basic.top_customers_by_profit,
    "orders_by_category": basic.orders_by_category,
    "discount_buckets": basic.discount_buckets,
    "sales_in_regions": basic.sales_in_regions,
    "orders_in_period": basic.orders_in_period,
    "keyword_sales": basic.keyword_sales,
    "lines_by_region": basic.lines_by_region,
    "above_average_customers": inter.above_average_customers,
    "best_product_per_category": inter.best_product_per_category,
    "category_buyers": inter.category_buyers,
    "category_buyer_ids": inter.category_buyer_ids,
    "new_vs_returning": inter.new_vs_returning,
    "same_city_customer_pairs": inter.same_city_customer_pairs,
    "segment_leaders": inter.segment_leaders,
    "monthly_growth": windows.monthly_growth,
    "running_sales_by_region": windows.running_sales_by_region,
    "top_products_per_category": windows.top_products_per_category,
    "top_customers_per_region": windows.top_customers_per_region,
    "latest_order_per_customer": windows.latest_order_per_customer,
    "order_gaps": windows.order_gaps,
}

# Most reports end in short steps of a few tasks; others run meanwhile.
REPORTS_AT_ONCE = 6


def publish_kpi_results(wh: Warehouse, location: str) -> DataFrame:
    spark = wh.fact.sparkSession
    store = TableStore(spark, location)
    results = {name: fn(wh) for name, fn in KPI_SET.items()}
    stored = store.replace_together(results, side_by_side=REPORTS_AT_ONCE)
    counts = [
        stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("query_name"), "row_count")
        for name in KPI_SET
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_from_changes(wh: Warehouse, changes: DataFrame, location: str, database: str = "starmart") -> DataFrame:
    """Merge, re-clean, rebuild, validate and store; returns stored row counts per table."""
    spark = changes.sparkSession
    store = TableStore(spark, f"{location}/staging")
    # Written once: the build reads the staged lines, which become current with its other results.
    lines = apply_line_changes(wh.kept, changes)
    staged = {"merged_lines": store.stage("merged_lines", lines)}
    merged = spark.read.schema(lines.schema).parquet(staged["merged_lines"]["path"])
    refreshed = materialized_warehouse(merged)
    counts = build_warehouse(merged, f"{location}/warehouse", database, refreshed)
    staged["quarantine"] = store.stage("quarantine", quarantined_lines(refreshed.cleaned))
    staged["audit"] = store.stage("audit", audit_warehouse(refreshed))
    store.commit_together(staged)
    return counts


def load_warehouse_from_sources(order_lines: DataFrame, text: DataFrame, changes: DataFrame, location: str,
                                database: str = "starmart") -> DataFrame:
    """Load the warehouse under ``location`` from all sources; returns (stage, row_count).

    Rejected text lines and the lines that fail a cleaning are stored beside it. The
    tables are replaced together, after their key checks; until then the old ones stay.
    """
    store = TableStore(changes.sparkSession, f"{location}/staging")
    outcomes = store.replace("landed", landing.landing_outcomes(landing.parse_records(text)), partition_by=[landing.OUTCOME])
    landed = landing.loaded_part(outcomes).select(*STAGING_COLUMNS)
    staged = order_lines.select(*STAGING_COLUMNS).unionByName(landed)
    cleaned = materialize(clean_order_lines(staged), "cleaned_lines", partition_by=["status"])
    # Only lines that may have a change are merged and written again; the others are read where they are.
    known = with_mark(kept_lines(cleaned), changes)
    changed = materialize(apply_line_changes(known.where("_marked").drop("_marked"), changes), "merged_lines")
    merged = known.where("NOT _marked").select(*STAGING_COLUMNS).unionByName(changed)
    loaded = materialized_warehouse(merged)
    store.replace_together({
        "quarantine_before_merge": quarantined_lines(cleaned), "quarantine_after_merge": quarantined_lines(loaded.cleaned)})
    tables = build_warehouse(merged, f"{location}/warehouse", database, loaded)
    stages = {"landed": landed, "rejected": landing.rejected_part(outcomes), "staged": staged, "clean": kept_lines(cleaned), "merged": merged}
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage).alias("stage"), "row_count") for stage, rows in stages.items()]
    return reduce(DataFrame.unionByName, [*counts, tables.withColumnRenamed("table_name", "stage")])
