"""One function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed tables as
``order_lines.parquet``, ``order_line_text.parquet`` and
``order_line_changes.parquet``. Reports over the warehouse share one build
per input folder: the cleaned lines, the four dimensions and the fact are
written once under the shared checkpoint folder and read back by every report,
in this and later applications while input and code are unchanged (see
``warehouse``). Jobs that store results or stream write under
``<checkpoint folder>/starmart/<job>-<code digest>-<input digest>/``.
"""

from __future__ import annotations

import hashlib
import os
import pathlib
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.merge import base_rows, change_rows, live_lines, merge_into
from starmart.plans import (
    build, changes, extras, forecast, history, insights, loss_model, namesakes, publish, quality, rollups, similar_names, staging_reports,
    summaries,
)
from starmart.plans import kpis_basic as basic
from starmart.plans import kpis_intermediate as inter
from starmart.plans import kpis_windows as windows
from starmart.plans.build import load_materialized, materialized_warehouse
from starmart.plans.constraints import unique_key_violations as unique_violations
from starmart.plans.constraints import validate
from starmart.plans.warehouse import Warehouse
from starmart.schema import CHANGE_SCHEMA, PLACE_COLUMNS, TEXT_SCHEMA
from starmart.session import checkpoint_root
from starmart.sources import landing
from starmart.sources.store import TableStore
from starmart.sources.tables import read_order_line_changes, read_order_line_text, read_order_lines, table_path
from starmart.streaming import changes as change_streams
from starmart.streaming.common import table_stream
from starmart.streaming.landing import land_stream_to_end
from starmart.streaming.monthly import monthly_kpis_stream_to_end
from starmart.streaming.visits import EVENT_SCHEMA, visits_stream_to_end

_LOCK = threading.Lock()
_BUILT: dict[tuple[str, str], tuple[str, Warehouse]] = {}


def _location_key(data_dir: str) -> str:
    """``data_dir`` in one canonical spelling; URIs such as ``s3a://...`` are kept as given."""
    return data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)


def input_signature(spark: SparkSession, data_dir: str, table: str = "order_lines") -> str:
    """Fingerprint of a table's files (paths, sizes, modification times); only the file listing is read."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, table))
    row = files.agg(
        F.count(F.lit(1)).alias("n"), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).alias("h")
    ).collect()[0]
    return f"{row['n']}-{row['h']}"


def warehouse(spark: SparkSession, data_dir: str, rebuild: bool = False) -> Warehouse:
    """The warehouse of ``data_dir``: built and written on first use, then reused.

    A commit record under the job folder names the last build and the input
    signature it was made from. Each call compares it with the input files of now
    and builds anew if they changed, or if ``rebuild`` is set. A build is committed
    as a whole, after its key checks have passed.
    """
    key = (spark.sparkContext.applicationId, _location_key(data_dir))
    signature = input_signature(spark, data_dir)
    with _LOCK:
        known, wh = _BUILT.get(key, (None, None))
        if rebuild or known != signature:
            wh = _stored_or_new_warehouse(spark, data_dir, signature, rebuild)
            _BUILT[key] = signature, wh
        return wh


def _stored_or_new_warehouse(spark: SparkSession, data_dir: str, signature: str, rebuild: bool) -> Warehouse:
    staging = read_order_lines(spark, data_dir)
    builds = TableStore(spark, job_location(spark, data_dir, "warehouse_build"))
    last = None if rebuild else builds.current("build")
    if last is not None and last["version"] == signature:
        try:
            return load_materialized(staging, last["path"])
        except AnalysisException:
            pass  # the build's files are gone; build again
    root = f"{builds.root}/build-{uuid.uuid4().hex}"
    wh = materialized_warehouse(staging, root)
    validate(wh)
    builds.commit("build", {"path": root, "version": signature})
    return wh


def _code_digest() -> str:
    """Digest of this package's source: stored outputs, builds and stream state made by
    other code are never reused, so a changed job starts from its inputs again."""
    package = pathlib.Path(__file__).resolve().parent
    h = hashlib.sha1()
    for path in sorted(package.rglob("*.py")):
        h.update(str(path.relative_to(package)).encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


CODE_DIGEST = _code_digest()


#: Streams keep their progress across code changes; raise this when stored state or output changes form.
STREAM_STATE = "state4"


def _location_digest(data_dir: str) -> str:
    return hashlib.sha1(_location_key(data_dir).encode()).hexdigest()[:12]


def job_location(spark: SparkSession, data_dir: str, job: str, version: str = CODE_DIGEST) -> str:
    """A stable folder for the stored outputs of ``job`` over ``data_dir``."""
    return f"{checkpoint_root(spark)}/starmart/{job}-{version}-{_location_digest(data_dir)}"


# Cleaning, dimensions, fact and the stored warehouse
def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staging rows with their status, stored partitioned by status (kept = clean staging)."""
    wh = warehouse(spark, data_dir)
    store = TableStore(spark, job_location(spark, data_dir, "clean_order_lines"))
    # The build wrote the rows partitioned by status (status=kept is the clean staging table,
    # the rest the quarantine); committing that folder stores it without copying.
    store.commit("cleaned", {"path": f"{wh.location}/cleaned", "version": "build"})
    return store.read("cleaned").select(*wh.cleaned.columns)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per customer id of the kept lines, with its name and segment."""
    return warehouse(spark, data_dir).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: one row per product id; category, sub-category and name are each their own maximum."""
    return warehouse(spark, data_dir).dim_product


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place dimension: distinct delivery places numbered 1..N in (country, state, city, postal code, region) order."""
    return warehouse(spark, data_dir).dim_geo


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar: every day from the first to the last order date, with year, month, quarter and weekday (Sunday 0)."""
    return warehouse(spark, data_dir).dim_date


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact: kept lines whose place matches dim_geo, with the place replaced by geo_id."""
    return warehouse(spark, data_dir).fact


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the four dimensions and the fact together; return the stored row counts."""
    wh = warehouse(spark, data_dir)
    location = job_location(spark, data_dir, "warehouse")
    return build.build_warehouse(wh.staging, location, f"starmart_{_location_digest(data_dir)}", wh)


def write_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by order year, clustered for lookups; return the stored rows read back."""
    return build.write_fact_layout(warehouse(spark, data_dir).fact, job_location(spark, data_dir, "fact_layout"))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated keys of dim_customer and the fact when built from uncleaned staging."""
    return changes.uncleaned_key_violations(read_order_lines(spark, data_dir))


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated five-part place keys in dim_geo (keys with a NULL part exempt); empty when built correctly."""
    return unique_violations(warehouse(spark, data_dir).dim_geo, PLACE_COLUMNS)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, product, date and place keys of upserted changes that the current dimensions lack."""
    return changes.upsert_foreign_key_violations(warehouse(spark, data_dir), read_order_line_changes(spark, data_dir))


# Landing text files
def land_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed text records, store typed rows and quarantined lines, return the stored rows."""
    parsed = landing.parse_records(read_order_line_text(spark, data_dir))
    store = TableStore(spark, job_location(spark, data_dir, "landing"))
    stored = store.replace("landed", landing.landing_outcomes(parsed), partition_by=[landing.OUTCOME])
    return landing.loaded_part(stored)


def landing_rejects_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: data lines, lines loaded, lines rejected and blank lines."""
    return landing.landing_rejects_by_file(read_order_line_text(spark, data_dir))


# Change feed
def apply_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the clean lines, store them and return the live ones.

    While neither the order lines nor the changes have new files, a rerun returns the
    stored table and writes nothing.
    """
    version = f"{input_signature(spark, data_dir)}-{input_signature(spark, data_dir, 'order_line_changes')}"
    store = TableStore(spark, job_location(spark, data_dir, "apply_line_changes"))
    last = store.current("clean_staging")
    if last is not None and last["version"].startswith(version):
        return live_lines(store.read("clean_staging"))
    merged = merge_into(base_rows(warehouse(spark, data_dir).kept), change_rows(read_order_line_changes(spark, data_dir)))
    return live_lines(store.replace("clean_staging", merged, version=version))


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row health report of the change feed: deliveries, redeliveries, late arrivals, operations."""
    return changes.change_feed_audit(read_order_line_changes(spark, data_dir), read_order_lines(spark, data_dir))


# Streaming jobs: each keeps its checkpoint under the job folder, so a rerun resumes.
def stream_land_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land text records as a stream (resumable); return the staging rows committed so far."""
    root = job_location(spark, data_dir, "stream_land_order_lines", STREAM_STATE)
    source = table_stream(spark, data_dir, "order_line_text", TEXT_SCHEMA)
    return land_stream_to_end(source, f"{root}/landed", f"{root}/checkpoint")


def _change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_stream(spark, data_dir, "order_line_changes", CHANGE_SCHEMA)


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each change once, at its first arrival, as the feed streams in."""
    root = job_location(spark, data_dir, "stream_dedup_changes", STREAM_STATE)
    return change_streams.dedup_stream_to_end(
        _change_stream(spark, data_dir), TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    )


def stream_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored staging table batch by batch; return its live lines."""
    root = job_location(spark, data_dir, "stream_line_changes", STREAM_STATE)
    store = TableStore(spark, f"{root}/tables")
    return change_streams.merge_stream_to_end(
        _change_stream(spark, data_dir), warehouse(spark, data_dir).kept, store, f"{root}/checkpoint"
    )


def stream_daily_change_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of changed_at: changes, upserts, deletes and upserted sales, updated per batch."""
    root = job_location(spark, data_dir, "stream_daily_change_totals", STREAM_STATE)
    return change_streams.daily_totals_stream_to_end(
        _change_stream(spark, data_dir), TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    )


def stream_late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: changes delayed over 24 hours and the longest delay."""
    root = job_location(spark, data_dir, "stream_late_change_report", STREAM_STATE)
    return change_streams.late_report_stream_to_end(
        _change_stream(spark, data_dir), TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    )


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, orders, customers, revenue and profit, corrected by each change as the feed streams in."""
    root = job_location(spark, data_dir, "stream_monthly_kpis", STREAM_STATE)
    return monthly_kpis_stream_to_end(
        _change_stream(spark, data_dir), warehouse(spark, data_dir).kept, TableStore(spark, f"{root}/tables"), f"{root}/checkpoint"
    )


# Basic KPIs
def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines, lines with a ship date and distinct orders."""
    return basic.line_counts(warehouse(spark, data_dir))


def join_fanout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the many-to-many join of fact and staging on order id, from per-order counts."""
    return basic.join_fanout_rows(warehouse(spark, data_dir))


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct orders in the fact."""
    return basic.order_count(warehouse(spark, data_dir))


def inflated_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The double-counting mistake: customer sales times staging line count, top 5."""
    return basic.inflated_customer_sales(warehouse(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str, n=5) -> DataFrame:
    """Top 5 customers by revenue (a NULL customer is its own group)."""
    return basic.top_customers_by_sales(warehouse(spark, data_dir), n)


def top_customers_by_profit(spark: SparkSession, data_dir: str, n=10) -> DataFrame:
    """Top 10 customers by profit, labelled with name and segment."""
    return basic.top_customers_by_profit(warehouse(spark, data_dir), n)


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders touching each product category."""
    return basic.orders_by_category(warehouse(spark, data_dir))


def discount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, sales, profit and margin per discount band."""
    return basic.discount_buckets(warehouse(spark, data_dir))


def sales_in_regions(spark: SparkSession, data_dir: str, regions=("West", "East")) -> DataFrame:
    """Revenue of the West and East regions."""
    return basic.sales_in_regions(warehouse(spark, data_dir), regions)


def orders_in_period(spark: SparkSession, data_dir: str, start="2017-01-01", end="2017-12-31") -> DataFrame:
    """Distinct orders placed in 2017 (inclusive range; prunes year partitions)."""
    return basic.orders_in_period(warehouse(spark, data_dir), start, end)


def keyword_sales(spark: SparkSession, data_dir: str, keyword="chair") -> DataFrame:
    """Lines and revenue of products whose name contains 'chair', ignoring case."""
    return basic.keyword_sales(warehouse(spark, data_dir), keyword)


def lines_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per region, lines without a region under UNKNOWN."""
    return basic.lines_by_region(warehouse(spark, data_dir))


# Rollups and lookups
def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month."""
    return rollups.monthly_sales(warehouse(spark, data_dir))


def monthly_sales_in_period(spark: SparkSession, data_dir: str, start="2017-01-01", end="2017-12-31") -> DataFrame:
    """Revenue per month of 2017."""
    return rollups.monthly_sales_in_period(warehouse(spark, data_dir), start, end)


def lines_with_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines whose product id has a dimension row."""
    return rollups.lines_with_product(warehouse(spark, data_dir))


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines, without any join."""
    return rollups.fact_row_count(warehouse(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, summed per product first."""
    return rollups.sales_by_category(warehouse(spark, data_dir))


def order_line_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact line of one order (the filter reaches the parquet scan)."""
    return rollups.order_line_lookup(warehouse(spark, data_dir))


def customer_sales_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return rollups.customer_sales_top10(warehouse(spark, data_dir))


# Subquery, cohort and pairing KPIs
def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose profit total is strictly above the mean total."""
    return inter.above_average_customers(warehouse(spark, data_dir))


def best_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product tied for the highest profit in its category."""
    return inter.best_product_per_category(warehouse(spark, data_dir))


def category_buyers(spark: SparkSession, data_dir: str, category="Technology", n=None) -> DataFrame:
    """Customers with at least one Technology purchase, with name and segment."""
    return inter.category_buyers(warehouse(spark, data_dir), category, n)


def category_buyer_ids(spark: SparkSession, data_dir: str, category="Technology", n=None) -> DataFrame:
    """Ids of customers with at least one Technology purchase."""
    return inter.category_buyer_ids(warehouse(spark, data_dir), category, n)


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, distinct customers in their first ordering month versus returning ones."""
    return inter.new_vs_returning(warehouse(spark, data_dir))


def same_city_customer_pairs(spark: SparkSession, data_dir: str, n=20) -> DataFrame:
    """The first 20 pairs of customers who ordered in the same city and state."""
    return inter.same_city_customer_pairs(warehouse(spark, data_dir), n)


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 customer names by profit in the Consumer and Corporate segments."""
    return inter.segment_leaders(warehouse(spark, data_dir))


# Window KPIs
def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and profit with growth against the previous month that has data."""
    return windows.monthly_growth(warehouse(spark, data_dir))


def running_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative monthly revenue per region."""
    return windows.running_sales_by_region(warehouse(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, n=3) -> DataFrame:
    """Product names ranked by profit within each category, ties sharing a rank, ranks 1-3."""
    return windows.top_products_per_category(warehouse(spark, data_dir), n)


def top_customers_per_region(spark: SparkSession, data_dir: str, n=5) -> DataFrame:
    """At most 5 customer names per region by profit."""
    return windows.top_customers_per_region(warehouse(spark, data_dir), n)


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest order: latest date (NULL latest), then greatest order id."""
    return windows.latest_order_per_customer(warehouse(spark, data_dir))


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each customer line, the days until that customer's next line."""
    return windows.order_gaps(warehouse(spark, data_dir))


# Data quality
def dq_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging and fact row counts."""
    return quality.dq_row_counts(warehouse(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus row ids in staging and in the fact."""
    return quality.dq_duplicate_keys(warehouse(spark, data_dir))


def dq_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the fact's required columns."""
    return quality.dq_null_keys(warehouse(spark, data_dir))


def dq_missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose customer, product, date or place has no dimension row (NULL keys count)."""
    return quality.dq_missing_references(warehouse(spark, data_dir))


def dq_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with negative sales or quantity, or a discount outside 0 to 1."""
    return quality.dq_numeric_ranges(warehouse(spark, data_dir))


def dq_ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact lines shipped before they were ordered."""
    return quality.dq_ship_before_order(warehouse(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct orders, order date range and calendar size in one row."""
    return quality.warehouse_summary(warehouse(spark, data_dir))


def audit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole data-quality script in one row."""
    return quality.audit_warehouse(warehouse(spark, data_dir))


# Extended reports
def monthly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue per month and its share of the month."""
    return insights.monthly_category_share(warehouse(spark, data_dir))


def ship_delay_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship mode: lines, shipped lines, average days to ship, lines shipped before ordering."""
    return insights.ship_delay_by_mode(warehouse(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by first-order month, active in each later month."""
    return insights.cohort_retention(warehouse(spark, data_dir))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the same month a year earlier."""
    return insights.year_over_year_growth(warehouse(spark, data_dir))


def monthly_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month: revenue, profit, orders, customers, new and returning, sales growth."""
    return insights.monthly_kpi_dashboard(warehouse(spark, data_dir))


def region_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: lines, orders, customers, revenue, profit, margin and top customer."""
    return insights.region_scorecard(warehouse(spark, data_dir))


def discount_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discount-band lines, revenue, profit and margin per category."""
    return insights.discount_margin_by_category(warehouse(spark, data_dir))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: labels, first and last order, orders, lines, revenue, profit, longest gap."""
    return insights.customer_profile(warehouse(spark, data_dir))


def approx_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct orders (within 5%)."""
    return insights.approx_order_count(warehouse(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month."""
    return insights.approx_monthly_customers(warehouse(spark, data_dir))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line revenue per category."""
    return insights.approx_sales_quantiles(warehouse(spark, data_dir))


# Model, grouping and whole-script entry points
def namesake_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids that may be one buyer: same name, linked through shared cities."""
    return namesakes.namesake_customer_groups(warehouse(spark, data_dir))


def loss_line_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a model of loss-making lines; one row of held-out quality."""
    return loss_model.loss_line_model(warehouse(spark, data_dir))


def publish_kpi_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store the 25 KPI reports; return stored row counts per report."""
    return publish.publish_kpi_results(warehouse(spark, data_dir), job_location(spark, data_dir, "kpi_results"))


def refresh_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed, re-clean, rebuild and validate the warehouse; stored row counts."""
    return publish.refresh_from_changes(
        warehouse(spark, data_dir), read_order_line_changes(spark, data_dir), job_location(spark, data_dir, "refresh"),
        f"starmart_refresh_{_location_digest(data_dir)}",
    )


def load_warehouse_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, stage, clean, merge, rebuild and store the warehouse from all sources; row counts per stage."""
    return publish.load_warehouse_from_sources(
        read_order_lines(spark, data_dir), read_order_line_text(spark, data_dir), read_order_line_changes(spark, data_dir),
        job_location(spark, data_dir, "load"), f"starmart_load_{_location_digest(data_dir)}",
    )


# Further retail reports
def returns_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned lines, units and revenue per category and month."""
    return extras.returns_by_category_month(warehouse(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary values and 1-5 scores per customer."""
    return extras.customer_rfm_segments(warehouse(spark, data_dir))


def ship_mode_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and share per ship mode within each region and order year."""
    return extras.ship_mode_mix_by_region(warehouse(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-order cohort and month since: revenue, running revenue and running revenue per customer."""
    return extras.customer_lifetime_value(warehouse(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories bought in one order: orders together, support and lift."""
    return extras.product_affinity(warehouse(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and region: lines ordered and not yet shipped, and their revenue."""
    return extras.open_order_backlog(warehouse(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of each customer's name and segment, from all landed lines."""
    return extras.customer_history(read_order_lines(spark, data_dir))


def profile_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staging column: missing, empty and distinct values, range and most frequent value."""
    return staging_reports.profile_order_lines(read_order_lines(spark, data_dir))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: lines and revenue before and after the change feed is merged, lines added and removed."""
    return staging_reports.sales_restatement(warehouse(spark, data_dir).kept, read_order_line_changes(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and month: a backtest of the last twelve months and the next twelve."""
    return forecast.sales_forecast(warehouse(spark, data_dir))


# Past states, repaired lines and totals for many questions
def sales_by_valid_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and segment: lines and revenue by the segment valid on the order day, and by the latest one."""
    return history.sales_by_valid_segment(read_order_lines(spark, data_dir), warehouse(spark, data_dir).cleaned)


def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every order line, with the time from and up to which it held."""
    return history.order_line_history(warehouse(spark, data_dir).kept, read_order_line_changes(spark, data_dir))


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines, build the warehouse with them, and return them."""
    return history.recover_quarantined_lines(
        warehouse(spark, data_dir).cleaned, job_location(spark, data_dir, "recovered"), f"starmart_recovered_{_location_digest(data_dir)}")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, revenue and profit for every mix of category, region and order year, with all subtotals."""
    return summaries.sales_cube(warehouse(spark, data_dir))


def approx_customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers for every span of months, from one stored sketch per month."""
    store = TableStore(spark, job_location(spark, data_dir, "monthly_customers"))
    return summaries.approx_customers_by_period(store.replace("sketches", summaries.monthly_customer_sketches(warehouse(spark, data_dir))))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of customer ids in one place whose names differ by two characters or less."""
    return similar_names.similar_customer_names(read_order_lines(spark, data_dir))


def stream_shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each user of the web shop with their purchases, put together as events stream in."""
    root = job_location(spark, data_dir, "stream_shop_visits", STREAM_STATE)
    return visits_stream_to_end(table_stream(spark, data_dir, "events", EVENT_SCHEMA), TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")
