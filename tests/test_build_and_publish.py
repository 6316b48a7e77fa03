"""Stored jobs: validated rebuilds, rerun stability, nothing written on failure, published counts."""

import duckdb
import pytest

import oracle
from fixtures import staging
from starmart import jobs
from starmart.plans import publish
from starmart.plans.changes import APPLY_LINE_CHANGES_SQL
from starmart.plans.cleaning import clean_order_lines, kept_lines
from starmart.plans.warehouse import WAREHOUSE_CTES_SQL
from starmart.sources.store import TableStore


def test_publish_counts_match_each_report(spark, sf001, scratch):
    wh = jobs.warehouse(spark, sf001)
    counts = dict(publish.publish_kpi_results(wh, f"{scratch}/kpis").collect())
    assert set(counts) == set(publish.KPI_SET)
    for name, fn in publish.KPI_SET.items():
        assert counts[name] == fn(wh).count(), name


def test_refresh_matches_a_rebuild_from_merged_lines(spark, sf001, scratch):
    wh = jobs.warehouse(spark, sf001)
    from starmart.sources.tables import read_order_line_changes

    counts = dict(publish.refresh_from_changes(wh, read_order_line_changes(spark, sf001), f"{scratch}/r").collect())
    con = duckdb.connect()
    for t in ("order_lines", "order_line_changes"):
        con.execute(f"CREATE VIEW src_{t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    merged_sql = APPLY_LINE_CHANGES_SQL.replace("order_line_changes", "src_order_line_changes").replace(
        "FROM order_lines", "FROM src_order_lines")
    con.execute(f"CREATE TABLE order_lines AS {merged_sql}")
    expected = {}
    for table, cte in (("dim_customer", "dim_customer"), ("dim_product", "dim_product"), ("dim_geo", "dim_geo"),
                       ("dim_date", "dim_date"), ("fact_sales", "fact")):
        expected[table] = con.execute(WAREHOUSE_CTES_SQL + f"SELECT count(*) FROM {cte}").fetchone()[0]
    assert counts == expected
    audit = TableStore(spark, f"{scratch}/r/staging").read("audit").collect()
    assert len(audit) == 1 and audit[0]["fact_rows"] == expected["fact_sales"]


def test_csv_staging_round_trip(spark, scratch):
    from starmart.sources.tables import stage_sales

    stg = staging(spark)
    stg.write.option("header", "true").option("escape", '"').csv(f"{scratch}/csv")
    back = stage_sales(spark, f"{scratch}/csv", fmt="csv")
    assert back.schema == stg.schema
    assert not oracle.diff(back.collect(), stg.collect())
    assert stage_sales(spark, stg).schema == stg.schema
