"""Column profile, restated months, forecasts and the whole load, against plain Python and their own sums."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest

import fixtures
from starmart import jobs
from starmart.plans import staging_reports
from starmart.schema import STAGING_COLUMNS, STAGING_SCHEMA
from starmart.sources.tables import read_order_lines


def plain_profile(rows):
    out = {}
    for k, name in enumerate(STAGING_COLUMNS):
        counts = Counter(r[k] for r in rows)
        nulls = counts.pop(None, 0)
        key = (lambda v: v.encode()) if any(isinstance(v, str) for v in counts) else (lambda v: v)
        ordered = sorted(counts, key=key)
        top = max(ordered, key=counts.get, default=None)  # the first of those that tie
        text = lambda v: None if v is None else str(v)
        out[name] = (nulls, counts.get("", 0), len(counts), text(ordered[0] if ordered else None),
                     text(ordered[-1] if ordered else None), text(top), counts.get(top, 0))
    return out


@pytest.mark.parametrize("rows", ["small", "table", "empty"])
def test_profile_equals_plain_counts(spark, sf001, rows):
    staging = read_order_lines(spark, sf001) if rows == "table" else fixtures.staging(
        spark, fixtures.staging_rows() * 2 if rows == "small" else [])
    found = {r[0]: tuple(r)[1:] for r in staging_reports.profile_order_lines(staging).collect()}
    assert found == plain_profile([tuple(r) for r in staging.select(*STAGING_COLUMNS).collect()])


def test_restated_months_by_hand(spark):
    rows = fixtures.staging_rows()
    after = [list(r) for r in rows[1:]]  # line 1 (2016-12) is gone
    sales = STAGING_COLUMNS.index("sales")
    after[1][sales] = D("60.00")  # line 3 (2017-01) is revised from 50.00
    after[2][STAGING_COLUMNS.index("order_date")] = None  # line 4 (2017-01, 250.00) loses its date
    found = staging_reports.restated_months(fixtures.staging(spark), spark.createDataFrame([tuple(r) for r in after], STAGING_SCHEMA))
    months = {r["month"]: tuple(r)[1:] for r in found.collect()}
    assert months[dt.date(2016, 12, 1)] == (2, 1, 1, 0, D("200.00"), D("100.00"), D("-100.00"))
    assert months[dt.date(2017, 1, 1)] == (2, 1, 2, 1, D("300.00"), D("60.00"), D("-240.00"))
    assert months[None] == (0, 1, 0, 1, None, D("250.00"), D("250.00"))
    assert months[dt.date(2017, 3, 1)] == (1, 1, 0, 0, D("0.00"), D("0.00"), D("0.00"))


def test_restatement_starts_from_monthly_sales(spark, sf001):
    rows = jobs.sales_restatement(spark, sf001).collect()
    assert all(r["lines_before"] - r["removed_lines"] + r["added_lines"] == r["lines_after"] for r in rows)
    monthly = {r[0]: r[1] for r in jobs.monthly_sales(spark, sf001).collect()}
    assert {r["month"]: r["sales_before"] for r in rows if r["lines_before"]} == monthly


def test_forecast_beats_last_year(spark, sf001):
    rows = jobs.sales_forecast(spark, sf001).collect()
    per_category = Counter(r["category"] for r in rows)
    assert per_category and set(per_category.values()) == {24}
    sales = defaultdict(float)
    from starmart.plans.forecast import category_months
    for r in category_months(jobs.warehouse(spark, sf001)).collect():
        sales[r["category"], r["month"]] = float(r["sales"])
    known = [r for r in rows if r["actual_sales"] is not None]
    assert len(known) * 2 == len(rows)
    ago = lambda m: m.replace(year=m.year - 1)
    own = sum(abs(r["forecast_sales"] - float(r["actual_sales"])) for r in known)
    naive = sum(abs(sales[r["category"], ago(r["month"])] - float(r["actual_sales"])) for r in known)
    assert own <= naive


def test_load_counts_add_up_and_repeat(spark, sf001):
    first = {r[0]: r[1] for r in jobs.load_warehouse_from_sources(spark, sf001).collect()}
    assert first["staged"] == first["landed"] + read_order_lines(spark, sf001).count()
    assert first["landed"] == jobs.land_order_lines(spark, sf001).count()
    assert 0 < first["fact_sales"] <= first["merged"] and first["clean"] <= first["staged"] and first["rejected"] > 0
    assert {r[0]: r[1] for r in jobs.load_warehouse_from_sources(spark, sf001).collect()} == first
