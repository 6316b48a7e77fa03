"""Hand-worked answers on the made-up fixture, including NULL, tie and sign rules."""

import datetime as dt

import pytest

from fixtures import staging, staging_rows
from starmart.plans.cleaning import clean_order_lines, kept_lines
from starmart.plans.constraints import unique_key_violations
from starmart.plans.warehouse import build_model
from starmart.schema import PLACE_COLUMNS


@pytest.fixture(scope="module")
def wh(spark):
    stg = staging(spark)
    return build_model(stg, kept_lines(clean_order_lines(stg)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dimensions(wh):
    assert wh.dim_customer.count() == 4
    assert wh.dim_geo.count() == 3 and wh.dim_date.count() == 367
    k1 = wh.dim_product.where("product_id = 'K1'").collect()[0]
    assert k1["product_name"] == "Desk CHAIR"
    first = wh.dim_date.where("date_day = '2017-01-01'").collect()[0]
    assert first["day_of_week"] == 0 and first["year_month"] == "2017-01"
    geo = {r["state"]: r["geo_id"] for r in wh.dim_geo.collect()}
    assert geo == {"Maine": 1, "Oregon": 2, "Texas": 3}
    assert wh.fact.count() == 8


def test_cleaning_rules(spark):
    base = staging_rows()
    dup = base + [base[0]]                                   # an exact repeat collapses
    conflict = list(base)
    conflict[1] = conflict[1][:6] + ("Ada B",) + conflict[1][7:]   # C1 gets a second name
    twin = base + [(1,) + base[1][1:]]                         # row_id 1 holds two rows
    empty_postal = list(base)
    empty_postal[6] = empty_postal[6][:11] + ("",) + empty_postal[6][12:]
    no_id = list(base)
    no_id[2] = (None,) + no_id[2][1:]

    def statuses(lines):
        return sorted((r["row_id"], r["status"]) for r in clean_order_lines(staging(spark, lines)).collect()
                      if r["status"] != "kept")

    assert statuses(dup) == []
    assert statuses(conflict) == [(1, "customer_conflict"), (2, "customer_conflict"), (4, "customer_conflict")]
    assert statuses(twin) == [(1, "conflicting_row_id"), (1, "conflicting_row_id")]
    assert statuses(empty_postal) == [(7, "empty_postal_code")]
    assert statuses(no_id) == [(None, "null_row_id")]

    # Two versions of line 2 that differ only in which date is missing must still conflict.
    a = base[1][:2] + (base[1][2], None) + base[1][4:]
    b = base[1][:2] + (None, base[1][2]) + base[1][4:]
    swapped = [base[0], a, b] + base[2:]
    assert statuses(swapped) == [(2, "conflicting_row_id"), (2, "conflicting_row_id")]


def test_repeated_places_are_found(wh):
    twice = wh.dim_geo.unionByName(wh.dim_geo.where("state <> 'Maine'"))
    found = unique_key_violations(twice, PLACE_COLUMNS).collect()
    assert [(r["state"], r["n"]) for r in found] == [("Oregon", 2)]  # the Texas place has no postal code
