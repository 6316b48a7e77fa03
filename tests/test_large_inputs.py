"""Plans that keep large inputs cheap: few shuffles of whole lines, no copies of stored tables, nothing large at the driver."""

import bisect

import pytest

from fixtures import staging, staging_rows
from starmart.operators import curve
from starmart.plans import cleaning, publish, staging_reports
from starmart.schema import CHANGE_SCHEMA, STAGING_COLUMNS, TEXT_SCHEMA
from starmart.sources.store import TableStore, materialize, write_parquet


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _dirty(spark):
    """The fixture's lines with a copy, two rows of one row_id, a missing row_id and a customer with two names."""
    rows = staging_rows()
    other = {c: i for i, c in enumerate(STAGING_COLUMNS)}
    change = lambda row, **new: tuple(new.get(c, row[other[c]]) for c in STAGING_COLUMNS)
    return staging(spark, [*rows, rows[0], change(rows[1], quantity=9), change(rows[2], row_id=None), change(rows[2], row_id=None),
                           change(rows[5], row_id=20, customer_name="Cyd"), change(rows[3], row_id=21, postal_code="")])


def test_cleaning_shuffles_no_line_while_few_keys_are_in_question(spark):
    assert "hashpartitioning" not in _plan(cleaning.clean_order_lines(_dirty(spark)))


@pytest.mark.parametrize("limit", [cleaning.BROADCAST_KEY_LIMIT, -1])
def test_cleaning_gives_the_same_with_and_without_broadcasts(spark, monkeypatch, limit):
    monkeypatch.setattr(cleaning, "BROADCAST_KEY_LIMIT", limit)
    found = sorted(((r["row_id"] or 0, r["status"]) for r in cleaning.clean_order_lines(_dirty(spark)).collect()))
    assert found == [
        (0, "null_row_id"), (1, "kept"), (2, "conflicting_row_id"), (2, "conflicting_row_id"), (3, "kept"), (4, "kept"), (5, "kept"),
        (6, "customer_conflict"), (7, "customer_conflict"), (8, "kept"), (20, "customer_conflict"), (21, "empty_postal_code")]


def _last_write(spark):
    """The plan of the last command that ran."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()


def test_lines_are_dealt_to_few_folders_without_a_sort(spark, scratch):
    cleaned = cleaning.clean_order_lines(_dirty(spark))
    write_parquet(cleaned, f"{scratch}/cleaned", ["status"])
    assert "InsertIntoHadoopFsRelationCommand" in _last_write(spark) and "Sort" not in _last_write(spark)
    stored = spark.read.parquet(f"{scratch}/cleaned").select(*cleaned.columns)
    assert stored.exceptAll(cleaned).count() == cleaned.exceptAll(stored).count() == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) in (None, "0")


def _changes(spark, rows):
    import datetime as dt

    at = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, row[0], op, at, at, *row[1:]) for i, (op, row) in enumerate(rows)], CHANGE_SCHEMA)


def test_the_load_writes_merged_lines_only_where_a_change_may_apply(spark, scratch, monkeypatch):
    written = {}
    monkeypatch.setattr(publish, "materialize", lambda df, name, *a, **k: written.setdefault(name, materialize(df, name, *a, **k)))
    text = spark.createDataFrame([(1, "a.csv", 2, "made up for this test, to be rejected")], TEXT_SCHEMA)
    stages = dict(publish.load_warehouse_from_sources(
        staging(spark), text, _changes(spark, [("upsert", staging_rows()[0])]), f"{scratch}/load", "fixture_loaded").collect())
    assert stages["merged"] == stages["clean"] == stages["fact_sales"] == 8
    assert written["merged_lines"].count() == 1


def test_restatement_tells_null_from_empty_text_and_joins_digests(spark):
    rows = staging_rows()
    at = STAGING_COLUMNS.index("ship_mode")
    blank, none = ([(*r[:at], v, *r[at + 1:]) for r in rows] for v in ("", None))
    report = staging_reports.restated_months(staging(spark, blank), staging(spark, [*none[:2], *blank[2:]]))
    assert sum(r["added_lines"] for r in report.collect()) == sum(r["removed_lines"] for r in report.collect()) == 2
    assert "sha2" in _plan(report)


def test_range_numbers_follow_the_bounds(spark):
    bounds = ["b", "d", "dd", "é"]
    values = ["", "a", "b", "c", "d", "dc", "dd", "z", "é", "ü"]
    frame = spark.createDataFrame([(v,) for v in [*values, None]], "v string")
    found = {r["v"]: r["n"] for r in frame.select("v", curve._range_number("v", bounds).alias("n")).collect()}
    assert found == {None: 0} | {v: bisect.bisect_right(bounds, v) for v in values}
