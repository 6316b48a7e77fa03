"""Hand-worked changes: which change wins, what counts once, and results that follow the input."""

import datetime as dt

from fixtures import staging, staging_rows
from starmart import jobs
from starmart.plans.changes import apply_line_changes
from starmart.schema import CHANGE_SCHEMA
from starmart.sources.store import TableStore

DAY = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def change(change_id, row_id, op, changed, received, order="X"):
    """A made-up change; times are days after 2020-01-01."""
    line = (order, *staging_rows()[0][2:]) if op == "upsert" else (None,) * 20
    return (change_id, row_id, op, DAY + dt.timedelta(changed), DAY + dt.timedelta(received), *line)


CHANGES = [
    change(5, 1, "upsert", 10, 10, "new"), change(4, 1, "upsert", 9, 20, "late and older"),
    change(6, 2, "upsert", 3, 3, "small id"), change(7, 2, "upsert", 3, 3, "great id"),
    change(8, 3, "delete", 8, 8), change(3, 3, "upsert", 7, 30, "older than the delete"),
    change(9, 77, "upsert", 1, 1, "inserted"), change(9, 77, "upsert", 1, 2, "inserted"), change(10, 78, "delete", 1, 31),
]


def test_latest_change_wins(spark):
    merged = apply_line_changes(staging(spark), spark.createDataFrame(CHANGES, CHANGE_SCHEMA))
    assert {r["row_id"]: r["order_id"] for r in merged.collect()} == {
        1: "new", 2: "great id", 4: "O3", 5: "O4", 6: "O5", 7: "O6", 8: "O7", 77: "inserted"}


def test_results_follow_changed_input(spark, scratch):
    staging(spark).write.parquet(f"{scratch}/order_lines.parquet")
    spark.createDataFrame(CHANGES, CHANGE_SCHEMA).write.parquet(f"{scratch}/order_line_changes.parquet")
    count = lambda job: job(spark, scratch).count()
    assert jobs.fact_row_count(spark, scratch).collect()[0][0] == 8 and count(jobs.apply_line_changes) == 8
    store = TableStore(spark, jobs.job_location(spark, scratch, "apply_line_changes"))
    first = store.current("clean_staging")
    jobs.apply_line_changes(spark, scratch)
    assert TableStore(spark, store.root).current("clean_staging") == first  # nothing new, nothing written
    more = [(100 + r[0], *r[1:]) for r in staging_rows()]
    staging(spark, more).write.mode("append").parquet(f"{scratch}/order_lines.parquet")
    assert jobs.fact_row_count(spark, scratch).collect()[0][0] == 16 and count(jobs.apply_line_changes) == 16
