"""Stored tables: several are replaced as one, or not at all."""

import pytest
from pyspark.sql import functions as F

from starmart.sources.store import TableStore


def sizes(spark, root):
    return {name: spark.read.parquet(info["path"]).count() for name, info in TableStore(spark, root).snapshot().items()}


def test_tables_are_replaced_as_one(spark, scratch):
    root = f"{scratch}/together"
    store = TableStore(spark, root)
    assert store.current("a") is None and store.batches("a") == []
    store.replace_together({"a": spark.range(1), "b": spark.range(2)})
    broken = spark.range(4).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace_together({"a": spark.range(3), "b": broken})
    assert sizes(spark, root) == {"a": 1, "b": 2}
    store.replace_together({"a": spark.range(3), "b": spark.range(4)})
    assert sizes(spark, root) == {"a": 3, "b": 4}
    log = spark.read.json(f"{root}/_commits").groupBy(F.input_file_name()).count()
    assert [row["count"] for row in log.collect()] == [2, 2]  # one file for each commit of both tables


def test_batches_of_one_table(spark, scratch):
    store = TableStore(spark, f"{scratch}/batches")
    store.append("a", spark.range(2), 0)
    store.append("b", spark.range(9), 0)
    store.append("a", spark.range(3), 1)
    store.append("a", spark.range(3), 1)  # a replayed batch adds nothing
    assert store.read_batches("a", "id long").count() == 5
    assert store.read_batches("a", "id long", before=1).count() == 2


def test_tables_written_side_by_side_are_committed_together(spark, scratch):
    store = TableStore(spark, f"{scratch}/side_by_side")
    read = store.replace_together({f"t{n}": spark.range(n) for n in range(1, 6)}, side_by_side=3)
    assert {name: df.count() for name, df in read.items()} == {f"t{n}": n for n in range(1, 6)}
    assert len({record["seq"] for record in store.snapshot().values()}) == 1
