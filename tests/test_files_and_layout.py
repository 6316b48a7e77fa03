"""Real files keep their line numbers across splits; the stored fact is clustered by every lookup column."""

import os
import random

import pytest
from pyspark.sql import functions as F

import oracle
from starmart.sources import files, landing
from starmart.sources.tables import read_order_line_text


@pytest.fixture(scope="module")
def order_files(sf001, tmp_path_factory):
    """The landed text records as files, with names that need escapes in a URL."""
    import pyarrow.parquet as pq

    folder, by_file = tmp_path_factory.mktemp("run"), {}
    for row in pq.read_table(f"{sf001}/order_line_text.parquet").to_pylist():
        by_file.setdefault(row["file_name"].replace("orders_", "orders +%41 é_"), []).append((row["line_no"], row["line"]))
    for name, lines in by_file.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for _, line in sorted(lines)).encode())
    (folder / "empty.csv").write_bytes(b"")
    return str(folder), by_file


def test_lines_are_numbered_across_splits(spark, order_files):
    folder, by_file = order_files
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = files.numbered_lines(spark, folder)
        splits = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select("_metadata.file_path", "_metadata.file_block_start").distinct().count()
        rows = sorted((r["file_name"], r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 2 * len(by_file)
    assert rows == sorted((name, k, line) for name, lines in by_file.items() for k, (_, line) in enumerate(sorted(lines), 1))


def test_a_folder_lands_as_its_text_records_do(spark, sf001, order_files, scratch):
    landed = files.land_folder(spark, order_files[0], f"{scratch}/landed")
    text = read_order_line_text(spark, sf001).withColumn("file_name", F.replace("file_name", F.lit("orders_"), F.lit("orders +%41 é_")))
    assert not oracle.diff(landed.collect(), landing.land_order_lines(text).collect())
    rejected = landing.rejected_part(files.TableStore(spark, f"{scratch}/landed").read("landed")).drop("record_id")
    assert not oracle.diff(rejected.collect(), landing.rejected_lines(landing.parse_records(text)).drop("record_id").collect())


def row_groups(folder):
    import pyarrow.parquet as pq

    for path, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                meta = pq.read_metadata(f"{path}/{name}")
                for k in range(meta.num_row_groups):
                    group = meta.row_group(k)
                    yield {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
