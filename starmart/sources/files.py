"""Landing a folder of delimited files, with true line numbers.

Spark reads large files in splits, each in a task of its own, so no task knows how many
lines lie before its split. The lines are first stored as they are, with their file, the
place of their split and their order inside it. Counts per split then give the number of
lines before each split, and these are small: one row per split.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.sources import landing
from starmart.sources.store import TableStore, materialize


def _within(folder: str):
    """The path of the file that a row was read from, as it is below ``folder``."""
    # Only percent signs are escapes in this column; a plus sign stands for itself.
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    root = f"{urlsplit(folder).path.rstrip('/')}/"
    return F.substr(path, F.instr(path, root) + F.lit(len(root)))


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """record_id (NULL), file_name, line_no from 1, and line of every text line in and below ``folder``.

    Lines end at newline characters alone.
    """
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    rows = materialize(read.select(
        _within(folder).alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")), "file_lines")
    splits = rows.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    starts = splits.select("file_name", "split", "first", F.coalesce(before, F.lit(0)).alias("before"))
    line_no = (F.col("before") + F.col("at") - F.col("first") + 1).cast("int")
    return rows.join(starts, ["file_name", "split"]).select(
        F.lit(None).cast("long").alias("record_id"), "file_name", line_no.alias("line_no"), "line")


def land_folder(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Load the order files in ``folder`` into the staging table under ``location``; return the stored rows.

    Rejected lines are stored beside them with file name, line number and raw text, under
    ``outcome=rejected``. A rerun replaces the stored table.
    """
    parsed = landing.parse_records(numbered_lines(spark, folder))
    stored = TableStore(spark, location).replace("landed", landing.landing_outcomes(parsed), partition_by=[landing.OUTCOME])
    return landing.loaded_part(stored)
