"""Readers for the three landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import CHANGE_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA, TEXT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging order lines as landed (repeats and dirt included)."""
    df = spark.read.parquet(table_path(data_dir, "order_lines"))
    return _conform(df, STAGING_SCHEMA)


def read_order_line_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text records of landed delimited files."""
    df = spark.read.parquet(table_path(data_dir, "order_line_text"))
    return _conform(df, TEXT_SCHEMA)


def read_order_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed of order lines, one row per delivery."""
    df = spark.read.parquet(table_path(data_dir, "order_line_changes"))
    return _conform(df, CHANGE_SCHEMA)


def staging_from(df: DataFrame) -> DataFrame:
    """Conform any DataFrame holding the 21 staging columns to the staging schema."""
    missing = [c for c in STAGING_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"staging input lacks columns {missing}")
    return _conform(df, STAGING_SCHEMA)


def stage_sales(spark: SparkSession, source, fmt: str = "parquet", **options) -> DataFrame:
    """Land order lines as typed 21-column staging rows.

    ``source`` is a DataFrame holding the staging columns, a parquet path, or a
    CSV path with a header. CSV is read with the declared schema (never an
    inferred one), doubled quotes as escapes, ``yyyy-MM-dd`` dates, and
    ``FAILFAST`` so a malformed file stops the load; for line-by-line
    quarantine of dirty text use ``sources.landing`` instead.
    """
    if isinstance(source, DataFrame):
        return staging_from(source)
    if fmt == "csv":
        opts = {"header": "true", "mode": "FAILFAST", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd"}
        opts.update(options)
        return spark.read.schema(STAGING_SCHEMA).options(**opts).csv(source)
    if fmt == "parquet":
        return staging_from(spark.read.options(**options).parquet(source))
    raise ValueError(f"unsupported staging format {fmt!r}")
