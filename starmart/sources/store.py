"""Writing tables: scratch materialisation and a versioned parquet table store.

Plain parquet has no transactions, so a stored table is a folder of immutable
versions, and the store keeps an append-only commit log naming the current ones.
Replacing a table writes a new version and then appends a commit; readers never
see a half-written version, and a crash during a write leaves the old version
current. A commit is one small JSON file, written through Spark's own output
commit protocol, so it is either wholly visible or absent. ``replace_together``
writes every new version first and then commits them all in one such file:
readers find either all old or all new tables.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.session import scratch_path


# Partition folders that one writing task may have open at once.
OPEN_FOLDERS = 16


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  options: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to the new folder ``path``.

    Spark sorts the rows of a task by partition folder, so that it has one file open at a
    time; the sort holds all rows of the task. With few folders their files stay open
    together instead, and rows go out as they come. Past ``OPEN_FOLDERS`` Spark sorts the rest.
    """
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if not partition_by:
        writer.parquet(path)
        return
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting, None)
    conf.set(setting, str(OPEN_FOLDERS))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        if before is None:
            conf.unset(setting)
        else:
            conf.set(setting, before)


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts lineage (later stages restart from the written files, not from the
    source) and gives later reads column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    write_parquet(out, path, partition_by)
    return spark.read.schema(df.schema).parquet(path)


class TableStore:
    """Named parquet tables under one root folder, replaced version by version.

    One writer per store at a time (a job, or one streaming query); an instance
    remembers its own last commits so it need not read the log back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: dict[str, dict] = {}  # the last commit this instance made, per table

    COMMIT_SCHEMA = "table string, seq long, path string, version string, batch_id long"

    def _log(self) -> DataFrame | None:
        """All commit records of the store, or None before the first commit."""
        try:
            return self.spark.read.schema(self.COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def snapshot(self) -> dict[str, dict]:
        """The last commit record of every table, all as of one moment."""
        log = self._log()
        if log is None:
            return {}
        last = log.groupBy("table").agg(F.max_by(F.struct(*log.columns), "seq").alias("last")).select("last.*")
        return {row["table"]: row.asDict() for row in last.collect()}

    def current(self, name: str) -> dict | None:
        """The last commit record of ``name``, or None before the first commit."""
        return self._own[name] if name in self._own else self.snapshot().get(name)

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame:
        info = self.current(name)
        if info is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(info["path"])

    def stage(self, name: str, df: DataFrame, version: str | None = None,
              partition_by: list[str] | None = None, sort_within: list[str] | None = None,
              options: Mapping[str, str] | None = None) -> dict:
        """Write a new, not yet current, version of ``name`` and describe it.

        Every attempt writes a folder of its own, so nothing is ever overwritten;
        a folder left by a failed attempt is simply never committed.
        """
        version = f"{version}-{uuid.uuid4().hex}" if version else uuid.uuid4().hex
        path = f"{self.root}/{name}/v-{version}"
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        write_parquet(out, path, partition_by, options)
        return {"path": path, "version": version}

    def commit(self, name: str, info: Mapping) -> None:
        """Make a staged version current by appending a commit."""
        self.commit_together({name: info})

    def commit_together(self, staged: Mapping[str, Mapping]) -> None:
        """Make staged versions of several tables current at once."""
        known = self.snapshot() | self._own
        seq = max([time.time_ns(), *(known[name]["seq"] + 1 for name in staged if name in known)])
        records = {
            name: {"table": name, "seq": seq, "path": info["path"], "version": info.get("version"), "batch_id": info.get("batch_id")}
            for name, info in staged.items()
        }
        rows = self.spark.createDataFrame(list(records.values()), self.COMMIT_SCHEMA)
        rows.coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self._own |= records

    def batches(self, name: str) -> list[dict]:
        """All commit records of a table that grows by ``append``, one per batch."""
        log = self._log()
        return [] if log is None else [row.asDict() for row in log.where(F.col("table") == name).orderBy("batch_id").collect()]

    def append(self, name: str, df: DataFrame, batch_id: int, sort_within: list[str] | None = None) -> DataFrame:
        """Add a batch's rows to ``name`` unless they are in it; return the batch's rows as stored."""
        info = next((b for b in self.batches(name) if b["batch_id"] == batch_id), None)
        if info is None:
            info = self.stage(name, df, version=f"b{batch_id:012d}", sort_within=sort_within)
            self.commit(name, {**info, "batch_id": batch_id})
        return self.spark.read.schema(df.schema).parquet(info["path"])

    def read_batches(self, name: str, schema: StructType | str, before: int | None = None) -> DataFrame:
        """The rows of all batches, or of those ``before`` a batch id."""
        paths = [b["path"] for b in self.batches(name) if before is None or b["batch_id"] < before]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame, **kwargs) -> DataFrame:
        info = self.stage(name, df, **kwargs)
        self.commit(name, info)
        return self.read(name)

    def replace_together(self, tables: Mapping[str, DataFrame],
                         layouts: Mapping[str, Mapping] | None = None, side_by_side: int = 1) -> dict[str, DataFrame]:
        """Stage every table first, then commit them all at once.

        ``side_by_side`` tables are written at a time, so that one uses the cores that another leaves idle.
        """
        layouts = layouts or {}
        with ThreadPoolExecutor(side_by_side) as pool:
            written = pool.map(lambda name: self.stage(name, tables[name], **layouts.get(name, {})), tables)
            staged = dict(zip(tables, written))
        self.commit_together(staged)
        return {name: self.read(name) for name in tables}
