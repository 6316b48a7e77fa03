"""Line deduplication with levelled sorted runs of line hashes.

What is known of the lines so far lies in runs: tables with one row per line key,
sorted by its hash, holding the number of documents with the line and the largest
document id. A new batch of documents adds a run of its own to the lowest level.
When a level holds ``fanout`` runs, they are merged into one run of the next level,
so each key is rewritten once per level, however many batches come.

Whether a line goes depends on all documents that hold it, later ones included. So all
batches add their lines first. Then each batch is anti-joined with what the runs know as
repeated: lines found in ``least_documents`` documents or more don't pass, except in the
largest document that holds them. Only keys and line numbers are moved for this.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import scratch_path
from starmart.sources.store import materialize

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key", "check"]  # 128 bits


def line_key(line: Column) -> Column:
    """The line without white space at both ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER)


def hashed(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("key"), F.xxhash64(F.lit(7), key).alias("check"))


def document_lines(docs: DataFrame, text_col: str, id_col: str, least_length: int) -> DataFrame:
    """One row per line whose key has ``least_length`` characters or more: id, version of the text, place and key.

    Documents without an id are not counted and lose nothing.
    """
    keys = F.transform(F.split(F.col(text_col), "\n", -1), line_key)
    long = F.filter(F.transform(keys, lambda k, at: F.when(F.char_length(k) >= least_length, F.struct(
        at.alias("at"), hashed(k).alias("of")))), lambda line: line.isNotNull())
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.explode(long).alias("line"))
    return rows.select("id", "version", "line.at", "line.of.*")


class LineRuns:
    """The runs under ``root``, by level. One writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None, fanout: int = 4):
        self.spark, self.root, self.fanout = spark, root or scratch_path(spark, "line_runs"), fanout
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _write(self, rows: DataFrame, level: int) -> None:
        path = f"{self.root}/level-{level}/run-{self.written}"
        self.written += 1
        summed = rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("largest").alias("largest"))
        summed.sortWithinPartitions(*KEY).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch of new documents (``document_lines``), then compact full levels."""
        self._write(lines.select("id", *KEY).distinct().select(*KEY, F.lit(1).cast("long").alias("documents"), F.col("id").alias("largest")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(reduce(DataFrame.unionByName, map(self.spark.read.parquet, full)), level + 1)
            level += 1

    def repeated(self, least_documents: int) -> DataFrame:
        """Keys held by ``least_documents`` or more documents so far, with the largest."""
        runs = [self.spark.read.parquet(path) for level in self.levels for path in level]
        rows = reduce(DataFrame.unionByName, runs)
        summed = rows.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("largest").alias("largest"))
        return summed.where(F.col("documents") >= least_documents)


def batch_edges(docs: DataFrame, id_col: str, batches: int) -> list:
    """Ids that part the documents into about equal ranges."""
    shares = [k / batches for k in range(1, batches)]
    return sorted(set(docs.agg(F.percentile_approx(id_col, shares, 1000)).collect()[0][0] or []))


def passing(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The ``lines`` of a batch that are not ``known`` as repeated, or lie in the largest document with them."""
    same = [F.col(c) == F.col(f"_{c}") for c in KEY]
    return lines.join(known.select(*[F.col(c).alias(f"_{c}") for c in KEY], "largest"), [*same, F.col("id") != F.col("largest")], "left_anti")


def without_places(lines: Column, gone: Column) -> Column:
    """``lines`` without those at the places ``gone`` (ascending), put together from the stretches between."""
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    stretches = F.transform(gone, lambda at, k: F.slice(lines, F.get(edges, k) + 2, at - F.get(edges, k) - 1))
    last = F.get(edges, F.size(gone))
    return F.concat(F.flatten(stretches), F.slice(lines, last + 2, F.size(lines) - last - 1))


def drop_repeated_lines(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_documents: int = 5,
                        least_length: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, and the columns n_lines and n_dropped.

    Null and empty texts count as one empty line; the text that is left is never null. Rows
    that share an id count as one document. Columns named n_lines or n_dropped are replaced.
    The documents are added in ``batches`` ranges of ids, as they would arrive.
    """
    edges = batch_edges(docs, id_col, batches)
    batch = reduce(lambda total, edge: total + (F.col("id") > edge).cast("int"), edges, F.lit(0))
    lines = document_lines(docs, text_col, id_col, least_length).withColumn("batch", batch)
    lines = materialize(lines, "document_lines", partition_by=["batch"])
    arrived = [lines.where(F.col("batch") == number) for number in range(len(edges) + 1)]
    runs = LineRuns(docs.sparkSession)
    for rows in arrived:
        runs.add(rows)
    known = materialize(runs.repeated(least_documents), "repeated_lines")
    kept = reduce(DataFrame.unionByName, [passing(rows, known) for rows in arrived])
    kept = kept.groupBy(F.col("id").alias("_id"), F.col("version").alias("_of")).agg(F.collect_set("at").alias("_kept"))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    joined = docs.join(kept, (F.col(id_col) == F.col("_id")) & (F.xxhash64(text_col) == F.col("_of")), "left").select(
        *others, F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1).alias("_lines"), "_kept", F.col(id_col).isNotNull().alias("_counts"))
    # Long lines that did not pass; shorter ones were never asked.
    places = F.filter(F.transform("_lines", lambda line, at: F.when(F.char_length(line_key(line)) >= least_length, at)), lambda at: at.isNotNull())
    none = F.array().cast("array<int>")
    gone = F.when(F.col("_counts"), F.array_except(places, F.coalesce("_kept", none))).otherwise(none)
    marked = joined.withColumn("_gone", gone)
    done = marked.withColumns({
        "n_lines": F.size("_lines").cast("long"), "n_dropped": F.size("_gone").cast("long"),
        text_col: F.array_join(F.when(F.size("_gone") == 0, F.col("_lines")).otherwise(without_places(F.col("_lines"), F.col("_gone"))), "\n")})
    return done.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
