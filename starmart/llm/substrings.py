"""Removal of long passages that other documents hold as well.

A window is a run of ``window`` consecutive words. Nearly all windows are unique, so they
are not grouped at once. A count-min sketch comes first: each window is counted under its
anchor, the run of half its words with the smallest hash. Equal windows have equal anchors,
and neighbouring windows mostly share one. The sketch has ``DEPTH`` rows of ``width`` cells, and
an anchor counts once per document in one cell of each row. Different anchors may share a
cell, so a cell's count is never below that of any of its windows, and the least of a
window's cells is the estimate. Each partition sums up its own sketch, and the sketches are
merged cell by cell. The second pass makes and exactly groups only the windows that are
estimated to be in two documents or more; no repeated window is lost.

The sketch has ``CELLS_PER_ANCHOR`` cells in a row for each anchor of the corpus, so about one
unique anchor in seventy is taken for a repeated one, at any size. Only filled cells are
stored, in a distributed table that never goes to one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import SPACES, Words, mix, runs, separators, signed, slice_places, slices, whole_runs
from starmart.sources.store import materialize

SPACE = separators()
DEPTH = 2
CELLS_PER_ANCHOR = 8


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Each window's anchor, and which windows lie inside one text."""
    inside = whole_runs(words, window)
    if not len(inside):
        return np.zeros(0, dtype=np.int64), inside
    smallest = runs(words.hashes, window // 2)
    left, width = window - window // 2 + 1, 1  # the least of so many in a row, by doubling
    while width * 2 <= left:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if left > width:
        smallest = np.minimum(smallest[: width - left], smallest[left - width :])
    return mix(smallest).view(np.int64), inside


def window_anchors(text: Column, window: int) -> Column:
    """The distinct anchors of a text's windows."""

    @arrow_udf("array<long>")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for part in slices(batch):
                words = Words(part, SPACE)
                anchor, inside = anchors(words, window)
                out += [np.unique(anchor[a:b][inside[a:b]]) for a, b in zip(words.first, words.first[1:])]
            yield pa.array(out, pa.list_(pa.int64()))

    return of_text(text)


def windows_in(text: Column, marked: Column, window: int) -> Column:
    """The windows of a text whose anchor is ``marked``: 96 bits of hash and the word that they start at."""
    fields = [("h1", pa.int64()), ("h2", pa.int32()), ("at", pa.int32())]

    @arrow_udf("array<struct<h1: long, h2: int, at: int>>")
    def of_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, marks in batches:
            parts = []
            for at, count in slice_places(texts):
                words = Words(texts.slice(at, count), SPACE)
                anchor, inside = anchors(words, window)
                starts = []
                for k, (a, b) in enumerate(zip(words.first, words.first[1:])):
                    own = np.isin(anchor[a:b], marks[at + k].values.to_numpy(zero_copy_only=False)) & inside[a:b]
                    starts.append(np.flatnonzero(own) + a)
                sizes, at_word = np.cumsum([0, *map(len, starts)]), np.concatenate(starts)
                first, second = (runs(words.hashes, window, seed)[at_word] if len(at_word) else np.zeros(0, np.uint64) for seed in (1, 2))
                begin = np.repeat(words.first[:-1], np.diff(sizes))
                rows = pa.StructArray.from_arrays(
                    [signed(first), pa.array(second.astype(np.uint32).view(np.int32)), pa.array((at_word - begin).astype(np.int32))], fields=[pa.field(*f) for f in fields])
                parts.append(pa.ListArray.from_arrays(pa.array(sizes.astype(np.int32)), rows))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(fields)))

    return of_text(text, marked)


def without_windows(text: Column, starts: Column, copy: Column, window: int) -> Column:
    """(n_words, n_removed, text): the words outside all windows that begin at ``starts``, one space between.

    A ``copy`` of another text has no such words.
    """
    fields = ("n_words", "n_removed", "text")
    kind = pa.struct(list(zip(fields, (pa.int64(), pa.int64(), pa.string()))))

    @arrow_udf("n_words long, n_removed long, text string")
    def removed(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places, copies in batches:
            out = []
            for text, at, whole in zip(texts, places, copies):
                words = (text.as_py() or "").encode().split()  # ASCII white space, as bytes split
                total = len(words)
                if whole.as_py():
                    words = []
                elif at.is_valid and len(at.values):
                    change = np.zeros(total + 1, dtype=np.int64)
                    np.add.at(change, at.values.to_numpy(), 1)
                    np.add.at(change, at.values.to_numpy() + window, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:total] == 0)]
                out.append((total, total - len(words), b" ".join(words).decode()))
            yield pa.array([dict(zip(fields, row)) for row in out], kind)

    return removed(text, starts, copy)


def estimated_repeated(anchored: DataFrame, width: int) -> DataFrame:
    """The rows of ``anchored`` whose ``anchor`` counts two rows or more in every row of the count-min sketch."""
    cell = lambda row: F.pmod(F.xxhash64(F.lit(row), "anchor"), F.lit(width))
    cells = anchored.select(F.explode(F.array(*[F.struct(F.lit(row).alias("row"), cell(row).alias("cell")) for row in range(DEPTH)])).alias("c"))
    # Written first: a join splits a cell or window of very many documents only if no aggregation runs in its stage.
    counts = cells.groupBy("c.row", "c.cell").agg(F.count(F.lit(1)).alias("n"))
    sketch = materialize(counts.where(F.col("n") > 1).select("row", "cell"), "full_cells")
    for row in range(DEPTH):
        anchored = anchored.join(sketch.where(F.col("row") == row).select(F.col("cell").alias("_cell")), cell(row) == F.col("_cell"), "left_semi")
    return anchored


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", window: int = 50,
                             width: int | None = None) -> DataFrame:
    """``docs`` without words in windows that also start in a document with a smaller id.

    The text becomes its remaining words with one space between; n_words and n_removed are
    added, replacing columns of these names. Windows are judged on the input. Null texts
    have no words and become empty. Documents without an id keep their words and are not
    looked at for others; rows that share an id don't take words from each other. ``width`` is the
    number of cells in a row of the sketch (default: by the number of anchors); a narrow sketch
    costs time, never windows.
    """
    docs = docs.withColumns({"_id": F.col(id_col), "_text": F.xxhash64(text_col)})
    key = docs.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"), F.col("_text").alias("version"), F.xxhash64(F.lit(7), text_col).alias("check"), F.col(text_col).alias("text"))
    counted = materialize(key.select("id", "version", "check", window_anchors(F.col("text"), window).alias("anchors")), "window_anchors")
    width = width or CELLS_PER_ANCHOR * max(1, counted.agg(F.sum(F.size("anchors"))).collect()[0][0] or 0)
    # Of equal texts only the one with the smallest id can take words from others; it takes all of theirs.
    texts = counted.where(F.size("anchors") > 0).groupBy("version", "check").agg(F.min("id").alias("original"))
    known = counted.where(F.size("anchors") > 0).join(texts, ["version", "check"])
    copies = known.where(F.col("id") > F.col("original")).select("id", "version")
    anchored = known.where(F.col("id") == F.col("original")).select("id", "version", F.explode("anchors").alias("anchor"))
    marked = estimated_repeated(anchored, width).groupBy("id", "version").agg(F.collect_set("anchor").alias("marked"))
    suspects = key.select("id", "version", "text").join(marked, ["id", "version"])
    found = suspects.select("id", "version", F.explode(windows_in(F.col("text"), F.col("marked"), window)).alias("w"))
    found = materialize(found.select("id", "version", "w.*"), "windows")
    first = found.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = materialize(first.where(F.col("first") < F.col("last")).select("h1", "h2", "first"), "repeated_windows")
    later = found.join(first, ["h1", "h2"]).where(F.col("id") > F.col("first"))
    starts = later.groupBy("id", "version").agg(F.collect_set("at").alias("starts"))
    starts = starts.withColumn("copy", F.lit(False)).unionByName(copies.distinct().withColumns({
        "starts": F.array().cast("array<int>"), "copy": F.lit(True)}))
    joined = docs.join(starts.toDF("_of", "_version", "_starts", "_copy"),
                       (F.col("_id") == F.col("_of")) & (F.col("_text") == F.col("_version")), "left")
    done = joined.withColumn("_left", without_windows(F.col(text_col), F.col("_starts"), F.coalesce("_copy", F.lit(False)), window))
    added = ("_id", "_text", "n_words", "n_removed")
    columns = [F.col("_left.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c not in added]
    return done.select(*columns, "_left.n_words", "_left.n_removed")
