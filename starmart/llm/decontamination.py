"""Finding benchmark items in training texts.

A copy of a test item that was edited or partly reworded still shares some short runs
of words with it. How often each run of an item occurs in the texts is counted first. A
rare run is a seed by itself. An edit may have left only common runs, which would bring
up very many texts, so a common run is a seed together with one of the item's rarer
words near it. A copy that reaches the least score lacks at most a known share of the
item's words, and one word more than that share is taken from each item, rarest first:
so every copy keeps one of them, and no copy is lost whatever counts as rare.

A join on the seeds pairs passages with items, and Smith-Waterman alignment scores how
much of the item is there. The tasks get filters of a fixed size, never the items; a
filter that fills up lets more through and loses nothing.

Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import Words, runs, separators, signed, slice_places, slices, whole_runs
from starmart.sources.store import materialize

APART = separators(bytes(b for b in range(128) if not chr(b).isalnum()))
MATCH, MISMATCH, GAP = 2, -1, -1
MATCHES = "array<struct<item_id: long, score: double, start: int, end: int>>"
FILTER_CELLS = 1 << 19  # of 64 bits: 4 MB
PAIRS_AT_ONCE = 1 << 20


def key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each value of the column ``key``, in ``FILTER_CELLS`` cells."""
    cells = keys.groupBy(F.expr(f"shiftright(key, 6) & {FILTER_CELLS - 1}").alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(FILTER_CELLS, dtype=np.int64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return out.view(np.uint64)


def passes(values: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which values have their bit set in a filter."""
    bits = cells[(values >> np.uint64(6)) & np.uint64(FILTER_CELLS - 1)]
    return (bits >> (values & np.uint64(63))) & np.uint64(1) == 1


def turned(values: np.ndarray) -> np.ndarray:
    """Word hashes with their bits turned by one, to be combined with the hash of a run."""
    return (values << np.uint64(1)) | (values >> np.uint64(63))


def hashed(text: Column, length: int) -> Column:
    """The hashes of a text's words, and those of its runs of ``length`` words."""

    @arrow_udf("struct<words: array<long>, runs: array<long>>")
    def hashes(column: pa.Array) -> pa.Array:
        words = [Words(column.slice(k, 1), APART, lower=True).hashes for k in range(len(column))]
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array([w.view(np.int64) for w in words], kind), pa.array([runs(w, length).view(np.int64) for w in words], kind)],
            ["words", "runs"])

    return hashes(text)


def occurrences(texts: DataFrame, cells: np.ndarray, length: int) -> DataFrame:
    """(key, times): how often the texts hold each word and run that passes the filter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = Words(part, APART, lower=True)
                values = np.concatenate([words.hashes, runs(words.hashes, length)[whole_runs(words, length)]])
                keys, times = np.unique(values[passes(values, cells)], return_counts=True)
                yield pa.record_batch([signed(keys), pa.array(times, pa.int64())], ["key", "times"])

    return texts.select("text").mapInArrow(count, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))


def item_seeds(items: DataFrame, counts: DataFrame, rare: int, least_score: float) -> DataFrame:
    """(item, key, common): the seeds of each item; ``common`` is the run of a seed that also needs a word."""
    held = items.select("item", F.explode(F.array_distinct("runs")).alias("key")).join(counts, "key")
    lacking = F.size("words") - F.ceil(F.size("words") * F.lit(least_score) - 1e-9)
    words = items.select("item", lacking.alias("lacking"), F.explode("words").alias("key")).join(counts, "key", "left")
    rarest = F.row_number().over(Window.partitionBy("item").orderBy(F.coalesce("times", F.lit(0)), "key"))
    words = words.withColumn("place", rarest).where(F.col("place") <= F.col("lacking") + 1)
    words = words.where(F.col("times").isNotNull()).select("item", F.col("key").alias("word")).distinct()
    single = held.where(F.col("times") <= rare).select("item", "key", F.lit(None).cast("long").alias("common"))
    both = F.expr("key ^ (shiftleft(word, 1) | shiftrightunsigned(word, 63))")
    paired = held.where(F.col("times") > rare).join(words, "item").select("item", both.alias("key"), F.col("key").alias("common"))
    return single.unionByName(paired)


def stretches(positions: np.ndarray, reach: int, end: int) -> Iterator[tuple[int, int]]:
    """The words up to ``reach`` before and after the sorted ``positions``, as parts that don't overlap."""
    breaks = np.flatnonzero(np.diff(positions) > 2 * reach)
    firsts, lasts = positions[np.append(0, breaks + 1)], positions[np.append(breaks, len(positions) - 1)]
    for first, last in zip(firsts.tolist(), lasts.tolist()):
        yield max(0, first - reach), min(end, last + reach)


def seeds_in(words: Words, seeds: np.ndarray, common: np.ndarray, length: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Where seeds begin, in order, and their keys."""
    values, whole = runs(words.hashes, length), whole_runs(words, length)
    alone = np.flatnonzero(whole & passes(values, seeds))
    places, keys = [alone], [values[alone]]
    often = np.flatnonzero(whole & passes(values, common))
    text, near = words.text_of_word(), np.arange(-reach, reach + 1)
    step = max(1, PAIRS_AT_ONCE // len(near))
    for k in range(0, len(often), step):
        at = often[k : k + step, None]
        other = np.clip(at + near, words.first[text[at]], words.first[text[at] + 1] - 1)
        pairs = values[at] ^ turned(words.hashes[other])
        row, column = np.nonzero(passes(pairs, seeds))
        places.append(at[row, 0])
        keys.append(pairs[row, column])
    at, key = np.concatenate(places), np.concatenate(keys)
    order = np.lexsort((key, at))
    at, key = at[order], key[order]
    new = np.append(True, (at[1:] != at[:-1]) | (key[1:] != key[:-1]))[: len(at)]
    return at[new], key[new]


def seeded_passages(texts: DataFrame, seeds: np.ndarray, common: np.ndarray, length: int, reach: int) -> DataFrame:
    """The parts of ``texts`` (digest, text) around seeds: where each begins, its words, and its seeds with their places."""
    schema = "digest binary, begin int, words array<long>, seeds array<struct<key: long, at: int>>"
    seed = pa.struct([("key", pa.int64()), ("at", pa.int32())])
    kinds = [pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(seed)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, column = batch.column("digest"), batch.column("text")
            for offset, count in slice_places(column):
                words = Words(column.slice(offset, count), APART, lower=True)
                places, keys = seeds_in(words, seeds, common, length, reach)
                bounds, rows = np.searchsorted(places, words.first), []
                for k in np.flatnonzero(np.diff(bounds)).tolist():
                    first, own = words.first[k], words.hashes[words.first[k] : words.first[k + 1]].view(np.int64)
                    at, key = places[bounds[k] : bounds[k + 1]] - first, keys[bounds[k] : bounds[k + 1]].view(np.int64)
                    for begin, end in stretches(at, reach, len(own)):
                        low, high = np.searchsorted(at, (begin, end))
                        held = pa.StructArray.from_arrays([pa.array(key[low:high]), pa.array(at[low:high], pa.int32())], fields=list(seed))
                        rows.append((digests[offset + k].as_py(), begin, own[begin:end], held.to_pylist()))
                if rows:
                    yield pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)],
                                          ["digest", "begin", "words", "seeds"])

    return texts.mapInArrow(find, schema)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: the share of the item's full score, and where it begins and ends in ``text``."""
    columns = np.arange(len(text) + 1)
    above, above_start = np.zeros(len(text) + 1, dtype=np.int64), columns.copy()
    best, begin, end = 0, 0, 0
    for word in item:
        step = np.where(text == word, MATCH, MISMATCH)
        score, start = np.zeros_like(above), columns.copy()
        diagonal, down = above[:-1] + step, above[1:] + GAP
        score[1:] = np.maximum(np.maximum(diagonal, down), 0)
        start[1:] = np.where(score[1:] == 0, columns[1:], np.where(diagonal >= down, above_start[:-1], above_start[1:]))
        # A gap in the item carries a score to the right, one point less for each word.
        carried = score - GAP * columns
        source = np.maximum.accumulate(np.where(carried == np.maximum.accumulate(carried), columns, 0))
        score, start = carried[source] + GAP * columns, start[source]
        top = int(np.argmax(score))
        if score[top] > best:
            best, begin, end = int(score[top]), int(start[top]), top
        above, above_start = score, start
    return best / (MATCH * max(1, len(item))), begin, end


def alignment(item: Column, part: Column, least_score: float) -> Column:
    """The best alignment of two arrays of word hashes, or null if it can't reach ``least_score``."""
    kind = pa.struct([("score", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    @arrow_udf("struct<score: double, start: int, end: int>")
    def aligned(items: pa.Array, parts: pa.Array) -> pa.Array:
        out = []
        for one, other in zip(items, parts):
            a, b = one.values.to_numpy(), other.values.to_numpy()
            enough = np.isin(a, b).sum() >= least_score * len(a) - 1e-9
            score, start, end = align(a, b) if enough else (0.0, 0, 0)
            out.append({"score": score, "start": start, "end": end} if enough and score >= least_score else None)
        return pa.array(out, kind)

    return aligned(item, part)


def text_digest(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def find_copies(texts: Column, docs: DataFrame, benchmark: DataFrame, item_text_col: str = "text", item_id_col: str = "item_id",
                seed_words: int = 3, least_score: float = 0.6, rare: int = 1000) -> DataFrame:
    """(digest, item_id, score, start, end): the items in each different text of ``docs``, by ``text_digest``.

    ``rare`` is how often a run may occur to be a seed by itself; it changes the time taken, not the result.
    """
    items = benchmark.where(F.col(item_id_col).isNotNull()).select(
        F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    items = items.select("item_id", F.xxhash64("item_id", "text").alias("item"), hashed(F.col("text"), seed_words).alias("h"))
    items = materialize(items.select("item_id", "item", "h.*").where(F.size("runs") > 0), "benchmark_items")
    # Each word too many costs a point, so a copy that reaches the least score spans no more words than this.
    reach = F.size("words") + F.floor(MATCH * (1 - least_score) * F.size("words") / -GAP).cast("int") + 1
    longest = items.agg(F.max(reach)).first()[0] or 1
    texts = docs.select(text_digest(texts).alias("digest"), texts.alias("text")).where(F.col("text").isNotNull())

    keys = items.select(F.explode(F.concat("words", "runs")).alias("key"))
    counts = materialize(occurrences(texts, key_filter(keys), seed_words), "seed_counts")
    seeds = materialize(item_seeds(items, counts, rare, least_score), "benchmark_seeds")
    common = seeds.where(F.col("common").isNotNull()).select(F.col("common").alias("key"))
    passages = seeded_passages(texts, key_filter(seeds), key_filter(common), seed_words, longest)
    passages = materialize(passages.dropDuplicates(["digest", "begin"]), "seeded_passages")

    # An item is aligned with the words around its seeds, in steps of its reach.
    found = passages.select("digest", "begin", F.explode("seeds").alias("s")).select("digest", "begin", "s.*")
    pairs = found.join(seeds.select("item", "key"), "key").join(items.select("item", reach.alias("reach")), "item")
    pairs = pairs.select("digest", "begin", "item", (F.floor(F.col("at") / F.col("reach")) * F.col("reach")).cast("int").alias("near"), "reach")
    pairs = pairs.distinct().join(passages.select("digest", "begin", "words"), ["digest", "begin"])
    low = F.greatest(F.col("near") - F.col("reach") - F.col("begin"), F.lit(0))
    part = F.slice("words", low + 1, F.col("near") + 2 * F.col("reach") - F.col("begin") - low)
    pairs = pairs.select("digest", "item", (F.col("begin") + low).alias("from"), part.alias("part"))
    pairs = pairs.join(items.select("item", "item_id", "words"), "item")
    scored = pairs.select("digest", "item", "item_id", "from", alignment(F.col("words"), F.col("part"), least_score).alias("a"))
    scored = scored.where(F.col("a").isNotNull()).select(
        "digest", "item", "item_id", F.struct(F.col("a.score").alias("score"), (-F.col("from") - F.col("a.start")).alias("before"),
                                              (F.col("from") + F.col("a.end")).alias("end")).alias("a"))
    best = scored.groupBy("digest", "item", "item_id").agg(F.max("a").alias("a"))
    return best.select("digest", "item_id", "a.score", (-F.col("a.before")).alias("start"), "a.end")


def with_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with the column ``matches``: array of (item_id, score, start, end) by item, empty if clean.

    ``score`` is the alignment's share of the item's full score: 1 for an exact copy;
    ``start`` and ``end`` count words of the text. A copy is found if ``seed_words`` words in
    a row are left of the item anywhere in it. Items of fewer than ``seed_words`` words are no
    evidence and never match; null texts and items without an id don't either. A repeated
    item counts once. A column named matches is replaced. ``options`` are those of ``find_copies``.
    """
    found = find_copies(F.col(text_col), docs, benchmark, **options)
    found = materialize(found, "benchmark_copies").groupBy("digest").agg(
        F.array_sort(F.collect_list(F.struct("item_id", "score", "start", "end"))).cast(MATCHES).alias("found"))
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_digest(F.col(text_col)).alias("digest"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c != "matches"]
    return whole.join(found, "digest", "left").select(*others, F.coalesce("found", F.array().cast(MATCHES)).alias("matches"))


def keep_clean(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, unchanged, whatever other columns they have."""
    found = materialize(find_copies(F.col(text_col), docs, benchmark, **options).select("digest").distinct(), "benchmark_copies")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_digest(F.col(text_col)).alias("digest"))
    return whole.join(found, "digest", "left_anti").select("row.*")
