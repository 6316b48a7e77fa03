"""Near-duplicate documents by HyperMinHash sketches, confirmed on whole shingle sets.

A document's set holds the hashes of its distinct shingles. A sketch has one register per
bucket; each bucket hashes the set in its own way and keeps of the smallest value only the
number of leading zeros and ten bits after them. Registers of two documents agree about as
often as their sets overlap, so documents that agree in a whole band of four registers come
into question. With 24 bands, a pair at similarity 0.8 is missed three times in a million;
the bound on estimates in steps 2 and 3 adds a hundredth of that.

Bands put many documents into one group where a text has many copies. No group is turned
into pairs:

1. Documents with equal sets become one class. Classes go on under numbers of their own, as
   different texts may share an id.
2. In each group all classes are compared with two of them only. The sketches estimate the
   similarity, corrected for registers that agree by chance. For each class the three most
   alike that may reach the threshold are confirmed on the whole sets. Links join classes
   into components.
3. Groups that still hold several components are gone through in blocks of bounded size.
   All pairs of different components whose sketches allow the threshold are confirmed on
   the whole sets inside the block, each pair in the first band that it shares. A link joins
   its components at once, so a block gives fewer links than it has classes.

So every pair that shares a band is either in one component or has been compared.
"""

from __future__ import annotations

import hashlib
import math
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import Words, mix, runs, separators, signed, slices
from starmart.sources.store import materialize

SPACE = separators()
BANDS, ROWS = 24, 4
BUCKETS = BANDS * ROWS
MANTISSA = 10
BLOCK = 512  # classes of a group that are compared at once
MOST_SENT = 1_000_000  # classes in question, of about 40 bytes, that are sent to all tasks
FACTORS = np.random.default_rng(20230607).integers(1, 2**63, BUCKETS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Per text: the sorted hashes of its distinct shingles of ``length`` lower-cased words.

    A text with fewer words has its whole sequence as one shingle, one without words has none.
    """
    for part in slices(texts):
        words = Words(part, SPACE, lower=True)
        shingles = runs(words.hashes, length)
        for a, b in zip(words.first, words.first[1:]):
            if b - a >= length:
                yield np.unique(shingles[a : b - length + 1])
            else:
                yield runs(words.hashes[a:b], b - a, seed=int(b - a)) if b > a else np.zeros(0, dtype=np.uint64)


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart, as two longs."""
    return struct.unpack("<qq", hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of each bucket's smallest hash."""
    least = np.full(BUCKETS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024] * FACTORS[:, None]).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64))
    return ((64 - exponent) << MANTISSA | ((fraction * 2 - 1) * (1 << MANTISSA)).astype(np.int64)).astype(np.uint16)


def estimated_similarity(agreeing: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimate from the share of agreeing registers.

    Two different smallest values fall into one register by chance with probability
    ab / (a + b)^2 / (2 ln 2) / 2^mantissa for sets of a and b shingles.
    """
    chance = size_a * size_b / (size_a + size_b) ** 2 / (2 * math.log(2)) / (1 << MANTISSA)
    return (agreeing - chance) / (1 - chance)


def least_estimate(similarity: float) -> float:
    """Six standard errors below ``similarity``: at 0.8, four pairs in a hundred million fall below."""
    return similarity - 6 * math.sqrt(similarity * (1 - similarity) / BUCKETS)


def sketches(text: Column, length: int) -> Column:
    """Set size, 128-bit digest of the set, sketch and band keys of each text."""
    kind = pa.struct([("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])

    @arrow_udf("n long, d1 long, d2 long, sketch binary, bands array<long>")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = np.arange(BANDS, dtype=np.uint64)
        for texts in batches:
            sizes, digests, kept, bands = [], [], [], []
            for shingles in shingle_sets(texts, length):
                own = registers(shingles) if len(shingles) else np.zeros(BUCKETS, np.uint16)
                sizes.append(len(shingles))
                digests.append(digest(shingles))
                kept.append(own.tobytes())
                bands.append(own)
            pairs = np.array(digests, dtype=np.int64).reshape(-1, 2)
            keys = np.array(bands, dtype=np.uint16).reshape(-1, ROWS).copy().view(np.uint64).reshape(-1, BANDS)
            keys = mix(mix(keys) + number)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), signed(keys.ravel()))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(kept, pa.binary()), lists],
                fields=list(kind))

    return of_text(text)


def likely(pairs: DataFrame, classes: DataFrame, similarity: float, most: int = 3) -> DataFrame:
    """For each a of ``pairs`` (a, b): the ``most`` alike b whose sketches allow ``similarity``."""
    sides = [classes.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    least = least_estimate(similarity)

    @arrow_udf("double")
    def estimate(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        one, two = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS) for x in (a, b))
        sizes = [np.asarray(x, dtype=np.float64) for x in (n_a, n_b)]
        return pa.array(estimated_similarity((one == two).mean(axis=1), *sizes))

    both = pairs.join(sides[0], "a").join(sides[1], "b")
    both = both.where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
    near = both.select("a", "b", estimate("sketch_a", "sketch_b", "n_a", "n_b").alias("s")).where(F.col("s") >= least)
    # A class has a partner or two in each band, so this list is short.
    best = near.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("s", "b")), asc=False), 1, most).alias("best"))
    return best.select("a", F.explode("best.b").alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def whole_sets(texts: DataFrame, classes: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """(id, shingles) of the classes with these ids, from the texts (doc, text) of their first documents."""

    @arrow_udf("binary")
    def whole_set(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, d1, d2 in batches:
            wanted = zip(d1.to_pylist(), d2.to_pylist())
            # Another text of the same id has another digest.
            yield pa.array([
                shingles.tobytes() if digest(shingles) == pair else None for shingles, pair in zip(shingle_sets(texts, length), wanted)
            ], pa.binary())

    firsts = materialize(classes.join(ids, "id").select("id", "doc", "d1", "d2"), "classes_in_question")
    if firsts.count() <= MOST_SENT:  # then the texts need not be moved
        firsts = F.broadcast(firsts)
    sets = texts.join(firsts, "doc").select("id", whole_set("text", "d1", "d2").alias("shingles"))
    return materialize(sets, "shingle_sets").where(F.col("shingles").isNotNull())


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap by ``percent`` of their union or more."""

    @arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            one, two = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
            common = len(one) + len(two) - len(np.union1d(one, two))
            out.append(100 * common >= percent * (len(one) + len(two) - common))
        return pa.array(out, pa.bool_())

    both = pairs.distinct().join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return materialize(both.where(linked("set_a", "set_b")).select("a", "b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of all ids in ``links`` (a, b); the component is its smallest id.

    Each round gives every id the smallest label around it and then that label's own
    label, so the rounds grow with the logarithm of the longest chain. They end when no
    label changes.
    """
    edges = materialize(links.union(links.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = materialize(labels, "components")
    while True:
        around = edges.join(labels.toDF("b", "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        closer = labels.join(around, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.toDF("new", "further")
        after = materialize(closer.join(jump, "new").select("id", "old", F.least("new", "further").alias("component")), "components")
        labels = after.select("id", "component")
        if after.where(F.col("old") != F.col("component")).isEmpty():
            return labels


def common_shingles(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of the sorted set ``one`` each of ``others`` holds."""
    values = np.concatenate(others)
    hit = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    sums = np.concatenate([[0], np.cumsum(hit)])
    edges = np.cumsum([0, *map(len, others)])
    return np.diff(sums[edges])


class Block:
    """Classes of one group, or two parts of it, that are compared with each other."""

    def __init__(self, table: pa.Table, percent: int):
        self.ids, self.component, self.size, self.side, self.band = (
            table[c].to_numpy().copy() for c in ("id", "component", "n", "side", "number"))
        self.sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
        self.percent = percent

    def partners(self, k: int) -> np.ndarray:
        """Later classes in other components that may be similar to class ``k`` and share no earlier band."""
        rest, similarity = slice(k + 1, None), self.percent / 100
        may = self.component[rest] != self.component[k]
        may &= np.minimum(self.size[rest], self.size[k]) >= similarity * np.maximum(self.size[rest], self.size[k])
        may &= (self.side[rest] != self.side[k]) | (self.side[k] == 2)  # 2: both sides are the same part
        at = np.flatnonzero(may) + k + 1
        if not len(at):
            return at
        agree = self.sketch[at] == self.sketch[k]
        near = estimated_similarity(agree.mean(axis=1), self.size[at].astype(float), float(self.size[k])) >= least_estimate(similarity)
        first = agree.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
        return at[near & (first == self.band[k])]

    def likely(self) -> np.ndarray:
        """Positions of the classes that have such a partner."""
        found = np.zeros(len(self.ids), dtype=bool)
        for k in range(len(self.ids) - 1):
            if len(at := self.partners(k)):
                found[k] = found[at] = True
        return np.flatnonzero(found)

    def links(self, shingles: list[np.ndarray]) -> list[tuple[int, int]]:
        """Confirmed pairs that join the components of the block, as few as do it."""
        out = []
        for k in range(len(self.ids) - 1):
            if not len(at := self.partners(k)):
                continue
            common = common_shingles(shingles[k], [shingles[j] for j in at])
            for j in at[100 * common >= self.percent * (self.size[at] + self.size[k] - common)]:
                if self.component[j] != self.component[k]:
                    out.append((int(self.ids[k]), int(self.ids[j])))
                    self.component[self.component == self.component[j]] = self.component[k]
        return out


BLOCK_KEY = ["band", "low", "high"]


def by_block(rows: DataFrame, work, schema: str) -> DataFrame:
    """``work`` on the rows of each block in turn, streamed from sorted partitions; it returns a table or None."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = None  # the last block may go on in the next batch
        for batch in _with_end(batches):
            table = left if batch is None else batch if left is None else pa.concat_tables([left, batch])
            if table is None:
                return
            keys = np.column_stack([table[c].to_numpy() for c in BLOCK_KEY])
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            edges = edges if batch is None else edges[:-1]
            found = [out for a, b in zip(edges, edges[1:]) if b - a > 1 and (out := work(table.slice(a, b - a))) is not None]
            if found:
                yield from pa.concat_tables(found).combine_chunks().to_batches()
            left = table.slice(edges[-1])

    return rows.repartition(*BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY).mapInArrow(run, schema)


def remaining_links(groups: DataFrame, classes: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components that share a group of ``groups`` (band, number, id)."""
    named = groups.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = named.groupBy("band").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), F.count(F.lit(1)).alias("members"))
    split = split.where(F.col("least") < F.col("most")).select("band", "members")
    rows = named.join(split, "band").join(classes.select("id", "n", "sketch"), "id")
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    rows = rows.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), parts - 1))}).select(
        "band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        "number", "id", "component", "n", "sketch")

    def with_partner(table: pa.Table) -> pa.Table:
        return table.take(Block(table, percent).likely())

    def confirm(table: pa.Table) -> pa.Table | None:
        shingles = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table["shingles"]]
        found = Block(table, percent).links(shingles)
        return pa.table({"a": [a for a, _ in found], "b": [b for _, b in found]}) if found else None

    likely_rows = materialize(by_block(rows, with_partner, ddl(rows)), "block_members")
    return materialize(by_block(likely_rows.join(sets, "id"), confirm, "a long, b long").distinct(), "links")


def ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | None]:
    """The batches as tables, then None."""
    for batch in batches:
        if batch.num_rows:
            yield pa.Table.from_batches([batch])
    yield None


def near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, n_shingles, component_id and kept.

    Documents are linked if their sets of ``shingle_words``-word shingles overlap by ``percent`` of
    their union; component_id is the smallest id that links lead to, and only that document is
    kept. Texts without words are linked with nothing. Rows without an id have no component
    and are kept. Rows that share an id are judged each by its own text.
    """
    return judged(docs, text_col, id_col, shingle_words, percent).select(
        F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "kept")


def judged(docs: DataFrame, text_col: str, id_col: str, shingle_words: int, percent: int) -> DataFrame:
    """Per row of ``docs``: doc, text_hash, n, component_id and kept."""
    similarity = percent / 100
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    sketched = texts.withColumns({"s": sketches(F.col("text"), shingle_words), "text_hash": F.xxhash64("text")})
    measured = materialize(sketched.select("doc", "text_hash", "s.*"), "sketches")
    sets = measured.where((F.col("n") > 0) & F.col("doc").isNotNull())
    firsts = sets.groupBy("d1", "d2").agg(F.min(F.struct("doc", "n", "sketch", "bands")).alias("first"))
    classes = materialize(firsts.select(F.monotonically_increasing_id().alias("id"), "d1", "d2", "first.*"), "classes")
    bands = classes.select("id", F.posexplode("bands").alias("number", "band")).distinct()
    # One centre is the same in most groups of a cluster, the other one changes from band to band.
    order = F.struct(F.xxhash64("band", "id").alias("h"), F.col("id").alias("id"))
    centres = bands.groupBy("band").agg(F.min("id").alias("low"), F.min(order)["id"].alias("high"), F.count(F.lit(1)).alias("members"))
    centres = centres.where(F.col("members") > 1)
    groups = materialize(bands.join(centres, "band"), "band_groups")
    stars = groups.select(F.col("id").alias("a"), F.explode(F.array("low", "high")).alias("b")).where(F.col("a") != F.col("b")).distinct()
    sets = whole_sets(texts, classes, groups.select("id").distinct(), shingle_words)
    links = confirmed(likely(stars, classes, similarity), sets, percent)
    labels = components(links)
    more = remaining_links(groups.select("band", "number", "id"), classes, labels, sets, percent)
    if not more.isEmpty():
        labels = components(links.union(more))
    own = F.struct("doc", "d1", "d2")
    linked = labels.join(classes.select("id", own.alias("own")), "id")
    heads = materialize(linked.groupBy("component").agg(F.min("own").alias("head")), "component_heads")
    heads = labels.join(heads, "component").select("id", "head")
    same = classes.select("id", "d1", "d2", own.alias("own")).join(heads, "id", "left").select(
        F.col("d1").alias("_d1"), F.col("d2").alias("_d2"), F.coalesce("head", "own").alias("head"))
    named = measured.select("doc", "text_hash", "n", "d1", "d2").join(
        same, (F.col("d1") == F.col("_d1")) & (F.col("d2") == F.col("_d2")) & (F.col("n") > 0) & F.col("doc").isNotNull(), "left")
    return named.select(
        "doc", "text_hash", "n", F.coalesce("head.doc", "doc").alias("component_id"),
        (F.col("head").isNull() | (F.col("head") == own)).alias("kept"))


def keep_first(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 5,
               percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, unchanged; of repeated rows one stays."""
    verdicts = materialize(judged(docs, text_col, id_col, shingle_words, percent), "verdicts")
    named = verdicts.select(F.col("doc").alias("_doc"), F.col("text_hash").alias("_hash"), "kept")
    same = F.col(id_col).eqNullSafe(F.col("_doc")) & (F.xxhash64(text_col) == F.col("_hash"))
    kept = docs.join(named.where(~F.col("kept")).distinct(), same, "left_anti")
    # Only rows that may be repeated are compared as a whole.
    again = named.groupBy("_doc", "_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates())
