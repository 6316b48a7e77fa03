"""Periodic runs: stretches of words that repeat with one period at least three times.

A run of period q is found by comparing words q apart on a grid that is wide enough for the
period to be passed by quickly, and narrow enough for no run to lie between its points.
Where the two words agree, the run reaches as far as both sides go on alike, before and after.

How far two places go on alike is read from an index of sampled places. The samples form a
difference cover: whatever the distance of two places, a few words on both are samples. So a
few words are compared one by one, and only sampled suffixes are sorted; the smallest common
prefix between two places in that order, by a sparse table, is what they have in common.

All texts of a batch are indexed together, one behind the other, with a word between them
that is found nowhere else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starmart.llm.arrow_text import Words, mix, runs, separators, slices

SPACE = separators()
LEAST_WORDS, LEAST_REPEATS = 24, 3
STEP = 32
#: Of places 0 to 31 and so on: for every two places, some offset below 32 leads from both to a sample.
COVER = np.array([0, 1, 2, 3, 7, 11, 15, 19])


def offsets_to_samples() -> np.ndarray:
    """For two places, by their remainders: the smallest offset at which both are samples."""
    sampled = np.isin(np.arange(2 * STEP) % STEP, COVER)
    both = np.array([[[sampled[i + k] and sampled[j + k] for k in range(STEP)] for j in range(STEP)] for i in range(STEP)])
    if not both.any(axis=2).all():
        raise ValueError("the samples cover not all distances")
    return both.argmax(axis=2)


class CommonLengths:
    """How far two places in a row of word hashes go on alike.

    The words after the last one, as far as they are looked at, are found nowhere else.
    """

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        self.offsets = offsets
        closing = mix(np.arange(3 * STEP, dtype=np.uint64) + np.uint64(0xC0FFEE0000000000))
        self.words = np.concatenate([words, closing])
        blocks = len(words) // STEP + 1
        self.row_of = np.zeros(STEP, dtype=np.int64)  # samples of equal remainder lie in one row, each STEP words on
        self.row_of[COVER] = np.arange(len(COVER)) * (blocks + 1)
        places = (COVER[:, None] + STEP * np.arange(blocks)).ravel()
        letters = np.unique(runs(self.words, STEP)[np.minimum(places, len(self.words) - STEP)], return_inverse=True)[1]
        ends = letters.max() + 1 + np.arange(len(COVER))[:, None]  # a row never goes on into the next
        self._sort(np.hstack([letters.reshape(len(COVER), blocks), ends]).ravel())

    def _sort(self, ranks: np.ndarray) -> None:
        """Sort the sampled suffixes by doubling, and keep what neighbours in that order have in common, in blocks."""
        size, levels, width = len(ranks), [ranks], 1
        while ranks.max() + 1 < size:
            behind = np.zeros(size, dtype=np.int64)
            behind[: size - width] = ranks[width:] + 1
            ranks = np.unique(ranks * (size + 1) + behind, return_inverse=True)[1]
            levels.append(ranks)
            width *= 2
        self.ranks = ranks
        order = np.argsort(ranks)
        one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(size - 1, dtype=np.int64)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(one, two) < size)
            same = inside[levels[k][one[inside]] == levels[k][two[inside]]]
            common[same] += 1 << k
            one[same] += 1 << k
            two[same] += 1 << k
        self.least = [common]  # of 1, 2, 4 ... neighbours
        while (1 << len(self.least)) <= len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whole blocks that the sampled places have in common."""
        a, b = (self.ranks[self.row_of[x % STEP] + x // STEP] for x in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(i), dtype=np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out

    def _by_word(self, i: np.ndarray, j: np.ndarray, length: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Go on word by word, each pair up to ``most`` further words; returns the pairs that got so far."""
        alive, done = np.arange(len(i)), []
        for step in range(STEP):
            reached = most[alive] == step
            done.append(alive[reached])
            alive = alive[~reached]
            alive = alive[self.words[i[alive] + length[alive]] == self.words[j[alive] + length[alive]]]
            if not len(alive):
                break
            length[alive] += 1
        return np.concatenate(done)

    def of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of words that are alike from places ``i`` and ``j`` on, i other than j."""
        length = np.zeros(len(i), dtype=np.int64)
        far = self._by_word(i, j, length, self.offsets[i % STEP, j % STEP])
        if len(far):
            a, b, more = i[far], j[far], length[far]
            more += STEP * self._blocks(a + more, b + more)
            self._by_word(a, b, more, np.full(len(far), STEP))
            length[far] = more
        return length


def grid_pairs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places i and periods q with equal words at i and i + q, such that every run has one inside.

    The texts lie in ``words`` by falling size. A run of period q has at least max(24 - q, 2q)
    such places in a row.
    """
    ends, places, periods = np.cumsum(sizes + 1), [], []
    falling = -sizes
    for q in range(1, int(sizes.max(initial=0)) // LEAST_REPEATS + 1):
        texts = int(np.searchsorted(falling, -max(LEAST_WORDS, LEAST_REPEATS * q), "right"))
        if not texts:
            break
        grid = np.arange(0, ends[texts - 1] - q, max(LEAST_WORDS - q, (LEAST_REPEATS - 1) * q))
        grid = grid[words[grid] == words[grid + q]]
        places.append(grid)
        periods.append(np.full(len(grid), q))
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
    return join(places), join(periods)


def find_runs(texts: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch: text, start, length and period, by text, start and period."""
    words = Words(texts, SPACE)
    order = np.argsort(-words.counts(), kind="stable")
    sizes = words.counts()[order]
    # One behind the other, each text followed by a word of its own.
    begins = np.cumsum(np.append(0, sizes + 1))
    row = mix(np.arange(begins[-1], dtype=np.uint64) + np.uint64(0x5EED000000000000))
    place = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
    source = np.repeat(words.first[:-1][order] - np.cumsum(np.append(0, sizes))[:-1], sizes) + np.arange(sizes.sum())
    row[place] = words.hashes[source]
    at, period = grid_pairs(row, sizes)
    if not len(at):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    ahead = CommonLengths(row, offsets).of(at, at + period)
    long = np.flatnonzero(ahead > 0)
    at, period, ahead = at[long], period[long], ahead[long]
    mirrored = len(row) - at  # the place before ``at``, read backwards
    behind = CommonLengths(row[::-1], offsets).of(mirrored, mirrored - period)
    start, length = at - behind, behind + ahead + period
    held = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.unique(np.column_stack([start, length, period])[held], axis=0)
    # A stretch is found under multiples of its period too; the smallest comes first.
    first = np.ones(len(found), dtype=bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    start, length, period = found[first].T
    text = np.searchsorted(begins, start, "right") - 1
    start, text = start - begins[text], order[text]
    by_text = np.lexsort((period, start, text))
    return text[by_text], start[by_text], length[by_text], period[by_text]


def without_repeats(text: bytes, runs_of_text: Iterator[tuple[int, int, int]]) -> bytes:
    """The words with one space between, without those that a run holds after its first period."""
    words = text.split()  # ASCII white space, as bytes split
    change = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs_of_text:
        change[start + period] += 1
        change[start + length] -= 1
    if change.any():
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``runs``: array of (start, length, period) in words, and ``collapsed``: the text without the repeats.

    A run is a longest stretch of 24 words or more that repeats its first ``period`` words at
    least three times; its period is the smallest. Runs may overlap. ``collapsed`` has one
    space between words, and of each run the first period, unless another run drops it. Null
    and empty texts have no runs and collapse to an empty text.
    """
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    @arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        offsets = offsets_to_samples()
        for batch in batches:
            lists, collapsed = [], []
            for texts in slices(batch):
                number, *parts = find_runs(texts, offsets)
                ends = np.searchsorted(number, np.arange(len(texts) + 1))
                flat = pa.StructArray.from_arrays([pa.array(x) for x in parts], fields=list(kind))
                lists.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), flat))
                rows = list(zip(*[x.tolist() for x in parts]))
                collapsed += [without_repeats((t or "").encode(), rows[a:b]).decode()
                              for t, a, b in zip(texts.to_pylist(), ends, ends[1:])]
            joined = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(kind))
            yield pa.StructArray.from_arrays([joined, pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    return of_text(text)


def run_summaries(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, n_runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a run's length over its period in thousandths, rounded down. Of equal
    ones the first run counts, then that with the smallest period.
    """
    found = docs.select(F.col(id_col), periodic_runs(F.col(text_col)).alias("_found")).select(id_col, "_found.*")
    # Quotients of whole numbers below 2^26 differ by more than a double's rounding.
    ranked = F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("early"), (-r["period"]).alias("short"), r["length"].alias("length")))
    best = found.withColumn("_best", F.array_max(ranked))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return best.select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.early")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.short")).alias("period"), F.expr("1000 * _best.length div -_best.short").alias("exponent_milli"),
        digest(listed).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))
