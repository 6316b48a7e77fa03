"""Quality rules: text statistics and a decision list learned from labelled documents.

``text_statistics`` measures whole texts with Spark functions alone. A decision
list is learned by sequential covering: a rule is a conjunction of thresholds on
these statistics. It grows by the threshold that best parts low-quality from good
documents, is pruned on documents held out from growing, and takes the documents
that it covers out of the next round. The list is one Spark expression, read from
its first rule to its last.

Growing needs only counts per statistic and interval, which Spark sums up; no
document reaches the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.store import materialize

SPACES = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words; window hashes are built by doubling
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines"]


def _count_of(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are in the regular expression class ``characters``."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _run_hashes(hashes: str, length: int) -> Column:
    """From hashes of runs of ``length`` words those of runs twice as long; the last ones are of shorter runs."""
    return F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + length)))


def _repeats(values: str) -> Column:
    return F.size(F.array_distinct(values)) < F.size(values)


def repeated_words(starts: Column) -> Column:
    """Words covered by windows that start at ``starts`` (ascending)."""
    ahead = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)


def text_statistics(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and the statistics of each text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in runs of 8 found twice or more),
    n_upper (capitals A-Z), n_marks (exclamation and question marks), n_lines. A kept
    column of the same name as a statistic gives way to it.
    """
    kept = [F.col(f"`{c}`") for c in (docs.columns if keep is None else keep) if c not in STATISTICS]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    # Each step is a projection of its own, so an array is made once and not anew for each use.
    split = docs.select(
        *kept,
        F.array_remove(F.split(text, SPACES), "").alias("_texts"),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("_lines"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, "A-Z").alias("n_upper"),
        _count_of(text, "!?").alias("n_marks"),
    )
    kept = [F.col(f"`{c}`") for c in split.columns if c not in ("_texts", "_lines")]
    words = split.select(
        *kept,
        F.transform("_texts", lambda word: F.xxhash64(word)).alias("_words"),
        F.char_length(F.array_join("_texts", "")).cast("long").alias("word_chars"),
        F.size("_texts").cast("long").alias("n_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    kept = [F.col(f"`{c}`") for c in words.columns if c != "_words"]
    pairs = words.select(*kept, _run_hashes("_words", 1).alias("_pairs"))
    fours = pairs.select(*kept, _run_hashes("_pairs", 2).alias("_fours"))
    # A repeated window begins with a repeated run of four, so most texts end here.
    whole = F.greatest(F.col("n_words") - WINDOW + 1, F.lit(0)).cast("int")
    windows = fours.select(*kept, F.when(_repeats("_fours"), F.slice(_run_hashes("_fours", 4), F.lit(1), whole)).alias("_windows"))
    # Only texts with a repeated window need their windows in order of the hash.
    ordered = windows.select(*kept, F.when(
        _repeats("_windows"), F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("at")))),
    ).alias("_ordered"))
    same = lambda x, k: (F.get("_ordered", k)["h"] == x["h"])
    starts = ordered.select(*kept, F.sort_array(F.transform(F.filter(
        "_ordered", lambda x, k: F.coalesce(same(x, k + 1), F.lit(False)) | F.coalesce(F.when(k > 0, same(x, F.greatest(k - 1, F.lit(0)))), F.lit(False))
    ), lambda x: x["at"])).alias("_starts"))
    return starts.select(*kept, F.coalesce(repeated_words(F.col("_starts")), F.lit(0)).cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def measures() -> dict[str, Column]:
    """The numbers that rules may put a threshold on."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return {
        "length": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "upper_share": per("n_upper", "word_chars"),
        "marks_per_word": per("n_marks", "n_words"),
        "duplicate_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Threshold:
    measure: str
    above: bool  # > value, else <= value
    value: float

    def column(self) -> Column:
        x = measures()[self.measure]
        return x > self.value if self.above else x <= self.value

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Threshold, ...]


def covers(rule: Rule) -> Column:
    found = F.lit(True)
    for threshold in rule:
        found = found & threshold.column()
    return found


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, or null: the decision list as one expression."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(covers(rule), F.lit(number)).otherwise(found)
    return found


def _gain(bad: float, good: float, all_bad: float, all_good: float) -> float:
    """Low-quality documents kept, times the bits gained on each."""
    if bad <= 0:
        return -math.inf
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_rules(labelled: DataFrame, label_col: str = "quality", most_rules: int = 8, most_thresholds: int = 3,
                cut_points: int = 32, least_precision: float = 0.95, least_covered: int = 5) -> list[Rule]:
    """A decision list that finds documents labelled 0 among ``text_statistics`` rows labelled 0 or 1.

    Two thirds of the documents grow rules, a third prunes them. A rule is taken only if
    ``least_precision`` of what it covers there is labelled 0 and it covers ``least_covered``
    documents; the first rule that fails ends the list. Rows without a label, and tables
    with one label only, teach nothing. All labelled rows count; the counts that reach the
    driver are bounded by measures times ``cut_points``.
    """
    names = list(measures())
    rows = labelled.where(F.col(label_col).isin(0, 1))
    cuts = rows.agg(*[
        F.percentile_approx(x, [k / cut_points for k in range(1, cut_points)], 1000).alias(name)
        for name, x in measures().items()
    ]).collect()[0].asDict()
    cuts = {name: sorted(set(values or [])) for name, values in cuts.items()}
    if not any(cuts.values()):
        return []
    # The interval of a measure: how many cut points lie below it.
    interval = lambda name: F.size(F.filter(F.lit(cuts[name]).cast("array<double>"), lambda c: measures()[name] > c))
    binned = materialize(rows.groupBy(
        (F.col(label_col) == 0).alias("bad"),
        (F.pmod(F.xxhash64(*STATISTICS), F.lit(3)) < 2).alias("grows"),
        *[interval(name).alias(name) for name in names],
    ).agg(F.count(F.lit(1)).alias("n")), "labelled_statistics")
    left, rules = binned, []
    inside = lambda t: (F.col(t.measure) > cuts[t.measure].index(t.value)) if t.above else (F.col(t.measure) <= cuts[t.measure].index(t.value))

    def within(rule: Rule) -> Column:
        found = F.lit(True)
        for threshold in rule:
            found = found & inside(threshold)
        return found

    for _ in range(most_rules):
        rule: Rule = ()
        while len(rule) < most_thresholds:
            best = _best_threshold(left.where(F.col("grows") & within(rule)), names, cuts)
            if best is None:
                break
            rule += (best[0],)
            if best[1] == 0:
                break
        rule = _pruned(left.where(~F.col("grows")), rule, within, least_precision, least_covered)
        if not rule:
            break
        rules.append(rule)
        left = left.where(~within(rule))
    return rules


def _best_threshold(rows: DataFrame, names: list[str], cuts: dict) -> tuple[Threshold, float] | None:
    """The threshold with the most gain on ``rows`` and how many good documents it still covers."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("bin")) for name in names]))
    counts = rows.select("bad", "n", pairs.alias("x")).groupBy("x.measure", "x.bin").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(~F.col("bad"), F.col("n")).otherwise(0)).alias("good"),
    ).collect()
    bins: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in names}
    for row in counts:
        bins[row["measure"]][row["bin"]] = (row["bad"], row["good"])
    best = None
    for name in names:
        all_bad, all_good = (sum(x[k] for x in bins[name].values()) for k in (0, 1))
        if not all_bad or not all_good:
            return None
        bad = good = 0
        for k, value in enumerate(cuts[name]):
            b, g = bins[name].get(k, (0, 0))
            bad, good = bad + b, good + g
            for above, x, y in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                gain = _gain(x, y, all_bad, all_good)
                if gain > 0 and (best is None or gain > best[0]):
                    best = gain, Threshold(name, above, value), y
    return best and (best[1], best[2])


def _pruned(rows: DataFrame, rule: Rule, within, least_precision: float, least_covered: int) -> Rule:
    """The shortest beginning of ``rule`` that does best on held-out ``rows``; empty if none is good enough."""
    if not rule:
        return ()
    beginnings = [rule[: k + 1] for k in range(len(rule))]
    sums = rows.agg(*[
        F.coalesce(F.sum(F.when(within(part) & (F.col("bad") == bad), F.col("n"))), F.lit(0)).alias(f"{k}_{bad}")
        for k, part in enumerate(beginnings) for bad in (True, False)
    ]).collect()[0]
    best, most = (), 0.0
    for k, part in enumerate(beginnings):
        bad, good = sums[f"{k}_True"], sums[f"{k}_False"]
        if bad + good >= least_covered and bad >= least_precision * (bad + good) and bad - good > most:
            best, most = part, bad - good
    return best


def quality_verdicts(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     label_col: str = "quality", keep: list[str] | None = None, most_labelled: int = 200_000) -> DataFrame:
    """``keep`` columns of ``docs`` (default: all but the text), text statistics, base_failed, rule and kept.

    ``labels`` says which documents are good (1) or not (0); rules are learned from them.
    ``rule`` is the number of the first learned rule that the text meets, or null. A
    document is kept if it passes the base limits and meets no rule. Repeated, missing and
    contradicting labels only add or take weight.

    Labelled documents are measured first, apart from the others: up to ``most_labelled``
    labels, chosen by a hash of the id. They are few enough to be sent to the documents, so
    no text is moved or written for learning.
    """
    keep = [c for c in docs.columns if c != text_col] if keep is None else keep
    taught = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_of"), F.col(label_col).alias("_label"))
    taught = taught.orderBy(F.xxhash64("_of"), "_of", "_label").limit(most_labelled)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    labelled = texts.join(F.broadcast(taught), F.col("_id") == F.col("_of"))
    measured = materialize(text_statistics(labelled, "_text", ["_label"]), "labelled_documents")
    rules = learn_rules(measured.where(~base_failed()), "_label")
    judged = text_statistics(docs, text_col, keep).withColumns({"base_failed": base_failed(), "rule": verdict(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
              label_col: str = "quality") -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, unchanged, whatever other columns they have."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    whole = docs.select(row.alias("_row"), F.col(text_col).alias("_text"), F.col(id_col).alias(id_col))
    judged = quality_verdicts(whole, labels, "_text", id_col, label_col, ["_row"])
    # A filter moved down would repeat all statistics in one expression; it can't pass a number given to each row.
    numbered = judged.select("_row", "kept", F.monotonically_increasing_id().alias("_number"))
    return numbered.where(F.col("kept") & (F.col("_number") >= 0)).select("_row.*")
