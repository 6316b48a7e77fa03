"""Near duplicates, repeated lines, repeated passages and benchmark leaks against plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

import plain_versions as plain
from starmart.llm import decontamination, lines, near_duplicates, substrings

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "te", "vo", "zu") for b in
         ("ban", "del", "fir", "gos", "hum", "jan", "kel", "lis", "mon", "nur", "pas", "rit", "sol", "tam", "ver")]
SCHEMA = "doc_id long, text string"


def prose(seed, count):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def edited(text, *places):
    words = text.split()
    for place in places:
        words[place] = f"edit{place}"
    return " ".join(words)


def rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def near_copies():
    """A chain of edits, one big group of copies and near copies, and odd texts (all made up)."""
    base, common = prose(1, 300), prose(2, 200)
    docs = [(1, None), (2, ""), (3, " \t\n"), (4, "Alone"), (5, "alone"), (6, "two words"), (7, "TWO\u000bwords ")]
    docs += [(10 + k, edited(base, *range(0, 12 * k, 12))) for k in range(12)]  # neighbours are alike, the ends are not
    docs += [(100 + k, common) for k in range(30)] + [(200 + k, edited(common, k, 150 + k // 3)) for k in range(60)]
    docs += [(400 + k, prose(1000 + k, 40 + k)) for k in range(40)]
    docs += [(900, prose(5, 60_000)), (901, edited(prose(5, 60_000), 17, 40_000)), (902, "x" * 300_000)]
    return docs


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, near_copies, length):
    docs = spark.createDataFrame(near_copies, SCHEMA).repartition(5)
    got = rows(near_duplicates.near_duplicates(docs, shingle_words=length), "doc_id", "n_shingles", "component_id", "kept")
    expected = plain.components(near_copies, length)
    assert got == {i: (n, first, first == i) for i, (n, first) in expected.items()}


def test_one_near_duplicate_stays_with_its_columns(spark):
    text = prose(3, 80)
    docs = spark.createDataFrame(
        [(1, text, "a", 7), (2, text, "b", 8), (2, text, "b", 8), (3, None, "c", None), (None, text, "d", 1)],
        "doc_id long, text string, kept string, id int")
    left = near_duplicates.keep_first(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted([(1, text, "a", 7), (3, None, "c", None), (None, text, "d", 1)], key=str)
    assert near_duplicates.keep_first(docs.limit(0)).count() == 0


def test_registers_estimate_similarity():
    rng = random.Random(4)
    import numpy as np

    common, one, two = (np.array([rng.getrandbits(64) for _ in range(n)], dtype=np.uint64) for n in (8000, 1000, 1000))
    a, b = (near_duplicates.registers(np.unique(np.concatenate([common, x]))) for x in (one, two))
    estimate = near_duplicates.estimated_similarity(np.array([(a == b).mean()]), np.array([9000.0]), np.array([9000.0]))[0]
    assert abs(estimate - 0.8) < 0.17


@pytest.fixture(scope="module")
def line_docs():
    """Lines held by four, five and many documents, with odd spacing, case and breaks (all made up)."""
    five, four, many = "Five documents hold this line, in one case or another.", "f" * 40, "This line of the footer is in every document of ours."
    docs = [(1, None), (2, ""), (3, "\n\n")]
    docs += [(10 + k, f"{prose(k, 12)}\n  {five.upper() if k % 2 else five}\t\n{four if k < 4 else ''}\r\n{many}\n{many}") for k in range(5)]
    docs += [(50 + k, f"{many}\nshort\n{prose(k + 60, 30)}") for k in range(30)]
    docs += [(90 + k, " " + "é" * 39) for k in range(6)] + [(99, "\n".join(prose(k, 9) for k in range(5000)))]
    return docs


@pytest.mark.parametrize("batches", [1, 7])
def test_repeated_lines(spark, line_docs, batches):
    docs = spark.createDataFrame(line_docs, SCHEMA).repartition(3)
    got = rows(lines.drop_repeated_lines(docs, batches=batches), "doc_id", "n_lines", "n_dropped", "text")
    assert got == plain.kept_lines(line_docs)


def test_repeated_lines_keep_other_columns(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 2)], "doc_id long, text string, key int").withColumn("n_lines", F.lit("x"))
    got = lines.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "key", "n_lines", "n_dropped"]
    assert sorted(got.collect(), key=str) == sorted([(None, "a", 1, 1, 0), (1, "", 2, 1, 0)], key=str)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_by_level(spark):
    runs = lines.LineRuns(spark, fanout=2)
    text = prose(9, 20)
    for k in range(5):
        runs.add(lines.document_lines(spark.createDataFrame([(k, text)], SCHEMA), "text", "doc_id", 40))
    assert [len(level) for level in runs.levels] == [1, 0, 1]  # five batches: one run of four and one of one
    assert [(r["documents"], r["largest"]) for r in runs.repeated(5).collect()] == [(5, 4)]


def test_repeated_passages(spark):
    shared, tail = prose(20, 70), prose(21, 50)
    texts = [(1, None), (2, ""), (3, shared), (4, shared), (5, f"{prose(22, 30)} {shared}\n{prose(23, 9)}"),
             (6, " ".join(shared.split()[:49])), (7, f"{tail} {tail}"), (8, f"{prose(24, 5)} {tail}"), (9, "same " * 120), (10, "same " * 90)]
    texts += [(20 + k, f"{prose(100 + k, k)} {tail} {prose(200 + k, 20)}") for k in range(40)]
    texts += [(70, f"{prose(30, 40_000)} {shared}"), (71, prose(30, 40_000))]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(4)
    expected = plain.kept_passages(texts)
    for width in (None, 3):  # with three cells nearly all windows come into question, and none is lost
        got = rows(substrings.remove_repeated_passages(docs, width=width), "doc_id", "n_words", "n_removed", "text")
        assert got == expected


def test_repeated_passages_keep_other_columns(spark):
    text = prose(25, 60)
    docs = spark.createDataFrame([(None, text, 1), (2, text, 2), (2, text, 3)], "doc_id long, text string, starts int")
    got = substrings.remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "starts", "n_words", "n_removed"]
    assert {(r["starts"], r["n_removed"]) for r in got.collect()} == {(1, 0), (2, 0), (3, 0)}
    assert substrings.remove_repeated_passages(docs.limit(0)).count() == 0


def test_benchmark_leaks(spark):
    items = [(k, prose(300 + k, 40)) for k in range(5)] + [(50, None), (51, ""), (52, "one two"), (None, prose(310, 40))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    exact, changed = items[0][1], edited(items[1][1], 5, 14, 15, 29)
    docs = spark.createDataFrame([
        (1, f"{prose(1, 500)} {exact.upper()} {prose(2, 100)}", 1), (2, changed, 2), (3, prose(3, 4000), 3), (4, None, 4), (5, "", 5),
        (6, f"{changed}. {exact}!", 6), (7, " ".join(exact.split()[:12]), 7), (8, "one two", 8)], "doc_id long, text string, matches int")
    found = rows(decontamination.with_matches(docs, benchmark), "doc_id", "matches")
    assert {i: [m["item_id"] for m in matches] for i, (matches,) in found.items()} == {
        1: [0], 2: [1], 3: [], 4: [], 5: [], 6: [0, 1], 7: [], 8: []}
    assert found[1][0][0]["score"] == 1 and (found[1][0][0]["start"], found[1][0][0]["end"]) == (500, 540)
    clean = decontamination.keep_clean(docs, benchmark)
    assert clean.columns == docs.columns
    assert {(r["doc_id"], r["matches"]) for r in clean.collect()} == {(k, k) for k in (3, 4, 5, 7, 8)}
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == 8
    assert decontamination.keep_clean(docs.limit(0), benchmark).count() == 0
    assert rows(decontamination.with_matches(docs, benchmark, rare=0), "doc_id", "matches") == found


def test_benchmark_copies_with_an_edit_in_every_stretch(spark):
    """Made-up items whose copies keep few runs, beside exact copies that make all runs equally common."""
    short, long = prose(320, 12), prose(321, 38)
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    wide = " ".join(word + " added" * (k in (3, 7, 11, 15)) * 7 for k, word in enumerate(long.split()))
    docs = spark.createDataFrame([
        (1, f"{prose(4, 50)} {edited(short, 5, 9)} {prose(5, 50)}"), (2, edited(long, *range(3, 38, 4))), (3, wide),
        (4, f"{' '.join(long.split()[:3])} {prose(6, 30)} {edited(long, *range(3, 38, 4))}"),
        *[(k, f"{short} {prose(k, 20)} {long}") for k in range(10, 20)]], SCHEMA)
    found = rows(decontamination.with_matches(docs, benchmark), "doc_id", "matches")
    assert {i: [m["item_id"] for m in matches] for i, (matches,) in found.items()} == {
        1: [1], 2: [2], 3: [2], 4: [2], **{k: [1, 2] for k in range(10, 20)}}
    assert found[1][0][0]["score"] == 0.75 and (found[1][0][0]["start"], found[1][0][0]["end"]) == (50, 62)


def test_benchmark_items_stay_out_of_the_plan(spark):
    items = [(k, prose(330 + k, 40)) for k in range(8)] + [(0, prose(330, 40)), (0, prose(339, 40))]
    docs = spark.createDataFrame([(1, f"{items[7][1]} {items[0][1]}"), (2, prose(9, 90)), (3, items[4][1]), (4, items[9][1])], SCHEMA)
    matched = decontamination.with_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    found = rows(matched, "doc_id", "matches")
    assert {i: [m["item_id"] for m in matches] for i, (matches,) in found.items()} == {1: [0, 7], 2: [], 3: [4], 4: [0]}
    assert "EvalPython" not in matched._jdf.queryExecution().toString()


@pytest.mark.parametrize("rare", [0, 3, 1000])
def test_benchmark_copies_are_those_of_full_alignment(spark, rare):
    """Texts of only 30 different words, so that most runs and words are common ones."""
    rng = random.Random(7)
    words = [f"w{k}" for k in range(30)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice((3, 5, 9, 24))))) for k in range(12)]
    texts = [(0, None), (1, ""), (2, "w1 w2")]
    for k in range(3, 60):
        copy = items[k % 12][1].split()
        for _ in range(rng.randrange(0, 1 + len(copy) // 3)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
            copy = copy or ["w0"]
        texts.append((k, " ".join(rng.choices(words, k=rng.randrange(60)) + copy + rng.choices(words, k=rng.randrange(60)))))
    texts += [(60 + k, texts[6][1]) for k in range(5)]
    matched = decontamination.with_matches(
        spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(items, "item_id long, text string"), rare=rare)
    found = {(r["doc_id"], m["item_id"]): m["score"] for r in matched.collect() for m in r["matches"]}
    least, most = plain.copies(texts, items, nearby=True), plain.copies(texts, items, nearby=False)
    assert len(least) > 40 and set(least) <= set(found) <= set(most)
    assert all(least.get(pair, 0) <= score <= most[pair] for pair, score in found.items())


def test_different_texts_under_one_id_are_judged_apart(spark):
    first, clean, other = prose(340, 200), prose(341, 200), prose(342, 200)
    docs = spark.createDataFrame([
        (1, first), (2, edited(first, 100)), (2, clean), (3, edited(clean, 100)), (4, other), (4, edited(other, 100))], SCHEMA)
    left = {(r["doc_id"], r["text"]) for r in near_duplicates.keep_first(docs).collect()}
    assert {(1, first), (2, clean)} < left and len(left) == 3  # and one of the two texts of id 4
    found = {(r["doc_id"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {(1, 1, True), (2, 1, False), (2, 2, True), (3, 2, False), (4, 4, True), (4, 4, False)}


def test_similar_pairs_stay_above_the_least_estimate():
    buckets, least = near_duplicates.BUCKETS, near_duplicates.least_estimate(0.8)
    below = [k for k in range(buckets + 1) if near_duplicates.estimated_similarity(k / buckets, 100.0, 100.0) < least]
    assert sum(math.comb(buckets, k) * 0.8**k * 0.2 ** (buckets - k) for k in below) < 1e-7
