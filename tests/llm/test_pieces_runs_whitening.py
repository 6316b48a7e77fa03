"""SentencePiece ids against the library, periodic runs and whitened vectors against plain versions."""

import math
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain_versions as plain
from starmart.llm import periodic_runs, sentence_pieces, whitening
from test_duplicates import SCHEMA, prose, rows


@pytest.fixture(scope="module")
def pieces():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return path, sentencepiece.SentencePieceProcessor(model_file=path)


def test_piece_ids_and_texts_equal_the_library(spark, pieces):
    path, library = pieces
    rng = random.Random(7)
    characters = ["a", "e", "t", "h", "in", "er", " ", "  ", "\n", "\t", ".", ",", "0", "12", "é", "東", "日", "🙂", "▁", "　", "\x00"]
    texts = [None, "", " ", "a" * 3000, "x " * 20_000, "<s> a </s> <unk> <0x41>", prose(3, 30_000)]
    texts += [" " * k + "the" + " " * (k % 5) for k in range(70)]
    texts += ["".join(rng.choices(characters, k=rng.randrange(1, 70))) for _ in range(2000)]
    texts += ["".join(rng.choices("aeinorst", k=rng.randrange(1, 90))) for _ in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    encoded = docs.select("doc_id", sentence_pieces.encode(F.col("text"), path).alias("ids"))
    got = rows(encoded, "doc_id", "ids")
    back = rows(encoded.select("doc_id", sentence_pieces.decode(F.col("ids"), path).alias("t")), "doc_id", "t")
    for k, text in enumerate(texts):
        assert got[k][0] == library.encode(text or ""), repr(text)[:200]
        assert back[k][0] == library.decode(got[k][0])


def test_any_piece_ids_decode_as_the_library_does(pieces):
    path, library = pieces
    decoder, rng = sentence_pieces.Decoder(path), random.Random(11)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(32_000), rng.randrange(260), 0, 1, 2, 259, 28705]) for _ in range(rng.randrange(7))]
        assert decoder.decode(ids) == library.decode(ids), ids


def test_decoding_holds_a_part_of_the_ids_as_numbers(pieces):
    decoder, ids = sentence_pieces.Decoder(pieces[0]), np.full(2_000_000, 500, np.int32)
    lists = pa.ListArray.from_arrays(pa.array(range(0, len(ids) + 1, 1000), pa.int32()), pa.array(ids))
    tracemalloc.start()
    try:
        texts = [len(part) for part in decoder.texts(lists)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(texts) == 2000 and len(texts) > 1
    assert peak < 16e6  # the pointers of a list of all ids alone take as much


def test_periodic_runs_equal_a_scan_of_all_periods(spark):
    rng = random.Random(13)
    texts = [None, "", "a", "a " * 23, "a " * 24, "b\n" * 5000, "a b c " * 8, "a b c " * 7 + "a b x", prose(5, 3000), "ab " + "x y " * 30 + "x z " * 30]
    for _ in range(1500):
        words: list[str] = []
        letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
        for _ in range(rng.randrange(1, 8)):
            block = rng.choices(letters, k=rng.randrange(1, 14))
            words += (block * 50)[: rng.choice([len(block), rng.randrange(1, 150)])]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).repartition(3)
    got = rows(docs.select("doc_id", periodic_runs.periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*"), "doc_id", "runs", "collapsed")
    summed = rows(periodic_runs.run_summaries(docs), "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
    for k, text in enumerate(texts):
        found, collapsed = plain.periodic_runs(text)
        assert [tuple(r) for r in got[k][0]] == found, repr(text)[:200]
        assert got[k][1] == collapsed
        best = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert summed[k] == (len(found), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                             plain.sha("".join(f"{s},{n},{q}\n" for s, n, q in found)), plain.sha(collapsed))


def vectors(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>").withColumn("n", F.lit("taken"))


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    rng = np.random.default_rng(17)
    x = (rng.standard_normal((300, 12)) * np.linspace(3, 0.5, 12)).astype(np.float32)
    values = [*x.tolist(), x[0].tolist(), *[x[1].tolist()] * 200, None, [], [None] * 12, [math.nan] * 12, [math.inf] + [0.0] * 11, [1.0] * 5]
    got = rows(whitening.whiten(vectors(spark, values)), "vec_id", "n", "deviation", "whitened", "explained", "identity_error")
    assert sorted(got) == list(range(501))
    steps = np.floor(np.array(values[:501], dtype=float) * 256).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = (steps - sums / n) @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    whitened = np.array([got[k][2] for k in range(501)])
    assert np.allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-9)
    assert all(got[k][:2] == (n, ((n * steps[k] - sums) ** 2).sum()) for k in range(501))
    assert np.allclose(got[0][3], variances[:-5:-1] / variances.sum(), rtol=1e-12) and got[0][4] < 1e-9


@pytest.mark.parametrize("values, components", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 0.0], [1.0, 1.0], [2.0, 2.0]], 1), ([[3.0], [4.0]], 1),
                                               ([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, -1.0]], 3)])
def test_whitening_of_few_directions(spark, values, components):
    got = whitening.whiten(vectors(spark, values)).collect()
    assert len(got) == sum(bool(v) for v in values)
    assert all(len(r["whitened"]) == len(r["explained"]) == components and r["identity_error"] < 1e-9 for r in got)
