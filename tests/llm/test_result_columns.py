"""The digest columns of the corpus reports over the given tables, against plain Python."""

import pytest

import plain_versions as plain
from conftest import DATA_ROOT
from starmart.llm import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{DATA_ROOT}/{request.param}"


def documents(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def test_secret_columns(spark, folder):
    expected = []
    for i, text in documents(spark, folder):
        spans = plain.base_spans(text)
        counts = [sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")]
        expected.append((i, *counts, plain.sha(",".join(f"{k}:{a}:{b}" for k, a, b in spans))))
    got = jobs.document_secrets(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_token_columns(spark, folder):
    got = jobs.document_token_counts(spark, folder).collect()
    sizes = [(i, len((text or "").encode())) for i, text in documents(spark, folder)]
    assert sorted(((r["doc_id"], r["n_bytes"]) for r in got), key=str) == sorted(sizes, key=str)
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in got)
