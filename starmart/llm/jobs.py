"""The operators over the tables of a data folder, one function of ``(spark, data_dir)`` each.

``data_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``. Tokenizer files come from the folder in the environment
variable ``TOKENIZER_DIR``, which every executor must be able to read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe, decontamination, lines, near_duplicates, quality, secrets, sentence_pieces, substrings, tokens, warc, whitening,
)
from starmart.sources.tables import table_path

CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents").select("doc_id", "text")


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens."""
    counted = _documents(spark, data_dir).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens.token_count(F.col("text"), byte_bpe_path()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read the archives back, one row per record."""
    return warc.archive(_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by sets of two-word shingles."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=2)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = _documents(spark, data_dir).select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", of_kind("assign").alias("n_assign"), of_kind("access").alias("n_access"), of_kind("hex").alias("n_hex"),
        _hex(listed(F.filter("found", lambda s: s["kind"] != "literal"))).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    encoded = _documents(spark, data_dir).select("doc_id", bpe.encode(F.col("text"), byte_bpe_path()).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(bpe.decode(F.col("ids"), byte_bpe_path())).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in a document: its score and the words it spans."""
    found = decontamination.with_matches(_documents(spark, data_dir), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def document_lines_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, how many went as repeated, and a digest of the text left."""
    return lines.drop_repeated_lines(_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _hex(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    return quality.quality_verdicts(_documents(spark, data_dir), _table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def document_passages_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document, how many went as repeated passages, and a digest of the text left."""
    return substrings.remove_repeated_passages(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _hex(F.col("text")).alias("kept_sha256"))


def piece_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    encoded = _documents(spark, data_dir).select("doc_id", sentence_pieces.encode(F.col("text"), piece_bpe_path()).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _hex(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _hex(sentence_pieces.decode(F.col("ids"), piece_bpe_path())).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of each embedding, one row per embedding and component."""
    whole = whitening.whiten(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    rows = whole.select("vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
