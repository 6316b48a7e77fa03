"""From raw documents to token ids: quality, repeated lines, near duplicates, benchmark leaks, encoding.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with
the same columns; the last returns token ids. ``run`` writes every stage's result to the
shared scratch folder and starts the next one from there, so a lost executor costs the
running stage's tasks alone.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, decontamination, lines, near_duplicates, quality
from starmart.llm.jobs import byte_bpe_path
from starmart.sources.store import materialize
from starmart.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base limits and the rules learned from ``labels``."""
    return quality.keep_good(docs, spark.read.parquet(table_path(data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that five or more of them hold; n_chars follows the text."""
    cleaned = lines.drop_repeated_lines(docs)
    cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontamination.keep_clean(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, lang and the token ids of each document."""
    encoded = docs.select("doc_id", "source", "lang", bpe.encode(F.col("text"), byte_bpe_path()).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, data_dir), f"corpus_stage_{number}")
    return docs
