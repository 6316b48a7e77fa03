"""Continuous landing of text records with exactly-once staging and quarantine.

One streaming query applies the parsing plan of the batch landing job and
appends every data line to a parquet folder partitioned by outcome: typed rows
under ``outcome=loaded`` (the staging rows), rejected lines with their raw text
under ``outcome=rejected`` (the quarantine). The file sink's commit log makes
every micro-batch visible exactly once, and the checkpoint keeps progress, so a
stop and restart resumes where it left off; ``spark.read`` of the folder sees
only committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.sources.landing import OUTCOME, landing_outcomes, loaded_part, parse_records
from starmart.streaming.common import run_to_end


def start_landing(text_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start the landing query; returns its handle."""
    writer = (
        landing_outcomes(parse_records(text_stream)).writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_landed(spark, sink: str, schema) -> DataFrame:
    """Everything committed so far, with the outcome partition column."""
    return spark.read.schema(schema).parquet(sink)


def land_stream_to_end(text_stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Land everything available now and return the staging rows committed so far."""
    run_to_end(start_landing(text_stream, sink, checkpoint))
    schema = landing_outcomes(parse_records(text_stream)).schema
    return loaded_part(read_landed(text_stream.sparkSession, sink, schema))
