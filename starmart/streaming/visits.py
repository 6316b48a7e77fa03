"""Visits of a web shop, put together while its events stream in.

A visit is a longest run of one user's events with less than 30 minutes from each to the next.
Events arrive in the order of their time, so a visit is over once an event of any user comes
30 minutes later. Each batch joins its events to the visits still open, stores those that are
over, and keeps the open ones for the next batch. So a batch costs what it and the open visits
hold, and a restart goes on from the last stored batch.

Events of one user in the same half hour are in one visit anyway. They are summed up first, so
a user with very many events has at most 48 rows a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.sources.store import TableStore, materialize
from starmart.streaming.common import run_to_end

GAP = "INTERVAL '30' MINUTE"
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType())])
VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, events long, purchases long, purchase_value double"


def half_hours(events: DataFrame) -> DataFrame:
    """The events of each user and half hour as one short visit."""
    bought = F.col("event_type") == "purchase"
    time = [F.to_date("ts").alias("_day"), F.hour("ts").alias("_hour"), (F.minute("ts") < 30).alias("_half")]
    return events.groupBy("user_id", *time).agg(
        F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(bought).alias("purchases"), F.sum(F.when(bought, F.col("value"))).alias("purchase_value")).drop("_day", "_hour", "_half")


def joined_visits(parts: DataFrame) -> DataFrame:
    """Visits from parts of visits: parts less than 30 minutes apart become one."""
    by_time = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    ended = F.max("visit_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("visit_start") - ended >= F.expr(GAP), F.lit(True)).cast("int")
    numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(by_time))
    return numbered.groupBy("user_id", "_visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.sum("purchase_value").alias("purchase_value")).drop("_visit")


def _latest(store: TableStore, table: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The rows that the last batch (``before`` a batch) stored in ``table``."""
    batches = [b for b in store.batches(table) if before is None or b["batch_id"] < before]
    return store.spark.read.schema(schema).parquet(batches[-1]["path"]) if batches else store.spark.createDataFrame([], schema)


def visits_stream_to_end(events: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Read all events there are, in order of ``ts``; return all visits so far, open ones included.

    Rows equal in all columns are one event, also if they arrive in two batches. Events without
    a time or user take no part.
    """

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        # A repeated row has the time of the first one, so only the events of the last moment can come again.
        last = _latest(store, "last_events", EVENT_SCHEMA, batch_id)
        fresh = materialize(batch.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).subtract(last), "new_events")
        seen = fresh.unionByName(last)
        now = seen.agg(F.max("ts")).collect()[0][0]
        parts = half_hours(fresh).unionByName(_latest(store, "open", VISITS, batch_id))
        visits = materialize(joined_visits(parts), "visits")
        over = F.coalesce(F.lit(now).cast("timestamp_ntz") - F.col("visit_end") >= F.expr(GAP), F.lit(False))
        store.append("closed", visits.where(over), batch_id)
        store.append("open", visits.where(~over), batch_id)
        store.append("last_events", seen.where(F.col("ts") == F.lit(now).cast("timestamp_ntz")), batch_id)

    run_to_end(events.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return store.read_batches("closed", VISITS).unionByName(_latest(store, "open", VISITS))
