"""Monthly sales figures kept up to date while the change feed streams in.

Nothing is counted anew. A changed line takes what it gave to its old month away and adds
what it gives to its new one, so a batch costs what it changes. Three tables hold the state:

* ``line_versions``: the narrow columns of each line as the figures know it, each new version
  with the one that it replaces. A line's latest change decides, so late ones and redeliveries
  add no version.
* ``month_members``: signed counts of lines per month and order or customer. A month gains an
  order with its first line there and loses it with its last, so the counts are exact.
* ``monthly_kpis``: the current figures, one row per month, stored after each batch.

The first two grow by each batch's rows. A batch started again finds what it had stored and
goes on from there. Lines without a date make up a month of their own (NULL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.operators.merge import ORDER_KEY, base_rows, change_rows
from starmart.plans.changes import APPLY_LINE_CHANGES_SQL
from starmart.sources.store import TableStore
from starmart.streaming.common import apply_batch, run_to_end

START = -1  # the batch id of the lines that were there before the stream
FIGURES = "monthly_kpis"
_LINE = "struct<month: date, order_id: string, customer_id: string, sales: decimal(12,2), profit: decimal(12,2)>"
_ORDER = "struct<source: int, changed_at: timestamp, change_id: bigint, first_delivery: bigint>"
VERSIONS = f"row_id bigint, {ORDER_KEY} {_ORDER}, line {_LINE}, replaced {_LINE}"
MEMBERS = "month date, kind string, id string, lines bigint"


def _versions(rows: DataFrame) -> DataFrame:
    """Mergeable rows with the columns that the figures need; a deleted line has none."""
    line = F.struct(month_start("order_date").alias("month"), "order_id", "customer_id", "sales", "profit").cast(_LINE)
    return rows.select("row_id", F.col(ORDER_KEY).cast(_ORDER).alias(ORDER_KEY), F.when(F.col("op") == "upsert", line).alias("line"))


def new_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """The lines that ``batch`` changes, each with the version in ``known`` that it replaces."""
    touched = known.join(batch.select("row_id").distinct(), "row_id", "left_semi").select("row_id", ORDER_KEY, "line")
    both = touched.withColumn("_known", F.lit(True)).unionByName(batch.withColumn("_known", F.lit(False)))
    latest = both.groupBy("row_id").agg(
        # Of equal versions the known one wins, so a redelivery changes nothing.
        F.max_by(F.struct(ORDER_KEY, "line", "_known"), F.struct(ORDER_KEY, "_known")).alias("_last"),
        F.max_by("line", F.when(F.col("_known"), F.col(ORDER_KEY))).alias("replaced"))
    return latest.where(~F.col("_last._known")).select("row_id", f"_last.{ORDER_KEY}", "_last.line", "replaced")


def signed_lines(versions: DataFrame) -> DataFrame:
    """What each version adds to its month (sign 1) and what it takes from that of the replaced one (-1)."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("replaced").alias("line")), F.struct(F.lit(1).alias("sign"), "line"))
    return versions.select(F.explode(sides).alias("s")).where(F.col("s.line").isNotNull()).select("s.sign", "s.line.*")


def member_changes(signed: DataFrame) -> DataFrame:
    """Lines won or lost per month and order or customer."""
    ids = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("id"))
                    for kind, column in (("order", "order_id"), ("customer", "customer_id"))])
    each = signed.select("month", "sign", F.explode(ids).alias("m")).where(F.col("m.id").isNotNull())
    return each.groupBy("month", "m.kind", "m.id").agg(F.sum("sign").alias("lines")).where(F.col("lines") != 0)


def _distinct_changes(changed: DataFrame, before: DataFrame) -> DataFrame:
    """Orders and customers that each month gains or loses."""
    touched = before.join(changed.select("kind", "id").distinct(), ["kind", "id"], "left_semi")
    sides = touched.select("month", "kind", "id", F.col("lines").alias("had"), F.lit(0).alias("got")).unionByName(
        changed.select("month", "kind", "id", F.lit(0).alias("had"), F.col("lines").alias("got")))
    per_id = sides.groupBy("month", "kind", "id").agg(F.sum("had").alias("had"), F.sum("got").alias("got"))
    gained = (F.col("had") + F.col("got") > 0).cast("long") - (F.col("had") > 0).cast("long")
    of_kind = lambda kind: F.sum(F.when(F.col("kind") == kind, gained).otherwise(0))
    return per_id.groupBy("month").agg(of_kind("order").alias("orders"), of_kind("customer").alias("customers"))


def _sum_changes(signed: DataFrame) -> DataFrame:
    """Lines and money that each month gains or loses, and how many of its lines name an amount."""
    amount = lambda c: F.sum(F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)))
    named = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0))
    return signed.groupBy("month").agg(
        F.sum("sign").alias("lines"), amount("sales").alias("total_sales"), amount("profit").alias("total_profit"),
        named("sales").alias("with_sales"), named("profit").alias("with_profit"))


COUNTS = ["lines", "orders", "customers", "with_sales", "with_profit"]
MONEY = ["total_sales", "total_profit"]


def _added(parts: list[DataFrame]) -> DataFrame:
    """The figures of all parts added up per month; a month left without lines goes."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    summed = rows.groupBy("month").agg(*[total(c, "long") for c in COUNTS], *[total(c, "decimal(22,2)") for c in MONEY])
    return summed.where(F.col("lines") > 0)


def update_figures(store: TableStore, rows: DataFrame, batch_id: int) -> None:
    """Bring the stored figures up to date with ``rows`` (mergeable rows, see ``operators.merge``)."""
    known = store.read_batches("line_versions", VERSIONS, before=batch_id)
    versions = store.append("line_versions", new_versions(_versions(rows), known), batch_id, sort_within=["row_id"])
    signed = signed_lines(versions)
    members = store.append("month_members", member_changes(signed), batch_id, sort_within=["kind", "id"])
    gained = _distinct_changes(members, store.read_batches("month_members", MEMBERS, before=batch_id))
    apply_batch(store, FIGURES, batch_id, lambda current: _added([_sum_changes(signed), gained, *([current] if current is not None else [])]))


def monthly_kpis_stream_to_end(changes: DataFrame, start_lines: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Apply all changes there are to the figures of ``start_lines``; return the figures, one row per month."""
    if not store.exists(FIGURES):
        update_figures(store, base_rows(start_lines), START)
    run_to_end(changes.writeStream.foreachBatch(lambda batch, batch_id: update_figures(store, change_rows(batch), batch_id))
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    money = [F.when(F.col(f"with_{c}") > 0, F.col(f"total_{c}")).alias(f"total_{c}") for c in ("sales", "profit")]
    return store.read(FIGURES).select("month", "lines", "orders", "customers", *money)


STREAM_MONTHLY_KPIS_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM ({APPLY_LINE_CHANGES_SQL}) GROUP BY 1"""
