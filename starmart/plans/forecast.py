"""Monthly revenue forecasts per product category, with a backtest.

A category's next year is its last year's revenue, grown as it grew over the year
before, and dealt over the months by the season of all categories together. Pooling
the season takes out much of the noise of single months. The last twelve known months
are forecast in the same way from the months before them alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.money import money
from starmart.plans.warehouse import Warehouse
from starmart.sources.store import materialize

SEASON_YEARS = 3
MOST_GROWTH = 1.5  # and least: its inverse


def category_months(wh: Warehouse) -> DataFrame:
    """(category, month, sales), summed per product before the product join."""
    sums = wh.fact.where(F.col("order_date").isNotNull()).groupBy("product_id", month_start(F.col("order_date")).alias("month")).agg(
        F.sum("sales").alias("sales"))
    named = sums.join(wh.dim_product.where(F.col("category").isNotNull()).select("product_id", "category"), "product_id")
    return named.groupBy("category", "month").agg(money(F.coalesce(F.sum("sales"), F.lit(0))).alias("sales"))


def next_year(months: DataFrame, last: dt.date) -> DataFrame:
    """(category, month, forecast_sales) for the twelve months after ``last``, from the months up to it."""
    age = F.months_between(F.lit(last), "month").cast("int")
    known = months.withColumn("age", age).where(F.col("age") >= 0)
    sums = known.where(F.col("age") < 12 * SEASON_YEARS).groupBy(F.month("month").alias("m")).agg(F.sum("sales").cast("double").alias("s"))
    season = {row["m"]: max(row["s"] or 0.0, 0.0) for row in sums.collect()}  # twelve numbers
    total = sum(season.values())
    shares = [season.get(m, 0.0) / total if total else 1 / 12 for m in range(1, 13)]

    def year(back: int) -> Column:
        inside = (F.col("age") >= 12 * back) & (F.col("age") < 12 * (back + 1))
        return F.coalesce(F.sum(F.when(inside, F.col("sales"))).cast("double"), F.lit(0.0))

    levels = known.groupBy("category").agg(year(0).alias("now"), year(1).alias("before"))
    growth = F.when((F.col("now") > 0) & (F.col("before") > 0), F.col("now") / F.col("before")).otherwise(1.0)
    growth = F.greatest(F.lit(1 / MOST_GROWTH), F.least(F.lit(MOST_GROWTH), growth))
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(12)), lambda k: F.add_months(F.lit(last), k)))
    return levels.select("category", (F.col("now") * growth).alias("level"), ahead.alias("month")).select(
        "category", "month", (F.col("level") * F.get(F.array(*map(F.lit, shares)), F.month("month") - 1)).alias("forecast_sales"))


def sales_forecast(wh: Warehouse) -> DataFrame:
    """Per category: the last twelve months with their backtest, and the next twelve.

    Categories that are new in the last twelve months have a backtest of 0. Without any
    dated line of a known category there is nothing to forecast, and no row.
    """
    months = materialize(category_months(wh), "category_months")
    last = months.agg(F.max("month")).collect()[0][0]
    if last is None:
        return months.select("category", "month", F.col("sales").alias("actual_sales"), F.lit(0.0).alias("forecast_sales"))
    year_ago = last.replace(year=last.year - 1)
    forecasts = next_year(months, year_ago).unionByName(next_year(months, last))
    ahead = F.transform(F.sequence(F.lit(-11), F.lit(12)), lambda k: F.add_months(F.lit(last), k))
    rows = months.select("category").distinct().select("category", F.explode(ahead).alias("month"))
    joined = rows.join(forecasts, ["category", "month"], "left").join(months, ["category", "month"], "left")
    actual = F.when(F.col("month") <= F.lit(last), money(F.coalesce("sales", F.lit(0))))
    return joined.select("category", "month", actual.alias("actual_sales"), F.coalesce("forecast_sales", F.lit(0.0)).alias("forecast_sales"))
