"""A model of loss-making order lines.

Learns whether a fact line's profit is negative from its discount, quantity,
product category, customer segment, region and ship mode, with a Spark ML
pipeline (string indexing, one-hot encoding, logistic regression) trained on
about 80% of the labelled lines, chosen by a hash of the row id, and scored on the others.
Training is distributed: each optimiser iteration is one aggregation over
the partitions of the training set.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.sources.store import materialize

CATEGORICAL = ["category", "segment", "region", "ship_mode"]
NUMERIC = ["discount", "quantity"]


def loss_line_features(wh: Warehouse) -> DataFrame:
    """Labelled lines: one row per fact line with a known profit."""
    lines = (
        wh.fact.where(F.col("profit").isNotNull())
        .join(wh.dim_product.select("product_id", "category"), "product_id", "left")
        .join(wh.dim_customer.select("customer_id", "segment"), "customer_id", "left")
        .join(wh.geo().select("geo_id", "region"), "geo_id", "left")
    )
    return lines.select(
        "row_id",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        (F.col("profit") < 0).cast("double").alias("label"),
    )


def loss_line_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def train_loss_model(wh: Warehouse, seed: int = 42) -> tuple[PipelineModel, DataFrame, DataFrame]:
    # Written once: every pass of the training reads the features and not the joins behind them.
    data = materialize(loss_line_features(wh), "loss_features")
    trains = F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(10)) < 8
    train, test = data.where(trains), data.where(~trains)
    return loss_line_pipeline().fit(train), train, test


def loss_line_model(wh: Warehouse, seed: int = 42) -> DataFrame:
    """One row of held-out quality: sizes, loss rate, AUC and accuracy against the majority guess."""
    model, train, test = train_loss_model(wh, seed)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg("label").alias("test_loss_rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
    )
    return stats.select(
        F.lit(train.count()).cast("long").alias("train_rows"),
        "test_rows",
        "test_loss_rate",
        F.greatest(F.col("test_loss_rate"), 1 - F.col("test_loss_rate")).alias("majority_accuracy"),
        "test_accuracy",
        F.lit(float(auc)).alias("test_auc"),
    )
