"""Late-delivery risk at order time: a logistic regression trained with Spark ML on past lines.

Features are only what is known when the order is placed: mode, scheduled days, destination,
customer segment, category, department, quantity, prices, discount and calendar position of the
order date. Training and scoring are distributed Spark ML stages; the fitted pipeline is saved
so later runs can score without retraining.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("shipping_mode", "market", "order_region", "customer_segment", "category_name", "department_name")
NUMERIC = ("days_shipping_scheduled", "order_quantity", "product_price", "discount_rate", "order_month", "order_weekday")
NONE = "(none)"  # stands for NULL labels
SPLIT_DATE = dt.date(2017, 7, 1)


class RiskModel(NamedTuple):
    scores: DataFrame
    model: PipelineModel
    auc: float
    baseline_auc: float
    lines: DataFrame


def features(lines: DataFrame) -> DataFrame:
    valid = lines.where(~F.col("is_return_or_cancellation"))
    return valid.select(
        "order_item_id", "order_date", F.col("is_late_delivery").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(NONE)).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC[:4]],
        F.month("order_date").cast("double").alias("order_month"),
        F.dayofweek("order_date").cast("double").alias("order_weekday"),
    )


def pipeline() -> Pipeline:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                        handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[idx, enc, assemble, lr])


def train_and_score(silver: DataFrame, model_path: str | None = None) -> RiskModel:
    data = features(silver)
    train = data.where(F.col("order_date") < F.lit(SPLIT_DATE))
    test = data.where(F.col("order_date") >= F.lit(SPLIT_DATE))
    model = pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(test).withColumn("late_probability", vector_to_array("probability")[1])
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="late_probability", labelCol="label")
    auc = evaluator.evaluate(scored)
    mode_share = train.groupBy("shipping_mode").agg(F.avg("label").alias("_share"))
    base = test.join(F.broadcast(mode_share), "shipping_mode", "left").fillna(0.0, ["_share"])
    baseline_auc = BinaryClassificationEvaluator(rawPredictionCol="_share", labelCol="label").evaluate(base)
    return RiskModel(scored.select("order_item_id", "late_probability"), model, auc, baseline_auc, scored)


def late_risk_by_region(lines: DataFrame) -> DataFrame:
    """The mean predicted probability of scored ``lines`` beside the share that was late, per region and shipping mode."""
    group = [F.nullif(F.col(c), F.lit(NONE)).alias(c) for c in ("order_region", "shipping_mode")]
    return lines.groupBy(*group).agg(
        F.count("*").alias("total_order_items"), F.avg("late_probability").alias("predicted_late_share"), F.avg("label").alias("actual_late_share")
    )
