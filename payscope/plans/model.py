"""Fraud classifier trained on the confirmed-fraud label of approved payments.

A Spark ML pipeline (a feature vector and regularised logistic regression)
trained with distributed gradient steps, so the training set never has to fit
on one machine. Features are the recomputed risk signals and the rule score,
all known at authorisation time; the label, dispute and loss columns are
excluded. Fraud is rare, so a strong ridge penalty keeps the model from
fitting noise in the few positive cases; richer categorical inputs were tried
and generalised worse on held-out months.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscope.operators.features import FEATURE_COLUMNS, with_risk_score
from payscope.storage import Versions, stored

NUMERIC = ["new_customer", "new_device", "cross_border", "country_mismatch", "high_amount",
           "risky_industry", "seasonal_risk", "chargeback_history", "velocity_1h",
           "rule_risk_score"]
CUTOFF = dt.datetime(2025, 10, 1)


def model_rows(e: DataFrame, features: DataFrame) -> DataFrame:
    """Approved enriched payments with model inputs, the label and the split side."""
    signals = with_risk_score(features).select(
        *FEATURE_COLUMNS, F.col("risk_score").alias("rule_risk_score"))
    rows = e.filter(F.col("approved_flag") == 1).drop("velocity_1h").join(signals, "payment_id")
    return rows.select(
        "payment_id", *NUMERIC,
        F.when(F.col("confirmed_fraud") == 1, 1.0).otherwise(0.0).alias("label"),
        (F.col("transaction_timestamp") < F.lit(CUTOFF).cast("timestamp_ntz")).alias("is_train"))


def fraud_pipeline(reg_param: float = 0.1, max_iter: int = 30) -> Pipeline:
    assembler = VectorAssembler(inputCols=NUMERIC, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=True)
    return Pipeline(stages=[assembler, lr])


def train_and_score(e: DataFrame, features: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Fit on approved payments before the cutoff, score those from the cutoff on.

    Saves the fitted pipeline and its metrics (held-out area under the ROC
    curve of the model and of the rule score) as a new version under
    ``model_dir`` when given.
    """
    rows = stored(model_rows(e, features).fillna(0, subset=NUMERIC))
    train = rows.filter("is_train")
    test = rows.filter(~F.col("is_train"))
    model: PipelineModel = fraud_pipeline().fit(train)
    scored = model.transform(test).select(
        "payment_id", "label", "rule_risk_score",
        vector_to_array("probability")[1].alias("fraud_probability"))
    if model_dir:
        metrics = held_out_auc(scored)
        spark = e.sparkSession
        report = spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1)
        Versions(spark, model_dir).write({
            "pipeline": lambda path: model.write().save(path),
            "metrics": lambda path: report.write.text(path),
        })
    return scored.select("payment_id", "fraud_probability")


def held_out_auc(scored: DataFrame) -> dict[str, float]:
    """Area under the ROC curve of the model and of the rule score on scored rows."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    rule = scored.withColumn("rule_score", F.col("rule_risk_score").cast("double"))
    return {
        "model_auc": evaluator.setRawPredictionCol("fraud_probability").evaluate(scored),
        "rule_auc": evaluator.setRawPredictionCol("rule_score").evaluate(rule),
    }
