"""A one-feature logistic classifier on log odds: the market's own view as a baseline."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import log_odds


def fit_odds_baseline(train: DataFrame, label: str = "label"):
    """Unpenalised logistic regression p = 1 / (1 + exp(-(a + b * ln(odds)))) on runs with odds > 0."""
    data = (train.filter(F.col("odds") > 0).withColumn("log_odds", log_odds("odds"))
            .transform(lambda d: VectorAssembler(inputCols=["log_odds"], outputCol="_x").transform(d)))
    lr = LogisticRegression(featuresCol="_x", labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            standardization=False, maxIter=500, tol=1e-12)
    return lr.fit(data)


def score_odds_baseline(model, df: DataFrame) -> DataFrame:
    """p for runs with odds above 0, and predicted = p >= 0.5."""
    data = (df.filter(F.col("odds") > 0).withColumn("log_odds", log_odds("odds"))
            .transform(lambda d: VectorAssembler(inputCols=["log_odds"], outputCol="_x").transform(d)))
    scored = model.transform(data).withColumn("p", vector_to_array("probability")[1])
    return scored.withColumn("predicted", (F.col("p") >= 0.5).cast("int"))
