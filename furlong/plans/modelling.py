"""Jobs that train, calibrate, tune, explain and evaluate top-3 classifiers.

All fits run on the cluster; no rows are collected to the driver. The encoded
feature table is written to the warehouse once per data folder and session, and trained models
are kept in the model store, so jobs sharing a model (scores, importances, the learning curve
and Shapley values) train it once. All take other settings than the base ones, such as TUNED.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.models import baseline, calibration, tuning
from furlong.models.boosting import (
    BASE, MODEL_INPUTS, BoostParams, encode, fit, positive_probability,
)
from furlong.models.boosting import feature_importance as importances
from furlong.models.encoding import ordered_target_encoding
from furlong.models.features import feature_table
from furlong.models.trees import contributions, iteration_stats, load_ensemble
from furlong.models.yearly import in_own_order
from furlong.operators import splits
from furlong.plans import evaluation
from furlong.plans.results import clean, stored_runs
from furlong.schema import FEATURES
from furlong.session import job_path, materialize
from furlong.sources import tables
from furlong.sources.sinks import append_records

TEST_YEAR = 2023
_PREPARED: dict = {}


def build_feature_table(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """Load and clean the result rows, derive the 17 features, the top-3 label and the year split."""
    return feature_table(stored_runs(spark, root), test_year=test_year).drop("_rh")


def prepared(spark: SparkSession, root: str, test_year: int = TEST_YEAR) -> DataFrame:
    """The encoded feature table with race folds and holdout sets, materialized once per session."""
    key = (spark.sparkContext.applicationId, root, tables.state(spark, root, "result_rows"), test_year)
    if key not in _PREPARED:
        # The encoding reads the feature table three times (training prior, level entries and
        # the join back); writing it once keeps the history from being derived three times.
        table = materialize(feature_table(stored_runs(spark, root), test_year=test_year, also=("is_debut",)), "feature_rows")
        enc = encode(table)
        enc = splits.race_folds(enc, 3, 42)
        enc = splits.holdout_set(enc, 42)
        _PREPARED[key] = materialize(enc, "feature_table")
    return _PREPARED[key]


def _train(df):
    return df.filter(F.col("split") == "train")


def _test(df):
    return df.filter(F.col("split") == "test")


def encode_categoricals(spark: SparkSession, root: str, column: str = "jockey", smoothing: float = 1.0,
                        test_year: int = TEST_YEAR) -> DataFrame:
    """The jockey level of each run encoded by smoothed top-3 rates of strictly earlier training runs."""
    runs = clean(spark, root).filter(F.col("year") <= test_year)
    runs = runs.withColumn("label", (F.col("finish") <= 3).cast("int")).withColumn("_rh", F.xxhash64(*runs.columns))
    enc = ordered_target_encoding(runs, [column], is_train=F.col("year") < test_year, smoothing=smoothing)
    return enc.select("race_id", "horse", "race_date", column, F.col(column + "_enc").alias(f"{column}_encoded"))


def trained(spark: SparkSession, root: str, params: BoostParams = BASE):
    """The classifier trained on all earlier years, and where it is stored."""
    return fit(_train(prepared(spark, root)), params, tag="base")


def _trees(spark: SparkSession, root: str, params: BoostParams):
    model, path = trained(spark, root, params)
    return spark.sparkContext.broadcast(load_ensemble(spark, path, model.treeWeights, len(MODEL_INPUTS)))


def fit_boosted_classifier(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """The base classifier trained on earlier years; each test run's top-3 probability."""
    model, _ = trained(spark, root, params)
    return positive_probability(model, _test(prepared(spark, root))).select("race_id", "horse", "p")


def score_runners(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """Probability and predicted class (p > 0.5) of each test run under the base classifier."""
    return fit_boosted_classifier(spark, root, params).withColumn("predicted", (F.col("p") > 0.5).cast("int"))


def calibrated(spark: SparkSession, root: str, method: str, params: BoostParams = BASE) -> DataFrame:
    df = prepared(spark, root)
    models = calibration.fold_models(_train(df), params=params)
    maps = (calibration.isotonic_maps if method == "isotonic" else calibration.sigmoid_maps)(_train(df), models)
    return calibration.calibrated_scores(_test(df), models, maps, method)


def calibrate_isotonic(spark: SparkSession, root: str) -> DataFrame:
    """Test scores averaged over three race folds, each calibrated by a monotone step map."""
    return calibrated(spark, root, "isotonic").select("race_id", "horse", "p")


def calibrate_sigmoid(spark: SparkSession, root: str) -> DataFrame:
    """Test scores averaged over three race folds, each calibrated by a fitted logistic curve."""
    return calibrated(spark, root, "sigmoid").select("race_id", "horse", "p")


def feature_importance(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """The 17 source features ranked by the base model's importance (summing to 100)."""
    model, _ = trained(spark, root, params)
    rows = importances(model)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def learning_curve(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """Training log loss and F1 at 0.5 after each boosting iteration."""
    stats = iteration_stats(_train(prepared(spark, root)), _trees(spark, root, params), MODEL_INPUTS)
    f1 = F.when(F.col("tp") > 0, 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    return stats.select(F.col("iteration").cast("int"), f1.alias("f1"), (F.col("loss") / F.col("n")).alias("logloss"))


def shap_values(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """Per test run and source feature: its tree Shapley contribution to the prediction's log-odds."""
    c = contributions(_test(prepared(spark, root)), _trees(spark, root, params), MODEL_INPUTS, FEATURES, ["race_id", "horse"])
    return c.select("race_id", "horse", "feature", "contribution", "base_value", "p")


def shap_summary(spark: SparkSession, root: str, params: BoostParams = BASE) -> DataFrame:
    """Features ranked by mean absolute contribution over the test runs."""
    s = shap_values(spark, root, params).groupBy("feature").agg(F.avg(F.abs("contribution")).alias("mean_abs_contribution"))
    w = Window.orderBy(F.col("mean_abs_contribution").desc(), F.col("feature").asc())
    return s.withColumn("rank", F.row_number().over(w).cast("int"))


def odds_baseline(spark: SparkSession, root: str) -> DataFrame:
    """A logistic classifier on log odds, fitted on training runs, scoring test runs with odds."""
    df = splits.label_and_split(clean(spark, root), test_year=TEST_YEAR).select("race_id", "horse", "odds", "label", "split")
    model = baseline.fit_odds_baseline(_train(df))
    return baseline.score_odds_baseline(model, _test(df)).select("race_id", "horse", "odds", "p", "predicted")


def tune_hyperparameters(spark: SparkSession, root: str) -> DataFrame:
    """Thirty seeded random trials that compete by holdout F1; every trial reported, the best flagged."""
    train = _train(prepared(spark, root))
    rows = train.filter(F.col("set") == "fit")
    # A fit runs a job per tree level, so rows in many small tasks would cost more than the work on them.
    dealt = materialize(in_own_order(rows, rows.count()), "tuning_rows")
    out = tuning.tune(spark, dealt, train.filter(F.col("set") == "holdout"))
    return out.select("trial", "learning_rate", "depth", "l2", "iterations", "holdout_f1", "best")


def train_and_evaluate(spark: SparkSession, root: str, params: BoostParams = BASE, log: str | None = None) -> DataFrame:
    """Trains the classifier plainly and with both calibrations, and evaluates the three on the test
    year: best-F1 threshold, row metrics and race metrics per model. Adds one record per model to
    the log, by default the one that all evaluations over this data folder share."""
    plain = positive_probability(trained(spark, root, params)[0], _test(prepared(spark, root)))
    scores = {"uncalibrated": plain} | {method: calibrated(spark, root, method, params) for method in ("isotonic", "sigmoid")}
    metrics = materialize(evaluation.evaluate(reduce(DataFrame.unionByName, [
        df.select("race_id", "horse", "horse_no", "label", F.col("p").alias("score"), F.lit(name).alias("model")) for name, df in scores.items()]), group="model"), "model_metrics")
    append_records(evaluation.records_from_metrics(metrics, group="model"), log or job_path(spark, "evaluation_history", root))
    return metrics.select("model", "metric", "value")
