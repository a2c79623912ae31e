"""Jobs evaluating stored runner scores against the result files' top-3 labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import races, scoring, summaries
from furlong.plans.results import clean
from furlong.sources import tables
from furlong.sources.sinks import append_records
from furlong.session import fresh_path, job_path, materialize

METRIC_ORDER = ["threshold", "f1", "precision", "recall", "accuracy",
                "precision_at_3", "recall_at_3", "hit_rate_at_3", "ndcg_at_3"]


def labelled(spark: SparkSession, root: str) -> DataFrame:
    """Scores with a matching clean run and its top-3 label."""
    return scoring.labelled_scores(tables.runner_scores(spark, root), clean(spark, root))


def attach_labels_to_scores(spark: SparkSession, root: str) -> DataFrame:
    s = scoring.labelled_scores(tables.runner_scores(spark, root), clean(spark, root), how="left")
    return s.select("method", "race_id", "horse_no", "horse", "score", "finish", "label")


def horse_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    return summaries.horse_name_lookup(tables.runner_scores(spark, root), tables.result_rows(spark, root))


def precision_recall_curve(spark: SparkSession, root: str) -> DataFrame:
    return scoring.precision_recall_curve(labelled(spark, root)).select("method", "threshold", "precision", "recall")


def best_f1_threshold(spark: SparkSession, root: str) -> DataFrame:
    return scoring.best_f1_threshold(scoring.precision_recall_curve(labelled(spark, root)))


def classification_metrics(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    return scoring.classification_metrics(labelled(spark, root), threshold)


def race_metrics(df: DataFrame, group: str = "method") -> DataFrame:
    per_race = races.race_metrics_at_k(df, [group, "race_id"], races.score_order("score"))
    return races.summarize_race_metrics(per_race, [group])


def precision_at_k(spark: SparkSession, root: str) -> DataFrame:
    return race_metrics(labelled(spark, root)).select("method", "races", "precision_at_3")


def recall_at_k(spark: SparkSession, root: str) -> DataFrame:
    return race_metrics(labelled(spark, root)).select("method", "races", "recall_at_3")


def hit_rate_at_k(spark: SparkSession, root: str) -> DataFrame:
    return race_metrics(labelled(spark, root)).select("method", "races", "hit_rate_at_3")


def ndcg_at_k(spark: SparkSession, root: str) -> DataFrame:
    return race_metrics(labelled(spark, root)).select("method", "races", "ndcg_at_3")


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    return scoring.calibration_curve(labelled(spark, root))


def top_k_per_race(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    s = tables.runner_scores(spark, root)
    order = [F.col("score").desc(), F.col("horse_no").asc(), F.col("horse").asc()]
    return races.top_k_per_group(s, ["method", "race_id"], order, k).select(
        "method", "race_id", "rank", "horse_no", "horse", "score")


def top_predictions(spark: SparkSession, root: str) -> DataFrame:
    return scoring.top_predictions(labelled(spark, root))


def evaluate(df: DataFrame, group: str = "method") -> DataFrame:
    """Best-F1 threshold with its row metrics, and the four race metrics at 3, as long rows.

    The labelled scores are written first: the sweep and the races each read them."""
    df = materialize(df, "labelled_scores")
    row = scoring.best_f1_threshold(scoring.precision_recall_curve(df, group=group), group=group)
    race = race_metrics(df, group)
    row_long = row.select(group, F.explode(F.create_map(*[x for m in ["threshold", "f1", "precision", "recall", "accuracy"]
                                                          for x in (F.lit(m), F.col(m).cast("double"))])).alias("metric", "value"))
    race_long = race.select(group, F.explode(F.create_map(*[x for m in METRIC_ORDER[5:]
                                                            for x in (F.lit(m), F.col(m).cast("double"))])).alias("metric", "value"))
    return row_long.unionByName(race_long)


def records_from_metrics(long: DataFrame, group: str = "method", recorded_at: datetime | None = None) -> DataFrame:
    """One evaluation record per group: a timestamp and a metric map."""
    ts = recorded_at or datetime.now().replace(microsecond=0)
    return long.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics")).select(
        F.lit(ts).cast("timestamp_ntz").alias("recorded_at"), F.col(group).alias("model_name"), "metrics",
        F.create_map().cast("map<string,double>").alias("feature_importance"))


def evaluate_scores(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Each method's threshold, row metrics and race metrics; appends one evaluation record per
    method to the history folder, by default the one that all runs over this data folder share."""
    path = fresh_path(spark, "evaluation_metrics")
    evaluate(labelled(spark, root)).write.parquet(path)
    result = spark.read.parquet(path)
    append_records(records_from_metrics(result), history or job_path(spark, "evaluation_history", root))
    return result
