"""Saved evaluation records: importance rankings, metric history and a long history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEYS = ["recorded_at", "model_name", "metrics", "feature_importance"]


def rank_importances(records: DataFrame) -> DataFrame:
    """Each record's features ranked by importance (ties by name, then list position), with shares.

    Records have no id, so the whole record is the window key; records never repeat.
    """
    long = records.select(*RECORD_KEYS, F.posexplode("feature_importance").alias("pos", "fi"))
    rec = Window.partitionBy(*RECORD_KEYS)
    order = rec.orderBy(F.col("fi.importance").desc(), F.col("fi.feature").asc(), F.col("pos").asc())
    total = F.sum("fi.importance").over(rec)
    share = F.when(total != 0, F.col("fi.importance") / total * 100.0)
    return long.select("recorded_at", "model_name", F.col("fi.feature").alias("feature"),
                       F.col("fi.importance").alias("importance"),
                       F.row_number().over(order).cast("int").alias("rank"), share.alias("share"))


def metric_history(records: DataFrame) -> DataFrame:
    """Per model and metric: entries, extremes, the latest value and the first time it was recorded."""
    long = records.select("recorded_at", "model_name", F.explode("metrics").alias("m"))
    return long.groupBy("model_name", F.col("m.name").alias("metric")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("m.value").alias("min_value"), F.max("m.value").alias("max_value"),
        F.max(F.struct(F.col("recorded_at"), F.col("m.value").alias("v")))["v"].alias("latest_value"),
        F.min("recorded_at").alias("first_recorded_at"))


def evaluation_history(records: DataFrame) -> DataFrame:
    """One long table of metric and importance entries across records; repeats within a record stay."""
    metrics = records.select("recorded_at", "model_name", F.lit("metric").alias("kind"),
                             F.explode("metrics").alias("e")).select(
        "recorded_at", "model_name", "kind", F.col("e.name").alias("name"), F.col("e.value").alias("value"))
    imps = records.select("recorded_at", "model_name", F.lit("importance").alias("kind"),
                          F.explode("feature_importance").alias("e")).select(
        "recorded_at", "model_name", "kind", F.col("e.feature").alias("name"), F.col("e.importance").alias("value"))
    return metrics.unionByName(imps)


def as_entries(log: DataFrame) -> DataFrame:
    """Appended records, whose metrics and importances are maps, in the form of the stored table."""
    entries = lambda c, name: F.transform(F.map_entries(c), lambda e: F.struct(e["key"].alias(name), e["value"].alias("value" if name == "name" else "importance")))
    return log.select("recorded_at", "model_name", F.coalesce(entries("metrics", "name"), F.array()).alias("metrics"),
                      F.coalesce(entries("feature_importance", "feature"), F.array()).alias("feature_importance"))
