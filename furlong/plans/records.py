"""Jobs over saved evaluation records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import records as rec
from furlong.plans.evaluation import evaluate_scores
from furlong.session import job_path
from furlong.sources import tables
from furlong.sources.sinks import read_records


def rank_importances(spark: SparkSession, root: str) -> DataFrame:
    return rec.rank_importances(tables.eval_records(spark, root))


def metric_history_by_model(spark: SparkSession, root: str) -> DataFrame:
    return rec.metric_history(tables.eval_records(spark, root))


def evaluation_history(spark: SparkSession, root: str, log: str | None = None) -> DataFrame:
    """All entries of the stored records and, if the folder of a log is given, of those appended there."""
    records = tables.eval_records(spark, root)
    if log:
        records = records.select(*rec.RECORD_KEYS).unionByName(rec.as_entries(read_records(spark, log)))
    return rec.evaluation_history(records)


def evaluation_log(spark: SparkSession, root: str) -> DataFrame:
    """Evaluates the stored scores, adds the records to the log that all runs over this data folder
    share, and returns the whole history with them."""
    log = job_path(spark, "evaluation_history", root)
    evaluate_scores(spark, root, log)
    return evaluation_history(spark, root, log)
