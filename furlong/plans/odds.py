"""Jobs over win-odds captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furlong.operators import odds as od
from furlong.plans.results import clean
from furlong.sources import tables
from furlong.sources.sinks import write_by_race
from furlong.session import fresh_path


def runner_odds(spark: SparkSession, root: str) -> DataFrame:
    return od.resolve_runner_odds(od.capture_entries(tables.odds_snapshots(spark, root))).select(
        "race_id", "captured_at", "horse_no", "win_odds")


def save_odds_by_race(spark: SparkSession, root: str) -> DataFrame:
    """One row per runner and capture, written stored by race (range-partitioned, not a file per race)."""
    path = fresh_path(spark, "odds_by_race") + "/odds"
    write_by_race(runner_odds(spark, root), path, ["race_id", "captured_at", "horse_no"])
    return spark.read.parquet(path)


def favourite_changes(spark: SparkSession, root: str) -> DataFrame:
    return od.favourite_changes(tables.odds_snapshots(spark, root))


def odds_drift_per_runner(spark: SparkSession, root: str) -> DataFrame:
    return od.odds_drift(tables.odds_snapshots(spark, root))


def odds_drift_vs_result(spark: SparkSession, root: str) -> DataFrame:
    """Whether late market moves predict a top-3 finish: finishers grouped by first-to-last odds drift."""
    return od.drift_vs_result(od.odds_drift(tables.odds_snapshots(spark, root)), clean(spark, root))


def betting_returns(spark: SparkSession, root: str) -> DataFrame:
    """Whether backing each method's top runner would have paid, against backing the favourite."""
    return od.betting_returns(tables.runner_scores(spark, root), tables.result_rows(spark, root))
