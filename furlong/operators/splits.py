"""Labels and splits: by year, a seeded holdout and race-level folds, all layout-independent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import finish_label, hash_bucket


def label_and_split(runs: DataFrame, target: str = "top3", test_year: int = 2023) -> DataFrame:
    """label and split ('train' before test_year, 'test' in it); later years dropped.

    Apply after history features, so test runs keep their earlier (training-year) history.
    """
    return (runs.filter(F.col("year") <= test_year)
            .withColumn("label", finish_label("finish", target))
            .withColumn("split", F.when(F.col("year") < test_year, "train").otherwise("test")))


RUN_VALUE_COLUMNS = ["race_id", "horse", "horse_no", "race_date", "finish", "odds", "weight_carried", "final_3f",
                     "going", "surface", "distance", "jockey", "race_class", "meeting", "sex", "age"]


def run_hash() -> F.Column:
    """A hash of a run's own values; with (race_id, horse) it tells apart differing rows of one horse in one race."""
    return F.xxhash64(*[F.col(c) for c in RUN_VALUE_COLUMNS])


def with_run_hash(runs: DataFrame) -> DataFrame:
    return runs if "_rh" in runs.columns else runs.withColumn("_rh", run_hash())


def holdout_set(runs: DataFrame, seed: int = 42, holdout_fraction: float = 0.2) -> DataFrame:
    """'holdout' for 20 of every 100 md5 buckets of (seed, run values), else 'fit'.

    Unlike randomSplit, membership never depends on partitioning or on other rows.
    """
    runs = with_run_hash(runs)
    key = F.concat_ws("|", F.col("race_id").cast("string"), F.col("horse"), F.col("_rh").cast("string"))
    b = hash_bucket(key, 100, seed)
    return runs.withColumn("set", F.when(b < int(round(holdout_fraction * 100)), "holdout").otherwise("fit"))


def race_folds(runs: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """A fold per race from the md5 of (seed, race id): a race's runs stay together."""
    return runs.withColumn("fold", hash_bucket(F.col("race_id"), folds, seed))
