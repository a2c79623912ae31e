"""The model's feature table: 17 features per clean run from earlier starts, label and year split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.functions import age_category, finish_label, stringify_level
from furlong.operators import history, races
from furlong.operators.splits import run_hash
from furlong.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

KEY = ["race_id", "horse", "race_date", "horse_no", "odds", "finish"]


def feature_table(runs: DataFrame, target: str = "top3", test_year: int = 2023, also: tuple[str, ...] = ()) -> DataFrame:
    """Clean runs up to the test year with the 17 features, the label, the split and keys.

    History is derived over every loaded year before the split, so test runs see their training
    history. Categorical columns become text levels with 'nan' for missing. `also` names further
    columns of the history to keep.
    """
    out = model_columns(history.history_features(runs.withColumn("_rh", run_hash())), *also)
    out = (out.filter(F.col("year") <= test_year)
           .withColumn("label", finish_label("finish", target))
           .withColumn("split", F.when(F.col("year") < test_year, "train").otherwise("test")))
    return out.select(*KEY, "year", "_rh", *also, *FEATURES, "label", "split")


def model_columns(h: DataFrame, *others: str) -> DataFrame:
    """Keys, the 17 features and other columns of runs that have their history."""
    h = races.with_field_size(h).withColumn("age_category", age_category("age"))
    cats = [stringify_level(c).alias(c) for c in CATEGORICAL_FEATURES]
    nums = [F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES]
    return h.select(*KEY, "year", "_rh", *others, *nums, *cats)
