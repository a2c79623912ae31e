"""Race-level operators: field size, top-k per race and ranking metrics at k."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import large


def field_size(runs: DataFrame, race: str = "race_id") -> DataFrame:
    """Clean runs per race. Counts finishers with odds only, so it is known after the race."""
    return runs.groupBy(race).agg(F.count(F.lit(1)).alias("field_size"))


def with_field_size(runs: DataFrame, race: str = "race_id") -> DataFrame:
    """Each run with its race's field size (a NULL race id counts as one race).

    A partial count joined back rather than a window over the race: the count combines
    map-side, and AQE can split a hot race in the join, which it cannot do for a window.
    """
    sizes = runs.groupBy(F.col(race).alias("_race")).agg(F.count(F.lit(1)).alias("field_size"))
    return (runs.join(sizes, F.col(race).eqNullSafe(F.col("_race")), "left")
            .select(*[runs[c] for c in runs.columns], "field_size"))


def distinct_field_sizes(runs: DataFrame, n: int = 10) -> DataFrame:
    """Field sizes of the n smallest race ids."""
    return field_size(runs).orderBy("race_id").limit(n)


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int = 3) -> DataFrame:
    """Rows ranked 1..k within each key group; planned as a WindowGroupLimit (partial top-k per map task)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def race_metrics_at_k(df: DataFrame, keys: list[str], order: list[Column], label: str = "label",
                      k: int = 3, min_rows: int = 3) -> DataFrame:
    """Per race: rows, positives, hits in the top k, DCG and ideal DCG; races below min_rows dropped.

    Race totals are a partial aggregate and the top k a partial WindowGroupLimit, so a race with a
    huge number of rows is never gathered whole into one task.
    """
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                   F.sum(F.col(label)).cast("long").alias("positives"))
    top = top_k_per_group(df, keys, order, k)
    gains = top.groupBy(*keys).agg(
        F.sum(F.col(label)).cast("long").alias("hits"),
        F.sum(F.col(label) / F.log2(F.col("rank") + 1)).alias("dcg"))
    ideal = F.lit(0.0)
    for i in range(1, k + 1):
        ideal = ideal + F.when(F.col("positives") >= i, F.lit(1.0 / math.log2(i + 1))).otherwise(0.0)
    return (totals.filter(F.col("rows") >= min_rows).join(large(gains), keys)
            .withColumn("ideal_dcg", ideal))


def steady_mean(c: Column) -> Column:
    """The mean of values up to 99, each to 12 decimals. They are added up exactly, so that no order of the rows changes it."""
    return F.avg(c.cast("decimal(14,12)")).cast("double")


def summarize_race_metrics(per_race: DataFrame, by: list[str], k: int = 3) -> DataFrame:
    """Unweighted means over races of precision, recall, hit rate and NDCG at k."""
    ndcg = F.when(F.col("positives") > 0, F.col("dcg") / F.col("ideal_dcg")).otherwise(0.0)
    return per_race.groupBy(*by).agg(
        F.count(F.lit(1)).alias("races"),
        steady_mean(F.col("hits") / F.lit(float(k))).alias(f"precision_at_{k}"),
        steady_mean(F.col("hits") / F.greatest(F.col("positives"), F.lit(1))).alias(f"recall_at_{k}"),
        F.avg(F.when(F.col("hits") > 0, 1.0).otherwise(0.0)).alias(f"hit_rate_at_{k}"),
        steady_mean(ndcg).alias(f"ndcg_at_{k}"))


def score_order(score: str = "score") -> list[Column]:
    """Highest score first, ties to the smaller horse number (a missing number ranks last)."""
    return [F.col(score).desc_nulls_last(), F.col("horse_no").asc_nulls_last()]
