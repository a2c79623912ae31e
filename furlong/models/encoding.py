"""Ordered target statistics for categorical columns.

Each run's level of a column is encoded as (positives + a * prior) / (n + a), where n and
positives count training runs of the same level on strictly earlier dates and the prior is the
training positive rate. A run never sees its own label or a same-day label, so a training row's
encoding is honest, and test rows (all later than training) see the full training totals.

All columns are aggregated in one pass: runs are exploded to (column, level, date) entries and
aggregated per (column, level, date) before any window (a hot level such as a jockey riding a
tenth of all runs is combined map-side), then prefix-summed over dates per level. That rate
table grows with levels x days, not with runs, and is joined to the runs once per column. A
missing level is a level of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import checkpoint_root


def _entries(df: DataFrame, columns: list[str], label: str, train: Column, date: str) -> DataFrame:
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("level"))
                                 for c in columns])).alias("_e")
    return (df.select(date, train.alias("_train"), F.col(label).alias("_y"), levels)
            .select(date, "_train", "_y", F.col("_e.name").alias("_name"), F.col("_e.level").alias("_level")))


def running_counts(df: DataFrame, columns: list[str], label: str = "label", train: Column | None = None,
                   date: str = "race_date") -> DataFrame:
    """One row per (column, level, date) seen: training runs of that level on the day (`_nd`, of
    which `_pd` positive) and on strictly earlier dates (`_n`, `_p`). All runs train by default."""
    train = F.lit(True) if train is None else train
    per_day = _entries(df, columns, label, train, date).groupBy("_name", "_level", date).agg(
        F.count_if("_train").alias("_nd"), F.sum(F.when(F.col("_train"), F.col("_y")).otherwise(0)).alias("_pd"))
    earlier = Window.partitionBy("_name", "_level").orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    return (per_day.withColumn("_n", F.coalesce(F.sum("_nd").over(earlier), F.lit(0)))
            .withColumn("_p", F.coalesce(F.sum("_pd").over(earlier), F.lit(0))))


def smoothed(positives: Column, runs: Column, prior: Column, smoothing: float = 1.0) -> Column:
    """A level's positive rate, drawn towards the prior by `smoothing` runs' worth."""
    return (positives + F.lit(smoothing) * prior) / (runs + F.lit(smoothing))


def level_day_rates(df: DataFrame, columns: list[str], label: str = "label", is_train: Column | None = None,
                    smoothing: float = 1.0, date: str = "race_date") -> DataFrame:
    """One row per (column, level, date) seen: the smoothed positive rate of training runs of that
    level on strictly earlier dates, as `_v`."""
    train = is_train if is_train is not None else (F.col("split") == "train")
    prior = df.filter(train).agg(F.avg(F.col(label).cast("double")).alias("_prior"))
    rate = smoothed(F.col("_p"), F.col("_n"), F.col("_prior"), smoothing)
    return running_counts(df, columns, label, train, date).crossJoin(F.broadcast(prior)).select("_name", "_level", date, rate.alias("_v"))


def look_up(df: DataFrame, table: DataFrame, columns: list[str], values: dict[str, str], date: str | None = None) -> DataFrame:
    """Adds to each run what the table says about its level in each column (and its date, if
    named): `values` maps the table's columns to suffixes. Both are matched null-safe."""
    out = df
    for c in columns:
        lookup = table.filter(F.col("_name") == c).select(
            F.col("_level").alias("_lv"), *([F.col(date).alias("_dt")] if date else []), *[F.col(v).alias(c + suffix) for v, suffix in values.items()])
        on = F.col(c).cast("string").eqNullSafe(F.col("_lv"))
        if date:
            on = on & F.col(date).eqNullSafe(F.col("_dt"))
        out = out.join(lookup, on, "left").drop("_lv", "_dt")
    return out.select(*df.columns, *[c + suffix for c in columns for suffix in values.values()])


def ordered_target_encoding(df: DataFrame, columns: list[str], label: str = "label",
                            is_train: Column | None = None, smoothing: float = 1.0,
                            date: str = "race_date", suffix: str = "_enc") -> DataFrame:
    """Adds each column's encoding. Runs meet their rates by (level, date), both null-safe."""
    checkpoint_root(df.sparkSession)
    rates = level_day_rates(df, columns, label, is_train, smoothing, date).checkpoint()
    return look_up(df, rates, columns, {"_v": suffix}, date)
