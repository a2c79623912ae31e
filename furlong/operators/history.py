"""Point-in-time features from each horse's earlier starts.

A horse's earlier starts are its clean runs with a strictly smaller (race_date, race_id). They
are gathered in two levels, earlier races the same day and totals of earlier days, so a horse
holding a large share of all runs is spread over many tasks (see history_features). The latest
earlier start is the one with the greatest (race_date, race_id).

History is whatever survived cleaning, so a "previous start" skips jump races and
non-finishes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import bad_going_flag, class_level, distance_band, rest_interval_category
from furlong.schema import BAD_GOING

PREVIOUS_START_COLUMNS = [
    "last_finish_order", "has_prev_race_data", "last_final_3f", "has_last_final_3f",
    "last_race_date", "days_since_last_race", "interval_category", "is_debut", "last_class",
]
PRIOR_FORM_COLUMNS = [
    "is_bad_track", "all_tracks_avg_rank", "bad_tracks_count", "has_bad_track_exp",
    "bad_tracks_avg_rank", "diff_rank_bad_vs_overall", "best_final_3f", "start_no",
]


def previous_start(runs: DataFrame, entity: str = "horse") -> DataFrame:
    """The latest earlier start's finish, closing time, date and class, the rest gap and its bucket."""
    return history_features(runs, entity).select(*runs.columns, *PREVIOUS_START_COLUMNS)


def prior_form(runs: DataFrame, entity: str = "horse", bad=BAD_GOING) -> DataFrame:
    """Mean earlier finish, bad-going experience and aptitude, best closing time and start number."""
    return history_features(runs, entity, bad).select(*runs.columns, *PRIOR_FORM_COLUMNS)


def _prev_struct():
    """The previous-start candidate: latest key, then smallest finish, then a known closing time.

    Presence flags come before nullable fields, so the choice does not depend on NULL ordering.
    """
    return F.struct(
        F.col("race_date"), F.col("race_id"), (-F.col("finish")).alias("nf"),
        F.col("final_3f").isNotNull().alias("f3_known"), F.col("final_3f"),
        F.col("race_class").isNotNull().alias("rc_known"), F.col("race_class"))


def _partials() -> dict:
    """Decomposable aggregates of earlier starts; each level computes them, then they combine."""
    bad_finish = F.when(F.col("is_bad_track") == 1, F.col("finish"))
    return {
        "prev": F.max(_prev_struct()),
        "n": F.count(F.lit(1)),
        "fsum": F.sum("finish"), "fcnt": F.count("finish"),
        "bad": F.sum("is_bad_track"),
        "bsum": F.sum(bad_finish), "bcnt": F.count(bad_finish),
        "f3min": F.min("final_3f"),
    }


# How totals of earlier days combine along a horse's days.
_ACROSS_DAYS = {"prev": F.max, "f3min": F.min}


def earlier_totals(df: DataFrame, keys: list[str], parts: dict, across: dict = _ACROSS_DAYS) -> DataFrame:
    """Each row with aggregates `parts` over the rows of the same `keys` and a strictly smaller
    (race_date, race_id): `_s_<name>` from earlier races the same day, `_d_<name>` from earlier
    days (either is NULL when there are none). Combine the two by addition, or by `across`.

    The rows are read for each level, so give a stored table where they are costly to compute. The
    window over days runs on a table with one row per key and calendar day.
    """
    df = df.repartition(*keys, "race_date")
    same_day = Window.partitionBy(*keys, "race_date").orderBy("race_id").rangeBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(*keys, "race_date").agg(*[e.alias(f"_t_{k}") for k, e in parts.items()])
    df = df.select("*", *[e.over(same_day).alias(f"_s_{k}") for k, e in parts.items()])
    earlier = Window.partitionBy(*keys).orderBy("race_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*keys, "race_date", *[
        across.get(k, F.sum)(f"_t_{k}").over(earlier).alias(f"_d_{k}") for k in parts])
    return df.join(days, [*keys, "race_date"], "left")


def combined(k: str) -> Column:
    """A count or sum from earlier_totals: same-day plus earlier days, 0 when neither has rows."""
    return F.coalesce(F.col(f"_s_{k}"), F.lit(0)) + F.coalesce(F.col(f"_d_{k}"), F.lit(0))


def history_features(runs: DataFrame, entity: str = "horse", bad=BAD_GOING) -> DataFrame:
    """Every prior-start feature, from the horse's runs with a strictly smaller (race_date, race_id).

    Two levels keep any one horse from landing whole in one task:
    - within a day: a window over (horse, race_date) ordered by race id, frame ending one below,
      gives the same-day earlier races;
    - across days: runs are aggregated per (horse, race_date), and a window over the horse's
      days (one row per calendar day, however many runs) gives the totals of earlier days.
    The two are joined on (horse, race_date) and combined (see earlier_totals): counts and sums
    add, the latest previous start and the best time take extremes.

    bad_tracks_avg_rank is set only on bad-going runs; diff_rank_bad_vs_overall is taken before
    any imputation (0.0 when either mean is missing).
    """
    df = runs.withColumn("is_bad_track", bad_going_flag("going", bad))
    df = earlier_totals(df, [entity], _partials())
    total = combined
    prev = F.greatest(F.col("_s_prev"), F.col("_d_prev"))
    df = df.withColumn("_prev", prev)
    days_gap = F.datediff(F.col("race_date"), F.col("_prev.race_date"))
    fcnt, bcnt = total("fcnt"), total("bcnt")
    df = (df.withColumn("last_finish_order", (-F.col("_prev.nf")).cast("int"))
          .withColumn("has_prev_race_data", F.col("_prev").isNotNull().cast("int"))
          .withColumn("last_final_3f", F.col("_prev.final_3f"))
          .withColumn("has_last_final_3f", F.col("last_final_3f").isNotNull().cast("int"))
          .withColumn("last_race_date", F.col("_prev.race_date"))
          .withColumn("days_since_last_race", days_gap)
          .withColumn("interval_category", rest_interval_category(days_gap))
          .withColumn("is_debut", F.col("_prev").isNull().cast("int"))
          .withColumn("last_class", F.col("_prev.race_class"))
          .withColumn("all_tracks_avg_rank", F.when(fcnt > 0, total("fsum") / fcnt))
          .withColumn("bad_tracks_count", total("bad").cast("long"))
          .withColumn("has_bad_track_exp", (F.col("bad_tracks_count") >= 2).cast("int"))
          .withColumn("bad_tracks_avg_rank", F.when((F.col("is_bad_track") == 1) & (bcnt > 0), total("bsum") / bcnt))
          .withColumn("best_final_3f", F.least(F.col("_s_f3min"), F.col("_d_f3min")))
          .withColumn("start_no", (total("n") + 1).cast("long")))
    diff = F.coalesce(F.col("bad_tracks_avg_rank") - F.col("all_tracks_avg_rank"), F.lit(0.0))
    helpers = [c for c in df.columns if c.startswith(("_s_", "_d_"))] + ["_prev"]
    return df.withColumn("diff_rank_bad_vs_overall", diff).drop(*helpers)


def column_mean(df: DataFrame, column: str, alias: str, where: Column | None = None) -> DataFrame:
    """A one-row table with the mean of a column's non-NULL values."""
    src = df if where is None else df.filter(where)
    return src.agg(F.avg(column).alias(alias))


def impute_form_averages(df: DataFrame, cutoff_date: str | None = None) -> DataFrame:
    """Fill missing all_tracks_avg_rank with the column's mean, then missing bad-going means with
    the filled value. The mean covers every run unless a cutoff date limits it to earlier runs.

    The mean is a global one-row aggregate joined back by broadcast; its size is one row.
    """
    where = None if cutoff_date is None else F.col("race_date") < F.lit(cutoff_date).cast("date")
    mean = column_mean(df, "all_tracks_avg_rank", "_fill", where)
    out = df.crossJoin(F.broadcast(mean))
    out = out.withColumn("all_tracks_avg_rank_filled", F.coalesce("all_tracks_avg_rank", "_fill"))
    if "bad_tracks_avg_rank" in df.columns:
        out = out.withColumn("bad_tracks_avg_rank_filled",
                             F.coalesce("bad_tracks_avg_rank", "all_tracks_avg_rank", "_fill"))
    return out.drop("_fill")


def bad_going_lookup(df: DataFrame, entity: str = "horse") -> DataFrame:
    """The bad-going prior mean of the same horse's bad-going run on the same date, by exact key.

    Among several bad-going runs that day the greatest race id wins; other dates never count.
    Expressed as a window over (horse, race_date), which reuses the history partitioning
    instead of a self-join.
    """
    day = Window.partitionBy(entity, "race_date")
    pick = F.max(F.when(F.col("is_bad_track") == 1,
                        F.struct(F.col("race_id"), F.col("bad_tracks_avg_rank")))).over(day)
    return df.withColumn("looked_up_bad_avg_rank", pick["bad_tracks_avg_rank"])


def same_day_repeats(runs: DataFrame, entity: str = "horse") -> DataFrame:
    """Horses with runs in two or more different races on one date."""
    return (runs.groupBy(entity, "race_date")
            .agg(F.countDistinct("race_id").alias("starts"),
                 F.min("race_id").alias("first_race_id"), F.max("race_id").alias("last_race_id"))
            .filter(F.col("starts") >= 2))


DISTANCE_APTITUDE_COLUMNS = [
    "distance_band", "band_starts", "band_avg_rank", "all_tracks_avg_rank", "diff_rank_band_vs_overall",
]


def distance_aptitude(runs: DataFrame, entity: str = "horse") -> DataFrame:
    """How a horse ran at the run's distance band before: earlier starts in the band, their mean
    finish, the mean finish of all earlier starts, and band minus overall (0.0 when either mean
    is missing). Runs without a distance have no band and NULL band figures.

    Both means come from the two-level earlier_totals, once keyed by horse and once by horse and
    band, so neither a busy horse nor a common band gathers in one task.
    """
    parts = {"n": F.count(F.lit(1)), "fsum": F.sum("finish"), "fcnt": F.count("finish")}
    df = runs.withColumn("distance_band", distance_band("distance"))
    helpers = [f"_{lvl}_{k}" for lvl in "sd" for k in parts]
    df = earlier_totals(df, [entity], parts)
    df = df.withColumn("all_tracks_avg_rank", F.when(combined("fcnt") > 0, combined("fsum") / combined("fcnt")))
    df = earlier_totals(df.drop(*helpers), [entity, "distance_band"], parts)
    known = F.col("distance_band").isNotNull()
    df = (df.withColumn("band_starts", F.when(known, combined("n")).cast("long"))
          .withColumn("band_avg_rank", F.when(known & (combined("fcnt") > 0), combined("fsum") / combined("fcnt"))))
    diff = F.coalesce(F.col("band_avg_rank") - F.col("all_tracks_avg_rank"), F.lit(0.0))
    return (df.withColumn("diff_rank_band_vs_overall", F.when(known, diff))
            .select(*runs.columns, *DISTANCE_APTITUDE_COLUMNS))


CLASS_TRANSITION_COLUMNS = ["race_class", "last_class", "class_level", "last_class_level", "class_change", "class_move"]


def class_transitions(history: DataFrame) -> DataFrame:
    """Each run's class against its previous start's: both levels, the change in levels and the
    move (up, same or down). A debut, or a class outside the known order, has no move."""
    change = class_level("race_class") - class_level("last_class")
    move = (F.when(change > 0, F.lit("up")).when(change == 0, F.lit("same"))
            .when(change < 0, F.lit("down")))
    return (history.withColumn("class_level", class_level("race_class"))
            .withColumn("last_class_level", class_level("last_class"))
            .withColumn("class_change", change).withColumn("class_move", move))


def pair_form(runs: DataFrame, entity: str = "horse", rider: str = "jockey") -> DataFrame:
    """Each run's earlier starts of the horse with the same rider, and their top-3 rate (NULL
    without any). A missing rider is a rider of its own."""
    named = F.coalesce(F.concat(F.lit("="), F.col(rider)), F.lit(""))
    parts = {"n": F.count(F.lit(1)), "top3": F.count_if(F.col("finish") <= 3)}
    df = earlier_totals(runs.withColumn("_rider", named), [entity, "_rider"], parts)
    return df.select(*runs.columns, combined("n").cast("long").alias("pair_rides"),
                     F.when(combined("n") > 0, combined("top3") / combined("n")).alias("pair_top_three_rate"))


def last_surface(runs: DataFrame, entity: str = "horse") -> DataFrame:
    """Each run's surface at the horse's latest earlier start; of several runs in that race, the
    smallest known one."""
    race = Window.partitionBy(entity, "race_date", "race_id")
    df = runs.withColumn("_surface", F.min("surface").over(race))
    latest = F.struct(F.col("race_date"), F.col("race_id"), F.col("_surface"))
    df = earlier_totals(df, [entity], {"prev": F.max(latest)})
    return df.select(*runs.columns, F.greatest("_s_prev", "_d_prev")["_surface"].alias("last_surface"))
