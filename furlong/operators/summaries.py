"""Aggregate reports over clean runs and their history features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import distance_band, draw_band, trimmed_int
from furlong.schema import BAD_GOING


def top_three_rate():
    return F.avg(F.when(F.col("finish") <= 3, 1.0).otherwise(0.0))


def horse_career_summary(runs: DataFrame) -> DataFrame:
    """Starts, wins, top-3 finishes, first and last dates, best and mean finish per horse."""
    return runs.groupBy("horse").agg(
        F.count(F.lit(1)).alias("starts"),
        F.count_if(F.col("finish") == 1).alias("wins"),
        F.count_if(F.col("finish") <= 3).alias("top3"),
        F.min("race_date").alias("first_date"), F.max("race_date").alias("last_date"),
        F.min("finish").alias("best_finish"), F.avg("finish").alias("mean_finish"))


def jockey_form_by_year(runs: DataFrame) -> DataFrame:
    """Rides, wins and top-3 finishes per jockey and year; NULL jockey is its own group."""
    return (runs.groupBy("jockey", "year").agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("finish") == 1).alias("wins"),
        F.count_if(F.col("finish") <= 3).alias("top3"))
        .withColumn("top_three_rate", F.col("top3") / F.col("rides")))


def distinct_horses_by_year(runs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact runs and a HyperLogLog++ estimate of distinct horses per year.

    rsd 0.005 gives a relative standard error of about 0.4%, so estimates stay well inside 2%.
    """
    return runs.groupBy("year").agg(
        F.count(F.lit(1)).alias("runs"),
        F.approx_count_distinct("horse", rsd).cast("double").alias("horses_estimate"))


def final_3f_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile closing times per surface and distance.

    percentile_approx returns values of the group with rank error at most times / accuracy.
    """
    q = F.percentile_approx("final_3f", [0.1, 0.5, 0.9], accuracy)
    return (runs.filter(F.col("final_3f").isNotNull())
            .groupBy("surface", "distance")
            .agg(F.count(F.lit(1)).alias("times"), q.alias("_q"))
            .select("surface", "distance", "times", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def heavy_jockeys(runs: DataFrame, share: float = 0.0175) -> DataFrame:
    """Jockeys riding at least `share` of all runs, with their ride counts.

    The counts come from one partial aggregate, exact and skew-safe (a jockey riding a tenth of
    all runs is combined map-side); the total is a one-row aggregate broadcast back.
    """
    total = runs.agg(F.count(F.lit(1)).alias("_n"))
    counts = runs.groupBy("jockey").agg(F.count(F.lit(1)).alias("rides"))
    return (counts.crossJoin(F.broadcast(total)).filter(F.col("rides") >= F.lit(share) * F.col("_n"))
            .select("jockey", F.col("rides").cast("double").alias("rides_estimate")))


def interval_category_outcomes(history: DataFrame) -> DataFrame:
    """Runs, top-3 rate and mean finish per rest-gap bucket."""
    return history.groupBy("interval_category").agg(
        F.count(F.lit(1)).alias("runs"), top_three_rate().alias("top_three_rate"),
        F.avg("finish").alias("mean_finish"))


def class_moves(history: DataFrame) -> DataFrame:
    """Runs and top-3 rate per (previous class, current class) over runs with an earlier start."""
    return (history.filter(F.col("has_prev_race_data") == 1)
            .groupBy("last_class", "race_class")
            .agg(F.count(F.lit(1)).alias("runs"), top_three_rate().alias("top_three_rate")))


def finish_value_counts(history: DataFrame, top: int = 10) -> DataFrame:
    """The most frequent finishes, and every previous finish (NULL for a debut) with counts."""
    finish = (history.groupBy(F.col("finish").alias("value")).agg(F.count(F.lit(1)).alias("runs"))
              .orderBy(F.col("runs").desc(), F.col("value").asc()).limit(top)
              .select(F.lit("finish").alias("column_name"), "value", "runs"))
    last = (history.groupBy(F.col("last_finish_order").alias("value")).agg(F.count(F.lit(1)).alias("runs"))
            .select(F.lit("last_finish_order").alias("column_name"), "value", "runs"))
    return finish.unionByName(last)


def feature_coverage(history: DataFrame, column: str = "best_final_3f") -> DataFrame:
    """Runs, runs with a value, their share and the value's minimum, mean and maximum."""
    c = F.col(column)
    out = history.agg(F.count(F.lit(1)).alias("runs"), F.count(c).alias("covered"),
                      F.min(c).alias(f"min_{column}"), F.avg(c).alias(f"mean_{column}"),
                      F.max(c).alias(f"max_{column}"))
    pct = F.when(F.col("runs") > 0, 100.0 * F.col("covered") / F.col("runs"))
    return out.select("runs", "covered", pct.alias("pct_covered"), f"min_{column}", f"mean_{column}", f"max_{column}")


def bad_going_starts(bad=BAD_GOING):
    return F.count_if(F.col("going").isin(list(bad)))


def horse_name_map(raw: DataFrame) -> DataFrame:
    """Distinct (race id, horse number, horse) over all raw rows with a numeric race id and number."""
    return (raw.select(F.trim("race_id").try_cast("long").alias("race_id"),
                       trimmed_int("horse_no").alias("horse_no"), "horse")
            .filter(F.col("race_id").isNotNull() & F.col("horse_no").isNotNull())
            .groupBy("race_id", "horse_no").agg(F.min("horse").alias("result_horse")))


def horse_name_lookup(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """Each scored runner's horse name by race id and horse number, and whether it agrees."""
    names = horse_name_map(raw)
    out = scores.select("method", "race_id", "horse_no", "horse").join(names, ["race_id", "horse_no"], "left")
    agrees = F.when(F.col("result_horse").isNotNull(), F.col("result_horse") == F.col("horse"))
    return out.select("method", "race_id", "horse_no", "result_horse", agrees.alias("agrees"))


def venue_of(race_id: str = "race_id"):
    """The venue code: digits 5-8 of the 14-digit race id (year, venue, meeting, day, race)."""
    return (F.col(race_id) / F.lit(10 ** 6)).cast("long") % F.lit(10 ** 4)


def jockey_track_affinity(runs: DataFrame, min_rides: int = 1) -> DataFrame:
    """Per jockey and venue: rides, top-3 finishes and rate, the jockey's rate at all venues and
    the lift (venue rate minus overall rate), for pairs with at least `min_rides` rides.

    Counts are a partial aggregate per (jockey, venue), so the jockey who rides in almost every
    race is combined map-side; the overall rate is a window over that small table (a jockey has
    one row per venue), so the runs are read once.
    """
    pairs = runs.groupBy("jockey", venue_of().alias("venue")).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("finish") <= 3).alias("top3"))
    jockey = Window.partitionBy("jockey")
    overall = F.sum("top3").over(jockey) / F.sum("rides").over(jockey)
    rate = F.col("top3") / F.col("rides")
    return (pairs.withColumn("overall_rate", overall).filter(F.col("rides") >= min_rides)
            .select("jockey", F.col("venue").cast("int").alias("venue"), "rides", "top3",
                    rate.alias("top_three_rate"), "overall_rate", (rate - F.col("overall_rate")).alias("lift")))


def draw_bias(runs: DataFrame) -> DataFrame:
    """Per venue, surface, distance band and draw band: runners, top-3 finishes and rate, the
    rate of all runners on that course and distance band, and the lift of the draw band.

    Counts are a partial aggregate; the course totals are a window over that small table (a
    course has at most three draw bands), so the runs are read and shuffled once.
    """
    course = ["venue", "surface", "distance_band"]
    cells = runs.groupBy(venue_of().cast("int").alias("venue"), "surface",
                         distance_band("distance").alias("distance_band"), draw_band("horse_no").alias("draw_band")).agg(
        F.count(F.lit(1)).alias("runners"), F.count_if(F.col("finish") <= 3).alias("top3"))
    w = Window.partitionBy(*course)
    course_rate = F.sum("top3").over(w) / F.sum("runners").over(w)
    rate = F.col("top3") / F.col("runners")
    return cells.select(*course, "draw_band", "runners", "top3", rate.alias("top_three_rate"),
                        course_rate.alias("course_rate"), (rate - course_rate).alias("lift"))


def surface_switches(runs: DataFrame) -> DataFrame:
    """Top-3 rate per (last_surface, surface) of turf and dirt runs, against the runs that stay on
    the same surface. The result has at most four rows."""
    known = ["芝", "ダ"]
    moves = (runs.filter(F.col("surface").isin(known) & F.col("last_surface").isin(known))
             .groupBy("last_surface", "surface")
             .agg(F.count("*").alias("runs"), F.avg((F.col("finish") <= 3).cast("double")).alias("top_three_rate")))
    stay = (moves.filter(F.col("last_surface") == F.col("surface"))
            .select("surface", F.col("top_three_rate").alias("same_surface_rate")))
    return (moves.join(stay, "surface", "left")
            .withColumn("difference", F.col("top_three_rate") - F.col("same_surface_rate"))
            .select("last_surface", "surface", "runs", "top_three_rate", "same_surface_rate", "difference"))
