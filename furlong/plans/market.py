"""Jobs that ask whether a gap between two ways of scoring runners is real."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import race_id_long, trimmed_double
from furlong.operators import races
from furlong.plans.evaluation import labelled
from furlong.session import materialize
from furlong.sources import tables

#: A method's chance this much above or below the market's is another view.
VIEW = 0.1
#: Differences of a race's metric up to this count as none.
EQUAL = 1e-9


def compare_scoring_methods(spark: SparkSession, root: str) -> DataFrame:
    """Each pair of methods' mean race metrics at 3 over the races that both scored, with the
    difference's standard error and 95% interval: an interval around 0 may be chance."""
    per_race = races.race_metrics_at_k(labelled(spark, root), ["method", "race_id"], races.score_order())
    values = {"precision_at_3": F.col("hits") / 3, "hit_rate_at_3": (F.col("hits") > 0).cast("double"),
              "ndcg_at_3": F.when(F.col("positives") > 0, F.col("dcg") / F.col("ideal_dcg")).otherwise(0.0)}
    metric = F.explode(F.array(*[F.struct(F.lit(name).alias("metric"), v.cast("double").alias("value")) for name, v in values.items()]))
    long = materialize(per_race.select("method", "race_id", metric.alias("m")).select("method", "race_id", "m.*"), "race_values")
    a, b = (long.select(F.col("method").alias(f"method_{x}"), "race_id", "metric", F.col("value").alias(x)) for x in "ab")
    gap = F.col("a") - F.col("b")
    pairs = a.join(b, ["race_id", "metric"]).filter("method_a < method_b").groupBy("method_a", "method_b", "metric").agg(
        F.count("*").alias("races"), F.avg("a").alias("mean_a"), F.avg("b").alias("mean_b"), F.count_if(gap > EQUAL).alias("a_better"),
        F.count_if(gap < -EQUAL).alias("b_better"), (F.stddev_samp(gap) / F.sqrt(F.count("*"))).alias("standard_error"))
    mean = F.col("mean_a") - F.col("mean_b")
    return pairs.withColumn("low", mean - 1.96 * F.col("standard_error")).withColumn("high", mean + 1.96 * F.col("standard_error"))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed once, however often it occurs."""
    return F.transform(F.array(value), then)[0]


def _added(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def first_three_chances(weights: Column) -> Column:
    """Each horse's chance to be among the first three, drawn one by one in proportion to the weights left.

    `weights` is an array with one positive number per horse of a race. The chance to come third
    sums over all pairs that may come before: the sum over all pairs of the race, less those that
    the horse itself is part of. So the work per race grows with the square of its horses.
    """
    def chances(w: Column, total: Column) -> Column:
        # The chance of x and then y, over what is left after both: times a third horse's weight, that of all three in this order.
        before = lambda x, y: x * y / (total * (total - x) * (total - x - y))
        others = lambda i, f: _added(F.transform(w, lambda y, j: F.when(i != j, f(y)).otherwise(0.0)))
        horses = F.transform(w, lambda x, i: F.struct(
            x.alias("x"), (x / (total * (total - x))).alias("first"), others(i, lambda y: before(x, y)).alias("leads"),
            others(i, lambda y: before(y, x)).alias("follows")))
        return _let(horses, lambda all_: _let(
            1 / total + _added(F.transform(all_, lambda h: h["first"] + h["leads"])),
            lambda whole: F.transform(all_, lambda h: h["x"] * (whole - h["first"] - h["leads"] - h["follows"]))))

    return _let(weights, lambda w: F.when(F.size(w) <= 3, F.transform(w, lambda x: F.lit(1.0))).otherwise(_let(_added(w), lambda total: chances(w, total))))


def market_chances(raw: DataFrame) -> DataFrame:
    """Each horse's chance of a top-3 finish as its race's odds imply it, from its lowest odds above 0."""
    odds = raw.select(race_id_long("race_id").alias("race_id"), "horse", trimmed_double("odds").alias("odds")).filter(
        (F.col("odds") > 0) & (F.col("odds") < float("inf")) & F.col("race_id").isNotNull())
    horses = odds.groupBy("race_id", "horse").agg(F.min("odds").alias("odds"))
    # A race's horses, a few dozen at most.
    field = horses.groupBy("race_id").agg(F.sort_array(F.collect_list(F.struct("horse", "odds"))).alias("field"))
    chances = first_three_chances(F.transform("field", lambda h: 1 / h["odds"]))
    return field.select("race_id", F.explode(F.arrays_zip(F.col("field.horse").alias("horse"), chances.alias("market_p"))).alias("h")).select(
        "race_id", "h.horse", "h.market_p")


def model_versus_market(spark: SparkSession, root: str) -> DataFrame:
    """Where a method's chance of a top-3 finish differs from the market's: which was nearer the truth."""
    scored = labelled(spark, root).join(market_chances(tables.result_rows(spark, root)), ["race_id", "horse"])
    view = F.when(F.col("score") > F.col("market_p") + VIEW, "higher").when(F.col("score") < F.col("market_p") - VIEW, "lower").otherwise("similar")
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("label"), F.lit(2.0)))
    return scored.groupBy("method", view.alias("view")).agg(
        F.count("*").alias("runners"), F.avg("score").alias("mean_score"), F.avg("market_p").alias("mean_market_p"), F.avg("label").alias("top_three_rate"),
        error("score").alias("score_error"), error("market_p").alias("market_error"))
