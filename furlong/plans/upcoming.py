"""Scores for races that haven't been run, from what was known on a given day."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.functions import finish_label, parse_race_date, rest_interval_category
from furlong.models.boosting import BASE, MODEL_INPUTS, BoostParams, encode, fit, positive_probability
from furlong.models.features import model_columns
from furlong.models.trees import contributions, load_ensemble
from furlong.operators import cleaning, history
from furlong.operators.splits import run_hash
from furlong.schema import CLEAN_RUN_COLUMNS, FEATURES, JUMP_SURFACE, RAW_RESULT_COLUMNS
from furlong.session import materialize
from furlong.sources import tables

#: What a race card doesn't say yet.
UNKNOWN = ["finish", "odds", "final_3f"]


def race_cards(raw: DataFrame, as_of: str) -> DataFrame:
    """Typed runners of flat races after a day, without results or odds; identical ones count once."""
    later = raw.select(*RAW_RESULT_COLUMNS).filter(~F.col("surface").eqNullSafe(JUMP_SURFACE) & (parse_race_date("race_date") > F.lit(as_of).cast("date")))
    blank = later.withColumns({c: F.lit(None).cast("string") for c in UNKNOWN})
    return cleaning.type_runs(blank.dropDuplicates()).select(*CLEAN_RUN_COLUMNS)


def card_history(known: DataFrame, cards: DataFrame, as_of: str) -> DataFrame:
    """Each card's prior-start features, from known runs only.

    All cards stand in one race on the day after `as_of` while form is gathered, so that none
    counts as another's earlier start; the rest gap is then taken from the card's own date.
    """
    own = F.struct("race_id", "race_date")
    placed = cards.withColumn("_own", own).withColumns(
        {"race_id": F.lit(0).cast("long"), "race_date": F.date_add(F.lit(as_of).cast("date"), 1)})
    runs = known.withColumn("_own", F.when(F.lit(False), own)).unionByName(placed)
    gap = F.datediff("race_date", "last_race_date")
    return (history.history_features(runs).filter("_own is not null")
            .withColumns({"race_id": F.col("_own.race_id"), "race_date": F.col("_own.race_date")}).drop("_own")
            .withColumn("days_since_last_race", gap).withColumn("interval_category", rest_interval_category(gap)))


def _trained_and_cards(spark: SparkSession, root: str, as_of: str, params: BoostParams) -> tuple[GBTClassificationModel, str, DataFrame]:
    """The classifier of the runs up to a day, where it is stored, and the encoded cards of later races."""
    raw = tables.result_rows(spark, root)
    known = materialize(cleaning.clean_runs(raw.filter(parse_race_date("race_date") <= F.lit(as_of).cast("date"))).withColumn("_rh", run_hash()), "known_runs")
    cards = race_cards(raw, as_of).withColumn("_rh", run_hash())
    past = model_columns(history.history_features(known)).withColumn("label", finish_label("finish", "top3")).withColumn("split", F.lit("train"))
    ahead = model_columns(card_history(known, cards, as_of), "start_no", "last_race_date").withColumn("split", F.lit("test"))
    table = materialize(encode(materialize(past.unionByName(ahead, allowMissingColumns=True), "card_features")), "encoded_cards")
    return *fit(table.filter("split = 'train'"), params, tag="known"), table.filter("split = 'test'")


def predict_upcoming_races(spark: SparkSession, root: str, as_of: str = "2023-12-31", params: BoostParams = BASE) -> DataFrame:
    """Runners of later races ranked by their chance of a top-3 finish, with a model and form of runs up to `as_of`."""
    model, _, cards = _trained_and_cards(spark, root, as_of, params)
    order = Window.partitionBy("race_id").orderBy(F.col("p").desc(), F.col("horse_no").asc_nulls_last())
    return positive_probability(model, cards).select(
        "race_id", "horse", "horse_no", "race_date", (F.col("start_no") - 1).alias("earlier_starts"), "last_race_date", "p",
        F.row_number().over(order).cast("int").alias("card_rank"))


def explain_upcoming_races(spark: SparkSession, root: str, as_of: str = "2023-12-31", params: BoostParams = BASE) -> DataFrame:
    """What puts each runner of later races ahead of its field: every feature's part in the
    prediction's log-odds, the mean of that part over the race, and the difference."""
    model, path, cards = _trained_and_cards(spark, root, as_of, params)
    trees = spark.sparkContext.broadcast(load_ensemble(spark, path, model.treeWeights, len(MODEL_INPUTS)))
    parts = materialize(contributions(cards, trees, MODEL_INPUTS, FEATURES, ["race_id", "horse", "horse_no"]), "card_contributions")
    means = parts.groupBy(F.col("race_id").alias("race"), F.col("feature").alias("of")).agg(F.avg("contribution").alias("field_mean"))
    return parts.join(means, F.col("race_id").eqNullSafe(F.col("race")) & (F.col("feature") == F.col("of"))).select(
        "race_id", "horse", "horse_no", "p", "feature", "contribution", "base_value", "field_mean", (F.col("contribution") - F.col("field_mean")).alias("advantage"))
