"""Jobs over the yearly result rows: cleaning, audits, history features and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.functions import age_category, log_odds, odds_sample_weight, scaled_weight, stringify_level
from furlong.models.ratings import strengths
from furlong.operators import cleaning, history, races, splits, summaries
from furlong.operators.races import race_metrics_at_k, summarize_race_metrics
from furlong.schema import CLEAN_RUN_COLUMNS, JUMP_SURFACE
from furlong.sources import tables
from furlong.sources.result_files import read_result_years
from furlong.sources.sinks import VersionedTable, add_years
from furlong.session import job_path, materialize

KEYS = ["race_id", "horse", "race_date"]


def clean(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_runs(tables.result_rows(spark, root))


def stored_runs(spark: SparkSession, root: str) -> DataFrame:
    """The clean runs, written once: history reads them for each of its levels, the raw rows only here."""
    return materialize(clean(spark, root), "history_runs")


def with_history(spark: SparkSession, root: str) -> DataFrame:
    return history.history_features(stored_runs(spark, root))


def result_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by each cleaning rule, per source-file year."""
    return cleaning.rule_audit(tables.result_rows(spark, root))


def duplicate_result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows arriving more than once, identical in every column."""
    return cleaning.duplicate_rows(tables.result_rows(spark, root))


def same_day_repeat_starts(spark: SparkSession, root: str) -> DataFrame:
    """Horses with clean runs in two or more races on one date."""
    return history.same_day_repeats(clean(spark, root))


def ingest(raw: DataFrame, out: str) -> DataFrame:
    """Validates and types raw rows, stores dropped ones with their reason by the year of their file,
    and adds the clean runs to the table by year: a rerun replaces only the years it holds, in both.
    Returns the whole table of clean runs."""
    dropped = cleaning.quarantine(raw).withColumn("year", F.substring("source_file", 1, 4).try_cast("int"))
    add_years(dropped, out + "/quarantine", ["race_id", "horse"])
    return add_years(cleaning.clean_runs(raw), out + "/runs", ["race_id", "horse"]).select(*CLEAN_RUN_COLUMNS)


def ingest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean runs table with this data folder's result rows, by default one that all its runs share."""
    return ingest(tables.result_rows(spark, root), out or job_path(spark, "clean_runs", root))


def ingest_year_files(spark: SparkSession, folder: str, years, out: str | None = None) -> DataFrame:
    """The clean runs table with a folder's yearly Shift-JIS files."""
    return ingest(read_result_years(spark, folder, years), out or job_path(spark, "clean_runs", folder))


def flat_race_files(spark: SparkSession, folder: str, years) -> DataFrame:
    """A folder's yearly files as one table of flat races, with every field's text as stored."""
    rows = read_result_years(spark, folder, years).filter(~F.col("surface").eqNullSafe(JUMP_SURFACE))
    return rows.withColumn("file_year", F.substring("source_file", 1, 4).cast("int")).drop("source_file")


def merge_batch_by_race(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Every batch run, plus existing runs whose race has no clean run in the batch.

    Keyed by race id, so applying the same batch again gives the same table.
    """
    return batch.unionByName(existing.join(batch.select("race_id").distinct(), "race_id", "left_anti"))


def merge_into(table: VersionedTable, batch: DataFrame) -> DataFrame:
    """Replaces the races of a batch of clean runs in the table, and returns the whole table.

    The merged table is written as a new version and the pointer swapped atomically, so a stop
    mid-merge leaves the old table."""
    table.commit(merge_batch_by_race(table.read(), batch))
    return table.read().select(*CLEAN_RUN_COLUMNS)


def merge_results_by_race(spark: SparkSession, root: str, batch_files=("2024.csv", "2025.csv"), out: str | None = None) -> DataFrame:
    """Upsert newly arrived result files into the clean runs table, replacing whole races.

    The table begins with the runs of all other files. By default all runs of this job over the
    same result rows share it."""
    raw = tables.result_rows(spark, root)
    in_batch = F.col("source_file").isin(list(batch_files))
    table = VersionedTable(spark, out or job_path(spark, "clean_runs_merged", f"{root} {tables.state(spark, root, 'result_rows')}"))
    if table.current_version() is None:
        table.commit(cleaning.clean_runs(raw.filter(~in_batch)))
    return merge_into(table, cleaning.clean_runs(raw.filter(in_batch)))


def previous_start_features(spark: SparkSession, root: str) -> DataFrame:
    """Each run's previous-start features."""
    return with_history(spark, root).select(*KEYS, *history.PREVIOUS_START_COLUMNS)


def field_size(spark: SparkSession, root: str) -> DataFrame:
    """Clean runs per race."""
    return races.field_size(clean(spark, root))


def distinct_field_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Field sizes of the ten smallest race ids."""
    return races.distinct_field_sizes(clean(spark, root))


def prior_form_averages(spark: SparkSession, root: str) -> DataFrame:
    """Mean finish of earlier starts, and the same with gaps filled by the column mean."""
    h = history.impute_form_averages(with_history(spark, root))
    return h.select(*KEYS, "all_tracks_avg_rank", "all_tracks_avg_rank_filled")


def bad_going_form(spark: SparkSession, root: str) -> DataFrame:
    """Bad-going experience and aptitude from earlier starts."""
    h = history.impute_form_averages(with_history(spark, root))
    return h.select(*KEYS, "is_bad_track", "bad_tracks_count", "has_bad_track_exp", "bad_tracks_avg_rank",
                    "all_tracks_avg_rank", "diff_rank_bad_vs_overall", "bad_tracks_avg_rank_filled")


def prior_best_final_3f(spark: SparkSession, root: str) -> DataFrame:
    """Fastest earlier closing time."""
    return with_history(spark, root).select(*KEYS, "best_final_3f")


def horse_start_number(spark: SparkSession, root: str) -> DataFrame:
    """Career start number of each run."""
    return with_history(spark, root).select(*KEYS, "start_no")


def bad_going_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Bad-going prior mean of the same horse on the same date."""
    return history.bad_going_lookup(with_history(spark, root)).select(*KEYS, "looked_up_bad_avg_rank")


def categorical_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready text levels of the categorical columns, with the age bucket."""
    r = clean(spark, root)
    cols = [stringify_level(c).alias(c) for c in ["going", "jockey", "race_class", "meeting", "surface"]]
    return r.select("race_id", "horse", *cols, stringify_level("distance").alias("distance"),
                    stringify_level("sex").alias("sex"), stringify_level(age_category("age")).alias("age_category"))


def label_and_split(spark: SparkSession, root: str, target: str = "top3", test_year: int = 2023) -> DataFrame:
    """Top-3 label and train/test split by year; later years are left out."""
    return splits.label_and_split(clean(spark, root), target, test_year).select("race_id", "horse", "year", "label", "split")


def log_odds_feature(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root).select("race_id", "horse", "odds", log_odds("odds").alias("log_odds"))


def scaled_weight_feature(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root).select("race_id", "horse", "weight_carried",
                                     scaled_weight("weight_carried").alias("scaled_weight"))


def odds_sample_weight_feature(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root).select("race_id", "horse", "odds", odds_sample_weight("odds").alias("sample_weight"))


def holdout_split(spark: SparkSession, root: str, test_year: int = 2023, seed: int = 42) -> DataFrame:
    train = clean(spark, root).filter(F.col("year") < test_year)
    return splits.holdout_set(train, seed).select("race_id", "horse", "set")


def assign_folds(spark: SparkSession, root: str, test_year: int = 2023, seed: int = 42) -> DataFrame:
    train = clean(spark, root).filter(F.col("year") < test_year)
    return splits.race_folds(train, 3, seed).select("race_id", "horse", "fold")


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    return summaries.feature_coverage(with_history(spark, root))


def finish_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.finish_value_counts(with_history(spark, root))


def horse_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.horse_career_summary(clean(spark, root))


def jockey_form_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.jockey_form_by_year(clean(spark, root))


def approx_distinct_horses_by_year(spark: SparkSession, root: str) -> DataFrame:
    return summaries.distinct_horses_by_year(clean(spark, root))


def final_3f_quantiles_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return summaries.final_3f_quantiles(clean(spark, root))


def approx_top_jockeys(spark: SparkSession, root: str) -> DataFrame:
    return summaries.heavy_jockeys(clean(spark, root))


def interval_category_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return summaries.interval_category_outcomes(with_history(spark, root))


def horse_distance_aptitude(spark: SparkSession, root: str) -> DataFrame:
    """Each run's distance band with the horse's earlier starts and mean finish in that band,
    against its mean finish over all earlier starts: a prior-start aptitude feature."""
    return history.distance_aptitude(stored_runs(spark, root)).select(
        *KEYS, "distance", *history.DISTANCE_APTITUDE_COLUMNS)


def class_transition_features(spark: SparkSession, root: str) -> DataFrame:
    """Each run's class move from the previous start (up, same, down) on the fixed class order."""
    return history.class_transitions(with_history(spark, root)).select(*KEYS, *history.CLASS_TRANSITION_COLUMNS)


def jockey_horse_pair_form(spark: SparkSession, root: str) -> DataFrame:
    """Earlier rides of the same jockey on the same horse, and how often they finished in the top 3."""
    return history.pair_form(stored_runs(spark, root)).select(*KEYS, "jockey", "pair_rides", "pair_top_three_rate")


def surface_switch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Whether a switch between turf and dirt costs top-3 finishes, against runs that stay on the surface."""
    return summaries.surface_switches(history.last_surface(stored_runs(spark, root)))


def jockey_track_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Whether riders do better at some venues: each jockey's top-3 rate per venue against their own overall rate."""
    return summaries.jockey_track_affinity(clean(spark, root))


def draw_bias_by_venue(spark: SparkSession, root: str) -> DataFrame:
    """Whether the draw favours some horse numbers at some courses: top-3 rate per draw band
    against the course and distance band's rate."""
    return summaries.draw_bias(clean(spark, root))


def class_moves(spark: SparkSession, root: str) -> DataFrame:
    return summaries.class_moves(with_history(spark, root))


def odds_favourite_race_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The market as a predictor: the three shortest-priced runners of each race against top-3 finishes."""
    r = clean(spark, root).withColumn("label", (F.col("finish") <= 3).cast("int"))
    per_race = race_metrics_at_k(r.withColumn("race_year", F.year("race_date")), ["race_id", "race_year"],
                                 [F.col("odds").asc_nulls_last(), F.col("horse_no").asc_nulls_last()])
    return summarize_race_metrics(per_race, ["race_year"]).withColumnRenamed("race_year", "year")


def horse_jockey_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Horses and jockeys rated together by who finished ahead of whom."""
    return strengths(clean(spark, root).select("race_id", "finish", "horse", "jockey"))
