"""Result rows as a stream: the clean runs table kept current, and each horse's current form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furlong.operators import cleaning
from furlong.schema import BAD_GOING, CLEAN_RUN_COLUMNS, RAW_RESULT_COLUMNS, RAW_RESULT_SCHEMA
from furlong.streaming.common import Changelog, distinct_rows, file_stream, run_available


def ingest_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each batch's clean runs to `out/runs` and its dropped rows, with reasons, to
    `out/quarantine`. Identical rows count once across batches: the stream's de-duplication
    state remembers every row seen, in the checkpoint."""
    raw = distinct_rows(file_stream(spark, source, RAW_RESULT_SCHEMA, files_per_batch).select(*RAW_RESULT_COLUMNS))
    runs = Changelog(spark, out + "/runs", [])
    quarantined = Changelog(spark, out + "/quarantine", [])

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs.write(cleaning.type_runs(batch.filter(cleaning.passes_rules())).select(*CLEAN_RUN_COLUMNS), batch_id)
        quarantined.write(cleaning.quarantine(batch), batch_id)

    run_available(raw, handle, out + "/_checkpoint")
    table = runs.all_rows()
    if table is None:
        return spark.createDataFrame([], cleaning.type_runs(spark.createDataFrame([], RAW_RESULT_SCHEMA)).schema)
    return table.select(*CLEAN_RUN_COLUMNS)


FORM_STATE = ["horse", "starts", "last", "best_final_3f", "finish_sum", "finish_n", "bad_going_starts"]


def form_partials(runs: DataFrame, bad=BAD_GOING) -> DataFrame:
    """Mergeable per-horse state: counts and sums add, the last run and best time take extremes."""
    return runs.groupBy("horse").agg(
        F.count(F.lit(1)).alias("starts"),
        F.max(F.struct(F.col("race_date"), F.col("race_id"), (-F.col("finish")).alias("nf"))).alias("last"),
        F.min("final_3f").alias("best_final_3f"),
        F.sum("finish").cast("long").alias("finish_sum"), F.count("finish").alias("finish_n"),
        F.count_if(F.col("going").isin(list(bad))).alias("bad_going_starts"))


def merge_form(state: DataFrame) -> DataFrame:
    return state.groupBy("horse").agg(
        F.sum("starts").alias("starts"), F.max("last").alias("last"), F.min("best_final_3f").alias("best_final_3f"),
        F.sum("finish_sum").alias("finish_sum"), F.sum("finish_n").alias("finish_n"),
        F.sum("bad_going_starts").alias("bad_going_starts"))


def form_view(state: DataFrame) -> DataFrame:
    return state.select(
        "horse", F.col("starts").cast("long").alias("starts"), F.col("last.race_date").alias("last_race_date"),
        F.col("last.race_id").alias("last_race_id"), (-F.col("last.nf")).cast("int").alias("last_finish"),
        "best_final_3f", (F.col("finish_sum") / F.col("finish_n")).alias("mean_finish"),
        F.col("bad_going_starts").cast("long").alias("bad_going_starts"))


def horse_form_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Upsert each touched horse's form into a state table as result rows arrive in any order.

    A batch merges its horses' partial state with their state from earlier batches and writes
    only those horses; repeated rows are dropped by the stream's de-duplication state first."""
    raw = distinct_rows(file_stream(spark, source, RAW_RESULT_SCHEMA, files_per_batch).select(*RAW_RESULT_COLUMNS))
    state = Changelog(spark, out + "/form", ["horse"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = form_partials(cleaning.type_runs(batch.filter(cleaning.passes_rules())))
        old = state.current(before=batch_id)
        if old is not None:
            old = old.join(fresh.select("horse"), "horse", "left_semi").select(*FORM_STATE)
            fresh = merge_form(fresh.select(*FORM_STATE).unionByName(old))
        state.write(fresh.select(*FORM_STATE), batch_id)

    run_available(raw, handle, out + "/_checkpoint")
    cur = state.current()
    if cur is None:
        empty = spark.createDataFrame([], RAW_RESULT_SCHEMA)
        return form_view(form_partials(cleaning.type_runs(empty)))
    return form_view(cur)
