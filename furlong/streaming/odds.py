"""Win-odds captures as a stream: each runner's latest odds, and lateness behind a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furlong.operators import odds as od
from furlong.streaming.common import Changelog, file_stream, run_available

LATEST_STATE = ["race_id", "horse_no", "latest", "captures_seen"]


def latest_partials(entries: DataFrame) -> DataFrame:
    """Per runner: the latest entry (captured, then received, then larger odds) and the captures seen.
    Both parts are idempotent, so a repeated delivery changes nothing."""
    return entries.groupBy("race_id", "horse_no").agg(
        F.max(F.struct("captured_at", "received_at", "win_odds")).alias("latest"),
        F.array_sort(F.collect_set("captured_at")).alias("captures_seen"))


def odds_latest_stream(spark: SparkSession, source: str, out: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Upsert each runner's latest odds and capture set into a state table as captures arrive."""
    stream = file_stream(spark, source, schema, files_per_batch)
    state = Changelog(spark, out + "/latest", ["race_id", "horse_no"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = latest_partials(od.capture_entries(batch))
        old = state.current(before=batch_id)
        if old is not None:
            old = old.join(fresh.select("race_id", "horse_no"), ["race_id", "horse_no"], "left_semi").select(*LATEST_STATE)
            fresh = (fresh.unionByName(old).groupBy("race_id", "horse_no")
                     .agg(F.max("latest").alias("latest"),
                          F.array_sort(F.array_distinct(F.flatten(F.collect_list("captures_seen")))).alias("captures_seen")))
        state.write(fresh.select(*LATEST_STATE), batch_id)

    run_available(stream, handle, out + "/_checkpoint")
    cur = state.current()
    return cur.select("race_id", "horse_no", F.col("latest.captured_at").alias("captured_at"),
                      F.col("latest.win_odds").alias("win_odds"), F.size("captures_seen").cast("long").alias("captures"))


BOARD = ["method", "race_id", "horse_no"]


def race_board(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Scored runners beside their current odds, ranked within their race by either.

    Runners without odds are scratched: they stay, without ranks, so that the others move up."""
    order = lambda *by: F.row_number().over(Window.partitionBy("method", "race_id").orderBy(*by, "horse_no")).cast("int")
    rows = scores.select(*BOARD, "horse", "score").join(current.select("race_id", "horse_no", "win_odds"), ["race_id", "horse_no"])
    ranked = rows.filter("win_odds is not null").withColumns({"model_rank": order(F.desc("score")), "market_rank": order("win_odds")})
    return ranked.unionByName(rows.filter("win_odds is null"), allowMissingColumns=True).select(*BOARD, "horse", "score", "win_odds", "model_rank", "market_rank")


def race_board_stream(spark: SparkSession, source: str, out: str, schema, scores: DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """Keep each race's board up to date as captures arrive: a batch ranks only the races it holds."""
    odds, board = Changelog(spark, out + "/odds", ["race_id", "horse_no"]), Changelog(spark, out + "/board", BOARD)

    def handle(batch: DataFrame, batch_id: int) -> None:
        entries = od.capture_entries(batch).select("race_id", "horse_no", F.struct("captured_at", "received_at", "win_odds").alias("latest"))
        touched = entries.select("race_id").distinct()
        old = odds.current(before=batch_id)
        if old is not None:
            entries = entries.unionByName(old.join(touched, "race_id", "left_semi"))
        odds.write(entries.groupBy("race_id", "horse_no").agg(F.max("latest").alias("latest")), batch_id)
        current = odds.batch(batch_id).select("race_id", "horse_no", F.col("latest.win_odds").alias("win_odds"))
        board.write(race_board(scores, current), batch_id)

    run_available(file_stream(spark, source, schema, files_per_batch), handle, out + "/_checkpoint")
    held = board.current()
    if held is None:
        held = race_board(scores, spark.createDataFrame([], "race_id long, horse_no int, win_odds double"))
    return held.filter("win_odds is not null")


def late_odds_stream(spark: SparkSession, source: str, out: str, schema, delay_seconds: int = 3600,
                     files_per_batch: int | None = None) -> DataFrame:
    """Count, per capture day, the rows arriving behind a one-hour watermark on captured_at.

    Spark's own watermark drops late rows from stateful operators, so the stream only gathers each
    capture's two times and a hash of the whole row. Lateness is measured over all captures
    gathered so far, by their arrival times: neither the order of files nor how they fall into
    batches matters. Identical repeated deliveries count once."""
    # Watermarks need TIMESTAMP; captured_at has no zone, so it is read as UTC event time.
    stream = (file_stream(spark, source, schema, files_per_batch)
              .withColumn("_event_time", F.col("captured_at").cast("timestamp"))
              .withWatermark("_event_time", f"{delay_seconds} seconds"))
    captures = Changelog(spark, out + "/captures", [])
    columns = ["captured_at", "received_at", F.xxhash64(*schema.names).alias("row")]
    run_available(stream, lambda batch, batch_id: captures.write(batch.select(*columns), batch_id), out + "/_checkpoint")
    gathered = captures.all_rows()
    if gathered is None:
        gathered = spark.createDataFrame([], schema).select(*columns)
    return od.late_report(od.late_captures(gathered.select("captured_at", "received_at", "row"), delay_seconds))
