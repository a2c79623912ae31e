"""Win-odds captures: one row per runner and capture, favourites, drift and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import ascii_digits, race_id_long, trimmed_double
from furlong.session import large


def capture_entries(snapshots: DataFrame) -> DataFrame:
    """Each capture's odds entries as rows; entries without a horse number are dropped."""
    return (snapshots.select(race_id_long("race_id").alias("race_id"), "captured_at", "received_at",
                             F.explode("odds").alias("e"))
            .select("race_id", "captured_at", "received_at", F.col("e.horse_no").alias("horse_no"),
                    F.col("e.win_odds").alias("win_odds"))
            .filter(F.col("horse_no").isNotNull()))


def resolve_runner_odds(entries: DataFrame) -> DataFrame:
    """One entry per race, capture and runner: repeats once, and among differing deliveries the
    latest received_at wins, then the larger odds. A partial aggregate, so repeats combine map-side."""
    best = entries.groupBy("race_id", "captured_at", "horse_no").agg(
        F.max(F.struct("received_at", "win_odds")).alias("_b"))
    return best.select("race_id", "captured_at", "horse_no", F.col("_b.received_at").alias("received_at"),
                       F.col("_b.win_odds").alias("win_odds"))


def resolve_captures(snapshots: DataFrame) -> DataFrame:
    """One delivery per (race, capture): among differing deliveries the latest received_at wins."""
    rid = race_id_long("race_id")
    best = (snapshots.withColumn("race_id", rid).groupBy("race_id", "captured_at")
            .agg(F.max(F.struct("received_at", F.col("odds"))).alias("_b")))
    return best.select("race_id", "captured_at", F.col("_b.received_at").alias("received_at"),
                       F.col("_b.odds").alias("odds"))


def latest_runner_odds(entries: DataFrame) -> DataFrame:
    """Per runner: odds of the latest capture (ties: latest received, then larger odds) and captures seen."""
    return (entries.groupBy("race_id", "horse_no").agg(
        F.max(F.struct("captured_at", "received_at", "win_odds")).alias("_l"),
        F.countDistinct("captured_at").alias("captures"))
        .select("race_id", "horse_no", F.col("_l.captured_at").alias("captured_at"),
                F.col("_l.win_odds").alias("win_odds"), "captures"))


def favourite_changes(snapshots: DataFrame) -> DataFrame:
    """Per race: captures with a favourite, the first and last favourite and how often it changed.

    A capture's favourite is its lowest non-NULL odds, ties to the smaller horse number.
    """
    caps = resolve_captures(snapshots)
    fav = F.aggregate(
        F.filter("odds", lambda e: e["win_odds"].isNotNull() & e["horse_no"].isNotNull()),
        F.lit(None).cast("struct<win_odds:double,horse_no:int>"),
        lambda acc, e: F.when(acc.isNull() | (e["win_odds"] < acc["win_odds"]) |
                              ((e["win_odds"] == acc["win_odds"]) & (e["horse_no"] < acc["horse_no"])),
                              F.struct(e["win_odds"].alias("win_odds"), e["horse_no"].alias("horse_no")))
        .otherwise(acc))
    caps = (caps.withColumn("favourite", fav["horse_no"]).filter(F.col("favourite").isNotNull())
            .withColumn("_day", F.to_date("captured_at")))
    # Two levels, so no race lands whole in one task: changes between consecutive captures of a
    # day come from a window over (race, day); each day's first favourite is then compared with
    # the previous day's last one over a table with one row per race and day.
    in_day = Window.partitionBy("race_id", "_day").orderBy("captured_at")
    prev = F.lag("favourite").over(in_day)
    changed = (prev.isNotNull() & (prev != F.col("favourite"))).cast("int")
    days = caps.withColumn("_chg", changed).groupBy("race_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_chg").alias("_c"),
        F.min(F.struct("captured_at", "favourite"))["favourite"].alias("_first"),
        F.max(F.struct("captured_at", "favourite"))["favourite"].alias("_last"))
    across = Window.partitionBy("race_id").orderBy("_day")
    before = F.lag("_last").over(across)
    days = days.withColumn("_c", F.col("_c") + (before.isNotNull() & (before != F.col("_first"))).cast("int"))
    return days.groupBy("race_id").agg(
        F.sum("_n").alias("captures"),
        F.min(F.struct("_day", "_first"))["_first"].alias("first_favourite"),
        F.max(F.struct("_day", "_last"))["_last"].alias("last_favourite"),
        F.sum("_c").cast("long").alias("changes"))


def odds_drift(snapshots: DataFrame) -> DataFrame:
    """Per runner: first and last non-NULL captured odds, their ratio and captures with odds."""
    caps = resolve_captures(snapshots)
    entries = (caps.select("race_id", "captured_at", F.explode("odds").alias("e"))
               .select("race_id", "captured_at", F.col("e.horse_no").alias("horse_no"), F.col("e.win_odds").alias("win_odds"))
               .filter(F.col("horse_no").isNotNull() & F.col("win_odds").isNotNull()))
    out = entries.groupBy("race_id", "horse_no").agg(
        F.min(F.struct("captured_at", "win_odds"))["win_odds"].alias("first_odds"),
        F.max(F.struct("captured_at", "win_odds"))["win_odds"].alias("last_odds"),
        F.countDistinct("captured_at").alias("captures"))
    return out.select("race_id", "horse_no", "first_odds", "last_odds",
                      (F.col("last_odds") / F.col("first_odds")).alias("drift_ratio"), "captures")


def late_captures(snapshots: DataFrame, delay_seconds: int = 3600) -> DataFrame:
    """Flags rows whose captured_at is more than `delay_seconds` before the greatest captured_at of
    rows received strictly earlier: the rows a one-hour event-time watermark would be behind.

    The running maximum is taken over arrival times, not rows, so a bulk delivery is combined
    map-side. It has three levels: within a second, over the seconds of an hour, and over hours.
    """
    micros = lambda column: F.unix_micros(F.col(column).cast("timestamp"))

    def earlier(order: str, *within: str):
        return F.max("_at").over(Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    moments = (snapshots.groupBy(micros("received_at").alias("_r")).agg(F.max(micros("captured_at")).alias("_at"))
               .withColumn("_second", F.floor(F.col("_r") / 1_000_000)).withColumn("_hour", F.floor(F.col("_second") / 3600)))
    seconds = moments.groupBy("_hour", "_second").agg(F.max("_at").alias("_at"))
    # The window over hours has no partitions; it sees under 9,000 rows a year, whatever arrives.
    hours = seconds.groupBy("_hour").agg(F.max("_at").alias("_at"))
    seen = (moments.withColumn("_a", earlier("_r", "_second"))
            .join(seconds.select("_second", earlier("_second", "_hour").alias("_b")), "_second")
            .join(hours.select("_hour", earlier("_hour").alias("_c")), "_hour")
            .select("_r", F.greatest("_a", "_b", "_c").alias("_seen")))
    late = micros("captured_at") < F.col("_seen") - delay_seconds * 1_000_000
    return (snapshots.dropDuplicates().withColumn("_r", micros("received_at")).join(seen, "_r", "left")
            .withColumn("is_late", F.coalesce(late, F.lit(False))).drop("_r", "_seen"))


def late_report(flagged: DataFrame) -> DataFrame:
    """Per capture day: distinct rows, late rows and the largest arrival delay in whole seconds."""
    delay = F.unix_timestamp(F.col("received_at").cast("timestamp")) - F.unix_timestamp(F.col("captured_at").cast("timestamp"))
    return flagged.groupBy(F.to_date("captured_at").alias("capture_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_late").alias("late_rows"),
        F.max(delay).cast("long").alias("max_delay_seconds"))


# Drift bands of last / first captured odds: shortened below 0.9, steady to 1.1, drifted above.
DRIFT_BANDS = [(0.9, "shortened"), (1.1, "steady")]
DRIFT_TOP_LABEL = "drifted"


def drift_band(ratio: str = "drift_ratio"):
    band = F.when(F.col(ratio) < DRIFT_BANDS[0][0], DRIFT_BANDS[0][1])
    for edge, label in DRIFT_BANDS[1:]:
        band = band.when(F.col(ratio) <= edge, label)
    return band.when(F.col(ratio).isNotNull(), DRIFT_TOP_LABEL)


def drift_vs_result(drift: DataFrame, runs: DataFrame) -> DataFrame:
    """Per drift band: runners that finished, top-3 finishes, the top-3 rate and the mean ratio.

    Runners are matched by (race id, horse number); both sides are one row per runner, so the
    join is a plain shuffle join with keys no larger than a race's field.
    """
    finished = runs.select("race_id", "horse_no", "finish").filter(F.col("horse_no").isNotNull())
    joined = drift.join(large(finished), ["race_id", "horse_no"])
    return (joined.groupBy(drift_band().alias("band")).agg(
        F.count(F.lit(1)).alias("runners"), F.count_if(F.col("finish") <= 3).alias("top3"),
        F.avg("drift_ratio").alias("mean_drift_ratio"))
        .withColumn("top_three_rate", F.col("top3") / F.col("runners"))
        .select("band", "runners", "top3", "top_three_rate", "mean_drift_ratio"))


def betting_returns(scores: DataFrame, raw: DataFrame) -> DataFrame:
    """What a unit on each method's top runner of every race would have returned, beside `favourite`,
    which backs the lowest odds. Runners without positive odds can't be backed; ties go to the
    smaller horse number.

    Picks are partial aggregates, so a method or race with many rows doesn't gather in one task.
    """
    odds = trimmed_double("odds")
    outcome = (raw.select(race_id_long("race_id").alias("race_id"), "horse", F.when(odds > 0, odds).alias("odds"),
                          (ascii_digits("finish") == "1").alias("won"))
               .groupBy("race_id", "horse").agg(F.min("odds").alias("odds"), F.coalesce(F.max("won"), F.lit(False)).alias("won")))
    backable = scores.join(large(outcome.filter("odds is not null")), ["race_id", "horse"])

    def picks(first: list, *keys) -> DataFrame:
        order = F.struct(*first, F.col("horse_no").isNull().alias("unnumbered"), "horse_no", "horse", "odds", "won")
        return backable.groupBy(*keys, "race_id").agg(F.min(order).alias("pick"))

    top = picks([F.col("score").isNull().alias("unscored"), (-F.col("score")).alias("by")], "method").select("method", "pick.odds", "pick.won")
    favourite = picks([F.col("odds").alias("by")]).select(F.lit("favourite").alias("method"), "pick.odds", "pick.won")
    returned = F.sum(F.when(F.col("won"), F.col("odds")).otherwise(0.0))
    return top.unionByName(favourite).groupBy("method").agg(
        F.count("*").alias("bets"), F.count_if("won").alias("wins"), returned.alias("returned"), (returned / F.count("*")).alias("return_rate"))
