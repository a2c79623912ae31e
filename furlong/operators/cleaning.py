"""Validating and typing raw result rows into clean runs.

A raw row is dropped by the first rule it fails, in this order: a jump race (surface 障),
void odds (exactly ---), no usable finish (not all digits after reading full-width digits as
ASCII) and no valid Y年M月D日 date. Identical raw rows count once. Missing surface and missing
odds are kept: the comparisons are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furlong.functions import ascii_digits, parse_race_date, race_id_long, trimmed_double, trimmed_int
from furlong.schema import CLEAN_RUN_COLUMNS, JUMP_SURFACE, RAW_RESULT_COLUMNS, VOID_ODDS

RULES = ["jump", "void_odds", "no_finish", "bad_date"]


def drop_reason() -> Column:
    """The first cleaning rule a raw row fails, or NULL when it passes them all."""
    finish = ascii_digits("finish")
    return (F.when(F.col("surface").eqNullSafe(JUMP_SURFACE), F.lit("jump"))
            .when(F.col("odds").eqNullSafe(VOID_ODDS), F.lit("void_odds"))
            .when(finish.isNull() | ~finish.rlike("^[0-9]+$"), F.lit("no_finish"))
            .when(parse_race_date("race_date").isNull(), F.lit("bad_date")))


def passes_rules() -> Column:
    return drop_reason().isNull()


def type_runs(raw: DataFrame) -> DataFrame:
    """Typed columns of clean runs; text columns stay exactly as given."""
    race_date = parse_race_date("race_date")
    return raw.select(
        race_id_long("race_id").alias("race_id"),
        F.col("horse"),
        trimmed_int("horse_no").alias("horse_no"),
        race_date.alias("race_date"),
        ascii_digits("finish").try_cast("int").alias("finish"),
        trimmed_double("odds").alias("odds"),
        trimmed_double("weight_carried").alias("weight_carried"),
        trimmed_double("final_3f").alias("final_3f"),
        "going", "surface",
        trimmed_int("distance").alias("distance"),
        "jockey", "race_class", "meeting", "sex",
        trimmed_int("age").alias("age"),
        F.year(race_date).alias("year"),
    )


def clean_runs(raw: DataFrame) -> DataFrame:
    """Clean typed runs: rows passing every rule, identical raw rows once.

    The de-duplication is a hash aggregate over the whole raw row, so copies are combined
    map-side before the shuffle. One struct as its key takes far less time than 17 columns.
    """
    kept = raw.filter(passes_rules()).select(F.struct(*RAW_RESULT_COLUMNS).alias("row")).distinct()
    return type_runs(kept.select("row.*")).select(*CLEAN_RUN_COLUMNS)


def quarantine(raw: DataFrame) -> DataFrame:
    """Dropped raw rows with the rule that dropped them."""
    return raw.withColumn("reason", drop_reason()).filter(F.col("reason").isNotNull())


def rule_audit(raw: DataFrame) -> DataFrame:
    """Per source-file year: all rows and how many each rule dropped, repeats and kept rows.

    Repeated rows are passing rows beyond the first of each identical group; counts sum to rows.
    """
    tagged = raw.select(*RAW_RESULT_COLUMNS).withColumn("reason", drop_reason())
    groups = (tagged.groupBy(*RAW_RESULT_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("copies"))
              .withColumn("file_year", F.substring("source_file", 1, 4).try_cast("int")))
    passing = F.col("reason").isNull()
    aggs = [F.sum("copies").alias("rows")]
    aggs += [F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("copies"))), F.lit(0)).cast("long").alias(r) for r in RULES]
    aggs += [F.coalesce(F.sum(F.when(passing, F.col("copies") - 1)), F.lit(0)).cast("long").alias("repeated"),
             F.count(F.when(passing, 1)).cast("long").alias("kept")]
    return groups.groupBy("file_year").agg(*aggs).select(
        "file_year", F.col("rows").cast("long").alias("rows"), *RULES, "repeated", "kept")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in every column (NULL equal to NULL) that arrive twice or more."""
    return (raw.select(*RAW_RESULT_COLUMNS).groupBy(*RAW_RESULT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("race_id", "horse", "source_file", "copies"))
