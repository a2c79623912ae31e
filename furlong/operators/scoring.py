"""Row-level evaluation of scores against top-3 labels.

Every operator takes a DataFrame with a group column (the scoring method or model), a
score and a 0/1 label, so fixed scores give exact results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furlong.functions import finish_label
from furlong.session import large, materialize


def labelled_scores(scores: DataFrame, runs: DataFrame, how: str = "inner", target: str = "top3") -> DataFrame:
    """Scores beside the finish of the clean run with the same race id and horse (exact text).

    With several differing matching runs the smallest finish is used. `how="left"` keeps scores
    without a matching run, with NULL finish and label.
    """
    finishes = runs.groupBy("race_id", "horse").agg(F.min("finish").alias("finish"))
    out = scores.join(large(finishes), ["race_id", "horse"], how)
    label = F.when(F.col("finish").isNotNull(), finish_label("finish", target))
    return out.withColumn("label", label.cast("int"))


def precision_recall_curve(df: DataFrame, group: str = "method", score: str = "score",
                           label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score t of a group, predicting score >= t.

    The sweep needs, for each distinct score, the counts at or above it. Counts are aggregated
    per distinct score and sorted over all tasks, by ranges of the scores that occur, so that
    scores in a narrow band spread as well. Running sums are taken inside each range, and each
    range's offset comes from a table with a row per group and range.
    """
    per_score = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("pos"))
    # Written, so that a range keeps its scores whatever is computed again.
    ranged = materialize(per_score.repartitionByRange(F.col(group), F.col(score).desc()).withColumn("_b", F.spark_partition_id()), "score_counts")
    inner = Window.partitionBy(group, "_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.withColumn("_in_n", F.sum("n").over(inner)).withColumn("_in_pos", F.sum("pos").over(inner))
    totals = ranged.groupBy(group, "_b").agg(F.sum("n").alias("_bn"), F.sum("pos").alias("_bpos"))
    above = Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_off_n", F.coalesce(F.sum("_bn").over(above), F.lit(0)))
               .withColumn("_off_pos", F.coalesce(F.sum("_bpos").over(above), F.lit(0)))
               .withColumn("_all_n", F.sum("_bn").over(Window.partitionBy(group)))
               .withColumn("_all_pos", F.sum("_bpos").over(Window.partitionBy(group)))
               .select(group, "_b", "_off_n", "_off_pos", "_all_n", "_all_pos"))
    swept = summed.join(offsets, [group, "_b"])
    predicted = F.col("_off_n") + F.col("_in_n")
    tp = F.col("_off_pos") + F.col("_in_pos")
    return swept.select(
        F.col(group), F.col(score).alias("threshold"),
        predicted.cast("long").alias("predicted"), tp.cast("long").alias("tp"),
        F.col("_all_n").cast("long").alias("rows"), F.col("_all_pos").cast("long").alias("positives"),
    ).select(
        group, "threshold", "predicted", "tp", "rows", "positives",
        (F.col("tp") / F.col("predicted")).alias("precision"),
        F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(F.lit(0.0)).alias("recall"),
    )


def f1_from_counts(tp, predicted, positives):
    """F1 as 2*tp / (predicted + positives), the count form of 2PR/(P+R); 0 when tp is 0."""
    return F.when(F.col(tp) > 0, 2.0 * F.col(tp) / (F.col(predicted) + F.col(positives))).otherwise(F.lit(0.0))


def best_f1_threshold(curve: DataFrame, group: str = "method") -> DataFrame:
    """Per group, the threshold with the highest F1 (the lowest threshold on ties) and the row
    metrics there. The choice is a partial aggregate, so it never gathers a group's curve."""
    scored = (curve.withColumn("f1", f1_from_counts("tp", "predicted", "positives"))
              .withColumn("accuracy", (F.col("tp") + (F.col("rows") - F.col("positives")) - (F.col("predicted") - F.col("tp")))
                          / F.col("rows")))
    best = scored.groupBy(group).agg(F.max(F.struct(
        F.col("f1"), (-F.col("threshold")).alias("neg_t"), F.col("threshold"), F.col("precision"),
        F.col("recall"), F.col("accuracy"))).alias("b"))
    return best.select(group, F.col("b.threshold").alias("threshold"), F.col("b.f1").alias("f1"),
                       F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"),
                       F.col("b.accuracy").alias("accuracy"))


def classification_metrics(df: DataFrame, threshold: float = 0.25, group: str = "method",
                           score: str = "score", label: str = "label") -> DataFrame:
    """Accuracy and positive-class precision, recall and F1 at a fixed threshold; 0 on a zero denominator."""
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col(label) == 1
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred).alias("predicted"),
        F.count_if(pos).alias("positives"),
        F.count_if(pred == pos).alias("correct"))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")).otherwise(0.0)
    out = agg.select(group, F.col("rows").cast("long").alias("rows"),
                     F.when(F.col("rows") > 0, F.col("correct") / F.col("rows")).otherwise(0.0).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


# Interior edges of ten equal-width score bins.
CALIBRATION_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def calibration_bin(score: str = "score"):
    """The number of interior edges strictly below the score: an edge value falls in the lower bin."""
    s = F.col(score)
    total = F.lit(0)
    for e in CALIBRATION_EDGES:
        total = total + F.when(s > F.lit(e), 1).otherwise(0)
    return total.cast("int")


def calibration_curve(df: DataFrame, group: str = "method", score: str = "score", label: str = "label") -> DataFrame:
    """Mean score and positive rate per non-empty bin of ten equal-width bins."""
    return (df.withColumn("bin", calibration_bin(score)).groupBy(group, "bin")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"),
                 F.avg(F.col(label).cast("double")).alias("positive_rate")))


def top_predictions(df: DataFrame, k: int = 10, group: str = "method") -> DataFrame:
    """The k highest scores of each group (then race id, then horse number). row_number <= k
    plans as a WindowGroupLimit, which keeps k rows per group on each map task before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col("score").desc(), F.col("race_id"), F.col("horse_no"))
    return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int").alias("rank"), "race_id", "horse_no", "horse", "score", "label"))
