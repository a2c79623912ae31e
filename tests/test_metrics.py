"""Race and row metrics on hand-worked scores, and the threshold sweep against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.operators import races, scoring
from furlong.plans import evaluation

RACES = {1: [(0.9, 1), (0.8, 0), (0.7, 1), (0.4, 1), (0.1, 0)],
         2: [(0.6, 0), (0.5, 0), (0.3, 0), (0.2, 1)],
         3: [(0.95, 1), (0.05, 0)]}


def scored(spark):
    rows = [("m", rid, i + 1, f"h{rid}{i}", p, y) for rid, rs in RACES.items() for i, (p, y) in enumerate(rs)]
    return spark.createDataFrame(rows, "method string, race_id long, horse_no int, horse string, score double, label int")


def test_race_metrics_hand_worked(spark):
    per_race = races.race_metrics_at_k(scored(spark), ["method", "race_id"], races.score_order())
    r = races.summarize_race_metrics(per_race, ["method"]).first()
    assert r.races == 2
    assert r.precision_at_3 == pytest.approx(1 / 3, abs=1e-6)
    assert r.recall_at_3 == pytest.approx(1 / 3, abs=1e-6)
    assert r.hit_rate_at_3 == pytest.approx(0.5)
    assert r.ndcg_at_3 == pytest.approx(0.351959, abs=1e-6)


def test_best_threshold_hand_worked(spark):
    b = scoring.best_f1_threshold(scoring.precision_recall_curve(scored(spark))).first()
    assert b.threshold == pytest.approx(0.2)
    assert b.f1 == pytest.approx(0.714286, abs=1e-6)
    assert b.precision == pytest.approx(0.555556, abs=1e-6)
    assert b.recall == pytest.approx(1.0)
    assert b.accuracy == pytest.approx(0.636364, abs=1e-6)


def test_sweep_matches_brute_force_with_ties_and_odd_scores(spark):
    rng = np.random.default_rng(7)
    scores = np.concatenate([rng.choice([0.0, 0.25, 0.5, 1.0, 1.5, -0.3], 300), rng.random(200)])
    labels = (rng.random(len(scores)) < 0.3).astype(int)
    rows = [("g", int(i), int(i), str(i), float(s), int(y)) for i, (s, y) in enumerate(zip(scores, labels))]
    df = spark.createDataFrame(rows, "method string, race_id long, horse_no int, horse string, score double, label int")
    got = {r.threshold: (r.precision, r.recall) for r in scoring.precision_recall_curve(df).collect()}
    assert set(got) == set(scores.tolist())
    for t in got:
        pred = scores >= t
        tp = int((pred & (labels == 1)).sum())
        assert got[t][0] == pytest.approx(tp / pred.sum())
        assert got[t][1] == pytest.approx(tp / labels.sum())


def test_scores_in_a_narrow_band_are_swept_in_several_ranges(spark):
    df = spark.range(4000).selectExpr("'m' as method", "0.5 + id * 1e-12 as score", "cast(id % 3 = 0 as int) as label")
    whole = "spark.sql.adaptive.coalescePartitions.enabled"  # small ranges would be joined
    before = spark.conf.get(whole)
    spark.conf.set(whole, "false")
    try:
        curve = scoring.precision_recall_curve(df)
    finally:
        spark.conf.set(whole, before)
    swept = spark.read.parquet(*{f.rsplit("/", 1)[0] for f in curve.inputFiles()})
    assert swept.groupBy("_b").count().count() >= 4
    assert [r.predicted for r in curve.orderBy("threshold").collect()] == list(range(4000, 0, -1))


def test_fixed_threshold_metrics(spark):
    m = scoring.classification_metrics(scored(spark), 0.5).first()
    assert m.rows == 11
    # scores >= 0.5: 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, of which 3 are positives; 5 positives in all
    assert m.precision == pytest.approx(3 / 6)
    assert m.recall == pytest.approx(3 / 5)
    assert m.accuracy == pytest.approx(6 / 11)


def test_ndcg_ideal_counts_at_most_k_terms(spark):
    rows = [("m", 1, i + 1, str(i), 1.0 - i / 10, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "method string, race_id long, horse_no int, horse string, score double, label int")
    r = races.summarize_race_metrics(races.race_metrics_at_k(df, ["method", "race_id"], races.score_order()), ["method"]).first()
    assert r.ndcg_at_3 == pytest.approx(1.0)
    assert r.recall_at_3 == pytest.approx(3 / 5)
    assert math.isfinite(r.precision_at_3)


def test_finishes_are_not_sent_whole_to_every_task(spark, tmp_path):
    """A million alike runs fit in small files, but not in the memory of one process."""
    spark.range(1000).selectExpr("id as race_id", "'h' as horse", "1 as finish").write.parquet(f"{tmp_path}/runs")
    runs = spark.read.parquet(f"{tmp_path}/runs")
    plan = scoring.labelled_scores(scored(spark), runs)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_precision_of_stored_scores_sends_no_table_whole(spark, data_dir):
    plan = evaluation.precision_at_k(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_race_means_do_not_depend_on_the_order_of_races(spark):
    per_race = spark.range(3000).selectExpr("1 as one", "id", "id % 4 as hits", "3 + id % 11 as positives", "(id % 4) / 7D as dcg", "2.13D as ideal_dcg")
    up, down = (races.summarize_race_metrics(per_race.coalesce(1).sortWithinPartitions(order), ["one"]).first() for order in (F.col("id"), F.hash("id")))
    assert up == down
