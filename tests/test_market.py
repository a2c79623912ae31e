"""Comparisons of scoring methods and of the market's chances, against plain versions."""

import itertools
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from furlong.plans import market
from furlong.plans.evaluation import labelled


def drawn(weights):
    """Chances to be among the first three, over all orders of three."""
    out = [0.0] * len(weights)
    for order in itertools.permutations(range(len(weights)), 3):
        chance, left = 1.0, sum(weights)
        for i in order:
            chance, left = chance * weights[i] / left, left - weights[i]
        for i in order:
            out[i] += chance
    return out


def test_chances_match_all_orders(spark):
    rng = random.Random(3)
    races = [[1.0], [1.0, 2.0], [1.0, 2.0, 3.0], [1.0] * 5, [4.0, 2.0, 1.0, 1.0], *([1 / rng.uniform(1.1, 300) for _ in range(n)] for n in range(4, 12))]
    got = spark.createDataFrame([(i, w) for i, w in enumerate(races)], "i int, w array<double>").select("i", market.first_three_chances(F.col("w"))).collect()
    for i, chances in got:
        assert chances == pytest.approx(drawn(races[i]) if len(races[i]) > 3 else [1.0] * len(races[i]), abs=1e-9)


def test_market_chances_take_the_lowest_odds_and_add_up(spark, data_dir):
    raw = spark.createDataFrame([("7", h, o) for h, o in [("a", "2.0"), ("a", " 1.5 "), ("a", "1.5"), ("b", "---"), ("b", None), ("c", "3"), ("d", "4"), ("e", "9"), ("f", "0")]],
                                "race_id string, horse string, odds string")
    got = {r["horse"]: r["market_p"] for r in market.market_chances(raw).collect()}
    assert got == pytest.approx(dict(zip("acde", drawn([1 / 1.5, 1 / 3, 1 / 4, 1 / 9]))))
    sums = market.market_chances(spark.read.parquet(os.path.join(data_dir, "odd", "result_rows.parquet"))).groupBy("race_id").agg(F.sum("market_p").alias("p"), F.count("*").alias("n"))
    assert sums.filter(F.abs(F.col("p") - F.least(F.lit(3), F.col("n"))) > 1e-6).count() == 0


def test_methods_are_compared_race_by_race(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    scores = {}
    for r in labelled(spark, root).collect():
        scores.setdefault((r["method"], r["race_id"]), []).append((-r["score"], r["horse_no"], r["label"]))
    hits = {k: sum(x[2] for x in sorted(v)[:3]) / 3 for k, v in scores.items() if len(v) >= 3}
    got = {(r["method_a"], r["method_b"]): r for r in market.compare_scoring_methods(spark, root).filter("metric = 'precision_at_3'").collect()}
    methods = sorted({m for m, _ in hits})
    assert set(got) == set(itertools.combinations(methods, 2))
    for (a, b), r in got.items():
        gaps = [hits[a, race] - hits[b, race] for m, race in hits if m == a and (b, race) in hits]
        error = statistics.stdev(gaps) / len(gaps)**0.5
        assert (r["races"], r["a_better"], r["b_better"]) == (len(gaps), sum(g > 1e-9 for g in gaps), sum(g < -1e-9 for g in gaps))
        assert (r["standard_error"], r["low"], r["high"]) == pytest.approx((error, statistics.mean(gaps) - 1.96 * error, statistics.mean(gaps) + 1.96 * error))
