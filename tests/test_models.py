"""Model kernels checked against MLlib's own outputs and against brute force on tiny models."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from furlong.models.baseline import fit_odds_baseline
from furlong.models.encoding import ordered_target_encoding
from furlong.operators import splits

COLS = ["a", "b", "c", "d"]


def expectation(ens, x, subset):
    """Path-dependent expected log-odds given the features in `subset`, by recursion over each tree."""
    def node_value(n, t_cover):
        if ens.feature[n] < 0:
            return ens.value[n]
        f = ens.feature[n]
        left, right = ens.left[n], ens.right[n]
        if f in subset:
            return node_value(left if x[f] <= ens.threshold[n] else right, t_cover)
        cl, cr = t_cover[left], t_cover[right]
        return (cl * node_value(left, t_cover) + cr * node_value(right, t_cover)) / (cl + cr)
    return sum(node_value(r, ens.cover) for r in ens.roots)


def brute_shapley(ens, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += w * (expectation(ens, x, set(s) | {i}) - expectation(ens, x, set(s)))
    return phi


def test_encoding_never_sees_its_own_or_later_labels(spark):
    from datetime import date
    rows = [(1, "h1", 1, date(2020, 1, 1), "J", 1, "train"), (2, "h2", 2, date(2020, 1, 1), "J", 0, "train"),
            (3, "h3", 3, date(2020, 1, 2), "J", 1, "train"), (4, "h4", 4, date(2021, 1, 1), "J", 0, "test"),
            (5, "h5", 5, date(2021, 1, 1), "K", 1, "test")]
    df = spark.createDataFrame(rows, "race_id long, horse string, _rh long, race_date date, jockey string, label int, split string")
    enc = {r.race_id: r.jockey_enc for r in ordered_target_encoding(df, ["jockey"], smoothing=1.0).collect()}
    prior = 2 / 3
    assert enc[1] == pytest.approx(prior) and enc[2] == pytest.approx(prior)
    assert enc[3] == pytest.approx((1 + prior) / 3)
    assert enc[4] == pytest.approx((2 + prior) / 4)
    assert enc[5] == pytest.approx(prior)
    # Flipping the last training label moves the prior but no earlier run's counts.
    flipped = df.withColumn("label", F.when(F.col("race_id") == 3, 0).otherwise(F.col("label")))
    enc2 = {r.race_id: r.jockey_enc for r in ordered_target_encoding(flipped, ["jockey"], smoothing=1.0).collect()}
    prior2 = 1 / 3
    assert enc2[1] == pytest.approx(prior2) and enc2[3] == pytest.approx((1 + prior2) / 3)


def test_encoding_matches_a_plain_loop_with_missing_levels(spark):
    from datetime import date
    # Made-up runs with missing levels, a repeated run and a run without a race id.
    rows = [(1, date(2020, 1, 1), "J", "良", 1, "train"), (1, date(2020, 1, 1), "J", "良", 1, "train"),
            (2, date(2020, 1, 1), None, "重", 0, "train"), (3, date(2020, 1, 2), "K", "良", 1, "train"),
            (None, date(2020, 1, 2), "J", None, 0, "train"), (5, date(2021, 1, 1), "J", "重", 1, "test"),
            (6, date(2021, 1, 1), "L", "良", 0, "test"), (7, date(2021, 1, 3), None, "良", 1, "test")]
    df = spark.createDataFrame(rows, "race_id long, race_date date, jockey string, going string, label int, split string")
    got = sorted(map(tuple, ordered_target_encoding(df, ["jockey", "going"]).collect()), key=str)
    train = [r for r in rows if r[5] == "train"]
    prior = sum(r[4] for r in train) / len(train)

    def rate(run, column):
        earlier = [r[4] for r in train if r[column] == run[column] and r[1] < run[1]]
        return (sum(earlier) + prior) / (len(earlier) + 1)

    want = sorted(((*r, rate(r, 2), rate(r, 3)) for r in rows), key=str)
    assert [g[:6] for g in got] == [w[:6] for w in want]
    assert [g[6:] for g in got] == [pytest.approx(w[6:]) for w in want]


def test_splits_do_not_depend_on_layout(spark):
    df = spark.range(20000).select(F.col("id").alias("race_id"), (F.col("id") % 97).cast("string").alias("horse"),
                                   F.col("id").alias("_rh"))
    a = splits.holdout_set(df).select("race_id", "set")
    b = splits.holdout_set(df.repartition(7)).select("race_id", "set")
    assert a.exceptAll(b).count() == 0
    share = a.filter("set = 'holdout'").count() / 20000
    assert 0.18 <= share <= 0.22
    folds = splits.race_folds(df).groupBy("fold").count().collect()
    assert all(0.30 <= r["count"] / 20000 <= 0.37 for r in folds)


def test_odds_baseline_matches_newton_optimum(spark):
    rng = np.random.default_rng(42)
    odds = rng.uniform(1, 20, 500)
    y = (rng.random(500) < 1 / odds).astype(int)
    df = spark.createDataFrame([(float(o), int(v)) for o, v in zip(odds, y)], "odds double, label int")
    m = fit_odds_baseline(df)
    x = np.log(odds)
    w = np.zeros(2)
    A = np.column_stack([np.ones_like(x), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ w))
        g = A.T @ (p - y)
        H = A.T @ (A * (p * (1 - p))[:, None])
        w -= np.linalg.solve(H, g)
    assert float(m.intercept) == pytest.approx(w[0], abs=1e-4)
    assert float(m.coefficients[0]) == pytest.approx(w[1], abs=1e-4)
