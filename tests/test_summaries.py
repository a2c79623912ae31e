"""Estimates, rankings and model outputs against exact values from the clean runs."""

import math
import os
from collections import Counter, defaultdict

import pytest
from furlong.plans import modelling, results
from furlong.schema import FEATURES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def runs(spark, root):
    return results.clean(spark, root).collect()


def test_distinct_horses_are_estimated_within_two_percent(spark, root, runs):
    horses = defaultdict(list)
    for r in runs:
        horses[r.year].append(r.horse)
    got = {r.year: r for r in results.approx_distinct_horses_by_year(spark, root).collect()}
    assert {y: r.runs for y, r in got.items()} == {y: len(h) for y, h in horses.items()}
    assert all(abs(r.horses_estimate - len(set(horses[y]))) <= 0.02 * len(set(horses[y])) for y, r in got.items())


def test_closing_time_quantiles_lie_near_their_ranks(spark, root, runs):
    times = defaultdict(list)
    for r in runs:
        if r.final_3f is not None:
            times[r.surface, r.distance].append(r.final_3f)
    got = {(r.surface, r.distance): r for r in results.final_3f_quantiles_by_distance(spark, root).collect()}
    assert {k: r.times for k, r in got.items()} == {k: len(v) for k, v in times.items()}
    for key, r in got.items():
        mine = sorted(times[key])
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = math.ceil(q * len(mine))
            below, up_to = sum(t < value for t in mine), sum(t <= value for t in mine)
            assert value in mine and below + 1 - 0.01 * len(mine) <= rank <= up_to + 0.01 * len(mine)


def test_jockeys_with_many_rides_are_listed(spark, root, runs):
    rides, n = Counter(r.jockey for r in runs), len(runs)
    got = {r.jockey: r.rides_estimate for r in results.approx_top_jockeys(spark, root).collect()}
    assert {j for j, k in rides.items() if k >= 0.02 * n} <= set(got) <= {j for j, k in rides.items() if k >= 0.015 * n}
    assert all(abs(k - rides[j]) <= 0.001 * n for j, k in got.items())


def test_the_feature_table_has_a_row_per_run_up_to_the_test_year(spark, root, runs):
    table = modelling.build_feature_table(spark, root).collect()
    assert Counter((r.race_id, r.horse, r.label, r.split) for r in table) == Counter(
        (r.race_id, r.horse, int(r.finish <= 3), "train" if r.year < 2023 else "test") for r in runs if r.year <= 2023)
    sizes = Counter(r.race_id for r in runs)
    assert all(r.field_size == sizes[r.race_id] for r in table) and set(FEATURES) <= set(table[0].asDict())
