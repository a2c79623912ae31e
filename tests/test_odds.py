"""Odds captures on small inputs built here, against plain Python loops."""

import random
from datetime import datetime, timedelta

from furlong.operators import odds as od
from furlong.plans import odds as odds_plans


def test_favourite_changes_across_days_matches_a_loop(spark):
    # Made-up captures spanning day boundaries; the favourite is the lowest odds, ties to the smaller number.
    t = datetime
    caps = [("20210001010101", t(2021, 1, 1, 22), [(1, 2.0), (2, 3.0)]),
            ("20210001010101", t(2021, 1, 1, 23), [(1, 3.0), (2, 2.0)]),
            ("20210001010101", t(2021, 1, 2, 1), [(1, 3.0), (2, 2.0)]),
            ("20210001010101", t(2021, 1, 2, 2), [(1, 2.0), (2, 2.0)]),
            ("20210001010101", t(2021, 1, 3, 9), [(1, None), (2, None)]),
            ("20210001010101", t(2021, 1, 4, 9), [(1, 5.0), (2, 4.0)]),
            ("20210001010102", t(2021, 1, 1, 9), [(3, 1.5)]),
            ("20210001010102", t(2021, 1, 2, 9), [(3, 1.5)])]
    rows = [(rid, c, c, [{"horse_no": h, "win_odds": o} for h, o in odds]) for rid, c, odds in caps]
    df = spark.createDataFrame(rows, "race_id string, captured_at timestamp_ntz, received_at timestamp_ntz, "
                                     "odds array<struct<horse_no:int,win_odds:double>>")
    expected = {}
    for rid in sorted({c[0] for c in caps}):
        favs = []
        for _, _, odds in sorted([c for c in caps if c[0] == rid], key=lambda c: c[1]):
            known = [(o, h) for h, o in odds if o is not None]
            if known:
                favs.append(min(known)[1])
        changes = sum(1 for a, b in zip(favs, favs[1:]) if a != b)
        expected[int(rid)] = (len(favs), favs[0], favs[-1], changes)
    got = {r.race_id: (r.captures, r.first_favourite, r.last_favourite, r.changes)
           for r in od.favourite_changes(df).collect()}
    assert got == expected


def test_late_captures_match_a_loop(spark):
    # Made-up captures over three days: many arrive in one second or at one moment, some twice.
    rng, start = random.Random(3), datetime(2021, 1, 1)
    moments = [start + timedelta(hours=rng.choice([0, 1, 1, 1, 30, 60]), seconds=rng.choice([5, 5, 900]), microseconds=rng.choice([0, 1, 7])) for _ in range(120)]
    rows = [(i, m - timedelta(minutes=rng.choice([0, 20, 59, 61, 200, 3000])), m) for i, m in enumerate(moments)]
    df = spark.createDataFrame(rows + rows[:10], "id int, captured_at timestamp_ntz, received_at timestamp_ntz")
    late = {i for i, captured, received in rows if any(r < received and captured < c - timedelta(hours=1) for _, c, r in rows)}
    got = od.late_captures(df).collect()
    assert len(got) == len(rows) and {r.id for r in got if r.is_late} == late and 0 < len(late) < len(rows)


def test_drift_and_results_meet_without_sending_either_whole(spark, data_dir):
    plan = odds_plans.odds_drift_vs_result(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
