"""One horse's hand-worked history, and the no-leakage property of prior-start features."""

import os
from datetime import date

import pytest
from furlong.operators import history
from furlong.plans import results

ROWS = [  # race_id, race_date, going, finish, final_3f
    (1, date(2021, 1, 5), "重", 4, 36.0),
    (2, date(2021, 1, 12), "良", 2, None),
    (3, date(2021, 1, 20), "不良", 6, 35.0),
    (4, date(2021, 2, 24), "良", 1, 35.5),
    (5, date(2022, 2, 24), "重", 3, 34.0),
]
SCHEMA = "race_id long, race_date date, going string, finish int, final_3f double, horse string, race_class string"


def runs(spark, rows=ROWS):
    return spark.createDataFrame([r + ("H", "C") for r in rows], SCHEMA)


def test_hand_worked_history(spark):
    h = history.history_features(runs(spark)).orderBy("race_id").collect()
    assert [r.last_finish_order for r in h] == [None, 4, 2, 6, 1]
    assert [r.last_final_3f for r in h] == [None, 36.0, None, 35.0, 35.5]
    assert [r.days_since_last_race for r in h] == [None, 7, 8, 35, 365]
    assert [r.interval_category for r in h] == ["デビュー", "連闘", "中1週", "1-3ヶ月", "1年以上"]
    assert [r.is_debut for r in h] == [1, 0, 0, 0, 0]
    assert [r.all_tracks_avg_rank for r in h] == [None, 4.0, 3.0, 4.0, 3.25]
    assert [r.bad_tracks_count for r in h] == [0, 1, 1, 2, 2]
    assert [r.has_bad_track_exp for r in h] == [0, 0, 0, 1, 1]
    assert [r.bad_tracks_avg_rank for r in h] == [None, None, 4.0, None, 5.0]
    assert [r.diff_rank_bad_vs_overall for r in h] == [0.0, 0.0, 1.0, 0.0, 1.75]
    assert [r.best_final_3f for r in h] == [None, 36.0, 36.0, 35.0, 35.0]
    assert [r.start_no for r in h] == [1, 2, 3, 4, 5]


def test_imputation_uses_the_column_mean(spark):
    h = history.impute_form_averages(history.history_features(runs(spark))).orderBy("race_id").collect()
    assert h[0].all_tracks_avg_rank_filled == pytest.approx(3.5625)
    assert h[0].bad_tracks_avg_rank_filled == pytest.approx(3.5625)
    assert h[1].bad_tracks_avg_rank_filled == pytest.approx(4.0)


def test_same_key_rows_do_not_see_each_other(spark):
    rows = ROWS + [(3, date(2021, 1, 20), "不良", 9, 33.0)]
    h = history.history_features(runs(spark, rows)).filter("race_id = 3").collect()
    assert {r.last_finish_order for r in h} == {2}
    assert {r.start_no for r in h} == {3}
    nxt = history.history_features(runs(spark, rows)).filter("race_id = 4").first()
    assert nxt.last_finish_order == 6 and nxt.start_no == 5


def test_changing_a_result_never_changes_earlier_features(spark):
    cols = ["last_finish_order", "last_final_3f", "days_since_last_race", "all_tracks_avg_rank", "bad_tracks_count",
            "bad_tracks_avg_rank", "best_final_3f", "start_no", "last_class"]
    base = {r.race_id: r for r in history.history_features(runs(spark)).collect()}
    changed = [r if r[0] != 3 else (3, r[1], r[2], 12, 40.0) for r in ROWS]
    after = {r.race_id: r for r in history.history_features(runs(spark, changed)).collect()}
    for rid in (1, 2, 3):
        assert [base[rid][c] for c in cols] == [after[rid][c] for c in cols]
    assert base[4].last_finish_order != after[4].last_finish_order


def test_lookup_is_by_exact_date(spark):
    h = history.bad_going_lookup(history.history_features(runs(spark))).orderBy("race_id").collect()
    assert [r.looked_up_bad_avg_rank for r in h] == [None, None, 4.0, None, 5.0]


def test_distance_aptitude_matches_a_loop(spark):
    # Made-up runs of two horses: two races on one date, a missing distance, all five bands.
    rows = [(1, date(2021, 1, 5), 1200, 4, "A"), (2, date(2021, 1, 5), 1600, 2, "A"),
            (3, date(2021, 2, 1), 1300, 6, "A"), (4, date(2021, 3, 1), None, 1, "A"),
            (5, date(2021, 4, 1), 1250, 3, "A"), (6, date(2021, 4, 1), 2000, 5, "B"),
            (7, date(2021, 5, 1), 2400, 7, "B"), (8, date(2021, 6, 1), 3000, 2, "B"),
            (9, date(2021, 7, 1), 2050, 8, "B")]
    df = spark.createDataFrame(rows, "race_id long, race_date date, distance int, finish int, horse string")

    def band(d):
        if d is None:
            return None
        return next((lab for edge, lab in [(1300, "sprint"), (1899, "mile"), (2100, "intermediate"),
                                           (2700, "long")] if d <= edge), "extended")

    want = {}
    for rid, day, dist, _, horse in rows:
        earlier = [r for r in rows if r[4] == horse and (r[1], r[0]) < (day, rid)]
        overall = sum(r[3] for r in earlier) / len(earlier) if earlier else None
        b = band(dist)
        same = [r for r in earlier if band(r[2]) == b] if b else []
        avg = sum(r[3] for r in same) / len(same) if same else None
        diff = None if b is None else ((avg - overall) if avg is not None and overall is not None else 0.0)
        want[rid] = (b, len(same) if b else None, avg, overall, diff)
    got = {r.race_id: (r.distance_band, r.band_starts, r.band_avg_rank, r.all_tracks_avg_rank,
                       r.diff_rank_band_vs_overall) for r in history.distance_aptitude(df).collect()}
    assert got == want


def test_history_jobs_read_the_raw_rows_once(spark, data_dir):
    """They are read where the clean runs are written; every scan of the result is of those."""
    root = os.path.join(data_dir, "odd")
    for job in (results.previous_start_features, results.horse_distance_aptitude, results.jockey_horse_pair_form):
        files = job(spark, root).inputFiles()
        assert files and all("/history_runs/" in f for f in files)
