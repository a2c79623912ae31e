"""Streams over inputs split into several files: the final tables equal the batch jobs, and a
rerun on the same checkpoint resumes without repeating or losing rows."""

import os
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from compare import diff
from furlong.operators import cleaning, odds as od
from furlong.sources import tables
from furlong.streaming import odds as odds_stream
from furlong.streaming import results as results_stream


def split_table(src, dest, parts, order_by=None):
    """Write a table as several files (in arrival order when given), each file a stream batch."""
    t = pq.read_table(src)
    if order_by:
        t = t.sort_by([(order_by, "ascending")])
    os.makedirs(dest, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
    return dest


@pytest.fixture
def root(data_dir):
    return os.path.join(data_dir, "odd")


def test_ingest_stream_equals_batch_cleaning_and_resumes(spark, root, tmp_path):
    src = split_table(os.path.join(root, "result_rows.parquet"), str(tmp_path / "in"), 4)
    out = str(tmp_path / "out")
    first = [tuple(r) for r in results_stream.ingest_stream(spark, src, out, files_per_batch=1).collect()]
    want = [tuple(r) for r in cleaning.clean_runs(tables.result_rows(spark, root)).collect()]
    assert diff(first, want) is None
    again = [tuple(r) for r in results_stream.ingest_stream(spark, src, out, files_per_batch=1).collect()]
    assert diff(again, want) is None


def test_form_stream_counts_repeats_once(spark, root, tmp_path):
    src = split_table(os.path.join(root, "result_rows.parquet"), str(tmp_path / "in"), 3)
    got = results_stream.horse_form_stream(spark, src, str(tmp_path / "out"), files_per_batch=1)
    runs = cleaning.clean_runs(tables.result_rows(spark, root))
    batch = results_stream.form_view(results_stream.form_partials(runs))
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in batch.collect()]) is None


def test_odds_stream_latest_over_batches(spark, root, tmp_path):
    src = split_table(os.path.join(root, "odds_snapshots.parquet"), str(tmp_path / "in"), 4, "received_at")
    schema = tables.odds_snapshots(spark, root).schema
    got = odds_stream.odds_latest_stream(spark, src, str(tmp_path / "out"), schema, files_per_batch=1)
    want = od.latest_runner_odds(od.capture_entries(tables.odds_snapshots(spark, root)))
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_the_race_board_follows_odds_in_any_order(spark, root, tmp_path):
    schema = tables.odds_snapshots(spark, root).schema
    scores = tables.runner_scores(spark, root)
    latest, ties = {}, lambda r, e: (r["captured_at"], r["received_at"], e["win_odds"] is not None, e["win_odds"] or 0)
    for r in tables.odds_snapshots(spark, root).collect():
        for e in r["odds"]:
            key = (int(r["race_id"]), e["horse_no"])
            latest[key] = max(latest.get(key, ()), (*ties(r, e), e["win_odds"]))
    races = {}
    for r in scores.distinct().collect():
        odds = latest.get((r["race_id"], r["horse_no"]), (None,))[-1]
        if odds is not None:
            races.setdefault((r["method"], r["race_id"]), []).append((r["horse_no"], r["horse"], r["score"], odds))
    want = []
    for key, field in races.items():
        model, market = (sorted(field, key=by).index for by in (lambda x: (-x[2], x[0]), lambda x: (x[3], x[0])))
        want += [(*key, *x, model(x) + 1, market(x) + 1) for x in field]
    for order in ("received_at", "race_id"):
        src = split_table(os.path.join(root, "odds_snapshots.parquet"), str(tmp_path / order), 4, order)
        for _ in range(2):  # the second run finds nothing new
            got = odds_stream.race_board_stream(spark, src, str(tmp_path / f"out-{order}"), schema, scores, files_per_batch=1)
            assert want and diff([tuple(r) for r in got.collect()], want) is None


def test_late_odds_stream_matches_batch(spark, root, tmp_path):
    src = split_table(os.path.join(root, "odds_snapshots.parquet"), str(tmp_path / "in"), 5, "received_at")
    schema = tables.odds_snapshots(spark, root).schema
    got = odds_stream.late_odds_stream(spark, src, str(tmp_path / "out"), schema, files_per_batch=1)
    want = od.late_report(od.late_captures(tables.odds_snapshots(spark, root)))
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_late_odds_do_not_depend_on_the_order_of_files(spark, tmp_path):
    # Made-up captures: two arrive at the same moment in different files, and the files come last first.
    schema = "race_id string, captured_at timestamp_ntz, received_at timestamp_ntz, odds array<struct<horse_no: int, win_odds: double>>"
    at = lambda hour, minute=0: datetime(2024, 5, 1, hour, minute)
    rows = [("a", at(12), at(12)), ("b", at(9), at(12)), ("c", at(10, 30), at(13)), ("d", at(11, 30), at(14)), ("c", at(10, 30), at(13))]
    source = str(tmp_path / "in")
    for row in reversed(rows):
        spark.createDataFrame([(*row, None)], schema).coalesce(1).write.mode("append").parquet(source)
    got = odds_stream.late_odds_stream(spark, source, str(tmp_path / "out"), spark.read.parquet(source).schema, files_per_batch=1)
    assert [tuple(r) for r in got.collect()] == [(date(2024, 5, 1), 4, 1, 3 * 3600)]
