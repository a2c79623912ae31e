"""Round trips of the readers and writers: yearly Shift-JIS files, year partitions, versions, records."""

import os

import pytest
from pyspark.sql import functions as F

from furlong.plans import evaluation, records, results


def write_csv(path, header, rows):
    with open(path, "w", encoding="shift_jis") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_yearly_files_become_clean_runs_and_a_rerun_replaces_its_year(spark, tmp_path):
    header, out = ["レースID", "馬", "着順", "日付", "芝・ダート"], str(tmp_path / "out")
    write_csv(tmp_path / "2021.csv", header, [["202101", "アオ", "1", "2021年1月5日", "芝"], ["202102", "アオ", "2", "2021年2月5日", "障"]])
    write_csv(tmp_path / "2022.csv", header, [["202201", "イロ", "3", "2022年2月6日", "ダ"]])
    first = results.ingest_year_files(spark, str(tmp_path), [2021, 2022], out)
    assert sorted(r.race_id for r in first.collect()) == [202101, 202201]
    write_csv(tmp_path / "2022.csv", header, [["202209", "ウミ", "1", "2022年3月6日", "ダ"]])
    again = results.ingest_year_files(spark, str(tmp_path), [2022], out)
    assert sorted(r.race_id for r in again.collect()) == [202101, 202209]


def test_dropped_rows_are_kept_once_however_often_a_file_is_loaded(spark, tmp_path):
    write_csv(tmp_path / "2021.csv", ["レースID", "馬", "着順", "日付"], [["202101", "アオ", "中止", "2021年1月5日"], ["202102", "アオ", "2", "2021年2月5日"]])
    for _ in range(2):
        results.ingest_year_files(spark, str(tmp_path), [2021], str(tmp_path / "out"))
    kept = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    latest = kept.filter(F.col("load") == kept.agg(F.max("load")).first()[0])
    assert [(r.race_id, r.year) for r in latest.collect()] == [("202101", 2021)]


def test_appended_records_show_up_in_the_history(spark, data_dir, tmp_path):
    root, log = os.path.join(data_dir, "odd"), str(tmp_path / "log")
    stored = records.evaluation_history(spark, root).count()
    for turn in (1, 2):
        written = evaluation.evaluate_scores(spark, root, log).count()
        assert records.evaluation_history(spark, root, log).count() == stored + turn * written
