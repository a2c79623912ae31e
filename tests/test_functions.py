"""Hand-worked cases for the parsing and bucketing expressions."""

from datetime import date

from furlong.functions import age_category, parse_race_date, parse_whole_date, rest_interval_category, stringify_level, trimmed_double
from furlong.operators.scoring import calibration_bin


def one_col(spark, values, expr, ddl="x string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_race_date_anywhere_in_text(spark):
    got = one_col(spark, ["2022年1月5日 1回中山", "2022年02月30日", "２０１７年５月２１日", "2019年04月07日", "no date", None],
                  parse_race_date("x"))
    assert got == [date(2022, 1, 5), None, date(2017, 5, 21), date(2019, 4, 7), None, None]


def test_race_date_is_what_a_date_pattern_reads(spark):
    texts = ["0001年1月1日", "1582年10月10日", "2020年2月29日", "2021年2月29日", "2019年00月07日", "2019年4月123日", "x2019年4月7日 2020年1月1日", "2019-4-7", ""]
    assert one_col(spark, texts, parse_race_date("x")) == [
        date(1, 1, 1), date(1582, 10, 10), date(2020, 2, 29), None, None, None, date(2019, 4, 7), None, None]


def test_whole_text_date(spark):
    got = one_col(spark, [" 2019年2月15日 ", "2019年2月15日 1回", "2019年2月30日"], parse_whole_date("x"))
    assert got == [date(2019, 2, 15), None, None]


def test_closing_time_junk_is_null(spark):
    got = one_col(spark, ["abc", "NaN", "---", "", " 35.5 ", None, "Infinity"], trimmed_double("x"))
    assert got == [None, None, None, None, 35.5, None, None]


def test_rest_gap_edges_open_the_next_bucket(spark):
    days = [None, 0, 7, 8, 14, 15, 34, 35, 90, 91, 181, 182, 364, 365]
    got = one_col(spark, days, rest_interval_category("x"), "x int")
    assert got == ["デビュー", "連闘", "連闘", "中1週", "中1週", "中2-4週", "中2-4週", "1-3ヶ月", "1-3ヶ月",
                   "3-6ヶ月", "3-6ヶ月", "6ヶ月-1年", "6ヶ月-1年", "1年以上"]


def test_age_buckets_and_missing_level(spark):
    got = one_col(spark, [1, 2, 3, 6, 7, None], stringify_level(age_category("x")), "x int")
    assert got == ["2以下", "2以下", "3", "6", "7以上", "nan"]


def test_calibration_bins_put_edges_low(spark):
    got = one_col(spark, [0.0, 0.1, 0.5, 1.0, -0.2, 0.1000001], calibration_bin("x"), "x double")
    assert got == [0, 0, 4, 9, 0, 1]


def test_full_width_finish_counts_as_digits(spark):
    from furlong.operators.cleaning import drop_reason
    df = spark.createDataFrame([("３", "芝", "1.5", "2022年1月5日"), ("3(降)", "芝", "1.5", "2022年1月5日"),
                                ("中止", "芝", "1.5", "2022年1月5日"), (None, "芝", "1.5", "2022年1月5日"),
                                ("1", "障", "1.5", "2022年1月5日"), ("1", None, None, "2022年1月5日"),
                                ("1", "芝", "---", "2022年1月5日"), ("1", "芝", " --- ", "2022年1月5日")],
                               "finish string, surface string, odds string, race_date string")
    got = [r[0] for r in df.select(drop_reason()).collect()]
    assert got == [None, "no_finish", "no_finish", "no_finish", "jump", None, "void_odds", None]
