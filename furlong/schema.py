"""Column names, the raw text schema and the model's feature spec."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a yearly result file, every field still text, in file order.
RAW_RESULT_COLUMNS = [
    "race_id", "horse", "horse_no", "race_date", "finish", "odds", "weight_carried",
    "final_3f", "going", "surface", "distance", "jockey", "race_class", "meeting",
    "sex", "age", "source_file",
]

RAW_RESULT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_RESULT_COLUMNS])

# Japanese headers used by yearly result CSV files, mapped to our names.
# Race-id header variants: "race_id" or "レースID"; sex may come as "性" or "性別".
HEADER_ALIASES = {
    "レースID": "race_id",
    "馬": "horse",
    "馬番": "horse_no",
    "日付": "race_date",
    "着順": "finish",
    "オッズ": "odds",
    "斤量": "weight_carried",
    "上がり": "final_3f",
    "馬場": "going",
    "芝・ダート": "surface",
    "距離": "distance",
    "騎手": "jockey",
    "クラス": "race_class",
    "開催": "meeting",
    "性": "sex",
    "性別": "sex",
    "齢": "age",
}

# Typed clean runs, as written by the ingest job.
CLEAN_RUN_COLUMNS = [
    "race_id", "horse", "horse_no", "race_date", "finish", "odds", "weight_carried",
    "final_3f", "going", "surface", "distance", "jockey", "race_class", "meeting",
    "sex", "age", "year",
]

# Going values that count as bad (soft or heavy) ground.
BAD_GOING = ("重", "不良")

# Surface marking a jump race; jump races are not flat-race results.
JUMP_SURFACE = "障"

# Odds text of a void (scratched) runner.
VOID_ODDS = "---"

# Rest-gap buckets: left-closed day ranges and their labels; a first start has no gap.
DEBUT_LABEL = "デビュー"
REST_EDGES = [8, 15, 35, 91, 182, 365]
REST_LABELS = ["連闘", "中1週", "中2-4週", "1-3ヶ月", "3-6ヶ月", "6ヶ月-1年", "1年以上"]

# Race classes from lowest to highest, with their levels; newcomer and maiden races share the
# entry level, since neither admits a previous winner.
CLASS_LEVELS = {
    "新馬": 1, "未勝利": 1, "1勝クラス": 2, "2勝クラス": 3, "3勝クラス": 4,
    "オープン": 5, "G3": 6, "G2": 7, "G1": 8,
}

# Distance bands in metres (the SMILE scheme): upper bounds, inclusive, and their labels.
DISTANCE_EDGES = [1300, 1899, 2100, 2700]
DISTANCE_LABELS = ["sprint", "mile", "intermediate", "long", "extended"]

# Draw bands by horse number: upper bounds, inclusive, and their labels.
DRAW_EDGES = [4, 9]
DRAW_LABELS = ["inner", "middle", "outer"]

# Age buckets: at most 2, then each year 3 to 6, then 7 and over.
AGE_LOW_LABEL = "2以下"
AGE_HIGH_LABEL = "7以上"

# The level that stands for a missing categorical value.
MISSING_LEVEL = "nan"

NUMERIC_FEATURES = [
    "weight_carried", "diff_rank_bad_vs_overall", "best_final_3f", "last_finish_order",
    "has_prev_race_data", "field_size",
]
CATEGORICAL_FEATURES = [
    "interval_category", "going", "jockey", "has_bad_track_exp", "race_class", "meeting",
    "surface", "distance", "sex", "age_category", "last_class",
]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
