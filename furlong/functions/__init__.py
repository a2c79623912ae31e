"""Column expressions: parsing result text and deriving per-run values, all JVM-side."""

from furlong.functions.text import (
    ascii_digits, parse_race_date, parse_whole_date, race_id_long, strip_tags,
    trimmed_double, trimmed_int, finite_or_null,
)
from furlong.functions.derive import (
    age_category, bad_going_flag, class_level, distance_band, draw_band, finish_label, hash_bucket, log_odds, odds_sample_weight,
    rest_interval_category, scaled_weight, stringify_level,
)
