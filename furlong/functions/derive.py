"""Per-run values derived from typed columns: buckets, flags, labels and transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furlong.schema import (
    AGE_HIGH_LABEL, AGE_LOW_LABEL, BAD_GOING, CLASS_LEVELS, DEBUT_LABEL, DISTANCE_EDGES, DISTANCE_LABELS,
    DRAW_EDGES, DRAW_LABELS, MISSING_LEVEL,
    REST_EDGES, REST_LABELS,
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rest_interval_category(days) -> Column:
    """Left-closed rest-gap buckets; a missing gap (no earlier start) is a debut."""
    d = _col(days)
    expr = F.when(d.isNull(), F.lit(DEBUT_LABEL))
    for edge, label in zip(REST_EDGES, REST_LABELS):
        expr = expr.when(d < edge, F.lit(label))
    return expr.otherwise(F.lit(REST_LABELS[-1]))


def class_level(race_class) -> Column:
    """The level of a race class (1 entry to 8 G1); an unknown or missing class has none."""
    c = _col(race_class)
    expr = F.when(c.isNull(), F.lit(None).cast("int"))
    for name, level in CLASS_LEVELS.items():
        expr = expr.when(c == name, F.lit(level))
    return expr


def distance_band(distance) -> Column:
    """Right-closed distance bands (sprint to extended); a missing distance has no band."""
    d = _col(distance)
    expr = F.when(d.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(DISTANCE_EDGES, DISTANCE_LABELS):
        expr = expr.when(d <= edge, F.lit(label))
    return expr.otherwise(F.lit(DISTANCE_LABELS[-1]))


def draw_band(horse_no) -> Column:
    """Right-closed horse-number bands (inner, middle, outer); a missing number has no band."""
    n = _col(horse_no)
    expr = F.when(n.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(DRAW_EDGES, DRAW_LABELS):
        expr = expr.when(n <= edge, F.lit(label))
    return expr.otherwise(F.lit(DRAW_LABELS[-1]))


def age_category(age) -> Column:
    """Right-closed age buckets: at most 2, each year 3 to 6, then above 6; NULL stays NULL."""
    a = _col(age)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a <= 2, F.lit(AGE_LOW_LABEL))
            .when(a <= 6, a.cast("string"))
            .otherwise(F.lit(AGE_HIGH_LABEL)))


def bad_going_flag(going, bad=BAD_GOING) -> Column:
    """1 on bad going (exact text), else 0, also when going is missing."""
    return F.when(_col(going).isin(list(bad)), 1).otherwise(0)


def finish_label(finish, target: str = "top3") -> Column:
    """1 for a top-3 finish (target top3) or a win (any other target), else 0."""
    f = _col(finish)
    hit = f <= 3 if target == "top3" else f == 1
    return F.when(hit, 1).otherwise(0)


def stringify_level(c) -> Column:
    """A categorical value as text, with the missing level for NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING_LEVEL))


def log_odds(odds) -> Column:
    """Natural log of win odds; NULL when odds are missing or not above 0."""
    o = _col(odds)
    return F.when(o > 0, F.log(o))


def scaled_weight(weight) -> Column:
    """Carried weight rescaled as (weight - 48) * 2."""
    return (_col(weight) - F.lit(48.0)) * F.lit(2.0)


def odds_sample_weight(odds) -> Column:
    """Training weight ln(1 + odds), so long shots count for more."""
    return F.log1p(_col(odds))


def hash_bucket(key: Column, n: int, seed: int = 42) -> Column:
    """A bucket in [0, n) from the md5 of the seed and a key: stable across reruns and layouts."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % F.lit(n)).cast("int")
