"""Parsing the text fields of result files and pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width digits and their ASCII counterparts, in order 0-9.
FULLWIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# A Japanese calendar date: year, month and day, e.g. 2019年4月7日.
JP_DATE_PATTERN = r"([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c) -> Column:
    """Full-width digits read as ASCII digits."""
    return F.translate(_col(c), FULLWIDTH_DIGITS, ASCII_DIGITS)


def parse_race_date(c) -> Column:
    """The first Y年M月D日 anywhere in the text (full-width digits allowed); NULL if none or impossible."""
    found = F.regexp_extract(ascii_digits(c), JP_DATE_PATTERN, 0)
    # A cast reads Y-M-D several times faster than a date pattern reads the text as it is.
    return F.translate(found, "年月日", "--").try_cast("date")


def parse_whole_date(c) -> Column:
    """A date only when the whole trimmed text is Y年M月D日."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^" + JP_DATE_PATTERN + "$"), F.try_to_date(t, "yyyy年M月d日"))


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def trimmed_double(c) -> Column:
    """Trimmed text as a finite double; junk such as abc, NaN, --- or empty is NULL."""
    return finite_or_null(F.trim(_col(c)).try_cast("double"))


def trimmed_int(c) -> Column:
    """Trimmed text as an integer; NULL when it is not one."""
    return F.trim(_col(c)).try_cast("int")


def race_id_long(c) -> Column:
    """A race id as a 64-bit integer; NULL when not numeric."""
    return F.trim(_col(c)).try_cast("long")


def strip_tags(c) -> Column:
    """Cell text without markup, trimmed."""
    return F.trim(F.regexp_replace(_col(c), "<[^>]*>", ""))
