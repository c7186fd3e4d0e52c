"""Scalar column expressions.

All of these compile to Catalyst expressions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's spelling of a missing value in text exported from CSV.
NULL_TOKEN = "\\N"

_WHITE_SPACE = " \t\n\r\f\v"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Text with white space removed from both ends."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def clean_text(c, token: str = NULL_TOKEN) -> Column:
    """Trimmed text, or NULL for the missing token, an empty or all-blank cell."""
    t = strip_space(c)
    return F.when((t == F.lit(token)) | (t == F.lit("")), F.lit(None)).otherwise(t)


def missing_text(c, token: str = NULL_TOKEN) -> Column:
    """The text as stored, but NULL where the cell is missing (token, empty, blank)."""
    col = _col(c)
    t = strip_space(col)
    return F.when((t == F.lit(token)) | (t == F.lit("")), F.lit(None)).otherwise(col)


def parse_number(c, dtype: str, token: str = NULL_TOKEN) -> Column:
    """Parse feed text to ``dtype``; missing and unparseable cells become NULL."""
    return clean_text(c, token).try_cast(dtype)


def unparseable(c, dtype: str, token: str = NULL_TOKEN) -> Column:
    """True where a cell holds a value (not missing) that does not parse as ``dtype``."""
    t = clean_text(c, token)
    return t.isNotNull() & t.try_cast(dtype).isNull()


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so aggregates skip it rather than propagate it."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None)).otherwise(col)


def join_names(first, last) -> Column:
    """First and last name joined with no separator; NULL if either is NULL."""
    return F.concat(_col(first), _col(last))


def parse_date(c, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to date with an explicit pattern; unparseable text gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(pattern)).cast("date")


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero: 14.5 gives 15."""
    return F.round(_col(c), scale)


def round_half_even(c, scale: int = 0) -> Column:
    """Banker's rounding: 14.5 gives 14, 15.5 gives 16."""
    return F.bround(_col(c), scale)


def flag(condition: Column) -> Column:
    """1 where the condition holds, 0 otherwise (NULL counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def flag_label(c, no: str = "No", yes: str = "yes") -> Column:
    """0 gives ``no``; anything else, NULL included, gives ``yes``."""
    return F.when(_col(c) == 0, F.lit(no)).otherwise(F.lit(yes))


def in_band(c, lo: float = 15, hi: float = 19) -> Column:
    """1 where the value lies in [lo, hi], else 0."""
    return flag(_col(c).between(lo, hi))


def safe_ratio(num, den) -> Column:
    """num / den, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """num / den, 0 when the denominator is 0 (the convention of precision and recall)."""
    return F.coalesce(safe_ratio(num, den), F.lit(0.0))
