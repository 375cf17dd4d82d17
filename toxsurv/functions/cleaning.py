"""Cleaning expressions for text, codes, months, dates and doses.

ANSI mode makes bad casts throw, so every parse here goes through a ``try_`` function or a guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from toxsurv.functions.codebooks import AGE_BANDS, MISSING_MARKERS, PLACEHOLDER_PATIENT_ID, UNKNOWN_AGE_GROUP

# White space as Python's str.strip() sees it, as a set of characters for trimming without a regular expression.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
               "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Spark's ``trim`` only removes blanks)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_missing(c: str | Column) -> Column:
    """True for null and for text that, trimmed, is a missing marker."""
    return col_of(c).isNull() | strip(c).isin(MISSING_MARKERS)


def null_if_missing(c: str | Column) -> Column:
    """The value unchanged, or null when it is a missing marker."""
    return F.when(~is_missing(c), col_of(c))


def is_patient(c: str | Column) -> Column:
    """True for a usable patient id: not null and not the all-zero placeholder."""
    return col_of(c).isNotNull() & (col_of(c) != F.lit(PLACEHOLDER_PATIENT_ID))


def patient_or_null(c: str | Column) -> Column:
    """The patient id, or null for a missing or placeholder id (so it never forms a hot join key)."""
    return F.when(is_patient(c), col_of(c))


def _valid_month_text(c: str | Column) -> Column:
    return strip(c).rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def month_year(c: str | Column) -> Column:
    """Year of a ``yyyyMM`` month text, or null when the text is not six digits with month 01-12."""
    s = strip(c)
    return F.when(_valid_month_text(c), F.substring(s, 1, 4).cast("int"))


def valid_month(c: str | Column) -> Column:
    """The trimmed ``yyyyMM`` text when it is valid, else null."""
    return F.when(_valid_month_text(c), strip(c))


# Accepted date layouts, checked before parsing: Y/M/D (one or two digits for month and day) with an
# optional H:M:S, or YYYY-MM-DD.
_DATE_LAYOUT = r"^[0-9]{4}(/[0-9]{1,2}/[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?|-[0-9]{2}-[0-9]{2})$"

def parse_timestamp(c: str | Column) -> Column:
    """Lenient extract timestamp.

    Accepts ``Y/M/D`` with or without leading zeros, optionally followed by ``H:M:S``, and ``YYYY-MM-DD``.
    Impossible dates and times (30 February, hour 24, second 60, year 0) and any other text give null.
    The layout check runs first, so the parser only ever sees text of an accepted shape; the expression
    stays small when the optimizer copies it into a filter. The result has no time zone, so the session's
    zone can't move it.
    """
    t = strip(c)
    readable = t.rlike(_DATE_LAYOUT) & ~t.startswith("0000")
    return F.when(readable, F.translate(t, "/", "-").try_cast("timestamp_ntz"))


def parse_decimal(c: str | Column) -> Column:
    """Decimal text (a comma read as the point) as a double; any other text gives null."""
    s = F.regexp_replace(strip(c), ",", ".")
    return F.when(s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast("double"))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour days from start to end, truncated toward zero; null if either is null."""
    return F.timestamp_diff("DAY", col_of(start), col_of(end)).cast("int")


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even, writing negative zero as zero."""
    r = F.bround(col_of(c), digits)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def safe_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator, null when the denominator is zero or null."""
    return F.try_divide(col_of(numerator) * F.lit(100.0), col_of(denominator))


def age_group(c: str | Column) -> Column:
    """Inclusive age band; null, negative or above 150 gives ``Unknown``."""
    age = col_of(c)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_AGE_GROUP))
