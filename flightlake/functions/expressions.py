"""Null-safe and ANSI-safe column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces, then apply the Unicode upper-case mapping.

    Tabs and other whitespace are kept; NULL stays NULL.
    """
    return F.upper(F.trim(_col(c)))


def to_whole_int(c: ColumnOrName) -> Column:
    """Drop the fraction toward zero and store as int; out-of-range or NaN becomes NULL."""
    return _col(c).try_cast("double").try_cast("int")


def valid_month(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """True when (year, month) names a real calendar month."""
    y, m = _col(year), _col(month)
    return y.between(1, 9999) & m.between(1, 12)


def month_start(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """First day of (year, month); NULL for NULL parts or a month outside 1-12.

    ``make_date`` raises under ANSI mode on an invalid month, so it is guarded.
    """
    y, m = _col(year), _col(month)
    return F.when(valid_month(y, m), F.make_date(y, m, F.lit(1)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def sum_or_null(cols: list[ColumnOrName] | tuple[ColumnOrName, ...]) -> Column:
    """Row-wise sum that is NULL when any term is NULL."""
    terms = [_col(c) for c in cols]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
