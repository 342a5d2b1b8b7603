"""Measure cleaning: NaN and null are both "no value"."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal notation with an optional exponent; type suffixes and hexadecimal are no numbers.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """The value, or null when it is null or NaN (Spark orders NaN above every number)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_nonneg(c) -> Column:
    """The value, or null when it is null, NaN or negative."""
    c = _col(c)
    return F.when(~F.isnan(c) & (c >= 0), c)


def text_number(c) -> Column:
    """A finite double read from text, or null for empty, non-numeric, NaN or infinite text."""
    v = F.when(_col(c).rlike(NUMBER_TEXT), _col(c).try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def steady_mean(c) -> Column:
    """The mean (an aggregate), the same to the last digit in whatever order the rows are added.

    Values with up to six decimals are summed as decimals; a group that holds any other value gets
    the plain mean. Null without values.
    """
    c = _col(c)
    exact = c.try_cast("decimal(28,6)")
    all_exact = F.bool_and(F.coalesce(exact.cast("double") == c, c.isNull()))
    return F.when(all_exact, F.try_divide(F.try_sum(exact).cast("double"), F.count(c))).otherwise(F.avg(c))
