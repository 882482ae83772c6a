"""Numeric column builders: validated parsing, rounding and exact money sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed run of ASCII digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Optionally signed decimal with optional exponent; no thousands separators.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Scale used when doubles are summed exactly.  Money values carry at most a
# few decimals; twelve keeps every digit that matters for 2-place rounding.
MONEY_DECIMAL = "decimal(38,12)"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number(c: Column | str) -> Column:
    return _col(c).rlike(WHOLE_NUMBER)


def is_negative_whole(c: Column | str) -> Column:
    """True for whole-number text below zero ('-0' is not); no overflow for long digit runs."""
    return _col(c).rlike(r"^-0*[1-9]")


def to_number(c: Column | str) -> Column:
    """Decimal text to double; null for anything else, including NaN, infinity and '1,250.00'."""
    c = _col(c)
    parsed = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(_INF), parsed)


def to_whole(c: Column | str) -> Column:
    """Whole-number text to bigint; null when not a whole number or out of range."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def round_half_even_2(c: Column | str) -> Column:
    """Round a double to 2 places the way a scale-then-``rint`` does: ``rint(x * 100) / 100``."""
    return F.rint(_col(c) * 100) / 100


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column, as ``decimal(38,12)``."""
    return F.sum(_col(c).cast(MONEY_DECIMAL))


def money(total: Column) -> Column:
    """Round an exact (decimal) total half away from zero at 2 places and return it as double."""
    return F.round(total, 2).cast("double")


def exact_sum_double(c: Column | str) -> Column:
    """Exact sum returned as a double (no rounding)."""
    return exact_sum(c).cast("double")


def exact_mean_double(c: Column | str) -> Column:
    """Mean of the non-null values, from the exact sum; null when there are none."""
    c = _col(c)
    return F.try_divide(exact_sum(c), F.count(c)).cast("double")


def percent_text(fraction: Column) -> Column:
    """Fraction as percentage text: 0.5 -> '50.0%', 1/3 -> '33.33%', 0 -> '0.0%'."""
    return F.concat(round_half_even_2(fraction * 100).cast("string"), F.lit("%"))
