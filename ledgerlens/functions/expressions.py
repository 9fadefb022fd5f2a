"""Column expressions with exact, engine-independent semantics.

Every helper returns a ``Column`` built from built-in Spark functions, so it
stays inside whole-stage code generation and never calls back into Python.

Rounding convention: ratios and means are rounded half away from zero on the
exact value. ``round_ratio`` computes the rounded quotient with integral
division on exact decimals instead of dividing first and rounding the
already-rounded quotient, which would round twice (1.0049999 -> 1.005000 ->
1.01).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType

# Operands of round_ratio are cast to this exact type: 26 integer digits and
# 4 decimals cover money sums (2 or 4 decimals) and row counts at any scale
# while leaving headroom for the scaling below without losing precision.
_RATIO_OPERAND = DecimalType(30, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: Column | str) -> Column:
    """Exact value converted to double for output."""
    return _col(c).cast(DoubleType())


def _floor_div_nonneg(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for exact ``a >= 0`` and ``b > 0``, as a long.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal division
    that follows has an integral, exactly representable result.
    """
    return ((a - F.pmod(a, b)) / b).cast(LongType())


def round_ratio(num: Column | str, den: Column | str, digits: int = 2,
                factor: int = 100) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` places.

    Returns a double, or NULL when either side is NULL or the divisor is 0.
    Computed as ``sign * floor((2 * factor * 10^digits * |n| + |d|) / (2 * |d|))``
    on exact decimals, which is the correctly rounded exact quotient.
    """
    n = _col(num).cast(_RATIO_OPERAND)
    d = _col(den).cast(_RATIO_OPERAND)
    scale = 10 ** digits
    sign = (F.signum(n) * F.signum(d)).cast(LongType())
    top = F.abs(n) * F.lit(2 * factor * scale) + F.abs(d)
    bottom = F.abs(d) * F.lit(2)
    rounded = _floor_div_nonneg(top, bottom) * sign
    return F.when(d != 0, rounded.cast(DoubleType()) / F.lit(float(scale)))


def round_exact(c: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(_col(c), digits).cast(DoubleType())


def null_safe_divide(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL instead of an error or infinity for a zero divisor."""
    return F.try_divide(_col(num), F.nullif(_col(den), F.lit(0)))


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text into a date; NULL for NULL or unparseable text."""
    return F.try_to_date(_col(c), fmt)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date or zone-less timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_name(c: Column | str) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(F.to_date(_col(c)), "MMMM")


def month_abbr(month_num: Column | str) -> Column:
    """Three-letter English month abbreviation for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month_num), F.lit(1)), "MMM")


def days_trunc(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, truncated toward zero.

    Both are zone-less timestamps; their difference is a day-time interval,
    so no session time zone or daylight-saving shift is involved
    (47 hours -> 1, minus 36 hours -> -1).
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast(LongType())


def days_floor(start: Column | str, end: Column | str) -> Column:
    """Whole days elapsed from ``start`` to ``end``, rounded down (-36 h -> -2)."""
    span = _col(end) - _col(start)
    whole = days_trunc(start, end)
    behind = (span < F.make_dt_interval(whole.cast(IntegerType()))).cast(LongType())
    return whole - behind


def flag_equal(a: Column | str, b: Column | str) -> Column:
    """True when both sides are non-NULL and equal, else False (never NULL)."""
    return F.coalesce(_col(a) == _col(b), F.lit(False))


def concat_label(prefix: str, c: Column | str) -> Column:
    """``prefix`` followed by the value as text; NULL parts are skipped."""
    return F.concat_ws("", F.lit(prefix), _col(c).cast("string"))


_CAMEL_BOUNDARY = re.compile(r"([a-z0-9])([A-Z])")


def snake_case(name: str) -> str:
    """Column name to snake_case: 'EmployeeNumber' -> 'employee_number'.

    An underscore goes between a lower-case letter or digit and a following
    upper-case letter; then everything is lower-cased.
    """
    return _CAMEL_BOUNDARY.sub(r"\1_\2", name).lower()
