"""Scalar column expressions shared by the reports."""

from ledgerlens.functions.expressions import (
    concat_label,
    days_floor,
    days_trunc,
    flag_equal,
    month_abbr,
    month_name,
    month_start,
    null_safe_divide,
    parse_date,
    round_exact,
    round_ratio,
    snake_case,
    to_double,
)
