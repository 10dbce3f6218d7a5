"""Column expressions shared by the analyses."""

from almanac.functions.expressions import (
    ascii_lower,
    epoch_micros,
    full_name,
    half_up_ratio,
    month_index,
    month_label,
    safe_ratio,
    shift_months,
    undo_double_decoding,
    value_text,
    whole_months,
    year_month,
)

__all__ = [
    "ascii_lower",
    "epoch_micros",
    "full_name",
    "half_up_ratio",
    "month_index",
    "month_label",
    "safe_ratio",
    "shift_months",
    "undo_double_decoding",
    "value_text",
    "whole_months",
    "year_month",
]
