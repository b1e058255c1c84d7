"""Column expressions shared by the operators."""

from martcraft.functions.exact import (
    RATING_UNITS,
    integral_div,
    money_cents,
    month_name,
    pct_text,
    rating_units,
    rescale_score,
    round_div,
    segment_label,
    segment_position,
    whole_days,
    sql_money_cents,
    sql_month_name,
    sql_pct_text,
    sql_round_div,
    sql_segment_label,
    sql_segment_position,
)

__all__ = [
    "RATING_UNITS",
    "integral_div",
    "money_cents",
    "month_name",
    "pct_text",
    "rating_units",
    "rescale_score",
    "round_div",
    "segment_label",
    "segment_position",
    "whole_days",
    "sql_money_cents",
    "sql_month_name",
    "sql_pct_text",
    "sql_round_div",
    "sql_segment_label",
    "sql_segment_position",
]
