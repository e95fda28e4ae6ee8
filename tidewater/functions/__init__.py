"""Column expressions shared by the plans."""

from tidewater.functions.columns import (
    array_element,
    classify,
    elapsed_seconds,
    format_amount,
    money,
    money_avg,
    money_sum,
    not_equal_keep_nulls,
    parse_single_json,
    parse_timestamp_ntz,
    scale_to_int,
    title_case,
    update_where,
)

__all__ = [
    "array_element",
    "classify",
    "elapsed_seconds",
    "format_amount",
    "money",
    "money_avg",
    "money_sum",
    "not_equal_keep_nulls",
    "parse_single_json",
    "parse_timestamp_ntz",
    "scale_to_int",
    "title_case",
    "update_where",
]
