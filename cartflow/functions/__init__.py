"""Column builders: text cleaning, numbers, dates and lookups."""

from cartflow.functions.dates import day_of_timestamp_text, parse_date_lenient, parse_order_date
from cartflow.functions.lookup import canonical_country, map_literal
from cartflow.functions.numbers import (
    exact_mean_double,
    exact_sum,
    exact_sum_double,
    is_negative_whole,
    is_whole_number,
    money,
    percent_text,
    round_half_even_2,
    to_number,
    to_whole,
)
from cartflow.functions.text import capitalize, kv_value, null_tokens, strip_ws, title_case

__all__ = [
    "canonical_country",
    "capitalize",
    "day_of_timestamp_text",
    "exact_mean_double",
    "exact_sum",
    "exact_sum_double",
    "is_negative_whole",
    "is_whole_number",
    "kv_value",
    "map_literal",
    "money",
    "null_tokens",
    "parse_date_lenient",
    "parse_order_date",
    "percent_text",
    "round_half_even_2",
    "strip_ws",
    "title_case",
    "to_number",
    "to_whole",
]
