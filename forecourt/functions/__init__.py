"""Column helpers shared by the operators: dates, money and text matching."""

from forecourt.functions.dates import (
    as_date,
    at_midnight,
    from_look_back,
    in_look_back,
    month_start,
    months_before,
)
from forecourt.functions.money import (
    cents_to_units,
    decimal_sum,
    exact_resum,
    rounded_ratio,
)
from forecourt.functions.text import contains_any_case, contains_exact_case, norm_key

__all__ = [
    "as_date",
    "at_midnight",
    "cents_to_units",
    "contains_any_case",
    "contains_exact_case",
    "decimal_sum",
    "exact_resum",
    "from_look_back",
    "in_look_back",
    "month_start",
    "months_before",
    "norm_key",
    "rounded_ratio",
]
