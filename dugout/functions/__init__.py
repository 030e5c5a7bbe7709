"""Column helpers shared by every job."""

from dugout.functions.columns import (
    concat_text,
    decade_of,
    dollars,
    exact_ratio,
    flag_set,
    int_div,
    safe_corr,
    text_year,
)

__all__ = [
    "concat_text", "decade_of", "dollars", "exact_ratio", "flag_set", "int_div",
    "safe_corr", "text_year",
]
