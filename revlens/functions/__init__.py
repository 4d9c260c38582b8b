"""Column expressions shared by the operators. All are built-in Spark expressions."""

from revlens.functions.categories import category_tokens, raw_category_tokens
from revlens.functions.codec import (
    body_bytes,
    body_byte_length,
    body_char_length,
    body_text,
    is_strict_base64,
)
from revlens.functions.delimited import split_delimited, strip_carriage_return
from revlens.functions.numeric import (
    clamp_unit,
    pearson,
    round_half_away,
    round_mean_half_away,
)
from revlens.functions.timeutil import utc_timestamp, utc_year

__all__ = [
    "body_byte_length",
    "body_bytes",
    "body_char_length",
    "body_text",
    "category_tokens",
    "clamp_unit",
    "is_strict_base64",
    "pearson",
    "raw_category_tokens",
    "round_half_away",
    "round_mean_half_away",
    "split_delimited",
    "strip_carriage_return",
    "utc_timestamp",
    "utc_year",
]
