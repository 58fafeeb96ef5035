"""Column expressions shared by the operators."""

from tagpulse.functions.codec import decode_integer, decode_text, encode_integer, integer_reject_reason
from tagpulse.functions.epoch import (
    ceil_div,
    epoch_micros,
    floor_div,
    hour_start,
    utc_date,
    window_end_for_time,
    window_start_seconds,
)
from tagpulse.functions.json_fields import post_fields, reject_reason
from tagpulse.functions.text import fold, is_hashtag, token_array

__all__ = [
    "ceil_div",
    "decode_integer",
    "decode_text",
    "encode_integer",
    "epoch_micros",
    "floor_div",
    "fold",
    "hour_start",
    "integer_reject_reason",
    "is_hashtag",
    "post_fields",
    "reject_reason",
    "token_array",
    "utc_date",
    "window_end_for_time",
    "window_start_seconds",
]
