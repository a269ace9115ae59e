"""Column expressions shared by the operators."""

from tidemark.functions.durations import to_micros
from tidemark.functions.timecols import (
    epoch_micros,
    floor_div,
    local_day,
    utc_day,
    utc_text,
    window_end_of,
)
from tidemark.functions.hashing import visitor_bit

__all__ = [
    "to_micros", "epoch_micros", "floor_div", "local_day", "utc_day", "utc_text",
    "window_end_of", "visitor_bit",
]
