"""Durations written as text ('5 seconds', '1 hour') converted to microseconds."""

from __future__ import annotations

import re

# Microseconds per unit name; a plural 's' is accepted too.
_UNIT_MICROS = {
    "microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
    "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def to_micros(duration: str | int) -> int:
    """'1 hour' -> 3600000000; '1 minute 30 seconds' also works; ints pass through."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    total, parts = 0, 0
    for match in re.finditer(r"(-?\d+)\s*([a-z]+)", text):
        unit = match.group(2)
        unit = unit[:-1] if unit.endswith("s") and unit[:-1] in _UNIT_MICROS else unit
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown time unit in {duration!r}")
        total += int(match.group(1)) * _UNIT_MICROS[unit]
        parts += 1
    if parts == 0:
        raise ValueError(f"cannot read duration {duration!r}")
    return total
