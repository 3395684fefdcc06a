"""Column expressions shared by all jobs (all JVM-side, no Python UDFs)."""

from dropsight.functions.addresses import ZERO_ADDRESS, hex_text, lower_text
from dropsight.functions.numbers import (
    at_least_share,
    at_most_share,
    exact_amount,
    pct,
    to_units,
)
from dropsight.functions.timeparse import (
    day_end,
    day_start,
    parse_day,
    parse_utc_timestamp,
)

__all__ = [
    "ZERO_ADDRESS",
    "at_least_share",
    "at_most_share",
    "day_end",
    "day_start",
    "exact_amount",
    "hex_text",
    "lower_text",
    "parse_day",
    "parse_utc_timestamp",
    "pct",
    "to_units",
]
