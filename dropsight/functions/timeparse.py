"""Parsing of campaign period text and UTC day bounds.

Campaign periods are text: timestamps as ``YYYY-MM-DD HH:MM:SS`` with an
optional `` UTC`` suffix, dates as ``YYYY-MM-DD``.  Parsing never raises; an
unparsable value becomes NULL so that validation can name it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_timestamp(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` with optional `` UTC`` suffix, as a UTC timestamp."""
    stripped = F.regexp_replace(F.trim(_col(text)), r"\s+UTC$", "")
    return F.try_to_timestamp(stripped, F.lit(_TS_FORMAT))


def parse_day(text: Column | str) -> Column:
    """``YYYY-MM-DD`` as a date; NULL when it does not parse."""
    stripped = F.trim(_col(text))
    parsed = F.try_to_timestamp(stripped, F.lit(_DATE_FORMAT))
    return F.to_date(parsed)


def day_start(day: Column | str) -> Column:
    """00:00:00 UTC of a date, as a timestamp."""
    return F.to_timestamp(_col(day))


def day_end(day: Column | str) -> Column:
    """Last microsecond of a UTC date (inclusive upper bound for whole days)."""
    return F.to_timestamp(F.date_add(_col(day), 1)) - F.expr("INTERVAL 1 MICROSECOND")
