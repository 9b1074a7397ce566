"""Durations, time truncation and strict ISO-8601 parsing."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time text: YYYY-MM-DD, `T` or a space, HH:MM with optional
# seconds and fraction, then an optional `Z` or +/-HH:MM offset (none means UTC).
ISO_DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
                        r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$")

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def duration_seconds(duration) -> int:
    """Seconds in a duration given as ``"5 minutes"``, a ``timedelta`` or a number."""
    if isinstance(duration, _dt.timedelta):
        return int(duration.total_seconds())
    if isinstance(duration, (int, float)):
        return int(duration)
    match = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", str(duration).lower())
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"unsupported duration: {duration!r}")
    return int(match.group(1)) * _UNITS[match.group(2)]


def floor_time(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since 1970-01-01 UTC."""
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def parse_iso_timestamp(text: Column) -> Column:
    """Timestamp from strict ISO-8601 date-time text; NULL when the text is not one.

    An offset or ``Z`` is honoured, no offset means UTC (the session zone), and a
    fraction is kept to the microsecond. Impossible dates (month 13) are NULL.
    """
    return F.when(text.rlike(ISO_DATETIME_PATTERN), F.try_to_timestamp(text))
