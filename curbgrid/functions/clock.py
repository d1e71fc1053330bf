"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` would convert these values through the session
time zone and shift any that fall in a daylight-saving gap. Interval arithmetic avoids this.
"""

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

SECONDS_PER_HOUR = 3600
HOURS_PER_WEEK = 168


def interval(seconds: int) -> str:
    """Return an interval literal for the given number of seconds."""
    return f"INTERVAL '{seconds}' SECOND"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return f"double(cast({end} - {start} AS DECIMAL(20, 6)))"


def to_microseconds(timestamp: str) -> str:
    """Convert a timestamp to integer microseconds since 0001-01-01."""
    return f"bigint(cast({timestamp} - {_ORIGIN} AS DECIMAL(20, 6)) * 1000000)"


def period(timestamp: str, seconds: int) -> str:
    """Return the index of the tumbling window of length ``seconds`` that contains the timestamp."""
    return f"(({timestamp} - {_ORIGIN}) DIV {interval(seconds)})"


def period_start(timestamp: str, seconds: int) -> str:
    """Round a timestamp down to a multiple of ``seconds``."""
    return f"({_ORIGIN} + {period(timestamp, seconds)} * {interval(seconds)})"


def hour_of_week(timestamp: str) -> str:
    """Return the hour of the week, from 0 (Monday 00:00) to 167 (Sunday 23:00)."""
    return f"int({period(timestamp, SECONDS_PER_HOUR)} % {HOURS_PER_WEEK})"


def hour_of_day_type(timestamp: str) -> str:
    """Return the hour of the day as 0 to 23 on weekdays and 24 to 47 on Saturdays and Sundays."""
    return f"(hour({timestamp}) + IF(weekday(date({timestamp})) >= 5, 24, 0))"
