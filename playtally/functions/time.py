"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from playtally.config import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS

ARRIVAL_MS = "unix_millis(arrived_at)"


def floor_to(ms: str, step_ms: int) -> str:
    """Round ``ms`` down to a multiple of ``step_ms``, including for pre-epoch values."""
    return f"(({ms}) - pmod({ms}, {step_ms}L))"


def ceil_to(ms: str, step_ms: int) -> str:
    """Round ``ms`` up to a multiple of ``step_ms``."""
    return f"(({ms}) + pmod(-({ms}), {step_ms}L))"


def utc_date(ms: str) -> str:
    """Return the UTC calendar date of ``ms``."""
    return f"date_from_unix_date(int({floor_to(ms, DAY_MS)} DIV {DAY_MS}))"


ARRIVAL_DAY = f"unix_date({utc_date(ARRIVAL_MS)})"


def arrival_period(step_ms: int) -> str:
    """Round ``arrived_at`` down to a multiple of ``step_ms`` and return it as a timestamp."""
    return f"timestamp_millis({floor_to(ARRIVAL_MS, step_ms)})"


def iso_instant(ms: str) -> str:
    """Format ``ms`` as ISO 8601, such as ``2025-03-04T18:05:00Z``, omitting zero milliseconds."""
    time_of_day = (
        f"format_string('T%02d:%02d:%02d', pmod({ms}, {DAY_MS}) DIV {HOUR_MS},"
        f" pmod({ms}, {HOUR_MS}) DIV {MINUTE_MS}, pmod({ms}, {MINUTE_MS}) DIV {SECOND_MS})"
    )
    millis = f"pmod({ms}, {SECOND_MS})"
    fraction = f"if({millis} = 0, '', format_string('.%03d', {millis}))"
    return f"concat(string({utc_date(ms)}), {time_of_day}, {fraction}, 'Z')"
