"""Settings shared by every chart job."""

from dataclasses import dataclass
from datetime import datetime

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Valid play timestamps fall within the years 1 to 9999.
EARLIEST_TS_MS = -62_135_596_800_000
LATEST_TS_MS = 253_402_300_799_999

# A listening session ends after an inactivity gap longer than this.
SESSION_GAP_MS = 30 * MINUTE_MS


def epoch_ms(timestamp: str) -> int:
    """Epoch milliseconds of an ISO 8601 time with a zone, such as ``2025-03-07T00:00Z``."""
    return int(datetime.fromisoformat(timestamp).timestamp() * SECOND_MS)


@dataclass(frozen=True)
class ChartSpec:
    """Chart configuration: top-K size, sliding window and watermark delay.

    Windows are half-open and aligned to the epoch: one starts at every multiple of
    ``slide_ms`` and lasts ``size_ms``. In streaming jobs, a window closes once a play arrives
    with an event time at least ``delay_ms`` past the window end.
    """

    k: int = 100
    size_ms: int = 60 * MINUTE_MS
    slide_ms: int = 5 * MINUTE_MS
    delay_ms: int = 10 * SECOND_MS

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError("the slide must be positive and no longer than the window")
        if self.delay_ms < 0:
            raise ValueError("the delay must not be negative")

    def last_closed_window(self, high_water_ms: int) -> int:
        """Return the start of the latest closed window, given the maximum event time seen."""
        return (
            (high_water_ms - self.delay_ms - self.size_ms)
            // self.slide_ms
            * self.slide_ms
        )


HOURLY = ChartSpec()
