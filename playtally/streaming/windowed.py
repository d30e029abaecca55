"""Base class for streaming jobs that compute sliding-window counts and charts.

Spark's windowed aggregation (see :mod:`playtally.streaming.watermarked`) shuffles and stores one
row per song per window, and cannot be read while a window is open. A chart needs only a hundred
of those rows. These jobs instead store tallies (partial counts, one row per song and slide) and
pass closing windows to the batch operators. Both approaches produce the same counts.
"""

from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame

from playtally.config import EARLIEST_TS_MS, LATEST_TS_MS, ChartSpec
from playtally.operators.charts import build_window_charts
from playtally.operators.windows import (
    filter_countable_plays,
    labelled_tally,
    merge_tallies,
    tally,
    compute_window_counts,
)
from playtally.sources.stores import VersionedTable
from playtally.streaming.job import MicroBatchJob, advance_high_water_mark


@dataclass(frozen=True)
class WindowBatch:
    """The windows starting in ``[first_ms, last_ms]`` and the tallies that overlap them."""

    tallies: DataFrame
    spec: ChartSpec
    first_ms: int
    last_ms: int
    clipped: bool = False

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to these windows, since the tallies also yield incomplete counts for others."""
        return df.filter(f"window_start_ms BETWEEN {self.first_ms} AND {self.last_ms}")

    def counts(self) -> DataFrame:
        return self.only(
            compute_window_counts(self.tallies, self.spec, clipped=self.clipped)
        )

    def charts(self, *group_cols: str) -> DataFrame:
        return self.only(
            build_window_charts(
                self.tallies, self.spec, group_cols, clipped=self.clipped
            )
        )


class WindowJob(MicroBatchJob):
    """Maintains open-window tallies in ``open``, grouped by song and the string columns ``keys``.

    After each micro-batch, a window closes if it ends at or before the watermark (the latest event
    time minus the delay). Late plays are dropped from closed windows but still count in open ones.
    A micro-batch that closes no window only appends its own tallies to the state.
    """

    keys: tuple[str, ...] = ()
    label_type: str | None = None
    # Whether :meth:`advance` clips the window ranges of the tallies.
    clips = False

    def plays(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the micro-batch's plays with any ``keys``. The result is read several times."""
        return batch_df

    def advance(
        self, plays: DataFrame, metadata: dict[str, Any], batch_id: int
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Return the tallies of ``plays`` and the new state metadata with ``high_water_ms``."""
        prev_high_water_ms = metadata.get("high_water_ms", EARLIEST_TS_MS)
        return self.tallies(plays), {
            "high_water_ms": advance_high_water_mark(plays, "ts_ms", prev_high_water_ms)
        }

    def on_close(self, closed_windows: WindowBatch, batch_id: int) -> None:
        """Handle the windows that a micro-batch has closed."""

    def on_delivery(
        self, open_windows: WindowBatch, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Handle the windows that remain open after a micro-batch."""

    @cached_property
    def state(self) -> VersionedTable:
        columns = [f"{name} STRING" for name in ("song_id", *self.keys)]
        columns += ["first_window BIGINT", "last_window BIGINT", "play_count BIGINT"]
        columns += [f"label {self.label_type}"] if self.label_type else []
        return VersionedTable(self.spark, self.folder / "open", ", ".join(columns))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.has(batch_id):
            return
        prev_metadata = self.state.note()
        new_tallies, metadata = self.advance(
            filter_countable_plays(self.plays(batch_df, batch_id)),
            prev_metadata,
            batch_id,
        )
        prev_high_water_ms = prev_metadata.get("high_water_ms", EARLIEST_TS_MS)
        high_water_ms = metadata["high_water_ms"]
        all_tallies = new_tallies.unionByName(self.state.read())

        closed_windows = self.closed_between(
            all_tallies, prev_high_water_ms, high_water_ms
        )
        any_closed = closed_windows.first_ms <= closed_windows.last_ms
        if any_closed:
            self.on_close(closed_windows, batch_id)
        self.on_delivery(self.open_at(all_tallies, high_water_ms), batch_df, batch_id)

        if any_closed:
            self.save(all_tallies, batch_id, **metadata)
        else:
            merge = partial(self._merged_if_open, high_water_ms=high_water_ms)
            self.state.extend(new_tallies, merge, batch_id, **metadata)

    def tallies(self, plays: DataFrame) -> DataFrame:
        return (labelled_tally if self.label_type else tally)(
            plays, self.spec, *self.keys
        )

    def closed_between(
        self, tallies: DataFrame, prev_high_water_ms: int, high_water_ms: int
    ) -> WindowBatch:
        """Return the windows that close between the previous and current high-water marks."""
        return self._windows(
            tallies, prev_high_water_ms, self.spec.last_closed_window(high_water_ms)
        )

    def open_at(self, tallies: DataFrame, high_water_ms: int) -> WindowBatch:
        return self._windows(tallies, high_water_ms, LATEST_TS_MS)

    def save(
        self, tallies: DataFrame, batch_id: int, high_water_ms: int, **metadata: Any
    ) -> None:
        """Overwrite the state with the ``tallies`` that still overlap an open window."""
        merged = self._merged_if_open(tallies, high_water_ms)
        self.state.replace(merged, batch_id, high_water_ms=high_water_ms, **metadata)

    def _merged_if_open(self, tallies: DataFrame, high_water_ms: int) -> DataFrame:
        return merge_tallies(
            self.open_at(tallies, high_water_ms).tallies, ["song_id", *self.keys]
        )

    def _windows(
        self, tallies: DataFrame, open_at_ms: int, last_ms: int
    ) -> WindowBatch:
        first_ms = self.spec.last_closed_window(open_at_ms) + self.spec.slide_ms
        overlapping = tallies.filter(
            f"last_window >= {first_ms} AND first_window <= {last_ms}"
        )
        return WindowBatch(overlapping, self.spec, first_ms, last_ms, self.clips)
