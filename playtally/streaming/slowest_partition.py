"""An event-time watermark that tracks the slowest partition of the topic.

A window closes on the first play at which every partition has reached the window end plus the
delay. This is evaluated per play in arrival order, so results are independent of micro-batch
boundaries, and a stalled partition delays charts without dropping plays.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from playtally.config import EARLIEST_TS_MS, ChartSpec
from playtally.functions.time import ARRIVAL_MS, floor_to
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.windows import RANGE, clip, explode_window_ranges
from playtally.sources.scratch import materialize


@dataclass(frozen=True)
class SlowestPartition:
    """The ``partitions`` to track from the start. Others are tracked from their first play.

    If ``idle_ms`` is set, a partition is idle when its last arrival lags the newest arrival by more
    than that. Windows blocked only by idle partitions close at the end of the micro-batch, so
    plays from those partitions may then be dropped as late.
    """

    partitions: tuple[int, ...]
    idle_ms: int | None = None


class PartitionWatermarkTracker:
    """Advances the watermark over a micro-batch of ``plays``, given the previous ``metadata``.

    The metadata holds the job's ``high_water_ms`` and each partition's latest event time and
    arrival time. The updated metadata is exposed as ``note``.
    """

    def __init__(
        self,
        plays: DataFrame,
        metadata: dict[str, Any],
        policy: SlowestPartition,
        spec: ChartSpec,
    ) -> None:
        self._plays, self._spec = plays, spec
        self._before_ms = metadata.get("high_water_ms", EARLIEST_TS_MS)
        self._earlier = {
            int(key): tuple(times)
            for key, times in metadata.get("partitions", {}).items()
        }
        batch_stats = aggregate(
            plays,
            ["partition_id"],
            "max(ts_ms)",
            f"min({ARRIVAL_MS})",
            f"max({ARRIVAL_MS})",
        ).collect()

        default_times = (
            EARLIEST_TS_MS,
            min((row[2] for row in batch_stats), default=None),
        )
        latest_times = {
            **dict.fromkeys(policy.partitions if batch_stats else (), default_times),
            **self._earlier,
        }
        for partition, ts_ms, _, arrived_ms in batch_stats:
            latest_times[partition] = tuple(
                map(
                    max, latest_times.get(partition, default_times), (ts_ms, arrived_ms)
                )
            )
        latest_arrival_ms = max(
            (arrived_ms for _, arrived_ms in latest_times.values()), default=None
        )
        active_event_times = [
            ts_ms
            for ts_ms, arrived_ms in latest_times.values()
            if policy.idle_ms is None
            or latest_arrival_ms - arrived_ms <= policy.idle_ms
        ]
        self._slowest_ms = min(
            (ts_ms for ts_ms, _ in latest_times.values()), default=EARLIEST_TS_MS
        )
        self._after_ms = max(
            self._before_ms, min(active_event_times, default=EARLIEST_TS_MS)
        )
        self.note = {"high_water_ms": self._after_ms, "partitions": latest_times}

    def closings(self, tallies: DataFrame) -> DataFrame:
        """Return ``window_start_ms, closing`` for windows of ``tallies`` that close in this batch.

        ``closing`` is the ``seq`` of the play that closes the window. The only global sort runs
        over one row per partition and slide, not over individual plays.
        """
        spec = self._spec
        prev_closed_ms, slowest_closed_ms, last_closed_ms = map(
            spec.last_closed_window, (self._before_ms, self._slowest_ms, self._after_ms)
        )
        ranges = clip(
            tallies.select(*RANGE).distinct(),
            prev_closed_ms + spec.slide_ms,
            last_closed_ms,
        )
        windows = (
            explode_window_ranges(ranges, spec).select("window_start_ms").distinct()
        )
        timeline = windows.unionByName(self._advances(), allowMissingColumns=True)
        closing_seq = expr("max(seq) OVER (ORDER BY window_start_ms)")
        if last_closed_ms > slowest_closed_ms:
            max_seq = self._plays.selectExpr("max(seq)").scalar()
            closing_seq = when(
                col("window_start_ms") > slowest_closed_ms, max_seq
            ).otherwise(closing_seq)
        return (
            timeline.withColumn("closing", closing_seq)
            .filter("seq IS NULL")
            .drop("seq")
        )

    def _advances(self) -> DataFrame:
        """Return each play that advances its partition past a window, and the first such window."""
        spec = self._spec

        def last_passed_window(ts_expr: str) -> str:
            return floor_to(
                f"{ts_expr} - {spec.delay_ms + spec.size_ms}", spec.slide_ms
            )

        first_plays = aggregate(
            self._plays,
            ["partition_id", f"{last_passed_window('ts_ms')} AS passed"],
            "min(seq) AS seq",
        )
        saved_ts_expr = ", ".join(
            f"{key}L, {times[0]}L" for key, times in self._earlier.items()
        )
        saved_ts_expr = f"coalesce({f'map({saved_ts_expr})[partition_id]' if saved_ts_expr else 'NULL'}, {EARLIEST_TS_MS}L)"
        preceding_frame = (
            "ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        running_max_expr = (
            f"max(passed) OVER (PARTITION BY partition_id {preceding_frame})"
        )
        prev_passed_expr = (
            f"greatest({running_max_expr}, {last_passed_window(saved_ts_expr)})"
        )
        return (
            first_plays.selectExpr(
                "*", f"{prev_passed_expr} + {spec.slide_ms} AS window_start_ms"
            )
            .filter("passed >= window_start_ms")
            .select("window_start_ms", "seq")
        )

    def split(
        self, tallies: DataFrame, closings: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split single-play tallies into their on-time and late window ranges."""
        spec = self._spec
        first_open_ms = spec.last_closed_window(self._before_ms) + spec.slide_ms
        inclusive_end_expr = f"window_start_ms + {spec.size_ms - 1}"
        slides_expr = (
            f"sequence(window_start_ms, {inclusive_end_expr}, {spec.slide_ms}L)"
        )
        closings_by_slide = aggregate(
            closings.selectExpr("*", f"explode({slides_expr}) AS last_window"),
            ["last_window"],
            "collect_list(struct(window_start_ms, closing)) AS closings",
        )
        last_missed_expr = (
            "array_max(filter(closings, c -> c.closing < label.seq)).window_start_ms"
        )
        joined = lookup_join(
            tallies,
            materialize(closings_by_slide, "slides"),
            "last_window",
            "label",
            "left",
        )
        joined = joined.selectExpr(
            *tallies.columns,
            f"greatest({first_open_ms}L, {last_missed_expr} + {spec.slide_ms}) AS open",
        )
        late_tallies = clip(joined, last=f"open - {spec.slide_ms}").drop(
            "open", "label"
        )
        return clip(joined, first="open").drop("open"), late_tallies
