"""Streaming job that consumes raw messages and emits one chart per closed window."""

from functools import cached_property
from typing import Any, TextIO

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.operators import ingest
from playtally.operators.grouping import aggregate
from playtally.operators.windows import merge_tallies, compute_window_counts
from playtally.sources.files import Folder
from playtally.sources.scratch import materialize
from playtally.sources.stores import BatchLog
from playtally.streaming.sinks import ChartSink, print_reports, write_reports
from playtally.streaming.slowest_partition import (
    PartitionWatermarkTracker,
    SlowestPartition,
)
from playtally.streaming.windowed import WindowJob, WindowBatch


class ChartStream(WindowJob):
    """Appends each window's top songs to ``charts`` as it closes, atomically and exactly once.

    Rejected messages go to ``quarantine`` before they can advance the watermark; with ``strict``
    they fail the job. ``max_ahead_ms`` stops clock skew on one device from closing windows early.
    If ``echo`` is given, reports are also printed to it with at-least-once semantics. With
    ``as_text``, executors write the same reports to files in ``text``, which scales to any size.

    The watermark follows the maximum event time across partitions, unless ``wait_for`` is given.
    The job then also records window close times in ``closings`` and late plays in ``dropped``.
    """

    label_type = (
        f"STRUCT<seq: {ingest.ARRIVAL_ORDER_TYPE}, song_name: STRING, artist: STRING>"
    )

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        spec: ChartSpec = HOURLY,
        strict: bool = False,
        max_ahead_ms: int | None = None,
        echo: TextIO | None = None,
        as_text: bool = False,
        wait_for: SlowestPartition | None = None,
    ) -> None:
        super().__init__(
            spark, job_dir, spec, **({"slowest_partition": 1} if wait_for else {})
        )
        self.clips = wait_for is not None
        self._wait_for = wait_for
        self._as_text = as_text
        self._strict = strict
        self._max_ahead_ms = max_ahead_ms
        self._echo = echo
        self.quarantine = BatchLog(
            spark, self.folder / "quarantine", ingest.REJECT_SCHEMA
        )

    @cached_property
    def sink(self) -> ChartSink:
        return ChartSink(self.spark, self.folder / "charts")

    @cached_property
    def closings(self) -> BatchLog:
        schema = f"window_start_ms BIGINT, closing {ingest.ARRIVAL_ORDER_TYPE}"
        return BatchLog(self.spark, self.folder / "closings", schema)

    @cached_property
    def dropped(self) -> BatchLog:
        schema = "window_start_ms BIGINT, song_id STRING, play_count BIGINT"
        return BatchLog(self.spark, self.folder / "dropped", schema)

    def plays(self, batch: DataFrame, batch_id: int) -> DataFrame:
        validated = ingest.parse_and_validate_messages(
            batch, self._strict, self._max_ahead_ms
        )
        parsed = materialize(ingest.drop_valid_payloads(validated), "parsed")
        if not (rejected := ingest.rejected(parsed)).isEmpty():
            self.quarantine.append(batch_id, rejected)
        return ingest.with_arrival_seq(ingest.accepted(parsed))

    def advance(
        self, plays: DataFrame, metadata: dict[str, Any], batch_id: int
    ) -> tuple[DataFrame, dict[str, Any]]:
        if not self._wait_for:
            return super().advance(plays, metadata, batch_id)
        tracker = PartitionWatermarkTracker(plays, metadata, self._wait_for, self.spec)
        tallies = self.tallies(plays)
        self.closings.append(
            batch_id, tracker.closings(tallies.unionByName(self.state.read()))
        )
        on_time, late = tracker.split(tallies, self.closings.read(batch_id))
        self.dropped.append(batch_id, compute_window_counts(late, self.spec))
        return materialize(merge_tallies(on_time), "counted"), tracker.note

    def on_close(self, closed: WindowBatch, batch_id: int) -> None:
        self.publish(closed, batch_id)
        if self._as_text:
            report_dir = Folder(self.spark, self.folder / "text")
            write_reports(self.sink.printout(batch_id), report_dir, batch_id)
        if self._echo:
            print_reports(self.sink.printout(batch_id), self._echo)

    def publish(self, closed: WindowBatch, batch_id: int) -> None:
        """Write the results for the closed windows to the sink."""
        self.sink.append(batch_id, closed.charts(), self.run_no)

    def output(self) -> DataFrame:
        return self.sink.rows()

    def audited(self) -> DataFrame:
        """Return the output with ``dropped_count`` and ``closed_at``. Requires ``wait_for``."""
        keys = ["window_start_ms", "song_id"]
        dropped_counts = aggregate(
            self.dropped.read(), keys, "sum(play_count) AS dropped_count"
        )
        close_times = self.closings.read().selectExpr(
            keys[0], "closing.arrived_at AS closed_at"
        )
        joined = (
            self.output().join(close_times, keys[0]).join(dropped_counts, keys, "left")
        )
        return joined.fillna({"dropped_count": 0})
