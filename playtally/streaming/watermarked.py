"""Streaming sliding-window counts using Spark's watermark and state store.

The result is a streaming DataFrame that works with any Spark sink or downstream streaming
operator. The trade-off is one state row per song per open window.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playtally.config import EARLIEST_TS_MS, HOURLY, ChartSpec
from playtally.operators.grouping import aggregate
from playtally.operators.ingest import (
    accepted,
    with_arrival_seq,
    parse_and_validate_messages,
)
from playtally.operators.windows import COUNT_SCHEMA, LABEL_EXPR, filter_countable_plays
from playtally.session import is_local_mode
from playtally.sources.files import Folder
from playtally.streaming.job import StreamJob

_STATE_STORE_DEFAULTS = {
    # Use RocksDB, since open-window state for a large catalogue does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def compute_closed_window_counts(
    plays: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return labelled play counts per song and window, emitted once when the window closes.

    All songs in a window are emitted in the same micro-batch, and its state is then evicted. A
    late play is dropped from closed windows but still counts in open ones.
    """
    # Spark's watermark starts at the epoch and would drop anything earlier as late. Shifting event
    # time forward by a whole number of slides avoids that and preserves window alignment.
    shift_ms = ((spec.size_ms - EARLIEST_TS_MS) // spec.slide_ms + 1) * spec.slide_ms
    shifted_plays = filter_countable_plays(plays).selectExpr(
        "*", f"timestamp_millis(ts_ms + {shift_ms}) AS event_time"
    )
    window_expr = f"window(event_time, '{spec.size_ms} milliseconds', '{spec.slide_ms} milliseconds')"
    counts = aggregate(
        shifted_plays.withWatermark("event_time", f"{spec.delay_ms} milliseconds"),
        ["song_id", window_expr],
        "count(*) AS play_count",
        f"max({LABEL_EXPR}) AS label",
    )
    return counts.selectExpr(
        f"unix_millis(window.start) - {shift_ms} AS window_start_ms",
        f"unix_millis(window.end) - {shift_ms} AS window_end_ms",
        "song_id",
        "label.song_name",
        "label.artist",
        "play_count",
    )


class MessageCountStream(StreamJob):
    """Parses raw messages and appends per-song counts for each closed window to ``counts``.

    Messages that are not valid plays are filtered out before they can advance the watermark.
    """

    def settings(self) -> dict[str, str]:
        defaults = dict(_STATE_STORE_DEFAULTS)
        if is_local_mode(self.spark):
            # State partitions are never coalesced, and each of them commits every micro-batch.
            cores = self.spark.sparkContext.defaultParallelism
            defaults["spark.sql.shuffle.partitions"] = str(cores)
        resolved_conf = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        # With allowMultiple enabled, the late-row filter lags the watermark by one micro-batch.
        return {
            **resolved_conf,
            "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        }

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        plays = with_arrival_seq(accepted(parse_and_validate_messages(stream)))
        counts = compute_closed_window_counts(plays, self.spec)
        return counts.writeStream.format("parquet").option("path", self._sink())

    def output(self) -> DataFrame:
        return self.spark.read.schema(COUNT_SCHEMA).parquet(self._sink())

    def _sink(self) -> str:
        return Folder(self.spark, self.folder / "counts").create().path
