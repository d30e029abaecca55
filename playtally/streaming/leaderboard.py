"""Streaming jobs that consume raw messages and emit the all-time top K songs by peak count."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from playtally.config import EARLIEST_TS_MS
from playtally.operators.ingest import with_arrival_seq
from playtally.operators.leaderboard import (
    board,
    build_leaderboard_history,
    build_leaderboard_revisions,
    with_window_plays,
)
from playtally.operators.windows import (
    COUNT_COLUMNS,
    COUNT_SCHEMA,
    filter_countable_plays,
    count_songs_per_window,
)
from playtally.sources.scratch import materialize, temporary_scratch
from playtally.sources.stores import VersionedTable
from playtally.streaming.charts import ChartStream
from playtally.streaming.job import advance_high_water_mark
from playtally.streaming.sinks import ChartSink, RevisionSink
from playtally.streaming.windowed import WindowBatch

_BEFORE_FIRST_BATCH = -1


class LeaderboardStream(ChartStream):
    """Appends a leaderboard snapshot to ``boards`` after each window closes.

    Besides the open windows, the only state between micro-batches is ``board`` (at most K songs).
    """

    @cached_property
    def board(self) -> VersionedTable:
        return VersionedTable(self.spark, self.folder / "board", COUNT_SCHEMA)

    @cached_property
    def sink(self) -> ChartSink:
        return ChartSink(self.spark, self.folder / "boards")

    def publish(self, closed: WindowBatch, batch_id: int) -> None:
        if self.board.has(batch_id):
            return
        prev_board = self.board.read()
        charts = materialize(closed.charts(), "charts")
        self.emit(closed, charts, prev_board, batch_id)
        candidates = charts.selectExpr(*COUNT_COLUMNS).unionByName(prev_board)
        self.board.replace(board(candidates, self.spec.k), batch_id)

    def emit(
        self,
        closed: WindowBatch,
        charts: DataFrame,
        prev_board: DataFrame,
        batch_id: int,
    ) -> None:
        """Write a leaderboard for each newly closed window, starting from ``prev_board``."""
        self.sink.append(
            batch_id,
            build_leaderboard_history(charts, self.spec, prev_board),
            self.run_no,
        )


class SeededLeaderboardStream(LeaderboardStream):
    """A leaderboard bootstrapped from archived plays and then updated from the message stream.

    Each entry also includes ``window_plays``, the song's play count in the window that emitted it.
    """

    @cached_property
    def sink(self) -> ChartSink:
        return ChartSink(self.spark, self.folder / "boards", extra=("window_plays",))

    def seed(self, archive: DataFrame) -> None:
        """Initialize the leaderboard, open windows and high-water mark, unless state exists."""
        if self.state.newest() is not None:
            return
        # Order archived plays by seq, ahead of all streamed messages.
        order_exprs = (
            "timestamp(NULL) AS arrived_at",
            "0L AS partition_id",
            "seq AS msg_offset",
        )
        plays = filter_countable_plays(archive).selectExpr(
            "* EXCEPT (seq, arrived_at)", *order_exprs
        )
        tallies = self.tallies(with_arrival_seq(plays))
        high_water_ms = advance_high_water_mark(plays, "ts_ms", EARLIEST_TS_MS)
        if not self.board.has(_BEFORE_FIRST_BATCH):
            with temporary_scratch(self.spark):
                charts = self.closed_between(
                    tallies, EARLIEST_TS_MS, high_water_ms
                ).charts()
                self.board.replace(board(charts, self.spec.k), _BEFORE_FIRST_BATCH)
        self.save(tallies, _BEFORE_FIRST_BATCH, high_water_ms)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if self.state.newest() is None:
            raise RuntimeError("seed the job from an archive before starting it")
        return super().writer(stream)

    def emit(
        self,
        closed: WindowBatch,
        charts: DataFrame,
        prev_board: DataFrame,
        batch_id: int,
    ) -> None:
        boards = materialize(
            build_leaderboard_history(charts, self.spec, prev_board), "boards"
        )
        self.sink.append(
            batch_id, with_window_plays(boards, closed.tallies, self.spec), self.run_no
        )


class PerSongLeaderboardStream(LeaderboardStream):
    """Emits the full leaderboard once per song in each closed window.

    Songs within a window are processed in rank order. Very few of them change the leaderboard, so
    ``revisions`` is run-length encoded: each revision is stored once with its repeat count.
    """

    @cached_property
    def sink(self) -> RevisionSink:
        return RevisionSink(self.spark, self.folder / "revisions")

    def emit(
        self,
        closed: WindowBatch,
        charts: DataFrame,
        prev_board: DataFrame,
        batch_id: int,
    ) -> None:
        song_counts = count_songs_per_window(closed.tallies, self.spec)
        self.sink.append(
            batch_id,
            build_leaderboard_revisions(charts, song_counts, self.spec, prev_board),
        )
