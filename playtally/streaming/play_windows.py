"""Windowed aggregation jobs over a stream of typed plays."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.functions.time import ARRIVAL_MS, utc_date
from playtally.operators.audience import detect_excessive_replays
from playtally.operators.grouping import top_k
from playtally.operators.joins import lookup_join
from playtally.operators.windows import COUNT_SCHEMA
from playtally.sources.scratch import materialize
from playtally.sources.stores import BatchLog, VersionedTable
from playtally.streaming.job import advance_high_water_mark
from playtally.streaming.windowed import WindowJob, WindowBatch

_RANKED_ENTRY_SCHEMA = "rank BIGINT, song_id STRING, play_count BIGINT"


class SlidingCountStream(WindowJob):
    """Appends each song's play count, name and artist to ``counts`` once per closed window."""

    reads = ("seq", "song_id", "ts_ms", "song_name", "artist")
    label_type = "STRUCT<seq: BIGINT, song_name: STRING, artist: STRING>"

    def __init__(
        self, spark: SparkSession, job_dir: str, spec: ChartSpec = HOURLY
    ) -> None:
        super().__init__(spark, job_dir, spec)
        self._counts = BatchLog(spark, self.folder / "counts", COUNT_SCHEMA)

    def on_close(self, closed: WindowBatch, batch_id: int) -> None:
        self._counts.append(batch_id, closed.counts())

    def output(self) -> DataFrame:
        return self._counts.read()


class ProvisionalChartStream(WindowJob):
    """Publishes provisional charts for the open windows after every micro-batch.

    ``serving`` holds the latest snapshot and ``history`` holds all of them. Each snapshot is dated
    by the latest arrival time in its micro-batch.
    """

    reads = ("song_id", "ts_ms", "arrived_at")

    def __init__(
        self, spark: SparkSession, job_dir: str, spec: ChartSpec = HOURLY
    ) -> None:
        super().__init__(spark, job_dir, spec)
        schema = f"delivery_date DATE, window_start_ms BIGINT, {_RANKED_ENTRY_SCHEMA}"
        self.history = BatchLog(spark, self.folder / "history", schema)
        self.serving = VersionedTable(spark, self.folder / "serving", schema)

    def on_delivery(
        self, open_windows: WindowBatch, batch: DataFrame, batch_id: int
    ) -> None:
        max_arrival_ms = advance_high_water_mark(batch, ARRIVAL_MS)
        if max_arrival_ms is None or self.serving.has(batch_id):
            return
        charts = top_k(open_windows.counts(), self.spec.k, ["window_start_ms"])
        snapshot = charts.selectExpr(
            "*", f"{utc_date(f'{max_arrival_ms}L')} AS delivery_date"
        )
        self.history.append(batch_id, snapshot)
        self.serving.replace(self.history.read(batch_id), batch_id)

    def output(self) -> DataFrame:
        return self.history.read()


class MarketChartStream(WindowJob):
    """Appends a chart per market to ``charts`` as each window closes, partitioned by market."""

    reads = ("seq", "song_id", "user_id", "ts_ms")
    keys = ("market",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        listeners: DataFrame,
        spec: ChartSpec = HOURLY,
    ) -> None:
        super().__init__(spark, job_dir, spec)
        self._markets = listeners.select("user_id", "market")
        schema = f"window_start_ms BIGINT, market STRING, {_RANKED_ENTRY_SCHEMA}"
        self._charts = BatchLog(spark, self.folder / "charts", schema, ["market"])

    def plays(self, batch: DataFrame, batch_id: int) -> DataFrame:
        enriched = lookup_join(batch, self._markets, "user_id", "seq", "left")
        market_expr = "coalesce(market, 'unknown') AS market"
        return materialize(
            enriched.selectExpr("song_id", "ts_ms", market_expr), "market-plays"
        )

    def on_close(self, closed: WindowBatch, batch_id: int) -> None:
        self._charts.append(batch_id, closed.charts("market"))

    def output(self) -> DataFrame:
        # Empty partition values are read back as null. Market is never null, so restore them.
        return self._charts.read().fillna({"market": ""})


class ReplayAlertStream(WindowJob):
    """Appends to ``alerts`` when a listener plays a song ``min_plays`` or more times per window."""

    reads = ("song_id", "user_id", "ts_ms")
    keys = ("user_id",)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        spec: ChartSpec = HOURLY,
        min_plays: int = 20,
    ) -> None:
        super().__init__(spark, job_dir, spec)
        self._min_plays = min_plays
        schema = """window_start_ms BIGINT, user_id STRING, song_id STRING,
            play_count BIGINT, song_plays BIGINT, share DOUBLE"""
        self._alerts = BatchLog(spark, self.folder / "alerts", schema)

    def on_close(self, closed: WindowBatch, batch_id: int) -> None:
        replays = detect_excessive_replays(closed.tallies, self.spec, self._min_plays)
        self._alerts.append(batch_id, closed.only(replays))

    def output(self) -> DataFrame:
        return self._alerts.read()
