"""Streaming jobs that maintain fixed-size state per song or station.

Each micro-batch is pre-aggregated and then added to a state table. A keyed state function
would instead cause skew by sending all plays of a popular song to one task.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOUR_MS, HOURLY, ChartSpec
from playtally.operators.grouping import aggregate
from playtally.operators.partners import update_station_leaderboards
from playtally.operators.popularity import decay_scores, milestones
from playtally.operators.windows import filter_countable_plays
from playtally.sources.scratch import materialize
from playtally.sources.stores import BatchLog, VersionedTable
from playtally.streaming.job import MicroBatchJob, advance_high_water_mark


class MilestoneStream(MicroBatchJob):
    """Appends each song's milestone plays (10th, 100th, 1,000th, ...) to ``milestones``."""

    reads = ("seq", "song_id", "user_id", "arrived_at")

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self._totals = VersionedTable(
            spark, self.folder / "totals", "song_id STRING, plays BIGINT"
        )
        schema = """song_id STRING, milestone BIGINT,
            seq BIGINT, user_id STRING, arrived_at TIMESTAMP"""
        self._milestones = BatchLog(spark, self.folder / "milestones", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has(batch_id):
            return
        plays = batch_df.filter("song_id IS NOT NULL")
        counts = materialize(
            aggregate(plays, ["song_id"], "count(*) AS plays"), "song-counts"
        )
        self._milestones.append(
            batch_id, milestones(plays, counts, self._totals.read())
        )
        self._totals.extend(
            counts,
            lambda df: aggregate(df, ["song_id"], "sum(plays) AS plays"),
            batch_id,
        )

    def output(self) -> DataFrame:
        return self._milestones.read()


class DecayedScoreStream(MicroBatchJob):
    """Maintains an exponentially decayed popularity score per song in ``scores``."""

    reads = ("song_id", "ts_ms")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        half_life_ms: int = 6 * HOUR_MS,
        min_score: float = 0.001,
    ) -> None:
        super().__init__(spark, job_dir, half_life_ms=half_life_ms)
        self._half_life_ms = half_life_ms
        self._min_score = min_score
        schema = """song_id STRING, score DOUBLE, play_count BIGINT,
            last_played_ms BIGINT, as_of_ms BIGINT"""
        self._scores = VersionedTable(spark, self.folder / "scores", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._scores.has(batch_id):
            return
        plays = filter_countable_plays(batch_df)
        as_of_ms = advance_high_water_mark(
            plays, "ts_ms", self._scores.note().get("as_of_ms")
        )
        if as_of_ms is None:
            return
        time_exprs = ("ts_ms AS last_played_ms", "ts_ms AS as_of_ms")
        self._scores.extend(
            plays.selectExpr("song_id", "1D AS score", "1L AS play_count", *time_exprs),
            lambda df: decay_scores(df, as_of_ms, self._half_life_ms),
            batch_id,
            as_of_ms=as_of_ms,
        )

    def output(self) -> DataFrame:
        """Return songs scoring at least ``min_score``. Others stay in state with their counts."""
        as_of_ms = self._scores.note().get("as_of_ms", 0)
        scores = decay_scores(self._scores.read(), as_of_ms, self._half_life_ms)
        return scores.filter(f"score >= {self._min_score}D")


class StationBoardStream(MicroBatchJob):
    """Merges station charts into ``boards``, the top K songs per station by peak play count."""

    def __init__(
        self, spark: SparkSession, job_dir: str, spec: ChartSpec = HOURLY
    ) -> None:
        super().__init__(spark, job_dir, spec)
        schema = """station_id STRING, rank BIGINT, song_id STRING, song_name STRING,
            artist STRING, play_count BIGINT, chart_id BIGINT"""
        self._boards = VersionedTable(spark, self.folder / "boards", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._boards.has(batch_id):
            self._boards.replace(
                update_station_leaderboards(self.output(), batch_df, self.spec.k),
                batch_id,
            )

    def output(self) -> DataFrame:
        return self._boards.read()
