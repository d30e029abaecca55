"""Compact daily sketches for approximate queries without rescanning the plays."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import sketches
from playtally.sources.stores import BatchLog


class PlaySummaries:
    """A count-min sketch per date and batch. Loads are additive and idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "cell BIGINT, plays BIGINT, play_date DATE"
        self._log = BatchLog(spark, path, schema, ["play_date"])

    def load(self, batch_id: int, plays: DataFrame) -> None:
        summaries = sketches.build_daily_play_sketches(plays)
        self._log.append(batch_id, summaries.hint("rebalance", "play_date"))

    def song_plays(self, songs: DataFrame) -> DataFrame:
        """Return an upper-bound estimate of the play count for each song in ``songs``."""
        return sketches.estimate_song_plays(self._log.read(), songs)


class ArtistSummaries:
    """A distinct-listener sketch per artist, date and batch. Loads are mergeable and idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "artist STRING, play_count BIGINT, listeners BINARY, play_date DATE"
        self._log = BatchLog(spark, path, schema, ["play_date"])

    def load(self, batch_id: int, plays: DataFrame) -> None:
        summaries = sketches.build_daily_artist_sketches(plays)
        self._log.append(batch_id, summaries.hint("rebalance", "play_date"))

    def reach(self) -> DataFrame:
        """Estimate each artist's distinct listeners per day and per trailing week."""
        return sketches.estimate_artist_reach(self._log.read())
