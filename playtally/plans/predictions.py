"""ML queries. Predictive models train on data before a cutoff (default: the archive's last day)."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DAY_MS, ChartSpec, epoch_ms
from playtally.models import bots, forecast, taste
from playtally.sources.scratch import materialize
from playtally.sources.tables import read_table

CUTOFF_MS = epoch_ms("2025-03-09T00:00Z")

_DAILY = ChartSpec(size_ms=DAY_MS, slide_ms=DAY_MS)


def forecast_song_plays(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Forecast the top songs' play counts one hour ahead, for the day starting at the cutoff."""
    return forecast.play_forecasts(read_table(spark, data_dir, "plays"), cutoff_ms)


def predict_chart_entries(
    spark: SparkSession, data_dir: str, cutoff_ms: int = CUTOFF_MS
) -> DataFrame:
    """Predict which currently active songs will be in the next hour's top 100."""
    return forecast.predict_chart_probabilities(
        read_table(spark, data_dir, "plays"), cutoff_ms
    )


def classify_bot_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on labelled accounts and compute a bot score for every listener."""
    plays = read_table(spark, data_dir, "plays")
    return bots.bot_scores(plays, read_table(spark, data_dir, "listeners"))


def listener_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight taste segments using only play history, as a proxy for genre."""
    return taste.taste_segments(
        taste.distinct_user_song_pairs(read_table(spark, data_dir, "plays"))
    )


def taste_segment_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily chart for each taste segment, in place of genre charts."""
    listener_segments = materialize(
        listener_taste_segments(spark, data_dir), "segments"
    )
    return taste.segment_charts(
        read_table(spark, data_dir, "plays"), listener_segments, _DAILY
    )


def recommend_songs(
    spark: SparkSession,
    data_dir: str,
    cutoff_ms: int = CUTOFF_MS,
    num_segments: int = taste.SEGMENTS,
) -> DataFrame:
    """Recommend ten songs per listener, excluding songs they played before the cutoff."""
    training_plays = read_table(spark, data_dir, "plays").filter(f"ts_ms < {cutoff_ms}")
    return taste.recommendations(training_plays, segments=num_segments)
