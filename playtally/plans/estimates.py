"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.jobs.summaries import ArtistSummaries, PlaySummaries
from playtally.operators import sketches
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table


def approx_topk_per_window(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Estimate each window's top-k songs, with count error within 1/10,000 of its total plays."""
    return sketches.build_approximate_charts(read_table(spark, data_dir, "plays"), spec)


def approx_song_play_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate each song's play count."""
    summaries = PlaySummaries(spark, new_scratch_path(spark, "play-summaries"))
    summaries.load(0, read_table(spark, data_dir, "plays"))
    return summaries.song_plays(read_table(spark, data_dir, "songs"))


def approx_window_listeners(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Estimate the number of distinct listeners and distinct songs in each window."""
    return sketches.estimate_window_audiences(
        read_table(spark, data_dir, "plays"), spec
    )


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches per artist and use them to estimate daily and weekly listeners."""
    summaries = ArtistSummaries(spark, new_scratch_path(spark, "artist-summaries"))
    summaries.load(0, read_table(spark, data_dir, "plays"))
    return summaries.reach()


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of arrival delay, to help tune the watermark delay."""
    return sketches.estimate_delay_quantiles(read_table(spark, data_dir, "plays"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise audience overlap among the 100 most played songs."""
    return sketches.estimate_audience_overlaps(read_table(spark, data_dir, "plays"))
