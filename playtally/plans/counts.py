"""Queries that count archived plays per window and maintain stored count tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.jobs.count_tables import RetractableCounts, SlotCounts
from playtally.operators.audience import totals_rollup
from playtally.operators.windows import (
    COUNT_COLUMNS,
    assign_windows,
    flatten,
    labelled_tally,
    merge_tallies,
    explode_window_ranges,
    compute_window_counts,
)
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table


def sliding_window_assign(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Assign each play to every window that contains it, for drill-down from charts to plays."""
    plays = read_table(spark, data_dir, "plays")
    return assign_windows(plays.select("seq", "song_id", "ts_ms"), spec)


SLIDING_WINDOW_ASSIGN_SQL = f"""
    SELECT seq, song_id, ts_ms, window_start_ms, window_end_ms
    FROM {sql.explode_windows("plays")} WHERE ts_ms IS NOT NULL"""


def sliding_play_counts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Count plays per song and window, taking the name and artist from the last play to arrive."""
    tallies = labelled_tally(read_table(spark, data_dir, "plays"), spec)
    return compute_window_counts(tallies, spec).selectExpr(*COUNT_COLUMNS)


SLIDING_PLAY_COUNTS_SQL = f"SELECT * FROM {sql.COUNTS}"


def latest_song_metadata(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return the latest name and artist per song and window, with the source play's ``seq``."""
    tallies = labelled_tally(read_table(spark, data_dir, "plays"), spec)
    spans = flatten(merge_tallies(tallies), spec).selectExpr(
        "*", "label.seq AS label_seq"
    )
    return explode_window_ranges(spans, spec).selectExpr(
        "window_start_ms",
        "window_end_ms",
        "song_id",
        "song_name",
        "artist",
        "label_seq",
    )


LATEST_SONG_METADATA_SQL = f"""
    SELECT window_start_ms, window_end_ms, song_id, song_name, artist, seq AS label_seq
    FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)}
    QUALIFY seq = max(seq) OVER (PARTITION BY window_start_ms, song_id)"""


def play_totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up play and distinct listener counts by day, artist and song, with all subtotals."""
    return totals_rollup(read_table(spark, data_dir, "plays"))


PLAY_TOTALS_ROLLUP_SQL = f"""
    SELECT ['song', 'artist', 'day', 'all'][
               1 + grouping(play_date) + grouping(artist) + grouping(song_id)] AS level,
           play_date, artist, song_id, count(*) AS play_count, count(DISTINCT user_id) AS listeners
    FROM (SELECT *, epoch_ms(ts_ms)::DATE AS play_date FROM {sql.COUNTABLE_PLAYS})
    GROUP BY ROLLUP (play_date, artist, song_id) HAVING count(*) > 0"""


def upsert_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of 5-minute counts from daily incremental loads, merging in late plays."""
    counts_table = SlotCounts(spark, new_scratch_path(spark, "slot-counts"))
    counts_table.load_by_day(read_table(spark, data_dir, "plays"))
    return counts_table.read()


UPSERT_SLOT_COUNTS_SQL = f"""
    SELECT {sql.floor_to_step("ts_ms", 300_000)} AS slot_start_ms, song_id,
           arg_max_null(song_name, seq) AS song_name, arg_max_null(artist, seq) AS artist,
           count(*) AS play_count, min({sql.ARRIVAL_DATE}) AS first_load,
           max({sql.ARRIVAL_DATE}) AS last_load
    FROM {sql.COUNTABLE_PLAYS} GROUP BY ALL"""


def retract_bot_plays(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Retract plays by accounts flagged as bots from stored counts, and recompute the charts."""
    plays = read_table(spark, data_dir, "plays")
    counts_table = RetractableCounts(
        spark, new_scratch_path(spark, "retractable-counts"), spec
    )
    counts_table.initialize(plays)
    counts_table.retract(
        plays, read_table(spark, data_dir, "listeners").filter("bot_label")
    )
    return counts_table.charts()


RETRACT_BOT_PLAYS_SQL = f"""
    WITH remaining AS (
        SELECT window_start_ms, song_id, count(*) FILTER (bot_label IS NOT true) AS play_count,
               count(*) FILTER (bot_label) AS removed_plays
        FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)} LEFT JOIN listeners USING (user_id)
        GROUP BY ALL HAVING play_count > 0)
    SELECT window_start_ms, reissued.rank, song_id, reissued.play_count, removed_plays,
           original.rank AS old_rank
    FROM {sql.top_k_per_group("remaining")} reissued
    LEFT JOIN {sql.CHARTS} original USING (window_start_ms, song_id)"""
