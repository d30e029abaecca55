"""Batch queries for the all-time leaderboard, which ranks songs by peak window play count."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec, epoch_ms
from playtally.jobs.count_tables import SongPeaks
from playtally.operators import leaderboard
from playtally.operators.charts import CHART_COLUMNS, ENTRY_COLUMNS, build_song_charts
from playtally.operators.windows import clip, flatten, labelled_tally, merge_tallies
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import materialize, new_scratch_path
from playtally.sources.tables import read_table

PEAKS_SAVED_UNTIL_MS = epoch_ms("2025-03-07T00:00Z")


def _build_count_spans(plays: DataFrame, spec: ChartSpec) -> DataFrame:
    return flatten(merge_tallies(labelled_tally(plays, spec)), spec)


def song_peak_counts(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = HOURLY,
    split_ms: int = PEAKS_SAVED_UNTIL_MS,
) -> DataFrame:
    """Store each song's peak window before ``split_ms``, then incrementally merge later windows."""
    plays = read_table(spark, data_dir, "plays")
    last_saved_ms = (split_ms - 1) // spec.slide_ms * spec.slide_ms
    first_new_ms = last_saved_ms + spec.slide_ms
    saved_spans = clip(
        _build_count_spans(
            plays.filter(f"ts_ms < {last_saved_ms + spec.size_ms}"), spec
        ),
        last=last_saved_ms,
    )
    new_spans = clip(
        _build_count_spans(plays.filter(f"ts_ms >= {first_new_ms}"), spec), first_new_ms
    )
    peaks = SongPeaks(spark, new_scratch_path(spark, "song-peaks"))
    for spans in (saved_spans, new_spans):
        peaks.merge(leaderboard.find_song_peaks(spans, spec))
    return peaks.read().selectExpr(*ENTRY_COLUMNS, "window_start_ms", "window_end_ms")


SONG_PEAK_COUNTS_SQL = f"""
    SELECT song_id, song_name, artist, play_count, window_start_ms, window_end_ms
    FROM {sql.top_k_per_group(sql.COUNTS, by="song_id", order="play_count DESC, window_start_ms", k=1)}"""


def peak_leaderboard(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank the all-time top songs by their peak window play count."""
    leaderboard_df = leaderboard.board(
        build_song_charts(read_table(spark, data_dir, "plays"), spec), spec.k
    )
    return leaderboard_df.selectExpr(
        "rank", *ENTRY_COLUMNS, "window_start_ms", "window_end_ms"
    )


PEAK_LEADERBOARD_SQL = f"""
    SELECT row_number() OVER (ORDER BY play_count DESC, song_id) AS rank, *
    FROM ({SONG_PEAK_COUNTS_SQL}) QUALIFY rank <= 100"""


def leaderboard_history(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return a snapshot of the leaderboard after each window."""
    charts = materialize(
        build_song_charts(read_table(spark, data_dir, "plays"), spec), "charts"
    )
    return leaderboard.build_leaderboard_history(charts, spec).selectExpr(
        *CHART_COLUMNS, "peak_start_ms"
    )


LEADERBOARD_HISTORY_SQL = f"""
    WITH counts AS {sql.COUNTS}
    SELECT {sql.CHART_COLUMNS}, peak_start_ms FROM {sql.boards("counts")}"""


def leaderboard_changes(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return the leaderboard's change feed: new entries, peak increases and evictions."""
    charts = build_song_charts(read_table(spark, data_dir, "plays"), spec).drop(
        "song_name", "artist"
    )
    return leaderboard.compute_leaderboard_changes(
        leaderboard.build_leaderboard_history(materialize(charts, "charts"), spec)
    )


LEADERBOARD_CHANGES_SQL = f"""
    WITH counts AS {sql.COUNTS},
    boards AS (
        SELECT *, dense_rank() OVER (ORDER BY window_start_ms) AS step FROM {sql.boards("counts")}),
    compared AS (
        SELECT * FROM (SELECT step + 1 AS step, song_id, play_count AS old_peak FROM boards)
        FULL JOIN (SELECT step, song_id, play_count AS new_peak FROM boards) USING (step, song_id))
    SELECT window_start_ms, song_id,
           CASE WHEN old_peak IS NULL THEN 'enter' WHEN new_peak IS NULL THEN 'evict'
               ELSE 'raise' END AS change, old_peak, new_peak
    FROM compared JOIN (SELECT DISTINCT step, window_start_ms FROM boards) USING (step)
    WHERE old_peak IS DISTINCT FROM new_peak"""


def board_staleness(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Measure how far the leaderboard, whose scores never decay, drifts from each window's chart."""
    return leaderboard.compute_leaderboard_staleness(
        read_table(spark, data_dir, "plays"), spec
    )


BOARD_STALENESS_SQL = f"""
    WITH counts AS {sql.COUNTS}
    SELECT window_start_ms, count(*) AS board_size, count(chart.rank) AS shared_songs,
           count(*) - count(counts.play_count) AS silent_songs,
           count(*) FILTER (board.rank = 1 AND chart.rank = 1) = 1 AS same_leader,
           max(window_start_ms - peak_start_ms) AS oldest_peak_ms
    FROM {sql.boards("counts")} board
    LEFT JOIN {sql.top_k_per_group("counts")} chart USING (window_start_ms, song_id)
    LEFT JOIN counts USING (window_start_ms, song_id)
    GROUP BY window_start_ms"""
