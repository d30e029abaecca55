"""Queries that measure the impact of late data by replaying archived plays in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.jobs.chart_store import restate_charts
from playtally.operators import lateness
from playtally.operators.windows import COUNT_COLUMNS, compute_window_counts
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table


def late_play_drop(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Count the plays a streaming job would have kept or dropped as late, per song and window."""
    tallies = lateness.live_tallies(read_table(spark, data_dir, "plays"), spec)
    return compute_window_counts(tallies, spec, clipped=True).selectExpr(
        *COUNT_COLUMNS, "dropped_count"
    )


LATE_PLAY_DROP_SQL = f"""
    SELECT window_start_ms, window_end_ms, song_id,
           arg_max_null(song_name, seq) FILTER (NOT missed) AS song_name,
           arg_max_null(artist, seq) FILTER (NOT missed) AS artist,
           count(*) FILTER (NOT missed) AS play_count, count(*) FILTER (missed) AS dropped_count
    FROM (SELECT *, coalesce(seen_ms >= window_end_ms + 10000, false) AS missed
          FROM {sql.explode_windows(sql.SEQUENCED_PLAYS)})
    GROUP BY ALL"""


def watermark_closed_windows(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Report when the watermark closed each window, with its on-time and late play counts."""
    return lateness.summarize_window_closures(
        read_table(spark, data_dir, "plays"), spec
    )


WATERMARK_CLOSED_WINDOWS_SQL = f"""
    WITH members AS {sql.explode_windows(sql.COUNTABLE_PLAYS)},
    closings AS (
        SELECT window_end_ms, seq AS closing_seq, arrived_at AS closed_at
        FROM (SELECT DISTINCT window_end_ms FROM members)
        ASOF LEFT JOIN (SELECT * FROM {sql.SEQUENCED_PLAYS} WHERE seen_ms IS NULL OR ts_ms > seen_ms)
            ON window_end_ms + 10000 <= ts_ms)
    SELECT window_start_ms, window_end_ms, closing_seq, closed_at,
           count(*) FILTER (closing_seq IS NULL OR seq < closing_seq) AS plays_on_time,
           count(*) FILTER (seq >= closing_seq) AS plays_late
    FROM members JOIN closings USING (window_end_ms) GROUP BY ALL"""


def watermark_delay_sweep(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Measure data loss per candidate watermark delay, to weigh latency against completeness."""
    return lateness.evaluate_watermark_delays(
        read_table(spark, data_dir, "plays"), spec
    )


WATERMARK_DELAY_SWEEP_SQL = f"""
    WITH delays AS (SELECT unnest([0, 1, 10, 60, 300, 3600, 86400]::BIGINT[]) AS delay_s),
    outcomes AS (
        SELECT delay_s, seq, count(*) FILTER (seen_ms >= window_end_ms + delay_s * 1000) AS missed
        FROM {sql.explode_windows(sql.SEQUENCED_PLAYS)}, delays GROUP BY ALL)
    SELECT delay_s, count(*) FILTER (missed = 0) AS plays_whole,
           count(*) FILTER (missed BETWEEN 1 AND 11) AS plays_partial,
           count(*) FILTER (missed = 12) AS plays_lost,
           coalesce(sum(missed), 0)::BIGINT AS pairs_dropped
    FROM delays LEFT JOIN outcomes USING (delay_s) GROUP BY ALL"""


def restate_late_charts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Restate published charts to include late plays, and return the entries that changed."""
    plays = read_table(spark, data_dir, "plays")
    return restate_charts(plays, new_scratch_path(spark, "restated-charts"), spec)


RESTATE_LATE_CHARTS_SQL = f"""
    WITH counts AS (
        SELECT window_start_ms, song_id, play_count AS live_count,
               play_count + dropped_count AS final_count
        FROM ({LATE_PLAY_DROP_SQL})),
    live AS {sql.top_k_per_group("(FROM counts WHERE live_count > 0)", order="live_count DESC, song_id")},
    restated AS {sql.top_k_per_group("counts", order="final_count DESC, song_id")}
    SELECT window_start_ms, song_id, live.rank AS live_rank, restated.rank AS final_rank,
           live_count, final_count
    FROM live FULL JOIN restated USING (window_start_ms, song_id, live_count, final_count)
    WHERE live_rank IS DISTINCT FROM final_rank OR live_count != final_count"""
