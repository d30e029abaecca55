"""Streaming jobs over typed play events, run until the entire archive is processed."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.functions.time import ARRIVAL_DAY
from playtally.plans import sql_parts as sql
from playtally.sources.replay import TableReplay
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table, stream_table
from playtally.streaming.job import MicroBatchJob
from playtally.streaming.play_windows import (
    MarketChartStream,
    ProvisionalChartStream,
    ReplayAlertStream,
    SlidingCountStream,
)
from playtally.streaming.plays import DedupStream, LatePlayStream, SessionStream
from playtally.streaming.running_totals import DecayedScoreStream, MilestoneStream

_CLOSED_SQL = f"""(
    SELECT * FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)}
    WHERE window_end_ms + 10000 <= (SELECT max(ts_ms) FROM {sql.COUNTABLE_PLAYS}))"""

# The watermark before and after each daily batch.
_DELIVERIES_SQL = f"""(
    SELECT *, lag(after_ms) OVER (ORDER BY delivery_date) AS before_ms
    FROM (SELECT {sql.ARRIVAL_DATE} AS delivery_date,
                 max(max(ts_ms) FILTER (song_id IS NOT NULL)) OVER (ORDER BY delivery_date) - 10000
                     AS after_ms
          FROM plays GROUP BY delivery_date))"""


def _run_backlog(job: MicroBatchJob, data_dir: str) -> DataFrame:
    job.catch_up(stream_table(job.spark, data_dir, "plays"))
    return job.output()


def _run_daily_batches(job: MicroBatchJob, data_dir: str) -> DataFrame:
    """Replay one batch per arrival day, resuming the job from its checkpoint for each batch."""
    replay = TableReplay(
        read_table(job.spark, data_dir, "plays"), ARRIVAL_DAY, job.reads
    )
    for day in replay.waiting():
        replay.deliver(day)
        job.catch_up(replay.stream())
    return job.output()


def stream_sliding_counts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Count plays per song and window over daily batches, emitting counts as each window closes."""
    return _run_daily_batches(
        SlidingCountStream(spark, new_scratch_path(spark, "counts"), spec), data_dir
    )


STREAM_SLIDING_COUNTS_SQL = f"""
    WITH counted AS (
        SELECT * FROM {_CLOSED_SQL} JOIN {_DELIVERIES_SQL} ON delivery_date = {sql.ARRIVAL_DATE}
        WHERE before_ms IS NULL OR window_end_ms > before_ms)
    SELECT * FROM {sql.song_counts("counted")}"""


def stream_provisional_charts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Emit provisional charts for open windows after each daily batch, retaining every snapshot."""
    job = ProvisionalChartStream(
        spark, new_scratch_path(spark, "provisional-charts"), spec
    )
    return _run_daily_batches(job, data_dir)


STREAM_PROVISIONAL_CHARTS_SQL = f"""
    WITH counts AS (
        SELECT delivery_date, window_start_ms, song_id, count(*) AS play_count
        FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)}
        JOIN {_DELIVERIES_SQL} ON {sql.ARRIVAL_DATE} <= delivery_date AND window_end_ms > after_ms
        GROUP BY ALL)
    SELECT delivery_date, window_start_ms, rank, song_id, play_count
    FROM {sql.top_k_per_group("counts", by="delivery_date, window_start_ms")}"""


def stream_market_charts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Look up each listener's market and emit a chart per market as each window closes."""
    listeners = read_table(spark, data_dir, "listeners")
    job = MarketChartStream(
        spark, new_scratch_path(spark, "market-charts"), listeners, spec
    )
    return _run_backlog(job, data_dir)


STREAM_MARKET_CHARTS_SQL = f"""
    WITH counts AS (
        SELECT window_start_ms, coalesce(market, 'unknown') AS market, song_id,
               count(*) AS play_count
        FROM {_CLOSED_SQL} LEFT JOIN listeners USING (user_id) GROUP BY ALL)
    SELECT window_start_ms, market, rank, song_id, play_count
    FROM {sql.top_k_per_group("counts", by="window_start_ms, market")}"""


def stream_replay_alerts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Alert when a user repeats a song often enough within a window to distort the chart."""
    return _run_backlog(
        ReplayAlertStream(spark, new_scratch_path(spark, "alerts"), spec), data_dir
    )


STREAM_REPLAY_ALERTS_SQL = f"""
    SELECT *, play_count / song_plays AS share
    FROM (SELECT window_start_ms, user_id, song_id, count(*) AS play_count,
                 (sum(count(*)) OVER (PARTITION BY window_start_ms, song_id))::BIGINT AS song_plays
          FROM {_CLOSED_SQL} GROUP BY window_start_ms, user_id, song_id)
    WHERE user_id IS NOT NULL AND play_count >= 20"""


def stream_late_plays(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Route late-arriving plays that missed at least one of their windows to a side output."""
    return _run_backlog(
        LatePlayStream(spark, new_scratch_path(spark, "late-plays"), spec), data_dir
    )


STREAM_LATE_PLAYS_SQL = f"""
    SELECT seq, song_id, user_id, ts_ms, seen_ms - 10000 AS watermark_ms, count(*) AS windows_missed
    FROM {sql.explode_windows(sql.SEQUENCED_PLAYS)} WHERE window_end_ms <= seen_ms - 10000 GROUP BY ALL"""


def stream_dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the play stream so that retries do not inflate the charts."""
    return _run_backlog(
        DedupStream(spark, new_scratch_path(spark, "clean-plays")), data_dir
    )


STREAM_DEDUP_PLAYS_SQL = """
    SELECT seq, song_id, user_id, ts_ms, song_name, artist FROM plays
    QUALIFY song_id IS NULL OR user_id IS NULL OR ts_ms IS NULL
        OR seq = min(seq) OVER (PARTITION BY song_id, user_id, ts_ms)"""


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's plays and emit each session when it closes."""
    return _run_backlog(
        SessionStream(spark, new_scratch_path(spark, "sessions")), data_dir
    )


STREAM_LISTENING_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms) AS gap_ms
        FROM {sql.COUNTABLE_PLAYS} WHERE user_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY user_id ORDER BY ts_ms)
                      AS session_no
        FROM gaps)
    SELECT user_id, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, count(*) AS play_count,
           count(DISTINCT song_id) AS song_count
    FROM numbered GROUP BY user_id, session_no
    HAVING last_ms + 1810000 <= (SELECT max(ts_ms) FROM gaps)"""


def stream_song_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total per song and emit milestones at 10, 100, 1,000 plays and so on."""
    return _run_backlog(
        MilestoneStream(spark, new_scratch_path(spark, "milestones")), data_dir
    )


STREAM_SONG_MILESTONES_SQL = """
    SELECT song_id, row_number() OVER (PARTITION BY song_id ORDER BY seq) AS milestone,
           seq, user_id, arrived_at
    FROM plays WHERE song_id IS NOT NULL QUALIFY regexp_full_match(milestone::TEXT, '10+')"""


def stream_decayed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-song popularity scores that, unlike leaderboard scores, decay exponentially."""
    return _run_backlog(
        DecayedScoreStream(spark, new_scratch_path(spark, "scores")), data_dir
    )


STREAM_DECAYED_SCORES_SQL = f"""
    SELECT song_id, sum(power(0.5, (as_of_ms - ts_ms) / 21600000)) AS score,
           count(*) AS play_count, max(ts_ms) AS last_played_ms, as_of_ms
    FROM (SELECT *, max(ts_ms) OVER () AS as_of_ms FROM {sql.COUNTABLE_PLAYS})
    GROUP BY song_id, as_of_ms HAVING score >= 0.001"""
