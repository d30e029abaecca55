"""Streaming chart and leaderboard jobs, run until all stored messages are processed."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec, epoch_ms
from playtally.functions.time import ARRIVAL_MS
from playtally.operators.charts import CHART_COLUMNS
from playtally.plans import sql_parts as sql
from playtally.sources.replay import TableReplay
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import (
    read_messages,
    read_table,
    stream_messages,
    table_path,
)
from playtally.sources.topic import FolderTopic
from playtally.streaming.charts import ChartStream
from playtally.streaming.leaderboard import (
    LeaderboardStream,
    PerSongLeaderboardStream,
    SeededLeaderboardStream,
)
from playtally.streaming.slowest_partition import SlowestPartition
from playtally.streaming.watermarked import MessageCountStream

STOP_AT_MS = epoch_ms("2025-03-10T18:00Z")

_CLOSED_COUNTS_SQL = f"""{sql.PARSING_CTES},
    closed AS (
        SELECT * FROM {sql.song_counts(sql.explode_windows("parsed"))}
        WHERE window_end_ms + 10000 <= (SELECT max(ts_ms) FROM parsed))"""


def stream_message_counts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Emit per-song play counts from the message stream as Spark's watermark closes each window."""
    job = MessageCountStream(spark, new_scratch_path(spark, "live-counts"), spec)
    job.catch_up(stream_messages(spark, data_dir))
    return job.output()


STREAM_MESSAGE_COUNTS_SQL = f"WITH {_CLOSED_COUNTS_SQL} SELECT * FROM closed"


def stream_topk_per_window(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Emit the top-k songs from the message stream as each window closes."""
    job = ChartStream(spark, new_scratch_path(spark, "live-charts"), spec)
    job.catch_up(stream_messages(spark, data_dir))
    return job.output().selectExpr(*CHART_COLUMNS)


STREAM_TOPK_PER_WINDOW_SQL = f"""
    WITH {_CLOSED_COUNTS_SQL} SELECT {sql.CHART_COLUMNS} FROM {sql.top_k_per_group("closed")}"""


def stream_slowest_partition_charts(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = HOURLY,
    idle_ms: int | None = None,
) -> DataFrame:
    """Emit each chart once all partition watermarks pass its window, and count dropped plays."""
    topic = FolderTopic(table_path(data_dir, "play_messages"))
    policy = SlowestPartition(topic.partitions(spark), idle_ms)
    job = ChartStream(
        spark, new_scratch_path(spark, "patient-charts"), spec, wait_for=policy
    )
    job.catch_up(topic.subscribe(spark, job.folder.path, start="earliest"))
    return job.audited().select(*CHART_COLUMNS, "dropped_count", "closed_at")


STREAM_SLOWEST_PARTITION_CHARTS_SQL = f"""
    WITH {sql.PARSING_CTES},
    assigned AS (FROM {sql.explode_windows("parsed")}),
    passings AS (
        SELECT window_end_ms, partition_id, min(seq) AS seq, min(arrived_at) AS arrived_at
        FROM (SELECT DISTINCT window_end_ms FROM assigned)
        JOIN parsed ON ts_ms >= window_end_ms + 10000 GROUP BY ALL),
    closings AS (
        SELECT window_end_ms, max(seq) AS closing, max(arrived_at) AS closed_at FROM passings
        GROUP BY ALL HAVING count(*) = (SELECT count(DISTINCT partition_id) FROM play_messages)),
    counts AS (
        SELECT window_start_ms, window_end_ms, song_id, closed_at,
               arg_max(song_name, seq) FILTER (seq < closing) AS song_name,
               arg_max(artist, seq) FILTER (seq < closing) AS artist,
               count(*) FILTER (seq < closing) AS play_count,
               count(*) FILTER (seq > closing) AS dropped_count
        FROM assigned JOIN closings USING (window_end_ms) GROUP BY ALL HAVING play_count > 0)
    SELECT {sql.CHART_COLUMNS}, dropped_count, closed_at FROM {sql.top_k_per_group("counts")}"""


def chart_sink(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Run the streaming chart job and return the text report its sink prints for each window."""
    job = ChartStream(spark, new_scratch_path(spark, "live-charts"), spec)
    job.catch_up(stream_messages(spark, data_dir))
    return job.sink.reports()


CHART_SINK_SQL = f"""
    WITH {_CLOSED_COUNTS_SQL}
    SELECT window_start_ms, window_end_ms, {sql.REPORT} AS report
    FROM {sql.top_k_per_group("closed")} GROUP BY window_start_ms, window_end_ms"""


def stream_checkpoint_resume(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = HOURLY,
    stop_at_ms: int = STOP_AT_MS,
) -> DataFrame:
    """Stop the chart job, resume it from its checkpoint and record which run closed each window."""
    job_dir = new_scratch_path(spark, "resumed-charts")
    replay = TableReplay(
        read_messages(spark, data_dir), f"if({ARRIVAL_MS} < {stop_at_ms}, 1, 2)"
    )
    for batch_id in (1, 2):
        replay.deliver(batch_id)
        job = ChartStream(spark, job_dir, spec)
        job.catch_up(replay.stream())
    return job.output().selectExpr(*CHART_COLUMNS, "run_no")


STREAM_CHECKPOINT_RESUME_SQL = f"""
    WITH {sql.PARSING_CTES},
    delivered AS (
        SELECT *, arrived_at < TIMESTAMPTZ '2025-03-10 18:00:00+00' AS early,
               max(ts_ms) FILTER (early) OVER () - 10000 AS first_watermark
        FROM parsed),
    counted AS (
        SELECT * FROM {sql.explode_windows("delivered")}
        WHERE window_end_ms + 10000 <= (SELECT max(ts_ms) FROM parsed)
            AND (early OR coalesce(window_end_ms > first_watermark, true)))
    SELECT {sql.CHART_COLUMNS},
           if(window_end_ms <= (SELECT max(first_watermark) FROM delivered), 1, 2)::BIGINT AS run_no
    FROM {sql.top_k_per_group(sql.song_counts("counted"))}"""


def stream_peak_leaderboard(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Update the all-time leaderboard from the message stream and emit it as each window closes."""
    job = LeaderboardStream(spark, new_scratch_path(spark, "live-leaderboard"), spec)
    job.catch_up(stream_messages(spark, data_dir))
    return job.output().selectExpr(*CHART_COLUMNS)


STREAM_PEAK_LEADERBOARD_SQL = f"""
    WITH {_CLOSED_COUNTS_SQL} SELECT {sql.CHART_COLUMNS} FROM {sql.boards("closed")}"""


def bootstrap_board_then_stream(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Bootstrap the leaderboard from the archive, then cut over to the stream without a gap."""
    job = SeededLeaderboardStream(
        spark, new_scratch_path(spark, "seeded-leaderboard"), spec
    )
    job.seed(read_table(spark, data_dir, "plays"))
    job.catch_up(stream_messages(spark, data_dir))
    entry_columns = ("song_id", "play_count AS peak_count", "window_plays")
    return job.output().selectExpr(
        "window_start_ms", "window_end_ms", "rank", *entry_columns
    )


BOOTSTRAP_BOARD_THEN_STREAM_SQL = f"""
    WITH {sql.PARSING_CTES},
    handover AS (SELECT coalesce(max(ts_ms) - 10000, -9e18::BIGINT) FROM {sql.COUNTABLE_PLAYS}),
    counted AS (
        SELECT * FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)} UNION ALL BY NAME
        SELECT * FROM {sql.explode_windows("parsed")} WHERE window_end_ms > (FROM handover)),
    counts AS {sql.song_counts("counted")}
    SELECT window_start_ms, window_end_ms, rank, song_id, board.play_count AS peak_count,
           coalesce(counts.play_count, 0) AS window_plays
    FROM {sql.boards("counts")} board
    LEFT JOIN counts USING (window_start_ms, window_end_ms, song_id)
    WHERE window_end_ms > (FROM handover)
        AND window_end_ms + 10000 <= (SELECT max(ts_ms) FROM counted)"""


def live_per_song_boards(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Consume from the latest offsets and emit the full leaderboard whenever a song's window closes.

    The job subscribes before the stored messages are replayed into the topic. Each row holds the
    ``report`` printed when the window closes for ``song_id``. ``prints`` is the total number of
    consecutive times that report is printed.
    """
    job = PerSongLeaderboardStream(
        spark, new_scratch_path(spark, "per-song-boards"), spec
    )
    replay = TableReplay(read_messages(spark, data_dir), "1")
    subscription = FolderTopic(replay.inbox).subscribe(
        spark, job.folder.path, start="latest"
    )
    replay.deliver(1)
    job.catch_up(subscription)
    return job.output().drop("top_songs")
