"""Queries that build and analyse charts from archived plays."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DAY_MS, HOURLY, ChartSpec
from playtally.jobs.chart_store import WindowTable, backfill_reports
from playtally.operators import chart_analysis, chart_variants
from playtally.operators.charts import nest_chart_entries, build_song_charts
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import materialize, new_scratch_path
from playtally.sources.tables import read_messages, read_table


def topk_per_window(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return the top-k songs by play count for each sliding window."""
    return build_song_charts(read_table(spark, data_dir, "plays"), spec)


TOPK_PER_WINDOW_SQL = f"SELECT {sql.CHART_COLUMNS} FROM {sql.CHARTS}"


def nested_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Store each window's chart as one record with an ordered array of songs."""
    table = WindowTable(spark, new_scratch_path(spark, "charts"))
    table.put(nest_chart_entries(topk_per_window(spark, data_dir, spec)))
    return table.read()


NESTED_CHART_SQL = f"""
    SELECT window_start_ms, window_end_ms,
           list(struct_pack(song_id, song_name, artist, play_count) ORDER BY rank) AS top_songs
    FROM {sql.CHARTS} GROUP BY ALL"""


def backfill_chart_reports(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Backfill each window's text report from the stored raw messages."""
    return backfill_reports(
        read_messages(spark, data_dir), new_scratch_path(spark, "backfill"), spec
    )


BACKFILL_CHART_REPORTS_SQL = f"""
    WITH {sql.PARSING_CTES}
    SELECT window_start_ms, window_end_ms, {sql.REPORT} AS report
    FROM {sql.top_k_per_group(sql.song_counts(sql.explode_windows("parsed")))}
    GROUP BY window_start_ms, window_end_ms"""


def rolling_day_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top songs over a 24-hour window that slides every 5 minutes."""
    return topk_per_window(spark, data_dir, ChartSpec(size_ms=DAY_MS)).drop(
        "song_name", "artist"
    )


ROLLING_DAY_CHART_SQL = f"""
    WITH counts AS (
        SELECT window_start_ms, window_end_ms, song_id, count(*) AS play_count
        FROM {sql.explode_windows(sql.COUNTABLE_PLAYS, slides=288)} GROUP BY ALL)
    SELECT window_start_ms, window_end_ms, rank, song_id, play_count FROM {sql.top_k_per_group("counts")}"""


def calendar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily, weekly and all-time charts."""
    return chart_variants.build_period_charts(read_table(spark, data_dir, "plays"))


CALENDAR_CHARTS_SQL = f"""
    WITH counts AS (
        SELECT period, CASE period WHEN 'all' THEN DATE '1970-01-01'
                   WHEN 'day' THEN epoch_ms(ts_ms)::DATE
                   ELSE date_trunc('week', epoch_ms(ts_ms))::DATE END AS period_start,
               song_id, arg_max_null(song_name, seq) AS song_name,
               arg_max_null(artist, seq) AS artist, count(*) AS play_count
        FROM {sql.COUNTABLE_PLAYS}, (VALUES ('day'), ('week'), ('all')) periods(period) GROUP BY ALL),
    shares AS (
        SELECT *, play_count / sum(play_count) OVER (PARTITION BY period, period_start) AS share
        FROM counts)
    SELECT period, period_start, rank, song_id, song_name, artist, play_count, share
    FROM {sql.top_k_per_group("shares", by="period, period_start")}"""


def artist_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return the most played artists per window, along with each artist's top song."""
    plays = read_table(spark, data_dir, "plays")
    songs = read_table(spark, data_dir, "songs")
    return chart_variants.build_artist_charts(plays, songs, spec)


ARTIST_CHART_SQL = f"""
    WITH per_song AS (
        SELECT window_start_ms, lower(trim(coalesce(songs.artist, p.artist), ' ')) AS artist_key,
               song_id, count(*) AS plays
        FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)} p LEFT JOIN songs USING (song_id)
        WHERE artist_key != '' GROUP BY ALL),
    per_artist AS (
        SELECT window_start_ms, artist_key, sum(plays)::BIGINT AS play_count,
               count(*) AS song_count, first(song_id ORDER BY plays DESC, song_id) AS top_song_id
        FROM per_song GROUP BY ALL)
    SELECT window_start_ms, rank, artist_key, play_count, song_count, top_song_id
    FROM {sql.top_k_per_group("per_artist", order="play_count DESC, artist_key")}"""


def unique_listener_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank songs per window by distinct listeners, so repeat plays cannot improve a rank."""
    return chart_variants.build_unique_listener_charts(
        read_table(spark, data_dir, "plays"), spec
    )


UNIQUE_LISTENER_CHART_SQL = f"""
    WITH counts AS (
        SELECT window_start_ms, song_id, count(DISTINCT user_id) AS listeners,
               count(*) AS play_count
        FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)} WHERE user_id IS NOT NULL GROUP BY ALL)
    SELECT window_start_ms, rank, song_id, listeners, play_count
    FROM {sql.top_k_per_group("counts", order="listeners DESC, song_id")}"""


def trending_songs(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank songs by their increase in plays over the preceding non-overlapping window."""
    return chart_variants.build_trending_charts(
        read_table(spark, data_dir, "plays"), spec
    )


TRENDING_SONGS_SQL = f"""
    WITH counts AS {sql.COUNTS},
    gains AS (
        SELECT c.window_start_ms, c.song_id, c.play_count,
               coalesce(p.play_count, 0) AS previous_count, c.play_count - previous_count AS gain
        FROM counts c
        LEFT JOIN counts p ON p.song_id = c.song_id AND p.window_end_ms = c.window_start_ms
        WHERE gain > 0)
    SELECT window_start_ms, rank, song_id, play_count, previous_count, gain
    FROM {sql.top_k_per_group("gains", order="gain DESC, song_id")}"""


def chart_movement(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Classify chart entries as new, returning, rising, falling, unchanged or dropped out."""
    rankings = topk_per_window(spark, data_dir, spec).select(
        "window_start_ms", "rank", "song_id"
    )
    return chart_analysis.compute_rank_changes(materialize(rankings, "charts"), spec)


CHART_MOVEMENT_SQL = f"""
    WITH charts AS (SELECT window_start_ms, song_id, rank FROM {sql.CHARTS}),
    earlier AS (
        SELECT window_start_ms + 300000 AS window_start_ms, song_id, rank AS previous_rank
        FROM charts),
    debuts AS (SELECT song_id, min(window_start_ms) AS debut_ms FROM charts GROUP BY ALL)
    SELECT window_start_ms, song_id, rank, previous_rank,
           CASE WHEN rank IS NULL THEN 'out' WHEN rank < previous_rank THEN 'up'
               WHEN rank > previous_rank THEN 'down' WHEN rank = previous_rank THEN 'same'
               WHEN window_start_ms = debut_ms THEN 'new' ELSE 'return' END AS movement
    FROM (SELECT * FROM charts FULL JOIN earlier USING (window_start_ms, song_id))
    JOIN debuts USING (song_id)
    WHERE window_start_ms IN (SELECT window_start_ms FROM charts)"""


def chart_runs(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Find each song's runs of consecutive chart windows, with their length and best rank."""
    return chart_analysis.find_chart_runs(topk_per_window(spark, data_dir, spec), spec)


CHART_RUNS_SQL = f"""
    WITH entries AS (
        SELECT *, window_start_ms - 300000 IS DISTINCT FROM lag(window_start_ms) OVER (
            PARTITION BY song_id ORDER BY window_start_ms) AS starts_run
        FROM {sql.CHARTS}),
    runs AS (
        SELECT *, max(window_start_ms) FILTER (starts_run) OVER (
            PARTITION BY song_id ORDER BY window_start_ms) AS first_start_ms
        FROM entries)
    SELECT song_id, first_start_ms, max(window_start_ms) AS last_start_ms,
           count(*) AS window_count, min(rank) AS best_rank,
           first(window_start_ms ORDER BY rank, window_start_ms) AS best_start_ms,
           count(*) FILTER (rank = 1) AS windows_at_top
    FROM runs GROUP BY ALL"""


def window_summary(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Summarize each window, including the chart's share of plays and its play count cutoff."""
    return chart_analysis.summarize_windows(read_table(spark, data_dir, "plays"), spec)


WINDOW_SUMMARY_SQL = f"""
    WITH placed AS (
        SELECT window_start_ms, play_count AS plays, row_number() OVER (
            PARTITION BY window_start_ms ORDER BY play_count DESC, song_id) <= 100 AS charted
        FROM {sql.COUNTS}),
    measured AS (
        SELECT *, plays / sum(plays) OVER w AS share, min(plays) FILTER (charted) OVER w AS cut
        FROM placed WINDOW w AS (PARTITION BY window_start_ms))
    SELECT window_start_ms, sum(plays)::BIGINT AS play_count, count(*) AS song_count,
           max(plays) AS top_count, min(cut) AS cut_count,
           count(*) FILTER (plays = cut AND NOT charted) AS tied_out,
           sum(share) FILTER (charted) AS chart_share, sum(share * share) AS concentration
    FROM measured GROUP BY ALL"""
