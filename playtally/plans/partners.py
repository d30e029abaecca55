"""Queries over relay counts and partner station charts."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.operators import partners
from playtally.operators.charts import explode_chart_entries, with_report
from playtally.operators.windows import COUNT_COLUMNS, compute_window_counts
from playtally.plans import sql_parts as sql
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import read_table, stream_table
from playtally.streaming.running_totals import StationBoardStream

_REPORTS_SQL = """(
    SELECT DISTINCT * FROM relay_counts
    WHERE song_id IS NOT NULL AND slot_start_ms IS NOT NULL AND play_count IS NOT NULL)"""


def merge_partial_counts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Deduplicate the 5-minute relay counts and aggregate them by song and sliding window."""
    partial_counts = partners.deduplicate_relay_counts(
        read_table(spark, data_dir, "relay_counts"), spec
    )
    return compute_window_counts(partial_counts, spec).selectExpr(*COUNT_COLUMNS)


MERGE_PARTIAL_COUNTS_SQL = f"""
    SELECT window_start_ms, window_end_ms, song_id,
           arg_min_null(song_name, report_id) FILTER (labelled) AS song_name,
           arg_min_null(artist, report_id) FILTER (labelled) AS artist,
           sum(play_count)::BIGINT AS play_count
    FROM (SELECT *, song_name IS NOT NULL OR artist IS NOT NULL AS labelled
          FROM {sql.explode_windows(_REPORTS_SQL, "slot_start_ms")})
    GROUP BY ALL"""


def combined_source_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Build charts from direct plays and relay counts, enriched with song catalogue metadata."""
    tables = (
        read_table(spark, data_dir, name) for name in ("plays", "relay_counts", "songs")
    )
    return partners.build_combined_charts(*tables, spec)


COMBINED_SOURCE_CHART_SQL = f"""
    WITH sources AS (
        SELECT song_id, ts_ms, 1 AS direct, 0 AS relayed FROM {sql.COUNTABLE_PLAYS}
        UNION ALL SELECT song_id, slot_start_ms, 0, play_count FROM {_REPORTS_SQL}),
    counts AS (
        SELECT window_start_ms, window_end_ms, song_id, sum(direct)::BIGINT AS direct_plays,
               sum(relayed)::BIGINT AS relay_plays, sum(direct + relayed)::BIGINT AS play_count
        FROM {sql.explode_windows("sources")} GROUP BY ALL HAVING play_count > 0)
    SELECT window_start_ms, window_end_ms, rank, song_id, song_name, artist,
           direct_plays, relay_plays, play_count
    FROM {sql.top_k_per_group("counts")} LEFT JOIN songs USING (song_id)"""


def ranked_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station charts and explode them into ranked rows for filtering and joins."""
    return explode_chart_entries(
        partners.deduplicate_charts(read_table(spark, data_dir, "station_charts"))
    )


RANKED_CHART_ROWS_SQL = """
    SELECT * EXCLUDE (entry), entry.song_id, entry.song_name, entry.artist, entry.play_count
    FROM (SELECT * EXCLUDE (top_songs), generate_subscripts(top_songs, 1) AS rank,
                 unnest(top_songs) AS entry
          FROM (SELECT DISTINCT * FROM station_charts))"""


def chart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each deduplicated station chart as a text report."""
    charts = partners.deduplicate_charts(read_table(spark, data_dir, "station_charts"))
    return with_report(charts).select("chart_id", "station_id", "report")


CHART_REPORT_SQL = f"""
    SELECT chart_id, station_id, {sql.REPORT} AS report
    FROM (SELECT DISTINCT * EXCLUDE (top_songs) FROM station_charts)
    NATURAL LEFT JOIN ({RANKED_CHART_ROWS_SQL})
    GROUP BY chart_id, station_id, window_start_ms, window_end_ms"""


def merge_station_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge station charts per window, with play count bounds to account for top-k truncation."""
    return partners.aggregate_station_charts(
        read_table(spark, data_dir, "station_charts")
    )


MERGE_STATION_CHARTS_SQL = f"""
    WITH lists AS (
        SELECT chart_id, window_start_ms, if(len(top_songs) >= 100,
                   coalesce(list_min([entry.play_count FOR entry IN top_songs]), 0), 0) AS hides
        FROM {sql.top_k_per_group("station_charts", "station_id, window_start_ms", "chart_id DESC", k=1)}),
    entries AS (
        SELECT window_start_ms, chart_id, song_id, max(play_count) AS plays
        FROM ({RANKED_CHART_ROWS_SQL}) SEMI JOIN lists USING (chart_id)
        WHERE song_id IS NOT NULL AND play_count IS NOT NULL GROUP BY ALL),
    totals AS (
        SELECT window_start_ms, song_id, list(chart_id) AS naming, sum(plays)::BIGINT AS min_plays
        FROM entries GROUP BY ALL)
    SELECT window_start_ms, rank, song_id, len(naming) AS stations, min_plays,
           (min_plays + sum(if(list_contains(naming, chart_id), 0, hides)))::BIGINT AS max_plays
    FROM {sql.top_k_per_group("totals", order="min_plays DESC, song_id")} JOIN lists USING (window_start_ms)
    GROUP BY window_start_ms, rank, song_id, stations, min_plays"""


def stream_fold_charts(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Aggregate the station chart stream into a persistent peak leaderboard per station."""
    job = StationBoardStream(spark, new_scratch_path(spark, "station-boards"), spec)
    job.catch_up(stream_table(spark, data_dir, "station_charts"))
    return job.output()


STREAM_FOLD_CHARTS_SQL = f"""
    WITH best AS (
        SELECT * EXCLUDE (rank) FROM ({RANKED_CHART_ROWS_SQL})
        WHERE song_id IS NOT NULL AND play_count IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY station_id, song_id ORDER BY play_count DESC, chart_id, rank) = 1)
    SELECT station_id, rank, song_id, song_name, artist, play_count, chart_id
    FROM {sql.top_k_per_group("best", by="station_id")}"""
