"""Operators for pre-aggregated partner data: relays' partial counts and stations' charts."""

from pyspark.sql import DataFrame

from playtally.config import HOURLY, ChartSpec
from playtally.operators.charts import (
    ENTRY_COLUMNS,
    explode_chart_entries,
    build_window_charts,
)
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.windows import RANGE, tally, build_window_range_exprs


def deduplicate_relay_counts(
    relay_counts: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Return distinct valid reports as tallies. The earliest non-null label takes precedence."""
    valid_condition = (
        "song_id IS NOT NULL AND slot_start_ms IS NOT NULL AND play_count IS NOT NULL"
    )
    reports = relay_counts.filter(valid_condition).drop("relay_id").distinct()
    label_expr = "struct(~report_id AS seq, song_name, artist)"
    return reports.selectExpr(
        "song_id",
        *build_window_range_exprs(spec, "slot_start_ms"),
        "play_count",
        f"if(coalesce(song_name, artist) IS NULL, NULL, {label_expr}) AS label",
    )


def build_combined_charts(
    plays: DataFrame,
    relay_counts: DataFrame,
    songs: DataFrame,
    spec: ChartSpec = HOURLY,
) -> DataFrame:
    """Build one chart per window from direct and relayed plays, labelled from the catalogue."""
    direct_tallies = tally(plays, spec, "0L AS relay_plays")
    relay_tallies = deduplicate_relay_counts(relay_counts, spec).selectExpr(
        "song_id", *RANGE, "play_count", "play_count AS relay_plays"
    )
    charts = build_window_charts(direct_tallies.unionByName(relay_tallies), spec)
    return charts.join(songs, "song_id", "left").selectExpr(
        "window_start_ms",
        "window_end_ms",
        "rank",
        "song_id",
        "song_name",
        "artist",
        "play_count - relay_plays AS direct_plays",
        "relay_plays",
        "play_count",
    )


def deduplicate_charts(station_charts: DataFrame) -> DataFrame:
    """Deduplicate charts by ``chart_id``. Rows that share an ID are redelivered copies."""
    return station_charts.dropDuplicates(["chart_id"])


def aggregate_station_charts(station_charts: DataFrame, k: int = HOURLY.k) -> DataFrame:
    """Sum the stations' latest charts for each window, with bounds on the true totals.

    A chart with ``k`` or more entries is treated as truncated, so an omitted song may have up to
    its smallest count. ``min_plays`` is the reported total, and ``max_plays`` adds the maximum
    possible unreported plays.
    """
    window_key = ["window_start_ms"]
    latest_charts = aggregate(
        station_charts,
        [*window_key, "station_id"],
        "max_by(top_songs, chart_id) AS top_songs",
    )
    max_unreported_expr = (
        f"if(size(top_songs) >= {k}, coalesce(array_min(top_songs.play_count), 0), 0)"
    )
    latest_charts = latest_charts.selectExpr("*", f"{max_unreported_expr} AS hides")
    entries = aggregate(
        explode_chart_entries(latest_charts).filter(
            "song_id IS NOT NULL AND play_count IS NOT NULL"
        ),
        [*window_key, "station_id", "hides", "song_id"],
        "max(play_count) AS plays",
    )
    song_totals = aggregate(
        entries,
        [*window_key, "song_id"],
        "count(*) AS stations",
        "sum(plays) AS min_plays",
        "sum(hides) AS ruled_out",
    )
    unreported_bounds = aggregate(latest_charts, window_key, "sum(hides) AS hidden")
    return (
        top_k(song_totals, k, window_key, "min_plays DESC, song_id")
        .join(unreported_bounds, window_key)
        .selectExpr(
            *window_key,
            "rank",
            "song_id",
            "stations",
            "min_plays",
            "min_plays + hidden - ruled_out AS max_plays",
        )
    )


def update_station_leaderboards(
    leaderboards: DataFrame, station_charts: DataFrame, k: int
) -> DataFrame:
    """Merge new charts into each station's peak leaderboard.

    Ties for a song's peak are broken by lowest ``chart_id``, then by position in the chart.
    """
    output_columns = ("station_id", *ENTRY_COLUMNS, "chart_id")
    new_entries = explode_chart_entries(station_charts).filter(
        "song_id IS NOT NULL AND play_count IS NOT NULL"
    )
    existing_entries = leaderboards.selectExpr(*output_columns, "0L AS position")
    candidates = new_entries.selectExpr(
        *output_columns, "rank AS position"
    ).unionByName(existing_entries)
    song_peaks = top_k(
        candidates, 1, ["song_id", "station_id"], "play_count DESC, chart_id, position"
    )
    return top_k(song_peaks.selectExpr(*output_columns), k, ["station_id"])
