"""Chart analytics: rank changes, consecutive chart runs and per-window summary statistics.

A song has at most one chart row per window, so the size of a per-song partition is bounded by
the number of windows, regardless of play count.
"""

from pyspark.sql import DataFrame

from playtally.config import HOURLY, ChartSpec
from playtally.operators.grouping import aggregate
from playtally.operators.windows import (
    RANGE,
    flatten,
    merge_tallies,
    explode_window_ranges,
    tally,
)

_SONG_WINDOW_SPEC = "OVER (PARTITION BY song_id ORDER BY window_start_ms)"


def compute_rank_changes(charts: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Classify movement against the chart one slide earlier: new, return, up, down, same or out."""
    with_lag_lead = charts.selectExpr(
        "song_id",
        "window_start_ms AS this_ms",
        "rank AS place",
        f"window_start_ms - lag(window_start_ms) {_SONG_WINDOW_SPEC} AS since_ms",
        f"lead(window_start_ms) {_SONG_WINDOW_SPEC} - window_start_ms AS until_ms",
        f"lag(rank) {_SONG_WINDOW_SPEC} AS last_place",
    )
    movement_expr = f"""CASE
        WHEN since_ms IS NULL THEN 'new' WHEN since_ms > {spec.slide_ms} THEN 'return'
        WHEN place < last_place THEN 'up' WHEN place > last_place THEN 'down' ELSE 'same' END"""
    dropout_expr = f"if(until_ms <=> {spec.slide_ms}, NULL, 'out')"
    stack_expr = f"""stack(2,
        this_ms, place, if(since_ms = {spec.slide_ms}, last_place, NULL), {movement_expr},
        this_ms + {spec.slide_ms}, bigint(NULL), place, {dropout_expr}
    ) AS (window_start_ms, rank, previous_rank, movement)"""
    windows = charts.filter("rank = 1").select("window_start_ms")
    movements = with_lag_lead.selectExpr("song_id", stack_expr).filter(
        "movement IS NOT NULL"
    )
    return movements.join(windows, "window_start_ms", "left_semi")


def find_chart_runs(charts: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Find each song's runs of consecutive chart appearances, with their length and best rank."""
    run_id_expr = (
        f"window_start_ms - row_number() {_SONG_WINDOW_SPEC} * {spec.slide_ms}L AS run"
    )
    return aggregate(
        charts.selectExpr("song_id", "window_start_ms", "rank", run_id_expr),
        ["song_id", "run"],
        "min(window_start_ms) AS first_start_ms",
        "max(window_start_ms) AS last_start_ms",
        "count(*) AS window_count",
        "min(rank) AS best_rank",
        "min(struct(rank, window_start_ms)).window_start_ms AS best_start_ms",
        "count_if(rank = 1) AS windows_at_top",
    ).drop("run")


def summarize_windows(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Compute each window's totals, chart cutoff, chart share of plays and concentration.

    These metrics do not depend on which songs chart, so they are derived from a histogram of
    per-song play counts without ranking any songs.
    """
    spans = flatten(merge_tallies(tally(plays, spec)), spec)
    span_histogram = aggregate(
        spans, [*RANGE, "play_count AS plays"], "count(*) AS songs"
    )
    histogram = aggregate(
        explode_window_ranges(span_histogram, spec),
        ["window_start_ms", "plays"],
        "sum(songs) AS songs",
    )
    higher_ranked_expr = (
        "sum(songs) OVER (PARTITION BY window_start_ms ORDER BY plays DESC) - songs"
    )
    return aggregate(
        histogram.selectExpr(
            "*",
            f"greatest(0, least(songs, {spec.k} - ({higher_ranked_expr}))) AS charted",
        ),
        ["window_start_ms"],
        "sum(plays * songs) AS play_count",
        "sum(songs) AS song_count",
        "max(plays) AS top_count",
        "min(if(charted > 0, plays, NULL)) AS cut_count",
        "sum(if(charted > 0, songs - charted, 0)) AS tied_out",
        "sum(plays * charted) / sum(plays * songs) AS chart_share",
        "sum(power(plays, 2) * songs) / power(sum(plays * songs), 2) AS concentration",
    )
