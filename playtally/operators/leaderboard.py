"""The all-time leaderboard: the top K songs by their *peak*, the highest count in any window.

A peak never decreases, and an equal count does not replace it. A count outside its own window's
chart is permanently outranked by K songs, so every leaderboard can be derived from charts alone.
"""

from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playtally.config import HOURLY, ChartSpec
from playtally.operators.charts import ENTRY_COLUMNS, build_window_charts
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.ordering import RangeChunker
from playtally.operators.windows import (
    COUNT_COLUMNS,
    clip,
    compute_window_counts_for_keys,
    explode_window_ranges,
    tally,
)
from playtally.sources.scratch import materialize

_ENTRY_KEY = ["window_start_ms", "song_id"]
_SONG_WINDOW_SPEC = "PARTITION BY song_id ORDER BY window_start_ms"


def find_song_peaks(spans: DataFrame, spec: ChartSpec) -> DataFrame:
    """Return each song's peak and the earliest window with it, without exploding other windows."""
    peak_spans = top_k(spans, 1, ["song_id"], "play_count DESC, first_window").drop(
        "rank"
    )
    return explode_window_ranges(
        clip(peak_spans, last="first_window"), spec
    ).selectExpr(*COUNT_COLUMNS)


def peaks(counts: DataFrame) -> DataFrame:
    """Return each song's earliest row with its highest count. Can also merge tables of peaks."""
    return top_k(counts, 1, ["song_id"], "play_count DESC, window_start_ms").drop(
        "rank"
    )


def board(counts: DataFrame, k: int) -> DataFrame:
    """Return the leaderboard over all of ``counts``, with each entry's peak window bounds."""
    return top_k(peaks(counts.drop("rank")), k)


def build_leaderboard_history(
    charts: DataFrame, spec: ChartSpec, initial_leaderboard: DataFrame | None = None
) -> DataFrame:
    """Return a leaderboard snapshot after each window. Reads ``charts`` several times.

    ``initial_leaderboard`` is the state before the first window. Entries get ``peak_start_ms``,
    and each snapshot gets ``next_window_ms``, the window start of the next snapshot.

    To avoid a sequential fold, the W windows are split into about sqrt(W) chunks. Each chunk's
    initial leaderboard is derived from the top K peaks of each earlier chunk, and then all
    chunks are replayed in parallel.
    """
    windows = charts.filter("rank = 1").select("window_start_ms")
    chunker = RangeChunker(windows, ["window_start_ms"], count=isqrt)
    entries = chunker.assign(charts.drop("rank", "window_end_ms"))
    if initial_leaderboard is not None:
        entries = entries.unionByName(
            initial_leaderboard.selectExpr(*entries.columns[:-1], "-1 AS chunk")
        )
    candidates = _select_leaderboard_candidates(
        _find_peak_entries(entries, chunker.last), spec.k
    )

    chunked_windows = chunker.with_next().selectExpr(
        "chunk", "window_start_ms", "next.window_start_ms AS next_window_ms"
    )
    active_peaks = candidates.join(chunked_windows, "chunk").filter(
        "peak_start_ms <= window_start_ms AND (beaten_ms IS NULL OR window_start_ms < beaten_ms)"
    )
    leaderboards = top_k(active_peaks, spec.k, ["chunk", "window_start_ms"]).drop(
        "chunk", "beaten_ms"
    )
    return leaderboards.selectExpr(
        "*", f"window_start_ms + {spec.size_ms} AS window_end_ms"
    )


def _find_peak_entries(entries: DataFrame, last_chunk: int) -> DataFrame:
    """Return the entries that set a song's peak, with the window and chunk that supersede it."""
    preceding_window_spec = (
        f"{_SONG_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        entries.selectExpr(
            "*", f"max(play_count) OVER ({preceding_window_spec}) AS old_peak"
        )
        .filter("old_peak IS NULL OR play_count > old_peak")
        .selectExpr(
            *entries.columns,
            f"lead(window_start_ms) OVER ({_SONG_WINDOW_SPEC}) AS beaten_ms",
            f"lead(chunk, 1, {last_chunk}) OVER ({_SONG_WINDOW_SPEC}) AS last_chunk",
        )
        .withColumnRenamed("window_start_ms", "peak_start_ms")
    )


def _select_leaderboard_candidates(peak_entries: DataFrame, k: int) -> DataFrame:
    """Return each chunk's initial leaderboard plus its own peaks that outrank the k-th entry."""
    columns = [
        name for name in peak_entries.columns if name not in ("chunk", "last_chunk")
    ]
    carried_peaks = top_k(
        peak_entries.filter("last_chunk > chunk"), k, ["chunk"]
    ).selectExpr(*columns, "explode(sequence(chunk + 1, last_chunk)) AS chunk")
    chunk_peaks = peak_entries.selectExpr(*columns, "chunk", "NULL AS rank")
    candidates = top_k(carried_peaks, k, ["chunk"]).unionByName(chunk_peaks)
    sort_key_expr = "struct(-play_count AS behind, song_id)"
    cutoff_expr = (
        f"max(if(rank = {k}, {sort_key_expr}, NULL)) OVER (PARTITION BY chunk) AS cut"
    )
    qualifying_candidates = candidates.selectExpr("*", cutoff_expr).filter(
        f"cut IS NULL OR {sort_key_expr} <= cut"
    )
    return qualifying_candidates.selectExpr(*columns, "chunk")


def compute_leaderboard_changes(leaderboards: DataFrame) -> DataFrame:
    """Return the ``enter``, ``raise`` and ``evict`` events between consecutive leaderboards."""
    in_previous_condition = (
        f"lag(next_window_ms) OVER ({_SONG_WINDOW_SPEC}) = window_start_ms"
    )
    in_next_condition = (
        f"lead(window_start_ms) OVER ({_SONG_WINDOW_SPEC}) <=> next_window_ms"
    )
    compared_entries = leaderboards.selectExpr(
        "song_id",
        "window_start_ms AS this_ms",
        "next_window_ms",
        "play_count",
        f"if({in_previous_condition}, lag(play_count) OVER ({_SONG_WINDOW_SPEC}), NULL) AS before",
        f"{in_next_condition} AS stays",
    )
    change_type_expr = "CASE WHEN before IS NULL THEN 'enter' WHEN play_count > before THEN 'raise' END"
    events_expr = f"""stack(2,
        this_ms, {change_type_expr}, before, play_count,
        next_window_ms, if(stays, NULL, 'evict'), play_count, bigint(NULL)
    ) AS (window_start_ms, change, old_peak, new_peak)"""
    return (
        compared_entries.selectExpr("song_id", events_expr)
        .filter("change IS NOT NULL")
        .selectExpr("window_start_ms", "song_id", "change", "old_peak", "new_peak")
    )


def with_window_plays(
    leaderboards: DataFrame, tallies: DataFrame, spec: ChartSpec
) -> DataFrame:
    """Add each entry's ``window_plays`` in its snapshot's window. Reads ``leaderboards`` twice."""
    songs = materialize(leaderboards.select("song_id").distinct(), "board-songs")
    window_counts = compute_window_counts_for_keys(songs, tallies, spec)
    joined = leaderboards.join(
        window_counts.selectExpr(*_ENTRY_KEY, "play_count AS plays"), _ENTRY_KEY, "left"
    )
    return joined.selectExpr(
        *leaderboards.columns, "coalesce(plays, 0) AS window_plays"
    )


def _with_chart_rank(leaderboards: DataFrame, charts: DataFrame) -> DataFrame:
    return leaderboards.join(
        charts.selectExpr(*_ENTRY_KEY, "rank AS chart_rank"), _ENTRY_KEY, "left"
    )


def compute_leaderboard_staleness(
    plays: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Measure how far the leaderboard has drifted from each window's own chart."""
    tallies = tally(plays, spec)
    charts = materialize(build_window_charts(tallies, spec), "charts")
    leaderboards = materialize(build_leaderboard_history(charts, spec), "boards")
    return aggregate(
        _with_chart_rank(with_window_plays(leaderboards, tallies, spec), charts),
        ["window_start_ms"],
        "count(*) AS board_size",
        "count(chart_rank) AS shared_songs",
        "count_if(window_plays = 0) AS silent_songs",
        "bool_or(rank = 1 AND chart_rank <=> 1) AS same_leader",
        "max(window_start_ms - peak_start_ms) AS oldest_peak_ms",
    )


def build_leaderboard_revisions(
    charts: DataFrame,
    song_counts: DataFrame,
    spec: ChartSpec,
    initial_leaderboard: DataFrame,
) -> DataFrame:
    """Return every leaderboard emitted as a window's songs are finalized one by one in chart order.

    A revision starts at a window's first song and at each song that improves the leaderboard, which
    only a charting song can do. That song is ``song_id``, its position is ``first_closing``, and
    the revision lasts for ``prints`` songs. ``song_counts`` has the ``song_count`` of each window.
    """
    revision_starts_expr = "array_distinct(array_prepend(new.turn, 1L))"
    unchanged_entries_expr = (
        "filter(old, o -> NOT array_contains(applied.song_id, o.song_id))"
    )
    revisions = (
        _collect_old_and_new_entries(charts, spec, initial_leaderboard)
        .join(song_counts, "window_start_ms")
        .selectExpr(
            "*", f"array_append({revision_starts_expr}, song_count + 1) AS turns"
        )
        .selectExpr(
            "*", f"posexplode({revision_starts_expr}) AS (revision, first_closing)"
        )
        .selectExpr("*", "filter(new, n -> n.turn <= first_closing).item AS applied")
        .selectExpr(
            "window_start_ms",
            "first_closing",
            "turns[revision + 1] - first_closing AS prints",
            f"slice(sort_array(concat({unchanged_entries_expr}, applied)), 1, {spec.k}).entry AS top_songs",
        )
    )
    closing_songs = charts.selectExpr(
        *_ENTRY_KEY, "window_end_ms", "rank AS first_closing"
    )
    return revisions.join(closing_songs, ["window_start_ms", "first_closing"])


def _collect_old_and_new_entries(
    charts: DataFrame, spec: ChartSpec, initial_leaderboard: DataFrame
) -> DataFrame:
    """Collect each window's previous leaderboard (``old``) and ``new`` entries in chart order."""
    leaderboards = _with_chart_rank(
        build_leaderboard_history(charts, spec, initial_leaderboard), charts
    )
    item_expr = f"struct(-play_count AS behind, song_id, struct({', '.join(ENTRY_COLUMNS)}) AS entry)"
    new_and_old_expr = """stack(2,
        if(peak_start_ms = window_start_ms, window_start_ms, NULL), chart_rank,
        next_window_ms, bigint(NULL)
    ) AS (start_ms, turn)"""
    first_window = charts.selectExpr("min(window_start_ms)").scalar()
    entries = leaderboards.selectExpr(
        f"{item_expr} AS item", new_and_old_expr
    ).unionByName(
        initial_leaderboard.select(
            expr(f"{item_expr} AS item"), first_window.alias("start_ms")
        ),
        allowMissingColumns=True,
    )
    return aggregate(
        entries.filter("start_ms IS NOT NULL"),
        ["start_ms AS window_start_ms"],
        "collect_list(if(turn IS NULL, item, NULL)) AS old",
        "sort_array(collect_list(if(turn IS NULL, NULL, struct(turn, item)))) AS new",
    )
