"""Exact batch simulation of how a streaming job would handle out-of-order plays.

Plays arrive in ``seq`` order. A window is closed by the first play whose event time is at least
the watermark delay past the window end, and later plays are dropped from it. Simulating this play
by play would require a global sort. However, the result depends only on the ``seq`` at which each
window closes, and that table has one row per window rather than per play.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.config import DAY_MS, HOURLY, SECOND_MS, ChartSpec
from playtally.functions.time import floor_to
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.operators.windows import (
    RANGE,
    filter_countable_plays,
    labelled_tally,
    explode_window_ranges,
    tally,
    build_window_range_exprs,
)
from playtally.sources.scratch import materialize

CANDIDATE_DELAYS_S = (0, 1, 10, 60, 300, 3600, 86400)

# At this length, the years 1 to 9999 span fewer than 30,000 chunks.
_CHUNK_MS = 128 * DAY_MS

# Both bounds of a window range are monotonic in event time, so their sum identifies the range.
_RANGE_ID_EXPR = "first_window + last_window AS range_id"


def _find_closing_plays(
    plays: DataFrame, spec: ChartSpec, delays_ms: Sequence[int]
) -> DataFrame:
    """Find the play that closes each window, per delay and non-empty window range."""
    last_closed_exprs = (
        floor_to(f"ts_ms - {delay + spec.size_ms}", spec.slide_ms)
        for delay in delays_ms
    )
    first_arrivals = aggregate(
        filter_countable_plays(plays),
        [
            *build_window_range_exprs(spec),
            *(f"{expr} AS reach_{i}" for i, expr in enumerate(last_closed_exprs)),
        ],
        "min(seq) AS first_seq",
        "min_by(arrived_at, seq) AS first_at",
    )
    stack_args = ", ".join(f"{delay}L, reach_{i}" for i, delay in enumerate(delays_ms))
    windows_expr = f"sequence(first_window, last_window, {spec.slide_ms}L)"
    # Each row emits the latest window it closes (mark = 0), then the windows it belongs to.
    markers = first_arrivals.selectExpr(
        "*",
        _RANGE_ID_EXPR,
        f"stack({len(delays_ms)}, {stack_args}) AS (delay_ms, reach)",
    ).selectExpr(
        "*",
        f"posexplode(array_prepend({windows_expr}, reach)) AS (mark, window_start_ms)",
    )
    timeline = aggregate(
        markers,
        ["delay_ms", "window_start_ms", f"-(window_start_ms DIV {_CHUNK_MS}) AS chunk"],
        "min(if(mark = 0, struct(first_seq, first_at), NULL)) AS closer",
        "collect_set(if(mark > 0, range_id, NULL)) AS range_ids",
    )
    # A play that closes a window also closes all earlier windows.
    timeline = with_preceding_aggregate(
        materialize(timeline, "timeline"),
        name="later_closer",
        function="min",
        value="closer",
        order="window_start_ms DESC",
        by=["delay_ms"],
    )
    return timeline.selectExpr(
        "delay_ms",
        "window_start_ms",
        "least(closer, later_closer).first_seq AS closing_seq",
        "least(closer, later_closer).first_at AS closed_at",
        "explode(range_ids) AS range_id",
    )


def _with_missed_window_count(
    tallies: DataFrame, closing_plays: DataFrame, spec: ChartSpec
) -> DataFrame:
    """Add ``missed``, the number of a play's windows (always its earliest) closed on arrival."""
    closing_seqs_by_range = aggregate(
        closing_plays,
        ["range_id", "delay_ms"],
        "sort_array(collect_list(closing_seq)) AS closed",
    )
    df = tallies.selectExpr("*", _RANGE_ID_EXPR, "0 AS missed")
    df = lookup_join(
        df, materialize(closing_seqs_by_range, "closings"), "range_id", "seq"
    )
    # Unroll the binary search so it uses codegen; a lambda over the array would be interpreted.
    for bit in reversed(range((spec.size_ms // spec.slide_ms + 1).bit_length())):
        search_step_expr = (
            f"if(get(closed, missed + {2**bit - 1}) < seq, missed + {2**bit}, missed)"
        )
        df = df.selectExpr("* EXCEPT (missed)", f"{search_step_expr} AS missed")
    return df.drop("range_id", "closed")


def live_tallies(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Return tallies with each play's window range split into late and on-time parts.

    A play counts as ``dropped_count`` in the windows it missed, and as a labelled ``play_count``
    in the rest.
    """
    closing_plays = _find_closing_plays(plays, spec, [spec.delay_ms])
    first_open_expr = f"first_window + missed * {spec.slide_ms}L"
    split_range_expr = f"""stack(2,
        first_window, {first_open_expr} - {spec.slide_ms}, 0L, 1L,
        {first_open_expr}, last_window, 1L, 0L
    ) AS (first_window, last_window, play_count, dropped_count)"""
    return (
        _with_missed_window_count(
            labelled_tally(plays, spec, "seq"), closing_plays, spec
        )
        .selectExpr("song_id", "label", split_range_expr)
        .filter("first_window <= last_window")
        .selectExpr("* EXCEPT (label)", "if(play_count > 0, label, NULL) AS label")
    )


def summarize_window_closures(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Return each window's closing play and its counts of on-time and late plays."""
    closing_plays = _find_closing_plays(plays, spec, [spec.delay_ms])
    range_counts = aggregate(
        _with_missed_window_count(tally(plays, spec, "seq"), closing_plays, spec),
        [*RANGE, f"first_window + missed * {spec.slide_ms}L AS first_open"],
        "count(*) AS plays",
    )
    window_columns = ["window_start_ms", "window_end_ms"]
    window_totals = aggregate(
        explode_window_ranges(range_counts, spec),
        window_columns,
        "sum(if(window_start_ms >= first_open, plays, 0)) AS plays_on_time",
        "sum(if(window_start_ms < first_open, plays, 0)) AS plays_late",
    )
    window_closures = closing_plays.selectExpr(
        "window_start_ms", "closing_seq", "closed_at"
    ).distinct()
    return window_totals.join(window_closures, "window_start_ms").selectExpr(
        *window_columns, "closing_seq", "closed_at", "plays_on_time", "plays_late"
    )


def evaluate_watermark_delays(
    plays: DataFrame,
    spec: ChartSpec = HOURLY,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
) -> DataFrame:
    """Count the plays that would miss none, some or all of their windows per candidate delay."""
    delays_ms = sorted({delay * SECOND_MS for delay in delays_s})
    closing_plays = _find_closing_plays(plays, spec, delays_ms)
    missed_counts = _with_missed_window_count(
        tally(plays, spec, "seq"), closing_plays, spec
    ).selectExpr(
        "delay_ms",
        "missed",
        f"(last_window - first_window) DIV {spec.slide_ms} + 1 AS windows",
    )
    delays_expr = f"explode(array({', '.join(f'{delay}L' for delay in delays_ms)}))"
    all_delays = plays.sparkSession.range(1).selectExpr(f"{delays_expr} AS delay_ms")
    return aggregate(
        missed_counts.unionByName(all_delays, allowMissingColumns=True),
        [f"delay_ms DIV {SECOND_MS} AS delay_s"],
        "count_if(missed = 0) AS plays_whole",
        "count_if(missed > 0 AND missed < windows) AS plays_partial",
        "count_if(missed = windows) AS plays_lost",
        "coalesce(sum(missed), 0) AS pairs_dropped",
    )


def late_plays(
    plays: DataFrame, spec: ChartSpec = HOURLY, high_water_ms: int | None = None
) -> DataFrame:
    """Return the plays that miss at least one window, each with the exact watermark on arrival.

    ``high_water_ms`` is the maximum event time among plays that arrived before all of ``plays``.
    """
    countable_plays = filter_countable_plays(plays).selectExpr(
        "seq", "song_id", "user_id", "ts_ms"
    )
    chunked_plays = RangeChunker(countable_plays.select("seq"), ["seq"]).assign(
        countable_plays
    )
    max_event_time_expr = (
        "seen_ms" if high_water_ms is None else f"greatest(seen_ms, {high_water_ms})"
    )
    last_missed_expr = f"least(last_window, watermark_ms - {spec.size_ms})"
    return (
        with_preceding_aggregate(chunked_plays, "seen_ms", "max", "ts_ms", order="seq")
        .selectExpr(
            "*",
            f"{max_event_time_expr} - {spec.delay_ms} AS watermark_ms",
            *build_window_range_exprs(spec),
        )
        .filter(f"first_window + {spec.size_ms} <= watermark_ms")
        .selectExpr(
            *countable_plays.columns,
            "watermark_ms",
            f"({last_missed_expr} - first_window) DIV {spec.slide_ms} + 1 AS windows_missed",
        )
    )
