"""Sliding-window aggregation without exploding each play into every window that contains it.

The operators work on *tallies*. A tally is a row whose measures (``play_count`` and any other
numeric columns) contribute to every window from ``first_window`` to ``last_window``, both given
as window start times. It may have a ``label``; where tallies overlap, the maximum label is used.
Individual plays, relay reports, stored counts and late plays clipped to their open windows are
all represented as tallies, so they share the same operators:

1. :func:`merge_tallies` sums tallies with the same key and range. This reduces even the most
   played song to a few rows per slide.
2. :func:`flatten` runs a sweep line over each song's tallies to produce non-overlapping ranges.
3. :func:`explode_window_ranges` expands the ranges to one row per window, with no further shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from playtally.config import ChartSpec
from playtally.functions.time import floor_to
from playtally.operators.grouping import aggregate, build_window_spec
from playtally.operators.joins import (
    HotKeys,
    aggregate_high_cardinality,
    repartition_by_input_size,
    fits_broadcast,
    lookup_join,
)

SONG_KEY = ("song_id",)
RANGE = ("first_window", "last_window")
COUNT_COLUMNS = (
    "window_start_ms",
    "window_end_ms",
    "song_id",
    "song_name",
    "artist",
    "play_count",
)
COUNT_SCHEMA = """window_start_ms BIGINT, window_end_ms BIGINT,
    song_id STRING, song_name STRING, artist STRING, play_count BIGINT"""

# ``seq`` is any value that sorts in arrival order, so max(label) picks the last play to arrive.
LABEL_EXPR = "struct(seq, song_name, artist)"


def filter_countable_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null song ID and event time."""
    return plays.filter("song_id IS NOT NULL AND ts_ms IS NOT NULL")


def build_window_range_exprs(
    spec: ChartSpec, time_expr: str = "ts_ms"
) -> tuple[str, str]:
    """Build SQL expressions for the first and last windows that contain ``time_expr``."""
    first_window_expr = floor_to(
        f"{time_expr} - {spec.size_ms - spec.slide_ms}", spec.slide_ms
    )
    return (
        f"{first_window_expr} AS first_window",
        f"{floor_to(time_expr, spec.slide_ms)} AS last_window",
    )


def tally(plays: DataFrame, spec: ChartSpec, *keep: str) -> DataFrame:
    """Convert each countable play to a tally, including the columns or expressions in ``keep``."""
    return filter_countable_plays(plays).selectExpr(
        "song_id", *build_window_range_exprs(spec), "1L AS play_count", *keep
    )


def labelled_tally(plays: DataFrame, spec: ChartSpec, *keep: str) -> DataFrame:
    """Convert plays as :func:`tally` does, adding a label with the song name and artist."""
    return tally(plays, spec, f"{LABEL_EXPR} AS label", *keep)


def _get_measure_columns(tallies: DataFrame, by: Sequence[str]) -> list[str]:
    return [name for name in tallies.columns if name not in (*by, *RANGE, "label")]


def _build_merge_exprs(tallies: DataFrame, by: Sequence[str]) -> list[str]:
    agg_exprs = [f"sum({name}) AS {name}" for name in _get_measure_columns(tallies, by)]
    if "label" in tallies.columns:
        agg_exprs.append("max(label) AS label")
    return agg_exprs


def merge_tallies(tallies: DataFrame, by: Sequence[str] = SONG_KEY) -> DataFrame:
    """Aggregate tallies by key and range, keeping the maximum label and summing other columns."""
    return aggregate(tallies, [*by, *RANGE], *_build_merge_exprs(tallies, by))


def clip(
    tallies: DataFrame, first: int | str | None = None, last: int | str | None = None
) -> DataFrame:
    """Restrict tallies to the windows from ``first`` to ``last`` (literals or SQL expressions)."""
    return tallies.selectExpr(
        *(name for name in tallies.columns if name not in RANGE),
        (
            "first_window"
            if first is None
            else f"greatest(first_window, {first}) AS first_window"
        ),
        "last_window" if last is None else f"least(last_window, {last}) AS last_window",
    ).filter("first_window <= last_window")


def flatten(
    merged_tallies: DataFrame,
    spec: ChartSpec,
    by: Sequence[str] = SONG_KEY,
    clipped: bool = False,
) -> DataFrame:
    """Convert merged tallies to *spans*: disjoint window ranges with constant totals per key.

    A key's totals change only at tally boundaries, so the cost does not depend on how many
    windows overlap. Set ``clipped`` if the ranges of labelled tallies have been shortened.
    """
    boundaries = repartition_by_input_size(merged_tallies, *by).selectExpr(
        "*", "explode(array(1, -1)) AS sign"
    )
    boundaries = boundaries.selectExpr(
        "*", f"if(sign = 1, first_window, last_window + {spec.slide_ms}) AS edge"
    )
    window_spec = build_window_spec(by, "edge")
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    agg_exprs = [
        f"sum(sign * {name}) {cumulative_window} AS {name}"
        for name in _get_measure_columns(merged_tallies, by)
    ]
    if "label" in merged_tallies.columns:
        lookback_window = f"OVER ({window_spec} RANGE {spec.size_ms - 1} PRECEDING)"
        if clipped or spec.size_ms % spec.slide_ms:
            # Ranges vary in length here, so a tally that started in the lookback may have ended.
            candidate_labels = f"collect_list(if(sign = 1, struct(label, last_window), NULL)) {lookback_window}"
            agg_exprs.append(
                f"array_max(filter({candidate_labels}, t -> t.last_window >= edge)).label AS label"
            )
        else:
            agg_exprs.append(
                f"max(if(sign = 1, label, NULL)) {lookback_window} AS label"
            )
    spans = boundaries.selectExpr(
        *by,
        "edge",
        f"lead(edge) OVER ({window_spec}) - {spec.slide_ms} AS before_next_edge",
        f"sum(sign) {cumulative_window} AS open_tallies",
        *agg_exprs,
    )
    return (
        spans.filter("open_tallies > 0 AND edge <= before_next_edge")
        .drop("open_tallies")
        .withColumnsRenamed({"edge": "first_window", "before_next_edge": "last_window"})
    )


def tallies_to_spans(
    tallies: DataFrame,
    spec: ChartSpec,
    by: Sequence[str] = SONG_KEY,
    clipped: bool = False,
) -> DataFrame:
    """Merge and flatten tallies, scaling the parallelism of both steps with the input size."""
    return flatten(
        aggregate_high_cardinality(
            tallies, by, RANGE, *_build_merge_exprs(tallies, by)
        ),
        spec,
        by,
        clipped,
    )


def explode_window_ranges(ranges: DataFrame, spec: ChartSpec) -> DataFrame:
    """Explode ranges into one row per window, with its bounds and any label fields as columns."""
    select_exprs = [name for name in ranges.columns if name not in (*RANGE, "label")]
    if "label" in ranges.columns:
        select_exprs += ["label.song_name AS song_name", "label.artist AS artist"]
    window_start_expr = f"explode(sequence(first_window, last_window, {spec.slide_ms}L)) AS window_start_ms"
    return ranges.selectExpr(*select_exprs, window_start_expr).selectExpr(
        "*", f"window_start_ms + {spec.size_ms} AS window_end_ms"
    )


def assign_windows(df: DataFrame, spec: ChartSpec) -> DataFrame:
    """Explode each row with a non-null ``ts_ms`` into one row per window that contains it."""
    return explode_window_ranges(
        df.filter("ts_ms IS NOT NULL").selectExpr("*", *build_window_range_exprs(spec)),
        spec,
    )


def compute_window_counts(
    tallies: DataFrame,
    spec: ChartSpec,
    by: Sequence[str] = SONG_KEY,
    clipped: bool = False,
) -> DataFrame:
    """Compute each key's totals for every window covered by at least one of its tallies."""
    return explode_window_ranges(tallies_to_spans(tallies, spec, by, clipped), spec)


def count_songs_per_window(tallies: DataFrame, spec: ChartSpec) -> DataFrame:
    """Return the exact number of distinct songs per window as ``song_count``."""
    spans = flatten(tallies.select(*SONG_KEY, *RANGE).distinct(), spec)
    partial_counts = explode_window_ranges(
        aggregate(spans, RANGE, "count(*) AS songs"), spec
    )
    return aggregate(partial_counts, ["window_start_ms"], "sum(songs) AS song_count")


def compute_window_counts_for_keys(
    selected_keys: DataFrame,
    tallies: DataFrame,
    spec: ChartSpec,
    by: Sequence[str] = SONG_KEY,
) -> DataFrame:
    """Compute window counts for ``selected_keys``, a single-column DataFrame of distinct values.

    If the keys are small enough to broadcast, unmatched tallies are dropped before the shuffle.
    """
    (join_key,) = selected_keys.columns
    unlabelled_tallies = tallies.select(*by, *RANGE, "play_count")
    if fits_broadcast(selected_keys):
        merged_tallies = merge_tallies(
            unlabelled_tallies.join(broadcast(selected_keys), join_key), by
        )
    else:
        salt_by = ", ".join([*by, *RANGE])
        merged_tallies = lookup_join(
            merge_tallies(unlabelled_tallies, by),
            selected_keys,
            join_key,
            salt_by,
            hot=HotKeys(unlabelled_tallies, join_key),
        )
    return explode_window_ranges(flatten(merged_tallies, spec, by), spec)
