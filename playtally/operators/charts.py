"""Top-K charts per window, and the nested record format used to store and publish them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.config import HOURLY, ChartSpec
from playtally.functions.report import format_report
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.pruning import PruningThresholds
from playtally.operators.windows import (
    labelled_tally,
    explode_window_ranges,
    tallies_to_spans,
)

ENTRY_COLUMNS = ("song_id", "song_name", "artist", "play_count")
CHART_COLUMNS = ("window_start_ms", "window_end_ms", "rank", *ENTRY_COLUMNS)


def build_song_charts(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Return the ``k`` most played songs per window, each labelled by its last-arriving play."""
    return build_window_charts(labelled_tally(plays, spec), spec).selectExpr(
        *CHART_COLUMNS
    )


def build_window_charts(
    tallies: DataFrame,
    spec: ChartSpec,
    per: Sequence[str] = (),
    item: str = "song_id",
    score: str = "play_count",
    clipped: bool = False,
) -> DataFrame:
    """Rank the items with a positive ``score`` within each window and ``per`` group.

    Ties are broken by ascending ``item``. Items that cannot chart are pruned early, but the result
    is exact. ``tallies`` is read twice. Set ``clipped`` if the window ranges of labelled tallies
    were truncated.
    """
    keys = [*per, item]
    thresholds = PruningThresholds(tallies, spec, per, item, score)
    spans = tallies_to_spans(tallies, spec, keys, clipped)
    counts = explode_window_ranges(
        thresholds.contending(spans.filter(f"{score} > 0")), spec
    )
    return top_k(counts, spec.k, [*per, "window_start_ms"], f"{score} DESC, {item}")


def nest_chart_entries(
    chart_rows: DataFrame, entry_cols: Sequence[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Collect each window's entries (at most ``k``) into a ``top_songs`` array sorted by rank."""
    sorted_entries_expr = f"sort_array(collect_list(struct(rank, struct({', '.join(entry_cols)}) AS entry)))"
    window_cols = ["window_start_ms", "window_end_ms"]
    return aggregate(
        chart_rows, window_cols, f"{sorted_entries_expr}.entry AS top_songs"
    )


def explode_chart_entries(charts: DataFrame) -> DataFrame:
    """Explode ``top_songs`` into one row per entry, with its 1-based position as ``rank``."""
    other_cols = [name for name in charts.columns if name != "top_songs"]
    entries = charts.selectExpr(
        *other_cols, "posexplode(top_songs) AS (position, entry)"
    )
    return entries.selectExpr(*other_cols, "position + 1L AS rank", "entry.*")


def with_report(charts: DataFrame) -> DataFrame:
    """Add a ``report`` column with each chart record formatted as printable text."""
    return charts.selectExpr("*", f"{format_report()} AS report")
