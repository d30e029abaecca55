import pytest

from playtally.config import ChartSpec
from playtally.operators.charts import build_song_charts
from playtally.operators.grouping import top_k
from playtally.operators.leaderboard import (
    board,
    compute_leaderboard_changes,
    build_leaderboard_history,
)
from playtally.operators.windows import COUNT_SCHEMA
from playtally.sources.scratch import materialize
from tests import brute_force
from tests.brute_force import RANKED_COLUMNS
from tests.rows import create_df, to_sorted_tuples

TOP_2_SPEC = ChartSpec(k=2, size_ms=1, slide_ms=1)

# (window, song, name, count): covers eviction, re-entry, equal counts and ties at the top-k cutoff.
COUNTS = [
    (1, "A", "old", 5),
    (1, "B", "b", 3),
    (2, "A", "old", 1),
    (2, "C", "c", 4),
    (3, "B", "b", 2),
    (3, "A", "new", 5),
    (4, "B", "b", 6),
    (5, "D", "d", 5),
    (6, "C", "c", 6),
    (7, "A", "new", 6),
]


@pytest.fixture(scope="module")
def boards(spark):
    rows = [
        (start, start + 1, song, name, None, count)
        for start, song, name, count in COUNTS
    ]
    charts_df = top_k(
        spark.createDataFrame(rows, COUNT_SCHEMA), TOP_2_SPEC.k, ["window_start_ms"]
    )
    return materialize(
        build_leaderboard_history(materialize(charts_df, "charts"), TOP_2_SPEC),
        "boards",
    )


def test_peaks_never_decrease_and_evicted_songs_can_reenter(boards):
    rows = to_sorted_tuples(boards, *RANKED_COLUMNS)
    entries = [f"{song}{count} {name}" for _, _, song, count, name in rows]
    assert list(zip(entries[::2], entries[1::2])) == [
        ("A5 old", "B3 b"),
        ("A5 old", "C4 c"),
        ("A5 old", "C4 c"),
        ("B6 b", "A5 old"),
        ("B6 b", "A5 old"),
        ("B6 b", "C6 c"),
        ("A6 new", "B6 b"),
    ]


def test_change_feed_captures_differences_between_consecutive_leaderboards(boards):
    assert to_sorted_tuples(compute_leaderboard_changes(boards)) == [
        (1, "A", "enter", None, 5),
        (1, "B", "enter", None, 3),
        (2, "B", "evict", 3, None),
        (2, "C", "enter", None, 4),
        (4, "B", "enter", None, 6),
        (4, "C", "evict", 4, None),
        (6, "A", "evict", 5, None),
        (6, "C", "enter", None, 6),
        (7, "A", "enter", None, 6),
        (7, "C", "evict", 6, None),
    ]


def test_leaderboard_history_resumes_from_top_k_snapshot(spark):
    plays = brute_force.generate_random_plays(seed=6, seconds=20 * 3600)
    spec = ChartSpec(k=6)
    peaks = brute_force.compute_running_peaks(brute_force.counts(plays, spec))
    cutoff_ms = list(peaks)[40]
    charts_df = materialize(
        build_song_charts(create_df(spark, "plays", plays), spec), "charts"
    )

    snapshot_df = board(charts_df.filter(f"window_start_ms < {cutoff_ms}"), spec.k)
    resumed_df = build_leaderboard_history(
        charts_df.filter(f"window_start_ms >= {cutoff_ms}"), spec, snapshot_df
    )
    expected = [
        row
        for row in brute_force.rank_songs_per_window(peaks, spec.k)
        if row[0] >= cutoff_ms
    ]
    assert to_sorted_tuples(resumed_df, *RANKED_COLUMNS) == expected
