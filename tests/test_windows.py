from collections import Counter, defaultdict
from random import Random

import pytest

from playtally.config import (
    EARLIEST_TS_MS,
    HOUR_MS,
    HOURLY,
    LATEST_TS_MS,
    MINUTE_MS,
    ChartSpec,
)
from playtally.functions.time import iso_instant
from playtally.operators.chart_variants import (
    build_trending_charts,
    build_unique_listener_charts,
)
from playtally.operators.charts import (
    nest_chart_entries,
    build_song_charts,
    explode_chart_entries,
    build_window_charts,
    with_report,
)
from playtally.operators.lateness import (
    evaluate_watermark_delays,
    late_plays,
    live_tallies,
)
from playtally.operators.pruning import PruningThresholds
from playtally.operators.windows import (
    assign_windows,
    flatten,
    labelled_tally,
    merge_tallies,
    explode_window_ranges,
    compute_window_counts,
)
from playtally.session import overridden
from tests import brute_force
from tests.brute_force import RANKED_COLUMNS
from tests.rows import SEVEN_PLAYS, T0, create_df, play, to_sorted_tuples

SPECS = {
    "hourly": ChartSpec(k=3),
    "tumbling": ChartSpec(
        k=2, size_ms=10 * MINUTE_MS, slide_ms=10 * MINUTE_MS, delay_ms=0
    ),
    "uneven": ChartSpec(
        k=4, size_ms=25 * MINUTE_MS, slide_ms=7 * MINUTE_MS, delay_ms=MINUTE_MS
    ),
}
parametrize_specs = pytest.mark.parametrize("spec", SPECS.values(), ids=SPECS)


@pytest.mark.parametrize(
    "options", [{"k": 0}, {"slide_ms": 0}, {"size_ms": 1}, {"delay_ms": -1}]
)
def test_chart_spec_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        ChartSpec(**options)


def test_windows_are_half_open_at_any_date(spark):
    timestamps = [0, -1, T0, T0 - 1, EARLIEST_TS_MS, LATEST_TS_MS]
    plays = [
        play(seq, None, 0, ts_ms=ts_ms) for seq, ts_ms in enumerate([*timestamps, None])
    ]
    windowed_df = assign_windows(create_df(spark, "plays", plays), HOURLY)
    rows = to_sorted_tuples(windowed_df, "ts_ms", "window_start_ms", "window_end_ms")
    assert Counter(ts_ms for ts_ms, _, _ in set(rows)) == dict.fromkeys(timestamps, 12)
    assert all(
        start <= ts_ms < end and start % HOURLY.slide_ms == 0
        for ts_ms, start, end in rows
    )


def test_window_counts_for_sample_plays(spark):
    counts_df = compute_window_counts(
        labelled_tally(create_df(spark, "plays", SEVEN_PLAYS), HOURLY), HOURLY
    )
    assert Counter(to_sorted_tuples(counts_df, "song_name", "play_count")) == {
        ("Alpha (Live)", 3): 12,
        ("Beta", 1): 2,
        ("Beta", 2): 11,
        ("Gamma", 1): 12,
        ("Delta", 1): 12,
    }


def test_report_text_for_sample_plays(spark):
    charts_df = with_report(
        nest_chart_entries(
            build_song_charts(create_df(spark, "plays", SEVEN_PLAYS), ChartSpec(k=2))
        )
    )
    assert charts_df.filter(f"window_start_ms = {T0}").first().report == (
        "TopK Result [2024-01-15T10:00:00Z - 2024-01-15T11:00:00Z]:\n"
        "  1. Alpha (Live) by Artist A - 3 plays\n"
        "  2. Beta by Artist B - 2 plays\n"
    )


def test_iso_instant_formats_in_utc_and_omits_zero_millis(spark):
    expected = {
        -1: "1969-12-31T23:59:59.999Z",
        1741487400120: "2025-03-09T02:30:00.120Z",
        EARLIEST_TS_MS: "0001-01-01T00:00:00Z",
        LATEST_TS_MS + 1: "+10000-01-01T00:00:00Z",
    }
    row = spark.range(1).selectExpr(*(iso_instant(f"{ms}L") for ms in expected)).first()
    assert list(row) == list(expected.values())


@parametrize_specs
def test_charts_match_brute_force_after_nest_explode_round_trip(spark, spec):
    plays = brute_force.generate_random_plays(seed=1)
    charts_df = explode_chart_entries(
        nest_chart_entries(
            build_song_charts(create_df(spark, "plays", plays).repartition(5), spec)
        )
    )
    expected = brute_force.rank_songs_per_window(
        brute_force.counts(plays, spec), spec.k
    )
    assert to_sorted_tuples(charts_df, *RANKED_COLUMNS) == expected


def test_charts_are_exact_when_k_exceeds_window_group_limit_threshold(spark):
    plays = brute_force.generate_random_plays(seed=2)
    spec = ChartSpec(k=5)
    with overridden(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        rows = to_sorted_tuples(
            build_song_charts(create_df(spark, "plays", plays), spec), *RANKED_COLUMNS
        )
    assert rows == brute_force.rank_songs_per_window(
        brute_force.counts(plays, spec), spec.k
    )


@pytest.mark.parametrize("size", [1, 5, 12])
def test_pruning_is_exact_with_bursts_negative_counts_and_truncated_ranges(spark, size):
    rng = Random(size)
    spec = ChartSpec(k=3, size_ms=size, slide_ms=1)
    baseline_counts = [
        (f"hit{hit_index}", first_window, first_window + size - 1, 120 // size)
        for hit_index in range(3)
        for first_window in range(-60, 60)
    ]
    count_choices = [-40, 1, 1, 1, 1, 1, 1, 2, 19, 20, 21, 45, 130]
    partial_counts = baseline_counts + [
        (
            f"s{rng.randrange(90)}",
            first_window,
            first_window + rng.randrange(size),
            rng.choice(count_choices),
        )
        for first_window in rng.choices(range(-70, 70), k=900)
    ]
    window_counts = defaultdict(Counter)
    for song_id, first_window, last_window, play_count in partial_counts:
        for start in range(first_window, last_window + 1):
            window_counts[start][song_id] += play_count
    positive_counts = {
        start: {
            song_id: (play_count,)
            for song_id, play_count in (+window_counts[start]).items()
        }
        for start in sorted(window_counts)
    }
    schema = (
        "song_id STRING, first_window BIGINT, last_window BIGINT, play_count BIGINT"
    )
    partial_counts_df = spark.createDataFrame(partial_counts, schema)
    ranges_df = flatten(merge_tallies(partial_counts_df), spec)
    candidates_df = PruningThresholds(
        partial_counts_df, spec, [], "song_id", "play_count"
    ).contending(ranges_df)
    assert (
        explode_window_ranges(candidates_df, spec).count()
        < explode_window_ranges(ranges_df, spec).count() - 100
    )
    charts_df = build_window_charts(partial_counts_df, spec)
    assert to_sorted_tuples(
        charts_df, *RANKED_COLUMNS[:-1]
    ) == brute_force.rank_songs_per_window(positive_counts, spec.k)


def test_listeners_are_counted_once_in_uneven_windows(spark):
    plays = brute_force.generate_random_plays(seed=4)
    spec = SPECS["uneven"]
    listeners_by_window = defaultdict(lambda: defaultdict(list))
    for row in plays:
        for start in brute_force.get_window_starts(row["ts_ms"], spec):
            listeners_by_window[start][row["song_id"]].append(row["user_id"])
    expected = {
        start: {
            song_id: (len(set(user_ids)), len(user_ids))
            for song_id, user_ids in listeners_by_window[start].items()
        }
        for start in sorted(listeners_by_window)
    }
    charts_df = build_unique_listener_charts(create_df(spark, "plays", plays), spec)
    assert to_sorted_tuples(charts_df) == brute_force.rank_songs_per_window(
        expected, spec.k
    )


def test_trending_charts_reject_uneven_windows(spark):
    with pytest.raises(ValueError):
        build_trending_charts(create_df(spark, "plays", SEVEN_PLAYS), SPECS["uneven"])


@parametrize_specs
def test_late_data_handling_matches_brute_force_replay(spark, spec):
    plays = brute_force.generate_random_plays(seed=5)
    plays_df = create_df(spark, "plays", plays)
    expected_counts = brute_force.counts(plays, spec, drop_late=True)
    counts_df = compute_window_counts(
        live_tallies(plays_df, spec), spec, clipped=True
    ).filter("play_count > 0")
    assert to_sorted_tuples(
        counts_df, "window_start_ms", "song_id", "play_count", "song_name"
    ) == sorted(
        (start, song_id, *entry)
        for start, songs in expected_counts.items()
        for song_id, entry in songs.items()
    )

    total_pairs = sum(
        len(brute_force.get_window_starts(row["ts_ms"], spec)) for row in plays
    )
    dropped_pairs = total_pairs - sum(
        count for songs in expected_counts.values() for count, _ in songs.values()
    )
    assert dropped_pairs > 0
    assert (
        sum(row.windows_missed for row in late_plays(plays_df, spec).collect())
        == dropped_pairs
    )
    assert (
        evaluate_watermark_delays(plays_df, spec, [spec.delay_ms // 1000])
        .first()
        .pairs_dropped
        == dropped_pairs
    )


@pytest.mark.parametrize(
    ("seconds", "missed"), [(309.999, []), (310, [(1, T0 + 300_000)])]
)
def test_window_closes_when_watermark_reaches_window_end(spark, seconds, missed):
    late_df = late_plays(
        create_df(spark, "plays", [play(1, "B", seconds), play(2, "A", 0)])
    )
    assert to_sorted_tuples(late_df, "windows_missed", "watermark_ms") == missed


def test_top_k_breaks_ties_by_smallest_song_id(spark):
    charts_df = build_song_charts(
        create_df(spark, "plays", SEVEN_PLAYS), ChartSpec(k=1)
    )
    assert to_sorted_tuples(
        charts_df.filter(f"window_start_ms = {T0 + 2 * HOUR_MS}"), "song_id"
    ) == [("C",)]
