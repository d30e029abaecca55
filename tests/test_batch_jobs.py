"""Batch job idempotency: rerunning a job, or resuming after a failure, produces the same table."""

import pytest

from playtally.config import DAY_MS, HOURLY, ChartSpec
from playtally.jobs.chart_store import (
    RANKED_SONGS_SCHEMA,
    WindowTable,
    backfill_reports,
    restate_charts,
)
from playtally.jobs.count_tables import RetractableCounts, SlotCounts, SongPeaks
from playtally.jobs.ingest import IngestedMessages
from playtally.jobs.song_catalog import SongCatalog
from playtally.operators.charts import (
    nest_chart_entries,
    build_song_charts,
    explode_chart_entries,
)
from playtally.operators.windows import (
    COUNT_COLUMNS,
    labelled_tally,
    compute_window_counts,
)
from playtally.sources.stores import BatchLog, VersionedTable
from tests import brute_force
from tests.brute_force import RANKED_COLUMNS
from tests.faults import fail_once
from tests.rows import (
    SEVEN_PLAYS,
    T0,
    to_messages,
    create_df,
    make_message,
    play,
    to_sorted_tuples,
)
from tests.workload import rows_moved

# The truncated payload is synthetic test data.
MESSAGES = [*to_messages(SEVEN_PLAYS), make_message(100_000, '{"song_id": "A"')]


def test_ingest_accepts_or_quarantines_each_message_exactly_once(spark, tmp_path):
    ingested = IngestedMessages(spark, str(tmp_path))
    for batch in (MESSAGES[:3], MESSAGES, MESSAGES[2:]):
        ingested.load(create_df(spark, "play_messages", batch))

    assert to_sorted_tuples(ingested.plays(), "msg_offset") == [
        (seq,) for seq in range(1, 8)
    ]
    assert to_sorted_tuples(ingested.quarantine(), "reason", "payload") == [
        ("malformed", '{"song_id": "A"')
    ]
    assert (tmp_path / "batch=1/arrival_date=2024-01-16/status=quarantined").is_dir()


def test_recovery_moves_quarantined_messages_to_plays_exactly_once(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads with missing fields.
    invalid_messages = [
        make_message(20, '{"song_id": "A", "artist": null, "timestamp": 1e30}'),
        make_message(21, '{"song_id": "unlisted", "user_id": 7, "timestamp": 5}'),
        make_message(22, '{"Song_ID": "A"}'),
    ]
    messages_df = create_df(spark, "play_messages", [*MESSAGES, *invalid_messages])
    songs_df = create_df(
        spark, "songs", [{"song_id": "A", "song_name": "Alpha", "artist": "Ann"}]
    )
    ingested = IngestedMessages(spark, str(tmp_path))
    ingested.load(messages_df)
    fail_once(monkeypatch, BatchLog, "hide")
    with pytest.raises(OSError, match="simulated outage"):
        ingested.recover(songs_df)
    ingested.recover(songs_df)
    ingested.load(messages_df)

    assert [row[3:] for row in to_sorted_tuples(ingested.recovered())] == [
        ("A", None, T0 + 20_000, "Alpha", "null", "user_id,timestamp,song_name"),
        ("unlisted", "7", 5, None, None, "song_name,artist"),
    ]
    expected_quarantine = [
        (row["msg_offset"], row["payload"])
        for row in (invalid_messages[2], MESSAGES[-1])
    ]
    assert (
        to_sorted_tuples(ingested.quarantine(), "msg_offset", "payload")
        == expected_quarantine
    )
    status_counts_df = spark.read.parquet(str(tmp_path)).groupBy("status").count()
    assert to_sorted_tuples(status_counts_df) == [("accepted", 9), ("quarantined", 2)]


def test_daily_loads_scan_archive_once(spark, tmp_path):
    plays = [
        play(day * 86_400 + n, "A", day * 86_400)
        for day in range(5)
        for n in range(1000)
    ]
    create_df(spark, "plays", plays).repartition(2).write.parquet(
        str(tmp_path / "plays")
    )
    counts = SlotCounts(spark, str(tmp_path / "counts"))
    with rows_moved(spark, tmp_path / "log") as metrics:
        counts.load_by_day(spark.read.parquet(str(tmp_path / "plays")))
    assert len(plays) <= metrics["read"] < 1.1 * len(plays)
    assert to_sorted_tuples(counts.read(), "play_count") == [(1000,)] * 5


def test_strict_validation_failure_writes_nothing(spark, tmp_path):
    ingested = IngestedMessages(spark, str(tmp_path))
    with pytest.raises(Exception, match="malformed"):
        ingested.validate(create_df(spark, "play_messages", MESSAGES), strict=True)
    assert ingested.quarantine().collect() == []


def test_backfill_replaces_previous_reports(spark, tmp_path):
    backfill_reports(create_df(spark, "play_messages", MESSAGES), str(tmp_path))
    tumbling_spec = ChartSpec(k=1, slide_ms=HOURLY.size_ms)
    reports_df = backfill_reports(
        create_df(spark, "play_messages", MESSAGES), str(tmp_path), tumbling_spec
    )
    assert [text.splitlines()[1:] for _, _, text in to_sorted_tuples(reports_df)] == [
        ["  1. Alpha (Live) by Artist A - 3 plays"],
        ["  1. Gamma by Artist C - 1 plays"],
    ]
    assert (tmp_path / "reports/window_date=2024-01-15").is_dir()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert spark.read.parquet(str(tmp_path / "_superseded/reports/1")).count() == 25


def test_chart_upsert_replaces_only_matching_window(spark, tmp_path):
    chart_table = WindowTable(spark, str(tmp_path))
    tumbling_spec = ChartSpec(slide_ms=HOURLY.size_ms)
    for plays in (SEVEN_PLAYS, [play(1, "Z", 0)]):
        chart_table.put(
            nest_chart_entries(
                build_song_charts(create_df(spark, "plays", plays), tumbling_spec)
            )
        )
    assert [
        row[2]
        for row in to_sorted_tuples(
            explode_chart_entries(chart_table.read()), *RANKED_COLUMNS
        )
    ] == ["Z", "C", "D"]


def test_restatement_stores_final_charts_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    spec = ChartSpec(k=3)
    plays = [
        *brute_force.generate_random_plays(seed=8),
        play(1000, "on time", 3 * 86_400),
    ]
    changes_df = restate_charts(create_df(spark, "plays", plays), str(tmp_path), spec)

    stored_df = WindowTable(spark, str(tmp_path), RANKED_SONGS_SCHEMA).read()
    expected = brute_force.rank_songs_per_window(
        brute_force.counts(plays, spec), spec.k
    )
    assert changes_df.count() > 0
    assert to_sorted_tuples(stored_df) == [row[:-1] for row in expected]
    assert [path.name for path in tmp_path.glob("version=1/*=*")] == [
        "window_date=2024-01-15"
    ]


def test_slot_counts_merge_late_plays_and_apply_each_load_once(spark, tmp_path):
    late_plays = [
        play(100_000, "A", 1, song_name=None),
        play(100_001, "A", 0, ts_ms=-1),
    ]
    loads = [
        ("monday", SEVEN_PLAYS[:3]),
        ("tuesday", late_plays),
        ("monday", SEVEN_PLAYS[:3]),
    ]
    for load_id, plays in loads:
        SlotCounts(spark, str(tmp_path)).load(load_id, create_df(spark, "plays", plays))
    rows = sorted(SlotCounts(spark, str(tmp_path)).read().collect())
    assert [
        (
            row.slot_start_ms,
            row.song_name,
            row.play_count,
            row.first_load.day,
            row.last_load.day,
        )
        for row in rows
    ] == [(-HOURLY.slide_ms, "Song A", 1, 16, 16), (T0, None, 4, 15, 16)]


def test_peaks_are_replaced_only_by_higher_counts(spark, tmp_path):
    next_day_plays = [
        play(seq, song, DAY_MS / 1000) for seq, song in enumerate("AAABBBE")
    ]
    peaks = SongPeaks(spark, str(tmp_path))
    for plays in (SEVEN_PLAYS[:5], next_day_plays, next_day_plays):
        slot_counts_df = labelled_tally(create_df(spark, "plays", plays), HOURLY)
        peaks.merge(
            compute_window_counts(slot_counts_df, HOURLY).selectExpr(*COUNT_COLUMNS)
        )
    assert to_sorted_tuples(peaks.read(), "song_id", "song_name", "play_count") == [
        ("A", "Alpha (Live)", 3),
        ("B", "Song B", 3),
        ("E", "Song E", 1),
    ]


def test_catalog_merge_ignores_duplicate_and_stale_plays(spark, tmp_path):
    catalog = SongCatalog(spark, str(tmp_path))
    songs_df = create_df(
        spark, "songs", [{"song_id": "A"}, {"song_id": "Q", "song_name": "Quiet"}]
    )
    snapshots = []
    for plays in (SEVEN_PLAYS[:4], SEVEN_PLAYS[:4], SEVEN_PLAYS[:1]):
        catalog.initialize(songs_df)
        catalog.merge(create_df(spark, "plays", plays))
        snapshots.append(to_sorted_tuples(catalog.read(), "song_name", "action"))
    assert snapshots[0] == [
        ("Alpha (Live)", "update"),
        ("Beta", "insert"),
        ("Quiet", "keep"),
    ]
    assert snapshots[1] == snapshots[2] == [(name, "keep") for name, _ in snapshots[0]]


def test_account_retraction_is_idempotent_after_failure(spark, tmp_path, monkeypatch):
    song_user_pairs = [
        ("A", "bot1"),
        ("A", "bot1"),
        ("A", None),
        ("B", "bot2"),
        ("C", "fan"),
        ("C", "fan"),
    ]
    rows = [
        play(seq, song, 0, user_id=user)
        for seq, (song, user) in enumerate(song_user_pairs)
    ]
    plays_df = create_df(spark, "plays", rows)
    first_bot_df = create_df(spark, "listeners", [{"user_id": "bot1"}])
    all_bots_df = create_df(
        spark, "listeners", [{"user_id": "bot1"}, *[{"user_id": "bot2"}] * 2]
    )
    counts = RetractableCounts(
        spark, str(tmp_path), ChartSpec(k=2, slide_ms=HOURLY.size_ms)
    )
    counts.initialize(plays_df)

    fail_once(monkeypatch, VersionedTable, "replace")
    with pytest.raises(OSError):
        counts.retract(plays_df, first_bot_df)
    counts.retract(plays_df, all_bots_df)
    counts.retract(plays_df, all_bots_df)

    assert to_sorted_tuples(counts.counts(), "song_id", "play_count") == [
        ("A", 1),
        ("C", 2),
    ]
    assert to_sorted_tuples(counts.charts()) == [
        (T0, 1, "C", 2, 0, 2),
        (T0, 2, "A", 1, 2, 1),
    ]
