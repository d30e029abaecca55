"""Tests for the message streaming jobs across micro-batches, restarts and failures."""

import io
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally.config import HOUR_MS, MINUTE_MS, ChartSpec
from playtally.operators.charts import CHART_COLUMNS
from playtally.operators.windows import COUNT_COLUMNS
from playtally.plans.live import STREAM_SLOWEST_PARTITION_CHARTS_SQL
from playtally.session import overridden
from playtally.sources.stores import VersionedTable
from playtally.sources.tables import table_path
from playtally.sources.topic import (
    FolderTopic,
    JsonLinesTopic,
    KafkaTopic,
    from_kafka_records,
)
from playtally.streaming.charts import ChartStream
from playtally.streaming.leaderboard import (
    LeaderboardStream,
    PerSongLeaderboardStream,
    SeededLeaderboardStream,
)
from playtally.streaming.sinks import print_reports
from playtally.streaming.slowest_partition import SlowestPartition
from playtally.streaming.topic import ArchiveStream
from playtally.streaming.watermarked import MessageCountStream
from tests import brute_force
from tests.brute_force import RANKED_COLUMNS
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.faults import fail_once, delete_last_commit
from tests.rows import (
    SEVEN_PLAYS,
    T0,
    to_messages,
    deliver,
    create_df,
    make_message,
    play,
    table,
    to_sorted_tuples,
)

SPEC = ChartSpec(k=4)


class TopicHarness:
    """Runs streaming jobs against a folder-backed topic, using a single job directory."""

    def __init__(self, spark, root):
        self.spark = spark
        self.inbox = root / "topic"
        self.job_dir = root / "job"
        self.inbox.mkdir(parents=True)

    def send(self, messages):
        deliver(self.inbox, table("play_messages", messages))

    def job(self, kind, *args, **options):
        return kind(self.spark, str(self.job_dir), *args, **options)

    def subscribe(self, start="earliest"):
        return FolderTopic(str(self.inbox)).subscribe(
            self.spark, str(self.job_dir), start
        )

    def run(self, kind, *args, start="earliest", **options):
        job = self.job(kind, *args, **options)
        job.catch_up(self.subscribe(start))
        return job


@pytest.fixture
def topic(spark, tmp_path):
    return TopicHarness(spark, tmp_path)


def generate_ordered_plays(seed):
    plays = sorted(
        brute_force.generate_random_plays(seed), key=lambda row: row["ts_ms"]
    )
    return [{**row, "seq": seq, "arrived_at": seq} for seq, row in enumerate(plays)]


def test_charts_print_on_window_close_and_rejects_do_not_advance_watermark(topic):
    # Synthetic invalid message: a far-future timestamp with all other fields missing.
    future_message = make_message(50, f'{{"timestamp": {T0 + 100 * HOUR_MS}}}')
    out = io.StringIO()
    topic.send([*to_messages([play(1, "A", 0), play(2, "B", 309.999)]), future_message])
    assert topic.run(ChartStream, echo=out).output().collect() == []

    topic.send(to_messages([play(3, "B", 310)]))
    job = topic.run(ChartStream, echo=out)
    assert to_sorted_tuples(job.output(), "song_id", "play_count", "run_no") == [
        ("A", 1, 2)
    ]
    assert to_sorted_tuples(job.quarantine.read(), "msg_offset", "reason") == [
        (50, "missing_field")
    ]
    assert out.getvalue() == (
        "TopK Result [2024-01-15T09:05:00Z - 2024-01-15T10:05:00Z]:\n"
        "  1. Song A by Artist A - 1 plays\n\n"
    )


def test_batch_replay_and_empty_run_are_idempotent(topic):
    plays = [*SEVEN_PLAYS, play(8, "Z", 86_400)]
    for batch in (plays[:2], plays[2:4], plays[4:]):
        topic.send(to_messages(batch))
        topic.run(ChartStream, SPEC)
    delete_last_commit(topic.job_dir)
    topic.run(ChartStream, SPEC)
    charts = topic.run(ChartStream, SPEC).output()
    expected = brute_force.rank_songs_per_window(
        brute_force.counts(SEVEN_PLAYS, SPEC), SPEC.k
    )
    assert to_sorted_tuples(charts, *RANKED_COLUMNS) == expected


def test_charts_match_native_watermark_for_late_and_pre_epoch_plays(spark, tmp_path):
    original_conf = spark.conf.getAll
    all_songs_spec = ChartSpec(k=500)
    plays = [play(-1, "E", 0, ts_ms=-1), *brute_force.generate_random_plays(seed=12)]
    outputs = []
    for kind in (ChartStream, MessageCountStream):
        topic = TopicHarness(spark, tmp_path / kind.__name__)
        for batch in (plays[:150], plays[150:300], plays[300:]):
            topic.send(to_messages(batch))
            job = topic.run(kind, all_songs_spec)
        outputs.append(to_sorted_tuples(job.output(), *COUNT_COLUMNS))

    full_counts = brute_force.closed(
        brute_force.counts(plays, all_songs_spec), plays, all_songs_spec
    )
    total_plays = sum(
        count for songs in full_counts.values() for count, _ in songs.values()
    )
    assert outputs[0] == outputs[1]
    assert 0 < sum(row[-1] for row in outputs[0]) < total_plays
    assert spark.conf.getAll == original_conf


def test_max_ahead_ms_prevents_clock_skew_from_closing_windows(topic):
    topic.send(to_messages([play(1, "A", 61), play(2, "B", 86_400)]))
    job = topic.run(ChartStream, max_ahead_ms=60_000)
    assert job.output().collect() == []
    assert to_sorted_tuples(job.quarantine.read(), "msg_offset", "reason") == [
        (2, "bad_time")
    ]


def test_strict_mode_fails_on_rejected_message_and_leaves_no_active_query(topic):
    topic.send([*to_messages(SEVEN_PLAYS), make_message(9, "")])
    with pytest.raises(StreamingQueryException, match="rejected message 0/9: empty"):
        topic.run(ChartStream, strict=True)
    assert topic.spark.streams.active == []
    with pytest.raises(ValueError, match="holds state for"):
        topic.run(ChartStream, SPEC)


def test_leaderboard_recovers_from_crash_between_output_and_state_writes(
    topic, monkeypatch
):
    plays = generate_ordered_plays(seed=9)
    topic.send(to_messages(plays[:150]))
    topic.run(LeaderboardStream, SPEC)
    topic.send(to_messages(plays[150:300]))
    fail_once(monkeypatch, VersionedTable, "replace")
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        topic.run(LeaderboardStream, SPEC)
    topic.send(to_messages(plays[300:]))
    job = topic.run(LeaderboardStream, SPEC)

    counts = brute_force.closed(brute_force.counts(plays, SPEC), plays, SPEC)
    expected = brute_force.rank_songs_per_window(
        brute_force.compute_running_peaks(counts), SPEC.k
    )
    assert to_sorted_tuples(job.output(), *RANKED_COLUMNS) == expected
    assert job.board.read().count() == SPEC.k


def test_seeded_leaderboard_resumes_from_archive_and_loads_it_once(topic):
    plays = generate_ordered_plays(seed=10)
    archive_df = create_df(topic.spark, "plays", plays[:200])
    with pytest.raises(RuntimeError, match="seed"):
        topic.run(SeededLeaderboardStream, SPEC)
    topic.job(SeededLeaderboardStream, SPEC).seed(archive_df)
    failing_df = archive_df.filter("raise_error('read again') IS NULL")
    topic.job(SeededLeaderboardStream, SPEC).seed(failing_df)
    topic.send(to_messages(plays[200:]))
    leaderboards = topic.run(SeededLeaderboardStream, SPEC).output()

    counts = brute_force.closed(brute_force.counts(plays, SPEC), plays, SPEC)
    archived_windows = brute_force.closed(counts, plays[:200], SPEC)
    assert to_sorted_tuples(leaderboards, *RANKED_COLUMNS, "window_plays") == [
        (start, rank, song, peak, name, counts[start].get(song, (0,))[0])
        for start, rank, song, peak, name in brute_force.rank_songs_per_window(
            brute_force.compute_running_peaks(counts), SPEC.k
        )
        if start not in archived_windows
    ]


def test_prints_leaderboard_snapshot_for_each_song_in_closed_window(topic):
    plays = generate_ordered_plays(seed=11)
    out = io.StringIO()
    for batch in (plays[:200], plays[200:]):
        topic.send(to_messages(batch))
        topic.run(PerSongLeaderboardStream, SPEC, echo=out, as_text=True)
    files = sorted(topic.job_dir.glob("text/batch=*/part-*"))
    assert "".join(path.read_text() for path in files) == out.getvalue()

    counts = brute_force.closed(brute_force.counts(plays, SPEC), plays, SPEC)
    per_song_updates = {
        (start, song): {song: entry}
        for start, songs in counts.items()
        for song, entry in brute_force.best(songs, len(songs)).items()
    }
    expected = [
        [
            f"  {rank}. {name} by Artist {song} - {peak} plays"
            for rank, (song, (peak, name)) in enumerate(
                brute_force.best(peaks, SPEC.k).items(), 1
            )
        ]
        for peaks in brute_force.compute_running_peaks(per_song_updates).values()
    ]
    assert [
        report.splitlines()[1:] for report in out.getvalue().split("\n\n")[:-1]
    ] == expected


def test_repeated_report_is_fetched_only_once(spark, monkeypatch):
    reports_df = spark.sql(
        "SELECT 0 window_start_ms, 0 turn, 'text' report, 5000L prints"
    )
    original_fetch = type(reports_df).toLocalIterator
    fetched_rows = []
    out = io.StringIO()
    monkeypatch.setattr(
        type(reports_df),
        "toLocalIterator",
        lambda df: fetched_rows.extend(original_fetch(df)) or fetched_rows,
    )
    print_reports(reports_df, out)
    assert out.getvalue() == "text\n" * 5000
    assert fetched_rows == [("text", 5000)]


def test_partition_watermark_is_independent_of_batch_boundaries(topic, awkward_dir):
    sort_keys = [
        (name, "ascending") for name in ("arrived_at", "partition_id", "msg_offset")
    ]
    messages = pq.read_table(table_path(awkward_dir, "play_messages")).sort_by(
        sort_keys
    )
    watermark_policy = SlowestPartition(
        tuple(messages["partition_id"].unique().to_pylist())
    )
    for start, stop in [(0, 150), (150, 260), (260, 400), (400, len(messages))]:
        deliver(topic.inbox, messages[start:stop])
        job = topic.run(ChartStream, wait_for=watermark_policy)
        if start == 150:
            delete_last_commit(topic.job_dir)
    charts = (
        job.audited().select(*CHART_COLUMNS, "dropped_count", "closed_at").toArrow()
    )
    assert sum(charts["dropped_count"].to_pylist()) > 0
    assert_matches_sql(
        charts, connect_duckdb(awkward_dir), STREAM_SLOWEST_PARTITION_CHARTS_SQL
    )


@pytest.mark.parametrize("idle_ms", [None, 20 * MINUTE_MS])
def test_stalled_partition_drops_plays_only_with_idle_timeout(topic, idle_ms):
    def make_partition_messages(partition_id, minutes, not_before=0):
        """Build one play message per minute for a song unique to this partition."""
        plays = [
            play(60 * max(minute, not_before) + minute, f"p{partition_id}", 60 * minute)
            for minute in minutes
        ]
        return [{**row, "partition_id": partition_id} for row in to_messages(plays)]

    spec = ChartSpec(size_ms=10 * MINUTE_MS, slide_ms=10 * MINUTE_MS)
    watermark_policy = SlowestPartition((0, 1), idle_ms)
    topic.send(
        [*make_partition_messages(0, range(45)), *make_partition_messages(1, range(5))]
    )
    rows_during_stall = (
        topic.run(ChartStream, spec, wait_for=watermark_policy).output().count()
    )
    topic.send(
        [
            *make_partition_messages(0, range(45, 52)),
            *make_partition_messages(1, range(5, 52), not_before=45),
        ]
    )
    job = topic.run(ChartStream, spec, wait_for=watermark_policy)

    counted = dict(to_sorted_tuples(job.output().groupBy("song_id").sum("play_count")))
    dropped = dict(
        to_sorted_tuples(job.dropped.read().groupBy("song_id").sum("play_count"))
    )
    if idle_ms is None:
        assert (rows_during_stall, counted, dropped) == (0, {"p0": 50, "p1": 50}, {})
    else:
        assert (rows_during_stall, counted, dropped) == (
            5,
            {"p0": 50, "p1": 15},
            {"p1": 35},
        )


def test_json_lines_file_is_read_in_splits_and_preserves_order(spark, tmp_path):
    lines = ["" if i % 3 else f"é{i}" for i in range(30_000)]
    (tmp_path / "lines.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        messages = JsonLinesTopic(str(tmp_path)).read(spark)
        rows = to_sorted_tuples(
            messages.selectExpr("msg_offset", "payload", "spark_partition_id()")
        )
    offsets, payloads, partition_ids = zip(*rows)
    assert list(payloads) == lines
    assert len(set(offsets)) == len(lines) and len(set(partition_ids)) > 1


def test_subscription_from_latest_skips_backlog_but_resumes_after_restart(topic):
    topic.send([make_message(1, "before"), make_message(2, "before")])
    topic.run(ArchiveStream, start="latest")
    topic.send([make_message(3, None), make_message(1, "line\nbreak", partition_id=1)])
    topic.run(ArchiveStream, start="latest")
    delete_last_commit(topic.job_dir)
    job = topic.run(ArchiveStream, start="latest")
    assert to_sorted_tuples(job.output(), "partition_id", "payload") == [
        (0, None),
        (1, "line\nbreak"),
    ]
    assert (topic.job_dir / "archive/utc_hour=2024-01-15T10").is_dir()


def test_started_query_stays_active_and_reads_each_message_once(topic):
    topic.send(to_messages(SEVEN_PLAYS))
    query = topic.job(ChartStream).start(topic.subscribe())
    try:
        deadline = time.monotonic() + 120
        while not query.lastProgress and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive and query.lastProgress.numInputRows == 7
        assert topic.job(ChartStream).output().count() == 25
    finally:
        query.stop()


def test_converts_kafka_records_to_messages(spark):
    records = spark.sql(
        "SELECT 2 AS partition, 9L AS offset, timestamp_millis(5) AS timestamp, value"
        " FROM VALUES (X'C3A9'), (X'41FF'), (NULL) records(value)"
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == create_df(spark, "play_messages", []).dtypes
    assert to_sorted_tuples(messages, "payload") == [(None,), ("A�",), ("é",)]
    options = KafkaTopic("broker:9092").reader_options("latest", tasks=64)
    assert (options["subscribe"], options["startingOffsets"]) == (
        "song-plays",
        "latest",
    )


def test_kafka_options_include_group_id_and_client_options():
    ssl_options = {"security.protocol": "SSL"}
    topic = KafkaTopic("broker:9092", group_id="charts", client_options=ssl_options)
    reader_options = topic.reader_options("earliest", tasks=64)
    assert (
        reader_options["kafka.group.id"] == "charts"
        and "groupIdPrefix" not in reader_options
    )
    for options in (reader_options, topic.writer_options()):
        assert options["kafka.security.protocol"] == "SSL"
        assert options["kafka.bootstrap.servers"] == "broker:9092"
