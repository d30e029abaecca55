"""Streaming results must be unaffected by batch boundaries, restarts and batch replays."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playtally.plans import partners, play_streams, topic
from playtally.session import overridden
from playtally.sources.schemas import PLAYS, TABLE_SCHEMAS
from playtally.sources.stores import VersionedTable
from playtally.sources.tables import read_table, stream_files, table_path
from playtally.streaming.play_windows import (
    MarketChartStream,
    ProvisionalChartStream,
    ReplayAlertStream,
    SlidingCountStream,
)
from playtally.streaming.plays import DedupStream, LatePlayStream, SessionStream
from playtally.streaming.running_totals import (
    DecayedScoreStream,
    MilestoneStream,
    StationBoardStream,
)
from playtally.streaming.topic import TopicMetricsStream
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.faults import fail_once, delete_last_commit
from tests.rows import T0, deliver, play, table, to_sorted_tuples
from tests.workload import rows_moved

# (job class, input table, input sort column, reference SQL)
JOBS = [
    (DedupStream, "plays", "seq", play_streams.STREAM_DEDUP_PLAYS_SQL),
    (LatePlayStream, "plays", "seq", play_streams.STREAM_LATE_PLAYS_SQL),
    (MilestoneStream, "plays", "seq", play_streams.STREAM_SONG_MILESTONES_SQL),
    (DecayedScoreStream, "plays", "artist", play_streams.STREAM_DECAYED_SCORES_SQL),
    (SessionStream, "plays", "ts_ms", play_streams.STREAM_LISTENING_SESSIONS_SQL),
    (ReplayAlertStream, "plays", "ts_ms", play_streams.STREAM_REPLAY_ALERTS_SQL),
    (MarketChartStream, "plays", "ts_ms", play_streams.STREAM_MARKET_CHARTS_SQL),
    (StationBoardStream, "station_charts", "chart_id", partners.STREAM_FOLD_CHARTS_SQL),
    (
        TopicMetricsStream,
        "play_messages",
        "payload",
        topic.TOPIC_THROUGHPUT_LATENCY_SQL,
    ),
]


@pytest.mark.parametrize("case", JOBS, ids=lambda case: case[0].__name__)
def test_incremental_batches_match_reference_sql(spark, awkward_dir, tmp_path, case):
    kind, table_name, sort_column, reference_sql = case
    input_table = pq.read_table(table_path(awkward_dir, table_name)).sort_by(
        sort_column
    )
    extra_args = (
        [read_table(spark, awkward_dir, "listeners")]
        if kind is MarketChartStream
        else []
    )
    batch_size = input_table.num_rows // 3 + 1
    for batch_index in range(3):
        deliver(
            tmp_path / "inbox", input_table.slice(batch_index * batch_size, batch_size)
        )
        job = kind(spark, str(tmp_path / "job"), *extra_args)
        job.catch_up(
            stream_files(spark, str(tmp_path / "inbox"), TABLE_SCHEMAS[table_name])
        )
        if batch_index == 1:
            delete_last_commit(tmp_path / "job")
    assert_matches_sql(
        job.output().toArrow(), connect_duckdb(awkward_dir), reference_sql
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes plays and runs a new job instance on all pending input."""

    def run_job(kind, plays):
        if plays:
            deliver(tmp_path / "inbox", table("plays", plays))
        job = kind(spark, str(tmp_path / "job"))
        job.catch_up(stream_files(spark, str(tmp_path / "inbox"), PLAYS))
        return job

    return run_job


def test_late_plays_count_only_in_open_windows_and_closed_window_state_is_evicted(feed):
    feed(
        SlidingCountStream,
        [play(1, "A", 0), play(2, "B", 310), play(3, "E", 0, ts_ms=-1)],
    )
    feed(SlidingCountStream, [play(4, "L", 200), play(5, "X", -7200)])
    job = feed(SlidingCountStream, [play(6, "Z", 86_400)])

    windows_per_song = dict(to_sorted_tuples(job.output().groupBy("song_id").count()))
    assert windows_per_song == {"A": 12, "B": 12, "E": 12, "L": 11}
    assert to_sorted_tuples(job.state.read(), "song_id") == [("Z",)]


def test_deduplication_state_never_expires(feed):
    feed(
        DedupStream,
        [play(1, "A", 0), play(2, "A", 0, user_id=None), play(3, "B", 10**8)],
    )
    job = feed(
        DedupStream, [play(4, "A", 0, artist="other"), play(5, "A", 0, user_id=None)]
    )
    assert to_sorted_tuples(job.output(), "seq") == [(1,), (2,), (3,), (5,)]


def test_session_gap_is_inclusive_and_closed_sessions_are_not_reopened(feed):
    feed(SessionStream, [play(1, "A", 0), play(2, "B", 1800), play(3, "A", 3600.001)])
    job = feed(SessionStream, [play(4, "A", 3610, user_id="u2")])
    closed_sessions = [("u1", T0, T0 + 1_800_000, 2, 2)]
    assert to_sorted_tuples(job.output()) == closed_sessions

    job = feed(SessionStream, [play(5, "A", 0)])
    assert to_sorted_tuples(job.output()) == closed_sessions
    assert to_sorted_tuples(job.late.read(), "first_ms") == [(T0,)]


def test_late_plays_merge_into_open_sessions_after_crash(feed, monkeypatch):
    feed(SessionStream, [play(1, "A", 0), play(2, "A", 100)])
    late_batch = [
        play(3, "B", 50),
        play(4, "A", -9000, user_id="u2"),
        play(5, "A", 9000, user_id="u3"),
    ]
    fail_once(monkeypatch, VersionedTable, "replace")
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        feed(SessionStream, late_batch)
    job = feed(SessionStream, [play(6, "A", 1900), play(7, "A", 1900.001)])

    assert to_sorted_tuples(job.output()) == [
        ("u1", T0, T0 + 100_000, 3, 2),
        ("u1", T0 + 1_900_001, T0 + 1_900_001, 1, 1),
        ("u2", T0 - 9_000_000, T0 - 9_000_000, 1, 1),
    ]
    assert to_sorted_tuples(job.late.read(), "first_ms") == [(T0 + 1_900_000,)]


@pytest.mark.parametrize("kind", [DedupStream, MilestoneStream])
def test_micro_batch_does_not_shuffle_stored_history(spark, feed, tmp_path, kind):
    feed(kind, [play(seq, f"song {seq}", seq / 100) for seq in range(60_000)])
    # As on a cluster, the batch is small enough to broadcast and the history is not.
    with (
        overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}),
        rows_moved(spark, tmp_path / "log") as metrics,
    ):
        job = feed(kind, [play(60_000 + seq, "song 1", seq / 100) for seq in range(10)])
    assert 0 < metrics["shuffled"] < 200
    assert job.output().filter("seq >= 60000").count() == (
        9 if kind is DedupStream else 1
    )


def test_serving_has_latest_snapshot_and_history_has_each_exactly_once(
    feed, monkeypatch
):
    feed(ProvisionalChartStream, [play(1, "A", 0)])
    fail_once(monkeypatch, VersionedTable, "replace")
    with pytest.raises(StreamingQueryException, match="simulated outage"):
        feed(ProvisionalChartStream, [play(86_400, "A", 1)])
    job = feed(ProvisionalChartStream, [])

    def collect_snapshots(df):
        return to_sorted_tuples(df.selectExpr("day(delivery_date)", "play_count"))

    assert collect_snapshots(job.history.read()) == [(15, 1)] * 12 + [(16, 2)] * 12
    assert collect_snapshots(job.serving.read()) == [(16, 2)] * 12
