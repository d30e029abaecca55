import json

import pytest

from playtally.cli import build_parser, duration, main
from tests.rows import SEVEN_PLAYS, to_messages, deliver, table, to_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory with seven plays and their messages."""
    deliver(tmp_path / "plays.parquet", table("plays", SEVEN_PLAYS))
    deliver(tmp_path / "topic", table("play_messages", to_messages(SEVEN_PLAYS)))
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def test_defaults_to_hourly_top_100_from_latest_offsets():
    args = build_parser().parse_args(
        "leaderboard --kafka broker:9092 --job-dir job".split()
    )
    assert (args.k, args.window, args.slide, args.delay) == (
        100,
        3_600_000,
        300_000,
        10_000,
    )
    assert (args.topic, args.start, args.once) == ("song-plays", "latest", False)


def test_durations_parse_to_milliseconds_and_require_a_unit():
    assert [duration(text) for text in ("250ms", "10s", "1d")] == [
        250,
        10_000,
        86_400_000,
    ]
    with pytest.raises(SystemExit):
        build_parser().parse_args("backfill --input a --output b --window 60".split())


def test_invalid_chart_options_raise_usage_error(capsys):
    with pytest.raises(SystemExit):
        main("backfill --input a --output b --slide 2h".split())
    assert "no longer than the window" in capsys.readouterr().err


@pytest.mark.parametrize("clock", ["", "--slowest-partition --idle-timeout 1h"])
def test_charts_are_printed(run, capsys, clock):
    run(
        f"charts --folder @/topic --start earliest --job-dir @/job --once --k 1 --slide 1h {clock}"
    )
    assert capsys.readouterr().out == (
        "TopK Result [2024-01-15T10:00:00Z - 2024-01-15T11:00:00Z]:\n"
        "  1. Alpha (Live) by Artist A - 3 plays\n\n"
    )


def test_backfill_can_rerun_on_archive_with_different_options(spark, run, tmp_path):
    run("archive --folder @/topic --start earliest --job-dir @/job --once")
    run("backfill --input @/job/archive --output @/out")
    run("backfill --input @/job/archive --output @/out --window 2h --slide 2h")
    assert spark.read.parquet(str(tmp_path / "out/reports")).count() == 2


def test_leaderboard_consumes_published_plays(run, tmp_path, capsys):
    run("publish --input @/plays.parquet --json-lines @/lines")
    lines = "".join(
        path.read_text() for path in tmp_path.glob("lines/part-*")
    ).splitlines()
    expected_keys = ["song_id", "user_id", "timestamp", "song_name", "artist"]
    assert [list(json.loads(line)) for line in lines] == [expected_keys] * 7

    from_latest_command = "leaderboard --json-lines @/lines --job-dir @/job --once --slide 1h --batch-size 1"
    run(from_latest_command)
    run("publish --input @/plays.parquet --json-lines @/lines")
    run(from_latest_command)
    assert capsys.readouterr().out.splitlines()[1:] == [
        "  1. Alpha (Live) by Artist A - 3 plays",
        "  2. Beta by Artist B - 2 plays",
        "",
    ]


def test_follow_streams_plays_from_directory(spark, run, tmp_path):
    run(
        "follow late-plays --input @/plays.parquet --job-dir @/job --once --slide 1m --delay 0s"
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "job/late")), "seq") == [
        (3,)
    ]


def test_query_accepts_chart_options_only_when_supported(spark, run, tmp_path):
    run("query peak_leaderboard --data-dir @ --output @/board --k 2")
    leaderboard_df = spark.read.parquet(str(tmp_path / "board"))
    assert to_sorted_tuples(leaderboard_df, "rank", "song_id", "play_count") == [
        (1, "A", 3),
        (2, "B", 2),
    ]
    with pytest.raises(SystemExit, match="takes no chart options"):
        run("query song_label_history --data-dir @ --k 2")
