"""The command line: ``python -m playtally COMMAND ...``."""

import argparse
import inspect
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DAY_MS, HOUR_MS, HOURLY, MINUTE_MS, SECOND_MS, ChartSpec
from playtally.functions.payload import encode_play
from playtally.jobs.chart_store import backfill_reports
from playtally.jobs.ingest import IngestedMessages
from playtally.plans import named_queries
from playtally.session import build_session
from playtally.sources import schemas
from playtally.sources.scratch import temporary_scratch
from playtally.sources.tables import stream_files
from playtally.sources.topic import (
    DEFAULT_TOPIC,
    START_POSITIONS,
    FolderTopic,
    JsonLinesTopic,
    KafkaTopic,
)
from playtally.streaming.charts import ChartStream
from playtally.streaming.job import StreamJob
from playtally.streaming.leaderboard import (
    LeaderboardStream,
    PerSongLeaderboardStream,
    SeededLeaderboardStream,
)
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
from playtally.streaming.slowest_partition import SlowestPartition
from playtally.streaming.topic import ArchiveStream, TopicMetricsStream
from playtally.streaming.watermarked import MessageCountStream

Args = argparse.Namespace
Parser = argparse.ArgumentParser

_UNITS_MS = {"ms": 1, "s": SECOND_MS, "m": MINUTE_MS, "h": HOUR_MS, "d": DAY_MS}

_PLAY_JOBS = {
    "counts": SlidingCountStream,
    "provisional-charts": ProvisionalChartStream,
    "replay-alerts": ReplayAlertStream,
    "late-plays": LatePlayStream,
    "dedup": DedupStream,
    "sessions": SessionStream,
    "milestones": MilestoneStream,
    "decayed-scores": DecayedScoreStream,
}


def duration(text: str) -> int:
    """Milliseconds of a duration such as ``10s``, ``5m`` or ``1h``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_UNITS_MS)})", text)
    if not match:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a duration like 10s, 5m or 1h"
        )
    return int(match[1]) * _UNITS_MS[match[2]]


def setting(text: str) -> tuple[str, str]:
    """The two halves of ``KEY=VALUE``."""
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _chart_spec_kwargs(target: Callable, args: Args) -> dict[str, ChartSpec]:
    """The chart options as a keyword for a job or query, if it has a use for them."""
    if "spec" in inspect.signature(target).parameters:
        return {"spec": args.spec}
    if args.spec != HOURLY:
        raise SystemExit(f"{args.name} takes no chart options")
    return {}


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _run_streaming_job(job: StreamJob, stream: DataFrame, args: Args) -> None:
    job.start(stream, once=args.once).awaitTermination()


def _create_topic(
    args: Args, batch_size: int | None = None
) -> KafkaTopic | FolderTopic:
    if args.kafka:
        group_id = getattr(args, "group_id", None)
        return KafkaTopic(
            args.kafka, args.topic, batch_size, group_id, dict(args.kafka_option)
        )
    if args.json_lines:
        return JsonLinesTopic(args.json_lines, batch_size)
    return FolderTopic(args.folder, batch_size)


def _run_on_topic(job: StreamJob, args: Args) -> None:
    _run_streaming_job(
        job,
        _create_topic(args, args.batch_size).subscribe(
            job.spark, args.job_dir, args.start
        ),
        args,
    )


def _wait_for(spark: SparkSession, args: Args) -> SlowestPartition | None:
    if not args.slowest_partition:
        if args.partitions or args.idle_timeout is not None:
            raise SystemExit("--partitions and --idle-timeout need --slowest-partition")
        return None
    if args.json_lines:
        raise SystemExit("a folder of JSON lines has no partitions to wait for")
    if args.kafka and not args.partitions:
        raise SystemExit("--slowest-partition on Kafka needs --partitions")
    known = (
        range(args.partitions)
        if args.partitions
        else _create_topic(args).partitions(spark)
    )
    return SlowestPartition(tuple(known), args.idle_timeout)


def _build_chart_options(spark: SparkSession, args: Args) -> dict:
    return {
        "spec": args.spec,
        "strict": args.strict,
        "max_ahead_ms": args.max_ahead,
        "echo": None if args.quiet else sys.stdout,
        "as_text": args.text_files,
        "wait_for": _wait_for(spark, args),
    }


def charts(spark: SparkSession, args: Args) -> None:
    """Publish each window's top songs from the topic as the window closes."""
    _run_on_topic(
        ChartStream(spark, args.job_dir, **_build_chart_options(spark, args)), args
    )


def leaderboard(spark: SparkSession, args: Args) -> None:
    """Keep the all-time top songs by their busiest window, from the topic."""
    if args.seed_from:
        job = SeededLeaderboardStream(
            spark, args.job_dir, **_build_chart_options(spark, args)
        )
        job.seed(_read(spark, args.seed_from, schemas.PLAYS))
    else:
        kind = PerSongLeaderboardStream if args.per_song else LeaderboardStream
        job = kind(spark, args.job_dir, **_build_chart_options(spark, args))
    _run_on_topic(job, args)


def counts(spark: SparkSession, args: Args) -> None:
    """Publish every song's count from the topic as each window closes."""
    _run_on_topic(MessageCountStream(spark, args.job_dir, args.spec), args)


def archive(spark: SparkSession, args: Args) -> None:
    """Land every message of the topic in an hourly archive."""
    _run_on_topic(ArchiveStream(spark, args.job_dir), args)


def metrics(spark: SparkSession, args: Args) -> None:
    """Keep a table of the topic's throughput, rejects and latency."""
    _run_on_topic(TopicMetricsStream(spark, args.job_dir), args)


def follow(spark: SparkSession, args: Args) -> None:
    """Run a streaming job on a folder that receives typed plays."""
    kind = _PLAY_JOBS[args.name]
    job = kind(spark, args.job_dir, **_chart_spec_kwargs(kind, args))
    _run_streaming_job(job, stream_files(spark, args.input, schemas.PLAYS), args)


def market_charts(spark: SparkSession, args: Args) -> None:
    """Publish a chart per market from a folder that receives typed plays."""
    listeners = _read(spark, args.listeners, schemas.LISTENERS_SCHEMA)
    job = MarketChartStream(spark, args.job_dir, listeners, args.spec)
    _run_streaming_job(job, stream_files(spark, args.input, schemas.PLAYS), args)


def station_boards(spark: SparkSession, args: Args) -> None:
    """Keep a leaderboard per station from a folder that receives station charts."""
    job = StationBoardStream(spark, args.job_dir, args.spec)
    _run_streaming_job(
        job, stream_files(spark, args.input, schemas.STATION_CHARTS_SCHEMA), args
    )


def ingest(spark: SparkSession, args: Args) -> None:
    """Load stored raw messages into typed plays and a quarantine."""
    messages = _read(spark, args.input, schemas.MESSAGES_SCHEMA)
    IngestedMessages(spark, args.output).load(messages, args.strict)


def recover(spark: SparkSession, args: Args) -> None:
    """Complete the quarantined messages that name their song, and add them to the plays."""
    IngestedMessages(spark, args.output).recover(
        _read(spark, args.songs, schemas.SONGS_SCHEMA)
    )


def backfill(spark: SparkSession, args: Args) -> None:
    """Rebuild every window's report from stored raw messages."""
    messages = _read(spark, args.input, schemas.MESSAGES_SCHEMA)
    backfill_reports(messages, args.output, args.spec, args.strict)


def publish(spark: SparkSession, args: Args) -> None:
    """Send typed plays as JSON messages to Kafka or to a folder of JSON lines."""
    plays = _read(spark, args.input, schemas.PLAYS)
    _create_topic(args).publish(plays.selectExpr(f"{encode_play()} AS payload"))


def query(spark: SparkSession, args: Args) -> None:
    """Run a ready-made query on a folder of input tables."""
    function = named_queries()[args.name]
    with temporary_scratch(spark):
        result = function(spark, args.data_dir, **_chart_spec_kwargs(function, args))
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


def _chart_arguments(parser: Parser) -> None:
    parser.add_argument("--k", type=int, default=HOURLY.k, help="songs per chart (100)")
    parser.add_argument(
        "--window", type=duration, default=HOURLY.size_ms, help="length (60m)"
    )
    parser.add_argument(
        "--slide", type=duration, default=HOURLY.slide_ms, help="window step (5m)"
    )
    parser.add_argument(
        "--delay",
        type=duration,
        default=HOURLY.delay_ms,
        help="allowance for disorder (10s)",
    )


def _stream_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--job-dir", required=True, help="folder for checkpoint, state and output"
    )
    parser.add_argument("--once", action="store_true", help="stop after catching up")


def _topic_arguments(parser: Parser, parquet: bool = False) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    where.add_argument(
        "--json-lines", metavar="FOLDER", help="folder of payloads, one per line"
    )
    if parquet:
        where.add_argument("--folder", help="folder of messages in Parquet")
    parser.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="Kafka topic (%(default)s)"
    )
    parser.add_argument(
        "--kafka-option",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Kafka client setting; may be repeated",
    )


def _subscriber_arguments(parser: Parser) -> None:
    _topic_arguments(parser, parquet=True)
    _stream_arguments(parser)
    parser.add_argument("--group-id", help="Kafka consumer group")
    parser.add_argument(
        "--batch-size", type=int, help="most messages, or files, per micro-batch"
    )
    parser.add_argument(
        "--start",
        choices=START_POSITIONS,
        default="latest",
        help="where a new job starts (latest)",
    )


def _strict_argument(parser: Parser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on any unusable message"
    )


def _live_chart_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--quiet", action="store_true", help="store reports without printing them"
    )
    parser.add_argument(
        "--max-ahead",
        type=duration,
        help="reject plays dated this long after their arrival",
    )
    parser.add_argument(
        "--text-files", action="store_true", help="also write reports as text"
    )
    clock = parser.add_argument_group("event time")
    clock.add_argument(
        "--slowest-partition",
        action="store_true",
        help="close a window once all have passed it",
    )
    clock.add_argument(
        "--partitions", type=int, help="how many the topic has (those in --folder)"
    )
    clock.add_argument(
        "--idle-timeout", type=duration, help="give up on a silent one (never)"
    )


def _input_argument(parser: Parser) -> None:
    parser.add_argument("--input", required=True, help="Parquet file or folder")


def _output_argument(parser: Parser) -> None:
    parser.add_argument("--output", required=True, help="folder for the results")


def build_parser() -> Parser:
    parser = Parser(
        prog="playtally", description="Windowed top-K charts over song plays."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *groups: Callable[[Parser], None]) -> Parser:
        name = command.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for group in groups:
            group(sub)
        return sub

    live = (
        _subscriber_arguments,
        _chart_arguments,
        _strict_argument,
        _live_chart_arguments,
    )
    on_folder = (_input_argument, _stream_arguments, _chart_arguments)
    add(charts, *live)
    variant = add(leaderboard, *live).add_mutually_exclusive_group()
    variant.add_argument(
        "--per-song", action="store_true", help="emit for every song that closes"
    )
    variant.add_argument(
        "--seed-from", metavar="PLAYS", help="archive of plays to start from"
    )
    add(counts, _subscriber_arguments, _chart_arguments)
    add(archive, _subscriber_arguments)
    add(metrics, _subscriber_arguments)
    add(follow, *on_folder).add_argument("name", choices=_PLAY_JOBS)
    add(market_charts, *on_folder).add_argument("--listeners", required=True)
    add(station_boards, *on_folder)
    add(ingest, _input_argument, _output_argument, _strict_argument)
    add(recover, _output_argument).add_argument(
        "--songs", required=True, help="the catalogue"
    )
    add(backfill, _input_argument, _output_argument, _chart_arguments, _strict_argument)
    add(publish, _input_argument, _topic_arguments)
    named = add(query, _chart_arguments)
    named.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    named.add_argument("--data-dir", required=True, help="folder of the input tables")
    named.add_argument(
        "--output", help="new folder for the result; else its first rows are shown"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if "k" in args:
        try:
            args.spec = ChartSpec(args.k, args.window, args.slide, args.delay)
        except ValueError as error:
            parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session(
        f"playtally-{args.command.__name__}"
    )
    args.command(spark, args)
