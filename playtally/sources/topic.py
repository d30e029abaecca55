"""The play topic, backed by Kafka or by a directory of files.

In both cases a subscription is a stream of ``partition_id, msg_offset, arrived_at, payload``.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from playtally.sources.files import Folder
from playtally.sources.schemas import MESSAGES_SCHEMA
from playtally.sources.stores import BatchLog
from playtally.sources.tables import to_stream_source_path

DEFAULT_TOPIC = "song-plays"
START_POSITIONS = ("latest", "earliest")

_LINES_PER_FILE = 100_000
_FILE_PARTITION_ID_EXPR = "xxhash64(_metadata.file_path) AS partition_id"


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, dropping keys and headers."""
    return records.selectExpr(
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "`timestamp` AS arrived_at",
        "make_valid_utf8(string(value)) AS payload",
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector package must be on the classpath.

    ``batch_size`` limits the messages per micro-batch, which bounds state size during a backlog.
    Without a ``group_id``, Spark generates a consumer group. ``client_options`` are Kafka client
    settings, such as ``security.protocol``, and apply to both consumers and producers.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    batch_size: int | None = None
    group_id: str | None = None
    client_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _connection(self) -> dict[str, str]:
        settings = {**self.client_options, "bootstrap.servers": self.servers}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def writer_options(self) -> dict[str, str]:
        return {**self._connection(), "topic": self.name}

    def reader_options(self, start: str, tasks: int) -> dict[str, str]:
        """Return source options that split offset ranges, so tasks can outnumber partitions."""
        _validate_start_position(start)
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": start,
            "minPartitions": str(tasks),
        }
        if self.group_id:
            options["kafka.group.id"] = self.group_id
        else:
            options["groupIdPrefix"] = "playtally"
        if self.batch_size:
            options["maxOffsetsPerTrigger"] = str(self.batch_size)
        return options

    def subscribe(
        self, spark: SparkSession, job_dir: str, start: str = "latest"
    ) -> DataFrame:
        """Stream messages from ``start``. Spark tracks the offsets in the job's checkpoint."""
        options = self.reader_options(start, spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, payloads: DataFrame) -> None:
        """Send each ``payload`` as a message without a key."""
        values = payloads.selectExpr("payload AS value")
        values.write.format("kafka").options(**self.writer_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet message files.

    ``batch_size`` limits the files per micro-batch, which are processed oldest first.
    """

    path: str
    batch_size: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages currently in the directory."""
        return self._messages(spark.read.option("recursiveFileLookup", True), self.path)

    def partitions(self, spark: SparkSession) -> tuple[int, ...]:
        """Return the IDs of the partitions that currently contain messages."""
        return tuple(sorted(row.partition_id for row in self._ends(spark).collect()))

    def subscribe(
        self, spark: SparkSession, job_dir: str, start: str = "latest"
    ) -> DataFrame:
        """Stream messages from ``start``.

        As with Kafka, ``start`` only applies to a job's first subscription. The starting offsets
        are saved under ``job_dir``, so messages that arrive while the job is down are not lost.
        """
        _validate_start_position(start)
        reader = spark.readStream.option("recursiveFileLookup", True)
        if self.batch_size:
            reader = reader.option("maxFilesPerTrigger", self.batch_size)
        messages = self._messages(reader, to_stream_source_path(spark, self.path))

        state_dir = Folder(spark, f"{job_dir}/subscription")
        offset_log = BatchLog(
            spark, state_dir / "skipped", "partition_id BIGINT, skip_to BIGINT"
        )
        if not state_dir.exists("start.json"):
            if start == "latest":
                offset_log.append(0, self._ends(spark))
            state_dir.write_json("start.json", start)
        if state_dir.read_json("start.json") == "earliest":
            return messages
        return (
            messages.join(offset_log.read(), "partition_id", "left")
            .where("skip_to IS NULL OR msg_offset > skip_to")
            .drop("skip_to")
        )

    def _ends(self, spark: SparkSession) -> DataFrame:
        """Return each partition's current end offset (inclusive) as ``partition_id, skip_to``."""
        end_offsets = self.read(spark).groupBy("partition_id").max("msg_offset")
        return end_offsets.toDF("partition_id", "skip_to")

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        return reader.schema(MESSAGES_SCHEMA).parquet(path)


class JsonLinesTopic(FolderTopic):
    """A topic backed by a directory of UTF-8 text files of any size, with one payload per line.

    Each file is a partition, and its modification time is the arrival time. Files are read in
    splits. A line's offset is the split's starting byte offset plus its line number within the
    split, so offsets are increasing but not contiguous.
    """

    def publish(self, payloads: DataFrame) -> None:
        writer = payloads.select("payload").write.option(
            "maxRecordsPerFile", _LINES_PER_FILE
        )
        writer.mode("append").text(self.path)

    def payloads(self, spark: SparkSession) -> DataFrame:
        """Read only the ``payload`` column, avoiding the cost of assigning offsets."""
        return spark.read.schema("payload STRING").text(self.path)

    def _ends(self, spark: SparkSession) -> DataFrame:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        return files.selectExpr(_FILE_PARTITION_ID_EXPR, f"{2**63 - 1}L AS skip_to")

    def _messages(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        # Spark does not support row_number() on streaming DataFrames.
        def assign_offsets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            line_counts = Counter()
            for batch in batches:
                for split_key, group in batch.groupby(["partition_id", "msg_offset"]):
                    start_offset = split_key[1] + line_counts[split_key] + 1
                    line_counts[split_key] += len(group)
                    yield group.assign(
                        msg_offset=range(start_offset, start_offset + len(group))
                    )

        lines = (
            reader.schema("payload STRING")
            .text(path)
            .selectExpr(
                _FILE_PARTITION_ID_EXPR,
                "_metadata.file_block_start AS msg_offset",
                "unix_micros(_metadata.file_modification_time) AS arrived_us",
                "make_valid_utf8(payload) AS payload",
            )
        )
        return lines.mapInPandas(assign_offsets, lines.schema).selectExpr(
            "partition_id",
            "msg_offset",
            "timestamp_micros(arrived_us) AS arrived_at",
            "payload",
        )
