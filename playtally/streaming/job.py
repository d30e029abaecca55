"""Base classes that manage a streaming job's directory, trigger and run history."""

from abc import ABC, abstractmethod
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.config import HOURLY, ChartSpec
from playtally.session import overridden
from playtally.sources.files import Folder
from playtally.sources.scratch import temporary_scratch

CHECKPOINT_INTERVAL = "30 seconds"


class StreamJob(ABC):
    """A restartable job that resumes from the checkpoint in its directory, if there is one.

    Checkpoints, state and outputs share a directory because they must stay in sync: outputs are
    keyed by batch ID, which makes replaying a micro-batch idempotent. The state depends on
    ``spec`` and any ``pinned_options``, so the job refuses to resume if they change.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        spec: ChartSpec = HOURLY,
        **pinned_options: int,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, job_dir)
        self.run_no = 0
        self._options = {"job": type(self).__name__, **asdict(spec), **pinned_options}

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def output(self) -> DataFrame:
        """Return all output published so far."""

    def settings(self) -> dict[str, str]:
        """Return session config overrides that apply only to this job's query."""
        return {}

    def start(self, stream: DataFrame, once: bool = False) -> StreamingQuery:
        """Start the job, checkpointing every 30 seconds. With ``once``, stop when caught up."""
        trigger = (
            {"availableNow": True} if once else {"processingTime": CHECKPOINT_INTERVAL}
        )
        writer = self.writer(stream).trigger(**trigger)
        self._record_run()
        with overridden(self.spark, self.settings()):
            return writer.start(checkpointLocation=self.folder / "checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data and then stop."""
        self.start(stream, once=True).awaitTermination()

    def _record_run(self) -> None:
        runs_dir = Folder(self.spark, self.folder / "runs").create()
        if (
            runs_dir.exists("1.json")
            and (saved := runs_dir.read_json("1.json")) != self._options
        ):
            raise ValueError(
                f"{self.folder.path} holds state for {saved}, not for {self._options}"
            )
        self.run_no = 1 + sum(name.endswith(".json") for name in runs_dir.names())
        runs_dir.write_json(f"{self.run_no}.json", self._options)


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators and stores its state in tables.

    Spark may replay a micro-batch after a failure. Subclasses write their outputs first and their
    state last, all keyed by batch ID, so that a replay completes any missing writes without
    creating duplicates.
    """

    # Input columns to select up front, since Spark cannot prune columns through foreachBatch.
    reads: tuple[str, ...] = ("*",)

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*self.reads).writeStream.foreachBatch(
            self._process_in_scratch
        )

    def _process_in_scratch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.process(batch, batch_id)


def advance_high_water_mark(
    df: DataFrame, ts_expr: str, prev_ms: int | None = None
) -> int | None:
    """Return the greater of ``prev_ms`` and the maximum ``ts_expr`` in ``df``, ignoring nulls."""
    batch_max_ms = df.selectExpr(f"max({ts_expr})").first()[0]
    return max((ms for ms in (batch_max_ms, prev_ms) if ms is not None), default=None)
