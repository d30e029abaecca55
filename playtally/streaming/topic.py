"""Streaming jobs that archive the raw topic and monitor its health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from playtally.config import DAY_MS, HOUR_MS, HOURLY, ChartSpec
from playtally.functions.time import ARRIVAL_MS, arrival_period, utc_date
from playtally.operators.grouping import aggregate
from playtally.operators.ingest import parse_and_validate_messages
from playtally.operators.topic_health import minute_metrics
from playtally.sources.files import Folder
from playtally.sources.schemas import MESSAGES_SCHEMA
from playtally.sources.scratch import materialize
from playtally.sources.stores import VersionedTable
from playtally.streaming.job import MicroBatchJob, StreamJob


class ArchiveStream(StreamJob):
    """Writes each raw message exactly once to ``archive``, partitioned by UTC arrival hour."""

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.archive = Folder(spark, self.folder / "archive").create().path

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Partition by a string, since timestamp partition values use the session time zone.
        hour_expr = f"pmod({ARRIVAL_MS}, {DAY_MS}) DIV {HOUR_MS}"
        partition_expr = f"concat({utc_date(ARRIVAL_MS)}, 'T', lpad({hour_expr}, 2, '0')) AS utc_hour"
        writer = (
            stream.selectExpr("*", partition_expr)
            .writeStream.format("parquet")
            .partitionBy("utc_hour")
        )
        return writer.option("path", self.archive)

    def output(self) -> DataFrame:
        messages = self.spark.read.schema(
            f"{MESSAGES_SCHEMA}, utc_hour STRING"
        ).parquet(self.archive)
        hour_expr = f"{arrival_period(HOUR_MS)} AS arrival_hour"
        return messages.selectExpr(
            "partition_id", "msg_offset", "arrived_at", hour_expr, "payload"
        )


class TopicMetricsStream(MicroBatchJob):
    """Maintains ``metrics`` per partition and minute. Late messages are never dropped."""

    def __init__(
        self, spark: SparkSession, job_dir: str, spec: ChartSpec = HOURLY
    ) -> None:
        super().__init__(spark, job_dir, spec)
        schema = """partition_id BIGINT, arrival_minute TIMESTAMP, messages BIGINT,
            payload_bytes BIGINT, rejected BIGINT, slow BIGINT, max_latency_ms BIGINT,
            arrival_date DATE"""
        self._metrics = VersionedTable(
            spark, self.folder / "metrics", schema, ["arrival_date"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._metrics.has(batch_id):
            return
        metrics = minute_metrics(
            parse_and_validate_messages(batch_df), self.spec.delay_ms
        ).selectExpr("*", f"{utc_date('unix_millis(arrival_minute)')} AS arrival_date")
        self._metrics.accumulate(
            materialize(metrics, "minute-metrics"), _aggregate_metrics, batch_id
        )

    def output(self) -> DataFrame:
        return self._metrics.read().drop("arrival_date")


def _aggregate_metrics(metrics: DataFrame) -> DataFrame:
    return aggregate(
        metrics,
        ["partition_id", "arrival_minute", "arrival_date"],
        *(
            f"sum({name}) AS {name}"
            for name in ("messages", "payload_bytes", "rejected", "slow")
        ),
        "max(max_latency_ms) AS max_latency_ms",
    )
