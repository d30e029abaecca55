"""Ingestion and health monitoring for the raw message topic."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.operators.ingest import parse_and_validate_messages
from playtally.operators.topic_health import (
    find_offset_gaps,
    compute_partition_watermarks,
)
from playtally.plans.sql_parts import PARSING_CTES
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import (
    read_messages,
    read_table,
    stream_messages,
    table_path,
)
from playtally.sources.topic import FolderTopic
from playtally.streaming.topic import ArchiveStream, TopicMetricsStream


def play_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the earliest offsets and write each message once to an hourly archive."""
    job = ArchiveStream(spark, new_scratch_path(spark, "archive"))
    topic = FolderTopic(table_path(data_dir, "play_messages"))
    job.catch_up(topic.subscribe(spark, job.folder.path, start="earliest"))
    return job.output()


PLAY_STREAM_SOURCE_SQL = """
    SELECT partition_id, msg_offset, arrived_at,
           to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS arrival_hour, payload
    FROM play_messages"""


def topic_throughput_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the topic's throughput, rejected messages and latency per partition and minute."""
    job = TopicMetricsStream(spark, new_scratch_path(spark, "topic-metrics"))
    job.catch_up(stream_messages(spark, data_dir))
    return job.output()


TOPIC_THROUGHPUT_LATENCY_SQL = f"""
    WITH {PARSING_CTES}
    SELECT partition_id, to_timestamp(epoch_us(arrived_at) // 60000000 * 60) AS arrival_minute,
           count(*) AS messages, sum(coalesce(strlen(payload), 0))::BIGINT AS payload_bytes,
           count(reason) AS rejected, count(*) FILTER (latency > 10000) AS slow,
           max(latency) AS max_latency_ms
    FROM (SELECT *, if(reason IS NULL, epoch_us(arrived_at) // 1000 - ts_ms, NULL) AS latency
          FROM inspected)
    GROUP BY ALL"""


def partition_watermarks(
    spark: SparkSession, data_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Compute per-partition watermarks to find idle or lagging partitions that delay charts."""
    return compute_partition_watermarks(
        parse_and_validate_messages(read_messages(spark, data_dir)), spec
    )


PARTITION_WATERMARKS_SQL = f"""
    WITH {PARSING_CTES},
    marks AS (
        SELECT slot_end_ms, partition_id,
               count(*) FILTER (arrived_ms // 300000 + 1 = slot_end_ms // 300000) AS messages,
               max(ts_ms) FILTER (reason IS NULL AND arrived_ms < slot_end_ms) - 10000
                   AS watermark_ms
        FROM (SELECT *, epoch_us(arrived_at) // 1000 AS arrived_ms FROM inspected),
             (SELECT DISTINCT (epoch_us(arrived_at) // 300000000 + 1) * 300000 AS slot_end_ms
              FROM play_messages)
        GROUP BY slot_end_ms, partition_id)
    SELECT *, if(count(watermark_ms) OVER slot = count(*) OVER slot,
                 min(watermark_ms) OVER slot, NULL) AS job_watermark_ms,
           max(watermark_ms) OVER slot - watermark_ms AS lag_ms
    FROM marks WINDOW slot AS (PARTITION BY slot_end_ms)"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the ingested messages."""
    return find_offset_gaps(read_table(spark, data_dir, "play_messages"))


TOPIC_OFFSET_GAPS_SQL = """
    SELECT partition_id, msg_offset + 1 AS first_missing,
           lead(msg_offset) OVER log - 1 AS last_missing,
           lead(msg_offset) OVER log - 1 - msg_offset AS missing,
           arrived_at AS before_at, lead(arrived_at) OVER log AS after_at
    FROM play_messages WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
    QUALIFY missing > 0"""
