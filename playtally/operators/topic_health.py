"""Topic health metrics: throughput, latency, watermark progress and offset gaps."""

from pyspark.sql import DataFrame

from playtally.config import HOURLY, MINUTE_MS, ChartSpec
from playtally.functions.time import ARRIVAL_MS, arrival_period, floor_to
from playtally.operators.grouping import aggregate
from playtally.operators.ingest import MESSAGE_KEY
from playtally.operators.ordering import RangeChunker
from playtally.sources.scratch import materialize


def minute_metrics(
    parsed_messages: DataFrame, slow_threshold_ms: int = HOURLY.delay_ms
) -> DataFrame:
    """Compute volume, rejection and latency metrics per topic partition and arrival minute."""
    latency_expr = f"if(reason IS NULL, {ARRIVAL_MS} - ts_ms, NULL)"
    return aggregate(
        parsed_messages,
        ["partition_id", f"{arrival_period(MINUTE_MS)} AS arrival_minute"],
        "count(*) AS messages",
        "sum(coalesce(octet_length(payload), 0)) AS payload_bytes",
        "count(reason) AS rejected",
        f"count_if({latency_expr} > {slow_threshold_ms}) AS slow",
        f"max({latency_expr}) AS max_latency_ms",
    )


def compute_partition_watermarks(
    parsed_messages: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Compute each partition's watermark at the end of every non-empty arrival-time slot.

    A slot is one slide interval. Idle partitions are included because they stall the job's
    watermark.
    """
    slot_end_expr = (
        f"{floor_to(ARRIVAL_MS, spec.slide_ms)} + {spec.slide_ms} AS slot_end_ms"
    )
    slot_stats = aggregate(
        parsed_messages,
        [slot_end_expr, "partition_id"],
        "count(*) AS messages",
        "max(if(reason IS NULL, ts_ms, NULL)) AS newest_ms",
    )
    slot_stats = materialize(slot_stats, "partition-slots")
    partition_ids = slot_stats.selectExpr("collect_set(partition_id)").scalar()
    slots = (
        slot_stats.select("slot_end_ms")
        .distinct()
        .withColumn("partitions", partition_ids)
    )
    partition_slots = slots.selectExpr(
        "slot_end_ms", "explode(partitions) AS partition_id"
    )

    cumulative_window = "OVER (PARTITION BY partition_id ORDER BY slot_end_ms)"
    slot_window = "OVER (PARTITION BY slot_end_ms)"
    watermarks = partition_slots.join(
        slot_stats, partition_slots.columns, "left"
    ).selectExpr(
        *partition_slots.columns,
        "coalesce(messages, 0) AS messages",
        f"max(newest_ms) {cumulative_window} - {spec.delay_ms} AS watermark_ms",
    )
    all_have_watermark = f"every(watermark_ms IS NOT NULL) {slot_window}"
    return watermarks.selectExpr(
        "*",
        f"if({all_have_watermark}, min(watermark_ms) {slot_window}, NULL) AS job_watermark_ms",
        f"max(watermark_ms) {slot_window} - watermark_ms AS lag_ms",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between consecutive messages in each partition."""
    offsets = messages.selectExpr(*MESSAGE_KEY, "unix_micros(arrived_at) AS arrival_us")
    offsets_with_next = RangeChunker(offsets, MESSAGE_KEY).with_next(
        by=["partition_id"]
    )
    return offsets_with_next.filter("next.msg_offset - 1 > msg_offset").selectExpr(
        "partition_id",
        "msg_offset + 1 AS first_missing",
        "next.msg_offset - 1 AS last_missing",
        "next.msg_offset - 1 - msg_offset AS missing",
        "timestamp_micros(arrival_us) AS before_at",
        "timestamp_micros(next.arrival_us) AS after_at",
    )
