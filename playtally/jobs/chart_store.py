"""Publish stored charts, backfill them from raw messages and restate them for late plays."""

from pyspark.sql import DataFrame, SparkSession

from playtally.config import HOURLY, ChartSpec
from playtally.functions.time import utc_date
from playtally.operators.charts import (
    nest_chart_entries,
    build_song_charts,
    build_window_charts,
    with_report,
)
from playtally.operators.grouping import aggregate
from playtally.operators.ingest import (
    accepted,
    with_arrival_seq,
    parse_and_validate_messages,
    rejected,
    drop_valid_payloads,
)
from playtally.operators.lateness import live_tallies
from playtally.operators.windows import RANGE, merge_tallies
from playtally.sources.files import Folder
from playtally.sources.schemas import CHART_SCHEMA
from playtally.sources.scratch import materialize, temporary_scratch
from playtally.sources.stores import VersionedTable, publish_snapshot

RANKED_SONGS_SCHEMA = (
    "window_start_ms BIGINT, rank BIGINT, song_id STRING, play_count BIGINT"
)


class WindowTable:
    """A table of windowed results, partitioned by the UTC date of the window start."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = CHART_SCHEMA
    ) -> None:
        self._table = VersionedTable(
            spark, path, f"{schema}, window_date DATE", ["window_date"]
        )

    def put(self, df: DataFrame) -> None:
        """Upsert the windows in ``df``, replacing all existing rows for those windows."""
        self._table.upsert(_with_window_date(df), ["window_start_ms"])

    def read(self) -> DataFrame:
        return self._table.read().drop("window_date")


def _with_window_date(df: DataFrame) -> DataFrame:
    dated = df.selectExpr("*", f"{utc_date('window_start_ms')} AS window_date")
    return dated.hint("rebalance", "window_date")


def backfill_reports(
    messages: DataFrame, output_dir: str, spec: ChartSpec = HOURLY, strict: bool = False
) -> DataFrame:
    """Rebuild and return every window's report from stored raw messages.

    Reports are written to ``reports`` under ``output_dir``, partitioned by date, and rejected
    messages to ``quarantine``. Both are plain Parquet tables that expose only the latest run.
    """
    spark = messages.sparkSession
    output = Folder(spark, output_dir)
    with temporary_scratch(spark):
        parsed = materialize(
            drop_valid_payloads(parse_and_validate_messages(messages, strict)), "parsed"
        )
        publish_snapshot(rejected(parsed), output, "quarantine")
        charts = nest_chart_entries(
            build_song_charts(with_arrival_seq(accepted(parsed)), spec)
        )
        reports = _with_window_date(with_report(charts).drop("top_songs"))
        return publish_snapshot(reports, output, "reports", "window_date").drop(
            "window_date"
        )


def restate_charts(
    plays: DataFrame, charts_dir: str, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Store the charts as a live job published them, then restate them to include late plays.

    Only windows whose chart changes are replaced. Returns every entry of the live or final charts
    whose rank or count differs between the two versions.
    """
    counts = live_tallies(plays, spec).selectExpr(
        "song_id",
        *RANGE,
        "play_count AS live_count",
        "play_count + dropped_count AS final_count",
    )
    merged_counts = materialize(merge_tallies(counts), "live-tallies")
    live_charts, final_charts = (
        build_window_charts(merged_counts, spec, score=f"{edition}_count").selectExpr(
            "*", f"'{edition}' AS edition", f"{edition}_count AS play_count"
        )
        for edition in ("live", "final")
    )
    editions = materialize(live_charts.unionByName(final_charts), "editions")
    changes = aggregate(
        editions,
        ["window_start_ms", "song_id"],
        "max(if(edition = 'live', rank, NULL)) AS live_rank",
        "max(if(edition = 'final', rank, NULL)) AS final_rank",
        "max(live_count) AS live_count",
        "max(final_count) AS final_count",
    ).filter("NOT live_rank <=> final_rank OR live_count != final_count")

    chart_table = WindowTable(plays.sparkSession, charts_dir, RANKED_SONGS_SCHEMA)
    chart_table.put(editions.filter("edition = 'live'"))
    changed_windows = materialize(
        changes.select("window_start_ms").distinct(), "changed-windows"
    )
    chart_table.put(
        editions.filter("edition = 'final'").join(changed_windows, "window_start_ms")
    )
    return changes
