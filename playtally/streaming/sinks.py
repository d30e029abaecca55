"""Sinks that publish streaming charts as structured data and as text reports."""

from typing import TextIO
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.charts import (
    ENTRY_COLUMNS,
    nest_chart_entries,
    explode_chart_entries,
    with_report,
)
from playtally.sources.files import Folder
from playtally.sources.schemas import CHART_SCHEMA, CHART_ENTRY_FIELDS
from playtally.sources.stores import BatchLog

_PRINT_ORDER = ("window_start_ms", "turn")
_FETCH_BYTES = 16 * 1024 * 1024
_FILE_BYTES = 256 * 1024 * 1024
_PRINTS_PER_PAGE = 1000


class ChartSink:
    """Stores one record per window with its top songs, text report and run number.

    ``extra`` lists additional count fields to include in each chart entry.
    """

    def __init__(
        self, spark: SparkSession, path: str, extra: tuple[str, ...] = ()
    ) -> None:
        self._entry = (*ENTRY_COLUMNS, *extra)
        entry_fields = ", ".join(
            [CHART_ENTRY_FIELDS, *(f"{name}: BIGINT" for name in extra)]
        )
        schema = f"""window_start_ms BIGINT, window_end_ms BIGINT,
            top_songs ARRAY<STRUCT<{entry_fields}>>, report STRING, run_no BIGINT"""
        self._log = BatchLog(spark, path, schema)

    def append(self, batch_id: int, chart_rows: DataFrame, run_no: int) -> None:
        records = with_report(nest_chart_entries(chart_rows, self._entry))
        self._log.append(batch_id, records.selectExpr("*", f"{run_no}L AS run_no"))

    def rows(self) -> DataFrame:
        """Return one row per chart and rank."""
        return explode_chart_entries(self._log.read().drop("report"))

    def reports(self) -> DataFrame:
        """Return the text report for each chart."""
        return self._log.read().select("window_start_ms", "window_end_ms", "report")

    def printout(self, batch_id: int) -> DataFrame:
        """Return a batch's reports with ``turn`` (order in window) and ``prints`` (repeat count)."""
        return self._log.read(batch_id).selectExpr("*", "0L AS turn", "1L AS prints")


class RevisionSink:
    """Stores consecutively repeated leaderboards once, with the repeat count in ``prints``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{CHART_SCHEMA}, first_closing BIGINT, song_id STRING, prints BIGINT, report STRING"
        self._log = BatchLog(spark, path, schema)

    def append(self, batch_id: int, revisions: DataFrame) -> None:
        self._log.append(batch_id, with_report(revisions))

    def rows(self) -> DataFrame:
        return self._log.read()

    def printout(self, batch_id: int) -> DataFrame:
        """Like :meth:`ChartSink.printout`, but with one print per song in the closed window."""
        return self._log.read(batch_id).withColumnRenamed("first_closing", "turn")


def _partition_in_print_order(
    reports: DataFrame, size_expr: str, target_bytes: int
) -> DataFrame:
    """Return ``report, prints`` in print order, in partitions of roughly ``target_bytes``."""
    num_partitions = (
        reports.selectExpr(f"sum({size_expr})").first()[0] or 0
    ) // target_bytes + 1
    partitioned = reports.repartitionByRange(num_partitions, *_PRINT_ORDER)
    return partitioned.sortWithinPartitions(*_PRINT_ORDER).select("report", "prints")


def print_reports(reports: DataFrame, out: TextIO) -> None:
    """Write reports to ``out``. The driver fetches each once, in partitions of bounded size."""
    sorted_reports = _partition_in_print_order(
        reports, "octet_length(report)", _FETCH_BYTES
    )
    for report, repeat_count in sorted_reports.toLocalIterator():
        for _ in range(repeat_count):
            print(report, file=out)
        out.flush()


def write_reports(reports: DataFrame, folder: Folder, batch_id: int) -> None:
    """Idempotently write a micro-batch's reports from the executors to files in print order."""
    batch_dir = f"batch={batch_id}"
    staging_dir = f"_staged/{uuid4().hex}"
    if folder.exists(batch_dir):
        return
    pages = reports.selectExpr(
        "*", f"explode(sequence(0L, prints - 1, {_PRINTS_PER_PAGE}L)) page"
    )
    pages = pages.selectExpr(
        "window_start_ms",
        "struct(turn, page) AS turn",
        "report",
        f"least(prints - page, {_PRINTS_PER_PAGE}) AS prints",
    )
    sorted_pages = _partition_in_print_order(
        pages, "octet_length(report) * prints", _FILE_BYTES
    )
    exploded = sorted_pages.selectExpr(
        "report", "explode(sequence(1L, prints))"
    ).select("report")
    exploded.write.text(folder / staging_dir)
    folder.rename(staging_dir, batch_dir)
