"""Count tables that are updated incrementally instead of being recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playtally.config import HOURLY, ChartSpec
from playtally.functions.time import ARRIVAL_MS, floor_to, utc_date
from playtally.operators.charts import build_window_charts
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.leaderboard import peaks
from playtally.operators.windows import (
    COUNT_SCHEMA,
    LABEL_EXPR,
    RANGE,
    filter_countable_plays,
    merge_tallies,
    tally,
)
from playtally.sources.files import Folder
from playtally.sources.scratch import new_scratch_path, temporary_scratch
from playtally.sources.stores import BatchLog, VersionedTable

_WINDOW_COUNTS_SCHEMA = (
    "song_id STRING, first_window BIGINT, last_window BIGINT, play_count BIGINT"
)


class SlotCounts:
    """Play counts per song and time slot. A load rewrites only the affected date partitions."""

    _SCHEMA = """slot_start_ms BIGINT, song_id STRING, play_count BIGINT,
        label STRUCT<seq: BIGINT, song_name: STRING, artist: STRING>,
        first_load DATE, last_load DATE, slot_date DATE"""

    def __init__(
        self, spark: SparkSession, path: str, slot_ms: int = HOURLY.slide_ms
    ) -> None:
        self._table = VersionedTable(spark, path, self._SCHEMA, ["slot_date"])
        self._slot_ms = slot_ms

    def load(self, load_id: str, plays: DataFrame) -> None:
        """Add ``plays`` to the counts, unless ``load_id`` has already been applied."""
        self._apply(load_id, self._singles(plays))

    def load_by_day(self, plays: DataFrame) -> None:
        """Apply an archive as one load per arrival date, oldest first, scanning it only once."""
        spark = plays.sparkSession
        counts = _aggregate_slot_counts(self._singles(plays), "first_load AS load")
        with temporary_scratch(spark):
            staging_dir = Folder(spark, new_scratch_path(spark, "daily-counts"))
            counts.write.partitionBy("load").parquet(staging_dir.path)
            for name in (
                name for name in staging_dir.names() if name.startswith("load=")
            ):
                daily_counts = spark.read.schema(self._SCHEMA).parquet(
                    staging_dir / name
                )
                self._apply(name.removeprefix("load="), daily_counts)

    def _apply(self, load_id: str, counts: DataFrame) -> None:
        applied_ids = self._table.note().get("loads", [])
        if load_id not in applied_ids:
            self._table.accumulate(
                counts, _aggregate_slot_counts, loads=[*applied_ids, load_id]
            )

    def _singles(self, plays: DataFrame) -> DataFrame:
        slot_start = floor_to("ts_ms", self._slot_ms)
        return filter_countable_plays(plays).selectExpr(
            f"{slot_start} AS slot_start_ms",
            "song_id",
            "1L AS play_count",
            f"{LABEL_EXPR} AS label",
            f"{utc_date(ARRIVAL_MS)} AS first_load",
            f"{utc_date(ARRIVAL_MS)} AS last_load",
            f"{utc_date(slot_start)} AS slot_date",
        )

    def read(self) -> DataFrame:
        return self._table.read().selectExpr(
            "slot_start_ms",
            "song_id",
            "label.song_name",
            "label.artist",
            "play_count",
            "first_load",
            "last_load",
        )


def _aggregate_slot_counts(rows: DataFrame, *by: str) -> DataFrame:
    return aggregate(
        rows,
        ["song_id", "slot_start_ms", "slot_date", *by],
        "sum(play_count) AS play_count",
        "max(label) AS label",
        "min(first_load) AS first_load",
        "max(last_load) AS last_load",
    )


class SongPeaks:
    """Each song's peak window by play count. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, COUNT_SCHEMA)

    def merge(self, counts: DataFrame) -> None:
        """Insert new songs and update existing ones where ``counts`` contains a new peak."""
        self._table.accumulate(counts, peaks)

    def read(self) -> DataFrame:
        return self._table.read()


class RetractableCounts:
    """Stored counts that support retracting the plays of specific accounts.

    Accounts are first appended to a ledger, and the counts table records how many ledger batches
    have been applied. This ensures that no account is subtracted twice and that an interrupted
    retraction is completed by the next one.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: ChartSpec = HOURLY
    ) -> None:
        self._spec = spec
        self._counts = VersionedTable(spark, f"{path}/counts", _WINDOW_COUNTS_SCHEMA)
        self._ledger = BatchLog(spark, f"{path}/accounts", "user_id STRING")
        self._removed = BatchLog(spark, f"{path}/removed", _WINDOW_COUNTS_SCHEMA)

    def initialize(self, plays: DataFrame) -> None:
        """Store the counts of all plays, unless the table is already initialized."""
        if self._counts.newest() is None:
            self._counts.replace(merge_tallies(tally(plays, self._spec)), retractions=0)

    def retract(self, plays: DataFrame, accounts: DataFrame) -> None:
        """Subtract the plays of ``accounts``, given the originally counted ``plays``."""
        new_accounts = accounts.select("user_id").subtract(self._ledger.read())
        if not new_accounts.isEmpty():
            self._ledger.append(self._ledger.next_number(), new_accounts)
        for batch_id in range(
            self._counts.note()["retractions"], self._ledger.next_number()
        ):
            retracted_plays = lookup_join(
                filter_countable_plays(plays),
                self._ledger.read(batch_id),
                "user_id",
                "seq",
            )
            self._removed.append(
                batch_id, merge_tallies(tally(retracted_plays, self._spec))
            )
            negated = self._removed.read(batch_id).withColumn(
                "play_count", -col("play_count")
            )
            remaining = merge_tallies(self.counts().unionByName(negated)).filter(
                "play_count != 0"
            )
            self._counts.replace(remaining, retractions=batch_id + 1)

    def counts(self) -> DataFrame:
        """Return the counts that remain after retractions."""
        return self._counts.read()

    def charts(self) -> DataFrame:
        """Return the restated charts with each entry's retracted play count and original rank."""
        key_columns = ("song_id", *RANGE)
        counts = self.counts().selectExpr(
            *key_columns, "play_count", "play_count AS all_plays"
        )
        for batch_id in range(self._counts.note()["retractions"]):
            removed = self._removed.read(batch_id).withColumnRenamed(
                "play_count", "all_plays"
            )
            counts = counts.unionByName(removed.selectExpr("*", "0L AS play_count"))
        join_keys = ["window_start_ms", "song_id"]
        original_charts = build_window_charts(counts, self._spec, score="all_plays")
        return (
            build_window_charts(counts, self._spec)
            .join(
                original_charts.selectExpr(*join_keys, "rank AS old_rank"),
                join_keys,
                "left",
            )
            .selectExpr(
                "window_start_ms",
                "rank",
                "song_id",
                "play_count",
                "all_plays - play_count AS removed_plays",
                "old_rank",
            )
        )
