"""A stored song catalog that is updated from the labels on incoming plays."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.catalog import upsert_catalog_labels
from playtally.sources.schemas import SONGS_SCHEMA
from playtally.sources.stores import VersionedTable


class SongCatalog:
    """Songs with their latest labels and the ``action`` applied to each by the last merge."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, f"{SONGS_SCHEMA}, source_seq BIGINT, action STRING"
        )

    def initialize(self, songs: DataFrame) -> None:
        """Seed the catalog from ``songs``, unless it is already initialized."""
        if self._table.newest() is None:
            self._table.replace(
                songs.selectExpr(
                    "*", "bigint(NULL) AS source_seq", "'insert' AS action"
                )
            )

    def merge(self, plays: DataFrame) -> None:
        """Upsert newer labels and new songs from ``plays``. Songs are never deleted."""
        self._table.replace(upsert_catalog_labels(self._table.read(), plays))

    def read(self) -> DataFrame:
        return self._table.read()
