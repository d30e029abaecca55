"""Replay a stored table as a streaming source, one batch at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.sources.files import Folder
from playtally.sources.scratch import new_scratch_path
from playtally.sources.tables import stream_files


class TableReplay:
    """Replay a table's rows unchanged, partitioned into batches by an integer SQL expression.

    All files in a batch are moved into ``inbox`` atomically, so a streaming micro-batch never
    reads a partially published batch.
    """

    def __init__(
        self, df: DataFrame, batch_id_expr: str, columns: Sequence[str] = ("*",)
    ) -> None:
        self._spark = df.sparkSession
        self._schema = df.select(*columns).schema.toDDL()
        self._folder = Folder(self._spark, new_scratch_path(self._spark, "replay"))
        self.inbox = Folder(self._spark, self._folder / "inbox").create().path
        batched_df = df.selectExpr(*columns, f"{batch_id_expr} AS delivery")
        batched_df.write.partitionBy("delivery").parquet(self._folder / "waiting")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads batches as they are published."""
        return stream_files(self._spark, self.inbox, self._schema)

    def waiting(self) -> list[int]:
        """Return the IDs of pending, non-empty batches in ascending order."""
        batch_ids = (name.partition("=")[2] for name in self._folder.names("waiting"))
        return sorted(int(batch_id) for batch_id in batch_ids if batch_id)

    def deliver(self, batch_id: int) -> None:
        """Publish a batch to ``inbox``. No-op if the batch is empty or already published."""
        if batch_id in self.waiting():
            self._folder.rename(f"waiting/delivery={batch_id}", f"inbox/{batch_id}")
