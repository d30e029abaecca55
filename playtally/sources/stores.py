"""Parquet outputs that stay consistent when a job is stopped, rerun or replayed.

Each write is staged in a hidden directory and committed by renaming it to a numbered one, so
readers never see a partial write. Like Spark's streaming checkpoints, this requires atomic renames
and a single writer.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.files import Folder

Reducer = Callable[[DataFrame], DataFrame]

_NOTE = "_note.json"
_MAX_EXTENSIONS = 16


class _NumberedWriteStore:
    """A directory of commits named ``<kind>=<id>``, each with optional JSON metadata."""

    _kind: str

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path).create()
        self._schema = StructType.fromDDL(schema)
        self._split_by = list(split_by)

    def numbers(self) -> list[int]:
        """Return the IDs of completed commits in ascending order."""
        name_parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(commit_id) for kind, _, commit_id in name_parts if kind == self._kind
        )

    def newest(self) -> int | None:
        return max(self.numbers(), default=None)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def has(self, commit_id: int) -> bool:
        return self._folder.exists(self._name(commit_id))

    def note(self, commit_id: int | None = None) -> dict[str, Any]:
        """Return the metadata of a commit (default: the latest), or an empty dict if missing."""
        commit_id = self.newest() if commit_id is None else commit_id
        metadata_path = f"{self._name(commit_id)}/{_NOTE}"
        return (
            self._folder.read_json(metadata_path)
            if self._folder.exists(metadata_path)
            else {}
        )

    def _name(self, commit_id: int | None) -> str:
        return f"{self._kind}={commit_id}"

    def _stage(self, df: DataFrame, staging_dir: str | None = None) -> str:
        """Append ``df`` to ``staging_dir`` (default: a new one) and return its relative path."""
        staging_dir = staging_dir or f"_staged/{uuid4().hex}"
        writer = df.selectExpr(*self._schema.names).write.mode("append")
        writer.parquet(self._folder / staging_dir, partitionBy=self._split_by or None)
        return staging_dir

    def _dates_of(self, df: DataFrame) -> list[str]:
        """Return the first partition column's distinct dates or hours, as in directory names."""
        dates = df.select(self._split_by[0]).dropna().distinct()
        return [
            date
            for (date,) in dates.selectExpr(f"string({self._split_by[0]})").collect()
        ]

    def _publish(
        self, staging_dir: str, commit_id: int, metadata: dict[str, Any]
    ) -> None:
        if metadata:
            self._folder.write_json(f"{staging_dir}/{_NOTE}", metadata)
        self._folder.rename(staging_dir, self._name(commit_id))

    def _read(self, names: Iterable[str]) -> DataFrame:
        paths = [self._folder / name for name in names]
        if not paths:
            null_row_expr = f"CAST(NULL AS {self._schema.simpleString()}) AS row"
            return (
                self._spark.range(0)
                .selectExpr(null_row_expr)
                .select("row.*")
                .filter("false")
            )
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).selectExpr(*self._schema.names)


class BatchLog(_NumberedWriteStore):
    """An append-only table with idempotent writes per batch ID, readable as plain Parquet."""

    _kind = "batch"

    def append(self, batch_id: int, df: DataFrame, **metadata: Any) -> None:
        """Append ``df`` as ``batch_id``, unless that batch is already committed."""
        if not self.has(batch_id):
            self._publish(self._stage(df), batch_id, metadata)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or the whole table if ``batch_id`` is omitted."""
        return self._read(["" if batch_id is None else self._name(batch_id)])

    def read_from(self, first: int) -> DataFrame:
        """Read batch ``first`` and all later batches."""
        return self._read(
            self._name(batch_id) for batch_id in self.numbers() if batch_id >= first
        )

    def hide(self, subdir: str, before: int) -> None:
        """Soft-delete a subpartition, such as ``status=old``, in batches older than ``before``.

        The files are kept, and their directory is renamed so that readers skip it.
        """
        for batch in (
            self._name(batch_id) for batch_id in self.numbers() if batch_id < before
        ):
            for path in (
                f"{batch}/{name}" for name in self._folder.names(batch) if "=" in name
            ):
                if self._folder.exists(f"{path}/{subdir}"):
                    self._folder.rename(
                        f"{path}/{subdir}", f"{path}/_{subdir.replace('=', '-')}"
                    )

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the dates present in ``df``. The log must be partitioned by date."""
        date_literals = ", ".join(
            ["NULL", *(f"DATE'{date}'" for date in self._dates_of(df))]
        )
        return self.read().filter(f"{self._split_by[0]} IN ({date_literals})")


class VersionedTable(_NumberedWriteStore):
    """A table that commits each change as a new version while the previous one stays readable.

    If partitioned, the first ``split_by`` column must be a date or an hour. A change then rewrites
    only the affected partitions, and the version's metadata points to earlier versions for the
    rest. Versions written by this instance are deleted once neither of the two latest versions
    references them; versions from earlier runs are never deleted.
    """

    _kind = "version"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, split_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path, schema, split_by)
        self._own_versions: set[str] = set()

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing has been written."""
        return self._read(self._parts())

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in ``df``, without listing files in the others."""
        return self._read(self._touched_by(df)[0])

    def replace(
        self, df: DataFrame, version: int | None = None, **metadata: Any
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self._add_version(self._stage(df), [], version, metadata)

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same ``key``. Evaluates ``df`` once."""
        staging_dir = self._stage(df)
        updates = self._spark.read.schema(self._schema).parquet(
            self._folder / staging_dir
        )
        affected, unchanged = self._touched_by(updates)
        if affected:
            update_keys = updates.select(*key).distinct()
            self._stage(
                self._read(affected).join(update_keys, list(key), "left_anti"),
                staging_dir,
            )
        self._add_version(staging_dir, unchanged, None, {})

    def accumulate(
        self,
        df: DataFrame,
        reducer: Reducer,
        version: int | None = None,
        **metadata: Any,
    ) -> None:
        """Union ``df`` with the affected partitions, apply ``reducer`` and commit the result."""
        affected, unchanged = self._touched_by(df)
        df = df.selectExpr(*self._schema.names)
        if affected:
            df = df.unionByName(self._read(affected))
        self._add_version(self._stage(reducer(df)), unchanged, version, metadata)

    def extend(
        self,
        df: DataFrame,
        reducer: Reducer,
        version: int | None = None,
        **metadata: Any,
    ) -> None:
        """Like :meth:`accumulate`, but only compact existing rows periodically.

        Most calls just append ``reducer(df)``, so readers must apply the final reduction.
        """
        paths = self._parts()
        dir_counts = Counter(path.partition("/")[2] for path in paths)
        unchanged = [
            path
            for path in paths
            if dir_counts[path.partition("/")[2]] < _MAX_EXTENSIONS
        ]
        if to_compact := sorted(set(paths) - set(unchanged)):
            df = df.selectExpr(*self._schema.names).unionByName(self._read(to_compact))
        self._add_version(self._stage(reducer(df)), unchanged, version, metadata)

    def _parts(self) -> list[str]:
        """Return the latest version's data paths, such as ``version=3/day=2025-03-04``."""
        return self.note().get("parts", [])

    def _touched_by(self, df: DataFrame) -> tuple[list[str], list[str]]:
        """Split the current data paths into those affected by ``df`` and the rest."""
        paths = self._parts()
        if not paths or not self._split_by:
            return paths, []
        dates = set(self._dates_of(df))
        affected = {path for path in paths if path.rpartition("=")[2] in dates}
        return sorted(affected), sorted(set(paths) - affected)

    def _add_version(
        self,
        staging_dir: str,
        unchanged: list[str],
        version: int | None,
        metadata: dict[str, Any],
    ) -> None:
        version = self.next_number() if version is None else version
        previous_paths = self._parts()
        added = (
            [n for n in self._folder.names(staging_dir) if "=" in n]
            if self._split_by
            else [""]
        )
        paths = [*unchanged, *(f"{self._name(version)}/{name}" for name in added)]
        self._publish(staging_dir, version, {**metadata, "parts": paths})

        referenced_versions = {
            path.partition("/")[0] for path in (*previous_paths, *paths)
        }
        for expired_version in self._own_versions - referenced_versions:
            self._folder.remove(expired_version)
        self._own_versions = self._own_versions & referenced_versions | {
            self._name(version)
        }


def publish_snapshot(
    df: DataFrame, folder: Folder, name: str, *split_by: str
) -> DataFrame:
    """Overwrite the plain Parquet table ``name`` with ``df`` and return the new table.

    The previous snapshot is archived in ``_superseded``. The table is briefly missing between the
    two renames, but is never partially written.
    """
    staging_dir = f"_staged/{uuid4().hex}"
    df.write.parquet(folder / staging_dir, partitionBy=list(split_by) or None)
    if folder.exists(name):
        versions = (
            Folder(df.sparkSession, folder / f"_superseded/{name}").create().names()
        )
        folder.rename(
            name, f"_superseded/{name}/{max(map(int, versions), default=0) + 1}"
        )
    folder.rename(staging_dir, name)
    return df.sparkSession.read.schema(df.schema).parquet(folder / name)
