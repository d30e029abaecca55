"""Scratch storage that is shared by all executors and survives executor loss."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from tempfile import TemporaryDirectory
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from playtally.session import is_local_mode, overridden
from playtally.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_applications_with_library: set[str] = set()


@cache
def _get_local_root() -> TemporaryDirectory:
    """Return a per-process temporary directory that is deleted on exit."""
    return TemporaryDirectory(prefix="playtally-", ignore_cleanup_errors=True)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_root().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_scope.get() or _get_shared_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Scope scratch paths to a new directory that is deleted when the context exits.

    Lazy results created inside the context must not be read after it exits. Use it for work that
    ends in a write, such as a micro-batch, so long-running jobs do not fill the shared directory.
    """
    root = Folder(spark, _get_shared_root(spark))
    name = f"temporary-{uuid4().hex}"
    token = _scope.set(root / name)
    try:
        yield
    finally:
        _scope.reset(token)
        root.remove(name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This computes the result once for multiple consumers and truncates its lineage in a way that
    survives executor loss. It also gives the planner accurate size statistics and lets Spark
    clean up the upstream shuffle files immediately.
    """
    return materialize_at(df, new_scratch_path(df.sparkSession, prefix))


def materialize_at(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`materialize`, but at a new ``path`` that may outlive the scratch scope."""
    spark = df.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_library:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    root = Folder(spark, _get_shared_root(spark))
    name = f"library-{uuid4().hex}.zip"
    root.write_bytes(name, buffer.getvalue())
    sc.addPyFile(root / name)
    _applications_with_library.add(sc.applicationId)
