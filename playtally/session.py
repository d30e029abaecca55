"""Spark session helpers.

The library works with any classic session, and all of these settings are optional. Spark Connect
is not supported, because file system access and plan size estimates go through the session's JVM.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partial counts explode into windows after the shuffle, so even small partitions are expensive.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Micro-batches and iterative jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library-specific tuning settings. They affect execution only, never results.
HOT_KEY_ROWS = "spark.playtally.hotKeyRows"
TASK_INPUT_BYTES = "spark.playtally.taskInputBytes"

_TUNING_DEFAULTS = {
    # A single task can easily handle a key below this row count, regardless of skew.
    HOT_KEY_ROWS: 20_000,
    # Parquet input grows to tens of times its on-disk size when a task expands and sorts the rows.
    TASK_INPUT_BYTES: 3 * 1024 * 1024,
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_tuning_setting(spark: SparkSession, key: str) -> int:
    """Return a library tuning setting from the session config, or its default if unset."""
    return int(spark.conf.get(key, str(_TUNING_DEFAULTS[key])))


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
