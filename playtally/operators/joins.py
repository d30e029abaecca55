"""Size estimation, key salting and skew-aware lookup joins."""

from collections.abc import Sequence
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from playtally.operators.grouping import aggregate
from playtally.session import (
    HOT_KEY_ROWS,
    TASK_INPUT_BYTES,
    get_shuffle_partitions,
    get_tuning_setting,
)

_SAMPLES_PER_HOT_KEY = 20
_MAX_SALTS = 4096
_SALTS_PER_TASK = 4
_MAX_TASKS = 100_000
# A task that only aggregates rows can handle several times the input of one that explodes them.
_SHARES_PER_AGGREGATION_TASK = 4


def _estimate_plan_bytes(plan: JavaObject) -> int:
    return int(str(plan.stats().sizeInBytes()))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the files or other sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_plan_bytes(sources.apply(index)) for index in range(sources.size())
    )


def estimate_input_bytes_or_zero(df: DataFrame) -> int:
    """Like :func:`estimate_input_bytes`, but return 0 if the size of any source is unknown."""
    default_size_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    size_bytes = estimate_input_bytes(df)
    return size_bytes if size_bytes < default_size_bytes else 0


def repartition_by_input_size(
    df: DataFrame, *partition_cols: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` by key, scaling the partition count with its input size or ``source``'s.

    Spark sizes partitions by compressed bytes and caps their number at the session's shuffle
    partition count. Neither suits rows that fan out after the shuffle. Small inputs use Spark's
    default sizing.
    """
    num_partitions = _estimate_partition_count(source or df)
    return (
        df.repartition(num_partitions, *partition_cols)
        if num_partitions
        else df.repartition(*partition_cols)
    )


def aggregate_high_cardinality(
    df: DataFrame,
    partition_cols: Sequence[str],
    subgroup_cols: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Aggregate by ``partition_cols`` and ``subgroup_cols``, in two stages for large inputs.

    Use this when there are nearly as many groups as rows, which a plain aggregate would hold in a
    few tasks. Large inputs end up partitioned by ``partition_cols``, as with
    :func:`repartition_by_input_size`. ``agg_exprs`` must be able to re-aggregate their own output,
    as ``sum`` and ``max`` can.
    """
    keys = [*partition_cols, *subgroup_cols]
    num_partitions = _estimate_partition_count(df)
    if not num_partitions:
        return aggregate(df, keys, *agg_exprs)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Pre-aggregate each input split separately so that no task receives all rows of a hot key.
    with_split_id = df.withColumn("split", spark_partition_id())
    repartitioned = with_split_id.repartition(
        max(num_partitions // _SHARES_PER_AGGREGATION_TASK, num_cores), *keys, "split"
    )
    return aggregate(
        repartition_by_input_size(
            aggregate(repartitioned, [*keys, "split"], *agg_exprs), *partition_cols
        ),
        keys,
        *agg_exprs,
    )


def _estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count from input size; return None unless it exceeds the core count."""
    spark = df.sparkSession
    num_partitions = estimate_input_bytes_or_zero(df) // get_tuning_setting(
        spark, TASK_INPUT_BYTES
    )
    return (
        min(num_partitions, _MAX_TASKS)
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


class HotKeys:
    """Detect and salt values of ``key`` with more than half an average shuffle partition's rows.

    Hot keys are estimated lazily from a sample. Missing one affects performance, not correctness.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self._rows, self._key = df, key
        self._tasks = get_shuffle_partitions(df.sparkSession)
        self._salts = min(_SALTS_PER_TASK * self._tasks, _MAX_SALTS)

    @cached_property
    def matches(self) -> Column:
        """A boolean column that is true for rows with a hot key."""
        fraction = min(
            1.0,
            _SAMPLES_PER_HOT_KEY
            / get_tuning_setting(self._rows.sparkSession, HOT_KEY_ROWS),
        )
        sample = self._rows.select(self._key).dropna().sample(fraction, seed=1)
        sorted_counts = sample.rollup(self._key).count().orderBy(desc("count"))
        # The rollup total sorts first, and at most two keys per partition can reach the threshold.
        key_counts = dict(sorted_counts.take(1 + 2 * self._tasks))
        threshold = max(
            key_counts.pop(None, 0) / (2 * self._tasks), _SAMPLES_PER_HOT_KEY
        )
        return col(self._key).isin(
            [key for key, count in key_counts.items() if count >= threshold]
        )

    def spread(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Add a ``salt`` column that distributes hot and null keys; all other keys get 0.

        The salt is a hash of ``salt_by``, which must vary within a key. Unlike a random salt, it
        is deterministic, so a recomputed task sends each row to the same partition.
        """
        salt = expr(f"pmod(hash({salt_by}), {self._salts})")
        needs_salt = self.matches | isnull(self._key)
        return df.withColumn("salt", when(needs_salt, salt).otherwise(0))

    def copy(self, df: DataFrame) -> DataFrame:
        """Add a ``salt`` column, replicating hot-key rows once per salt value."""
        max_salt = when(self.matches, self._salts - 1).otherwise(0)
        return df.withColumn("salt", explode(sequence(lit(0), max_salt)))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one or a few rows per ``key``.

    ``lookup_df`` is broadcast if it fits within the broadcast threshold. Otherwise, hot keys in
    ``df`` are salted using ``salt_by``, and only the lookup rows for those keys are replicated.
    Pass ``hot`` to reuse the detected hot keys across joins.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    hot = hot or HotKeys(df, key)
    return (
        hot.spread(df, salt_by)
        .join(hot.copy(lookup_df), [key, "salt"], how)
        .drop("salt")
    )
