"""Grouping and ranking helpers that take keys and aggregates as SQL expression strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playtally.session import get_shuffle_partitions

CHART_ORDER = "play_count DESC, song_id"


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group and aggregate using SQL expressions, which accept ``AS`` aliases as in ``selectExpr``."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, agg_exprs))


def top_k(
    df: DataFrame, k: int, partition_by: Sequence[str] = (), order: str = CHART_ORDER
) -> DataFrame:
    """Return the first ``k`` rows of each group under a total ``order``, with a 1-based ``rank``.

    Spark's window group limit keeps ``k`` rows per group before the shuffle, so no task receives
    all of a large group. Without groups, only the final ``k`` rows are ranked. Spark skips this
    optimization above a configured ``k``, so salted groups are then used to pre-filter the rows.
    """
    if k >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = f"pmod(xxhash64({', '.join(df.columns)}), {get_shuffle_partitions(df.sparkSession)})"
        df = _rank_and_limit(df, k, [*partition_by, salt], order).drop("rank")
    return _rank_and_limit(df, k, partition_by, order).withColumn(
        "rank", expr("bigint(rank)")
    )


def _rank_and_limit(
    df: DataFrame, k: int, partition_by: Sequence[str], order: str
) -> DataFrame:
    ranked = df.selectExpr(
        "*", f"row_number() OVER ({build_window_spec(partition_by, order)}) AS rank"
    )
    return ranked.filter(f"rank <= {k}")


def build_window_spec(partition_by: Sequence[str], order: str) -> str:
    """Build the SQL window specification for an ``OVER (...)`` clause."""
    return (
        f"PARTITION BY {', '.join(partition_by)} ORDER BY {order}"
        if partition_by
        else f"ORDER BY {order}"
    )
