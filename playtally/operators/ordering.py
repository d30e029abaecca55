"""Next-row lookups and running aggregates over sequences that are too large for one task.

A window function sends a whole group to one task. These operators instead range-partition the rows
into chunks of similar size, splitting hot keys as needed, and pass each chunk the small amount of
state it needs from the other chunks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, from_json, get, lit
from pyspark.sql.types import ArrayType, StructType

from playtally.operators.grouping import aggregate, build_window_spec
from playtally.session import get_shuffle_partitions

_CHUNKS_PER_TASK = 8
_MAX_CHUNKS = 65_536
_SAMPLES_PER_CHUNK = 16


class RangeChunker:
    """Range-partition ``df`` into numbered chunks by the ``order`` columns.

    Columns must be strings or integers, and ``order`` must be a unique key. The split points come
    from a sample of bounded size; they affect load balancing but never the results. ``count``
    optionally derives the number of chunks from the row count.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        count: Callable[[int], int] | None = None,
    ) -> None:
        self._order = list(order)
        self._rows = df.selectExpr(
            *order, *(name for name in df.columns if name not in order)
        )
        row_count = df.count()
        target_chunks = (
            count(row_count)
            if count
            else _CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        )
        self._starts = self._split_points(
            row_count, min(target_chunks, row_count, _MAX_CHUNKS)
        )
        self.last = len(self._starts)

    def _split_points(self, row_count: int, target_chunks: int) -> list[str]:
        """Return the first row of each chunk after chunk 0, as JSON. Empty for a single chunk."""
        if target_chunks <= 1:
            return []
        sample = self._rows.sample(
            min(1.0, target_chunks * _SAMPLES_PER_CHUNK / row_count), seed=1
        )
        stride_predicate = (
            f"(item, i) -> i > 0 AND pmod(i, ceil(size(sorted) / {target_chunks})) = 0"
        )
        split_points = sample.selectExpr(
            "sort_array(collect_list(struct(*))) AS sorted"
        ).selectExpr(
            f"transform(filter(sorted, {stride_predicate}), item -> to_json(item))"
        )
        return split_points.first()[0]

    def _constant(self, split_points: Sequence[str], columns: Sequence[str]) -> Column:
        schema = ArrayType(StructType([self._rows.schema[name] for name in columns]))
        return from_json(lit(f"[{','.join(split_points)}]"), schema)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``chunk``, from 0 to ``last``, to any DataFrame that has the order columns.

        Uses a binary search, unrolled for Spark codegen. Each step resolves one bit of ``chunk``.
        """
        next_bit_expr = (
            f"if(get(probes, chunk) <= struct({', '.join(self._order)}), 1, 0)"
        )
        df = df.selectExpr("*", "0 AS chunk")
        for bit in reversed(range(self.last.bit_length())):
            probes = self._constant(
                self._starts[2**bit - 1 :: 2 ** (bit + 1)], self._order
            )
            df = df.withColumn("probes", probes).selectExpr(
                "* EXCEPT (chunk, probes)", f"2 * chunk + {next_bit_expr} AS chunk"
            )
        # The explode blocks predicate pushdown on ``chunk``, which would inline every search step.
        return df.selectExpr("* EXCEPT (chunk)", "explode(array(chunk)) AS chunk")

    def with_next(self, by: Sequence[str] = ()) -> DataFrame:
        """Return the rows with ``chunk`` and ``next``, the following row in the group or null.

        The grouping columns, ``by``, must be a prefix of the order columns.
        """
        columns = self._rows.columns
        df = self.assign(self._rows).repartition(*by, "chunk")
        df = df.selectExpr("*", f"struct({', '.join(columns)}) AS this")
        chunk_window_spec = build_window_spec(
            [*by, "chunk"], ", ".join(self._order[len(by) :])
        )
        same_group_condition = " AND ".join(
            ["true", *(f"across.{key} = {key}" for key in by)]
        )
        return (
            df.selectExpr("*", f"lead(this) OVER ({chunk_window_spec}) AS within")
            .withColumn("across", get(self._constant(self._starts, columns), "chunk"))
            .selectExpr(
                *columns,
                "chunk",
                f"coalesce(within, if({same_group_condition}, across, NULL)) next",
            )
        )


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    function: str,
    value: str,
    order: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the ``sum``, ``min`` or ``max`` of ``value`` over the preceding rows of each group.

    ``df`` must have a ``chunk`` column of bounded cardinality that is non-decreasing in ``order``.
    A chunk only receives aggregates for groups that started before it, so the broadcast has about
    one row per chunk. The first row of a group gets 0 for a sum and null otherwise.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    chunk_totals = aggregate(df, ["chunk", *by], f"{function}({value}) AS total")
    preceding_totals = chunk_totals.selectExpr(
        "chunk",
        *by,
        f"{function}(total) OVER ({build_window_spec(by, 'chunk')} {preceding_frame}) AS carried",
    ).filter("carried IS NOT NULL")
    within_chunk_expr = f"{function}({value}) OVER ({build_window_spec([*by, 'chunk'], order)} {preceding_frame}) AS within"
    combined_expr = {
        "sum": "coalesce(carried, 0) + coalesce(within, 0)",
        "min": "least(carried, within)",
        "max": "greatest(carried, within)",
    }[function]
    return (
        df.selectExpr("*", within_chunk_expr)
        .join(broadcast(preceding_totals), ["chunk", *by], "left")
        .selectExpr(*df.columns, f"{combined_expr} AS {name}")
    )
