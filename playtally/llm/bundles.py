"""Batched lookups of 64-bit keys, for cases where one row per key would exceed the word count.

Documents are partitioned into *blocks* and processed in *runs* of bounded size. Each run sends its
distinct keys to their *shards* as packed arrays, called *bundles*. Responses preserve the request
order, so they do not need to include the keys.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtally.llm.arrays import to_binary_array, sizes_to_offsets, mix64
from playtally.sources.scratch import materialize

REQUEST_SCHEMA = "block INT, run INT, shard INT, keys BINARY"
RESPONSE_SCHEMA = "block INT, run INT, shard INT, reply BINARY"


class Dealing:
    """A partitioning of items: ``order`` sorts them by ``shard``, and ``bounds`` holds shard offsets."""

    def __init__(self, shard: np.ndarray) -> None:
        shard = shard.astype(np.min_scalar_type(shard.max(initial=0)))
        self.order = np.argsort(shard, kind="stable")
        self.bounds = sizes_to_offsets(np.bincount(shard))

    @classmethod
    def by_hash(cls, keys: np.ndarray, num_shards: int) -> "Dealing":
        return cls((mix64(keys) >> 32) * num_shards >> 32)

    def bundles(self, **columns: np.ndarray) -> pa.RecordBatch:
        """Return one row per non-empty ``shard``, with its values of each column packed as binary."""
        shard = np.arange(len(self.bounds) - 1, dtype=np.int32)
        packed = {
            name: to_binary_array(values[self.order], self.bounds)
            for name, values in columns.items()
        }
        return pa.record_batch({"shard": shard, **packed}).filter(
            np.diff(self.bounds) > 0
        )

    def restored(self, values: np.ndarray) -> np.ndarray:
        """Restore ``values`` from shard order to the original item order."""
        reordered = np.empty_like(values)
        reordered[self.order] = values
        return reordered


def unpack_bundles(bundles: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(b"".join(bundle.as_buffer() for bundle in bundles), dtype)


def with_run_keys(rows: pa.Table, block_id: int, run_id: int) -> pa.Table:
    """Prepend constant ``block`` and ``run`` columns to ``rows``."""
    for name, value in (("run", run_id), ("block", block_id)):
        rows = rows.add_column(
            0, name, pa.repeat(pa.scalar(value, pa.int32()), len(rows))
        )
    return rows


def replies(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Pack ``values``, one per unpacked key in ``requests``, into one response row per request."""
    offsets = sizes_to_offsets(pc.binary_length(requests["keys"]).to_numpy() // 8)
    request_ids = requests.select(["block", "run", "shard"])
    return request_ids.append_column("reply", to_binary_array(values, offsets))


def join_responses(
    rows: DataFrame,
    responses: DataFrame,
    num_blocks: int,
    process_run: Callable[[pa.Table, pa.ChunkedArray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``process_run`` to each run's ``rows`` and its responses, which are sorted by shard."""

    def process_group(group: pa.Table) -> pa.Table:
        run_responses = group.select(["shard", "reply"]).drop_null().sort_by("shard")
        results = process_run(
            group.filter(group["reply"].is_null()), run_responses["reply"]
        )
        pa.default_memory_pool().release_unused()
        return results

    # Materialise the responses to free the request shuffle before the row shuffle is written.
    combined = rows.unionByName(
        materialize(responses, "replies"), allowMissingColumns=True
    )
    runs = combined.repartitionById(num_blocks, "block").groupBy("block", "run")
    return runs.applyInArrow(process_group, schema)
