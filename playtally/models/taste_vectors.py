"""Listener embeddings in which listeners who play similar songs are close together.

Runs power iteration (Lin and Cohen, "Power Iteration Clustering", 2010) from several pseudo-random
initializations at once: each song takes the mean of its listeners' vectors, then each listener the
sum of their songs' vectors. Vectors converge much faster within a community than across
communities. Each step is one pass over the user-song pairs, with no pairwise listener comparisons.

The pairs are partitioned into blocks once by listener and once by song. After that only partial
sums are shuffled, one per block for each adjacent song or listener. Pairs and sums are serialized
as compressed *bundles*, which are far smaller than rows and minimize Spark's sorting and spilling.

The more blocks there are, the fewer terms each partial sum has. When many sums share the same few
vectors, such as those of popular songs, a bundle stores each vector once and encodes the sums as
*references* to them.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from playtally.operators.grouping import aggregate
from playtally.operators.joins import HotKeys
from playtally.sources.scratch import materialize, ship_library

AXES = tuple(f"x{axis}" for axis in range(16))

# Computes vectors (one row per axis) from their sums and term counts.
_ScaleFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SMOOTHING_STEPS = 3
_PAIRS_PER_BLOCK = 3_000_000
_MIN_BLOCKS = 12
_MIN_NORM = 1e-12

_BUNDLE_SCHEMA = "block INT, payload BINARY"
_TARGET_BATCH_BYTES = 32 * 1024 * 1024
# Split floats into one column per byte, since the exponent byte compresses well.
_BYTE_FIELDS = [f"byte{i}" for i in range(4)]
_ALL_BLOCKS = -1
# Size of a reference as a fraction of the size of a vector.
_REFERENCE_COST = 0.04
_CHOOSING_STEPS = 3


def taste_vectors(pairs: DataFrame) -> DataFrame:
    """Return ``user_id``, ``song_count`` and a unit vector in ``AXES`` for each listener.

    ``pairs`` must be deduplicated and materialized.
    """
    ship_library(pairs.sparkSession)
    blocks = max(ceil(pairs.count() / _PAIRS_PER_BLOCK), _MIN_BLOCKS)
    listeners = _VertexSet(pairs, "user_id", blocks)
    songs = _VertexSet(pairs, "song_id", blocks)
    to_songs = _EdgeBlocks(pairs, listeners, songs)
    to_listeners = _EdgeBlocks(pairs, songs, listeners)
    init_exprs = [f"xxhash64({i}, user_id) / power(2, 63)" for i in range(len(AXES))]
    sums = to_listeners.carry(to_listeners.own_sums(init_exprs), _mean)
    for _ in range(_SMOOTHING_STEPS - 1):
        sums = to_listeners.carry(to_songs.carry(sums, _l2_normalize), _mean)

    def finalize_vectors(group_key: tuple, sum_bundles: pa.Table) -> pa.Table:
        keys, totals, terms = _merge_partial_sums(sum_bundles)
        unit_vectors = _l2_normalize(totals, terms).astype(np.float32)
        columns = [pa.repeat(group_key[0], len(keys)), keys, terms, *unit_vectors]
        return pa.table(columns, ["block", "user_id", "song_count", *AXES])

    schema = f"block INT, {listeners.field}, song_count BIGINT, {' FLOAT, '.join(AXES)} FLOAT"
    vectors = sums.groupBy("block").applyInArrow(finalize_vectors, schema)
    deduplicated_df = vectors.filter(col("block") == listeners.home).drop("block")
    return materialize(deduplicated_df, "taste-vectors")


class _VertexSet:
    """Listener or song vertices. Each hashes to a ``home`` block, but hot keys span all blocks."""

    def __init__(self, pairs: DataFrame, key: str, blocks: int) -> None:
        self.key = key
        self.blocks = blocks
        self.field = pairs.select(key).schema.toDDL()
        self.home = pmod(F.hash(key), lit(blocks))
        self._hot = HotKeys(pairs, key).matches

    def block(self, hot_key_block: Column | int = _ALL_BLOCKS) -> Column:
        return when(self._hot, hot_key_block).otherwise(self.home)


class _EdgeBlocks:
    """Edges partitioned by ``source``, each tagged with the block receiving its target's sums."""

    def __init__(
        self, pairs: DataFrame, source: _VertexSet, target: _VertexSet
    ) -> None:
        self._source = source
        self._target = target
        self._blocks = source.blocks
        source_block = source.block(target.home).alias("block")
        target_block = target.block().alias("onward")
        edges = pairs.select(source.key, target.key, source_block, target_block)
        self._pairs = self._dealt(
            edges.mapInArrow(partial(_pack_pairs, self._blocks), _BUNDLE_SCHEMA)
        )

    def _dealt(self, bundles: DataFrame) -> DataFrame:
        return bundles.repartitionById(self._blocks, "block")

    def own_sums(self, axis_exprs: list[str]) -> DataFrame:
        """Sum ``axis_exprs`` over each source vertex's edges and return bundled partial sums."""
        source, target = self._source, self._target
        unpack = partial(_unpack_pairs, [source.key, target.key])
        pairs = self._pairs.mapInArrow(unpack, f"{source.field}, {target.field}")
        total_expr = (
            f"array({', '.join(f'float(sum({expr}))' for expr in axis_exprs)}) AS total"
        )
        sums = aggregate(pairs, [source.key], "count(*) AS terms", total_expr)
        sums = sums.withColumn("block", source.block()).withColumnRenamed(
            source.key, "key"
        )
        return self._dealt(
            sums.mapInArrow(partial(_pack_sums, self._blocks), _BUNDLE_SCHEMA)
        )

    def carry(self, sums: DataFrame, scale: _ScaleFn) -> DataFrame:
        """Propagate bundled partial sums from source vertices to target vertices."""
        source = self._source.key
        target = self._target.key
        blocks = self._blocks

        def propagate_block(pair_bundles: pa.Table, sum_bundles: pa.Table) -> pa.Table:
            source_keys, totals, terms = _merge_partial_sums(sum_bundles)
            vectors = scale(totals, terms).astype(np.float32, order="C")
            pairs = pa.concat_tables(_unpack_bundles(pair_bundles))
            source_idx = (
                pc.index_in(pairs[source], source_keys).to_numpy().astype(np.intp)
            )
            target_keys, target_idx = _dictionary_encode(pairs[target])
            target_blocks = np.empty(len(target_keys), np.int32)
            target_blocks[target_idx] = pairs["onward"].to_numpy()
            del pairs, totals
            pa.default_memory_pool().release_unused()
            shared = _Shared.among(vectors.T, source_idx, target_idx, target_blocks)
            target_sums = np.empty((len(AXES), len(target_keys)), np.float32)
            for axis, values in enumerate(vectors):
                target_sums[axis] = np.bincount(target_idx, values[source_idx])
            build_batch = partial(
                shared.sum_rows, target_keys, np.bincount(target_idx), target_sums.T
            )
            return pa.table(_pack_bundles(build_batch, target_blocks, blocks))

        # Re-alias the columns to avoid self-join ambiguity, as the sums derive from the same pairs.
        pairs, partial_sums = (
            df.toDF(*df.columns).groupBy("block") for df in (self._pairs, sums)
        )
        return self._dealt(
            pairs.cogroup(partial_sums).applyInArrow(propagate_block, _BUNDLE_SCHEMA)
        )


class _Shared(NamedTuple):
    """Encoding of partial sums as references to shared vectors.

    ``referring`` flags the sums encoded this way, and ``places`` lists the indices of each such
    sum's terms in ``vectors``.
    """

    vectors: np.ndarray
    referring: np.ndarray
    places: pa.ListArray

    @classmethod
    def among(
        cls,
        vectors: np.ndarray,
        source_idx: np.ndarray,
        target_idx: np.ndarray,
        target_blocks: np.ndarray,
    ) -> "_Shared":
        """Select the sums whose amortized cost as references is less than that of one vector."""
        # A shared vector is copied once per destination block.
        _, copy_idx = _dictionary_encode(
            pa.chunked_array(
                [source_idx * (target_blocks.max() + 2) + target_blocks[target_idx]]
            )
        )
        uses_refs = target_blocks != _ALL_BLOCKS
        for _ in range(_CHOOSING_STEPS):
            amortized_costs = (
                1 / np.maximum(np.bincount(copy_idx, uses_refs[target_idx]), 1)
                + _REFERENCE_COST
            )
            uses_refs &= np.bincount(target_idx, amortized_costs[copy_idx]) < 1
        ref_edges = np.flatnonzero(uses_refs[target_idx])
        ref_edges = ref_edges[np.argsort(target_idx[ref_edges], kind="stable")]
        offsets = np.searchsorted(
            target_idx[ref_edges], np.arange(len(target_blocks) + 1)
        )
        return cls(
            vectors, uses_refs, pa.ListArray.from_arrays(offsets, source_idx[ref_edges])
        )

    def sum_rows(
        self, keys: pa.Array, terms: np.ndarray, totals: np.ndarray, at: np.ndarray
    ) -> pa.RecordBatch:
        inline_idx = at[~self.referring[at]]
        ref_idx = at[self.referring[at]]
        vector_idx, references = _dictionary_encode(
            pa.chunked_array([self.places.take(ref_idx).flatten()])
        )
        at = np.append(inline_idx, ref_idx)
        vectors = np.concatenate([totals[inline_idx], self.vectors[vector_idx]])
        return _encode_partial_sums(keys.take(at), terms[at], vectors, references)


def _pack_pairs(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _coalesce_batches(batches):
        yield _pack_bundles(
            pairs.drop_columns("block").take, pairs["block"].to_numpy(), blocks
        )


def _unpack_pairs(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bundles in batches:
        for pairs in _unpack_bundles(bundles):
            yield from pairs.select(names).to_batches()


def _pack_sums(
    blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for sums in _coalesce_batches(batches):
        totals = sums["total"].flatten().to_numpy().reshape(-1, len(AXES))
        build_batch = partial(
            _serialize_sums, sums["key"], sums["terms"].to_numpy(), totals
        )
        yield _pack_bundles(build_batch, sums["block"].to_numpy(), blocks)


def _serialize_sums(
    keys: pa.Array, terms: np.ndarray, totals: np.ndarray, at: np.ndarray
) -> pa.RecordBatch:
    """Serialize the sums selected by the indices in ``at`` for shuffling."""
    return _encode_partial_sums(keys.take(at), terms[at], totals[at], at[:0])


def _encode_partial_sums(
    keys: pa.Array, terms: np.ndarray, vectors: np.ndarray, references: np.ndarray
) -> pa.RecordBatch:
    """Encode partial sums as a single row of list columns.

    The leading sums are stored inline at the start of ``vectors``. Each term of the remaining sums
    is a reference, indexed from the first vector after the inline sums.
    """
    byte_planes = (
        np.ascontiguousarray(vectors)
        .view(np.uint8)
        .reshape(-1, len(_BYTE_FIELDS))
        .T.copy()
    )
    downcast = (
        values.astype(np.min_scalar_type(values.max(initial=0)))
        for values in (terms, references)
    )
    columns = [
        pa.ListArray.from_arrays([0, len(values)], values)
        for values in (keys, *downcast, *byte_planes)
    ]
    return pa.record_batch(columns, ["key", "terms", "references", *_BYTE_FIELDS])


def _decode_partial_sums(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`_encode_partial_sums` into sums and term counts."""
    terms, references, *byte_planes = (
        pc.list_flatten(column).to_numpy() for column in table.columns[1:]
    )
    vectors = np.stack(byte_planes, axis=1).view(np.float32).reshape(-1, len(AXES))
    terms = terms.astype(np.int64)
    offsets = len(references) - np.cumsum(terms[::-1])[::-1]
    num_inline = np.count_nonzero(offsets < 0)
    ref_sums = np.add.reduceat(
        vectors[num_inline:][references], offsets[num_inline:], dtype=float
    )
    return np.concatenate([vectors[:num_inline], ref_sums], dtype=np.float32), terms


def _merge_partial_sums(bundles: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Merge bundled partial sums into distinct keys, per-axis totals and term counts."""
    tables = list(_unpack_bundles(bundles))
    key_arrays = [table["key"][0].values for table in tables]
    keys, key_idx = _dictionary_encode(pa.chunked_array(key_arrays))
    totals = np.zeros((len(keys), len(AXES)))
    terms = np.zeros(len(keys), np.int64)
    # Keys are unique within a bundle, so indexed += is safe.
    for table, indices in zip(
        tables, np.split(key_idx, np.cumsum(list(map(len, key_arrays))))
    ):
        sums, counts = _decode_partial_sums(table)
        totals[indices] += sums
        terms[indices] += counts
    return keys, totals.T, terms


def _dictionary_encode(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    encoded = keys.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for first in batches:
        buffer, buffered_bytes = [first], first.nbytes
        while (
            buffered_bytes < _TARGET_BATCH_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        yield pa.concat_batches(buffer)


def _pack_bundles(
    build_batch: Callable[[np.ndarray], pa.RecordBatch],
    block_ids: np.ndarray,
    blocks: int,
) -> pa.RecordBatch:
    """Build a compressed bundle per non-empty block, calling ``build_batch`` on its row indices."""
    order = np.argsort(block_ids, kind="stable")
    broadcast_idx, *idx_by_block = np.split(
        order, np.searchsorted(block_ids[order], np.arange(blocks))
    )
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = {}
    for block, row_idx in enumerate(idx_by_block):
        if len(row_idx) or len(broadcast_idx):
            batch = build_batch(np.concatenate([broadcast_idx, row_idx]))
            stream = pa.BufferOutputStream()
            with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            payloads[block] = stream.getvalue().to_pybytes()
    columns = [
        pa.array(list(payloads), pa.int32()),
        pa.array(payloads.values(), pa.binary()),
    ]
    return pa.record_batch(columns, ["block", "payload"])


def _unpack_bundles(bundles: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for payload in bundles["payload"]:
        yield pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def _mean(totals: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return totals / terms


def _l2_normalize(totals: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.linalg.norm(totals, axis=0), _MIN_NORM)
