"""Count the tokens of a corpus and join them to a table that is too large to broadcast.

One row per token would shuffle many times the corpus size. Instead, documents are partitioned into
blocks, and each block emits one lookup request per distinct key. The requests go through a regular
join, and the responses are sent back to each block as a small lookup table.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.llm.arrays import find_indices, run_starts, slice_by_bytes
from playtally.llm.frames import Columns, configure_session, record_batch, sanitize_text
from playtally.sources.scratch import (
    materialize,
    materialize_at,
    new_scratch_path,
    temporary_scratch,
)

KeyLookup = Callable[[DataFrame], DataFrame]

_BLOCK_BYTES = 64 * 1024 * 1024
_SLICE_BYTES = 2 * 1024 * 1024
_MAX_UNMERGED_COUNTS = 500_000
_BATCHES_PER_AGGREGATION = 8
_ROWS_PER_BATCH = 100_000


class KeyExtractor(NamedTuple):
    """Extracts keys from texts: ``of`` returns the keys, of type ``sql_type``, and their offsets."""

    of: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


def count_keys(docs: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Return ``key, count`` over all texts, pre-aggregating in each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            text_arrays = (
                batch["text"]
                for batch in islice(chain([first], batches), _BATCHES_PER_AGGREGATION)
            )
            text_slices = (
                texts[span]
                for texts in text_arrays
                for span in slice_by_bytes(texts, _SLICE_BYTES)
            )
            yield from _aggregate_key_counts(keys, text_slices).to_batches(
                _ROWS_PER_BATCH
            )

    configure_session(docs.sparkSession)
    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, f"key {keys.sql_type}, count BIGINT"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


class TextBlocks:
    """The rows of ``docs``, hash-partitioned into blocks of about ``block_bytes`` of ``text``.

    A row's block is derived from its id and text, so it is deterministic under recomputation.
    """

    def __init__(
        self, docs: DataFrame, keys: KeyExtractor, block_bytes: int = _BLOCK_BYTES
    ) -> None:
        @arrow_udf("BINARY")
        def compress_texts(texts: pa.Array) -> pa.Array:
            compress = zstandard.ZstdCompressor(level=1).compress
            return pa.array((compress(text.as_buffer()) for text in texts), pa.binary())

        spark = docs.sparkSession
        configure_session(spark)
        total_bytes = (
            docs.select(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0
        )
        self._blocks = max(
            total_bytes // block_bytes, spark.sparkContext.defaultParallelism
        )
        self._keys = keys
        self._rows = docs.select(
            pmod(xxhash64("doc_id", "text"), lit(self._blocks))
            .cast("int")
            .alias("block"),
            expr("struct(* EXCEPT (text)) AS carried"),
            compress_texts(sanitize_text()).alias("payload"),
        )

    def _requests(self) -> DataFrame:
        """Return one ``block, key`` request for each distinct key in each block."""
        keys = self._keys

        def build_requests(
            group_key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            unique_keys = _distinct_keys(
                keys, (texts for _, texts in _iter_text_slices(batches))
            )
            requests = pa.table(
                {"block": pa.repeat(group_key[0], len(unique_keys)), "key": unique_keys}
            )
            yield from requests.to_batches(_ROWS_PER_BATCH)

        blocks = self._rows.drop("carried").repartitionById(self._blocks, "block")
        requests = blocks.groupBy("block").applyInArrow(
            build_requests, f"block INT, key {keys.sql_type}"
        )
        return materialize(requests, "requests")

    def _tables(self, lookup: KeyLookup) -> tuple[DataFrame, pa.Schema]:
        """Return each block's serialised lookup table as ``block, payload``, and the response schema.

        Intermediate scratch data is cleaned up before returning.
        """

        def serialize_table(group_key: tuple, table: pa.Table) -> pa.Table:
            table = table.drop_columns("block").combine_chunks()
            stream = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
                writer.write_table(table)
            return pa.table(
                {"block": [group_key[0]], "payload": [stream.getvalue().to_pybytes()]}
            )

        spark = self._rows.sparkSession
        output_path = new_scratch_path(spark, "answers")
        with temporary_scratch(spark):
            responses = lookup(self._requests())
            lookup_tables = responses.groupBy("block").applyInArrow(
                serialize_table, "block INT, payload BINARY"
            )
            return materialize_at(lookup_tables, output_path), to_arrow_schema(
                responses.schema
            )

    def resolve(
        self,
        lookup: KeyLookup,
        aggregate: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Look up each row's keys and return its non-``text`` columns plus those in ``schema``.

        ``lookup`` adds columns to the ``block, key`` requests. For each slice of texts, ``aggregate``
        receives the block's lookup table, each key's row index in it, and the keys' offsets.
        """
        keys = self._keys
        result_schema = StructType.fromDDL(schema)
        lookup_tables, response_schema = self._tables(lookup)
        empty_table = pa.RecordBatch.from_pylist([], response_schema)

        def process_block(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first, table = next(batches), empty_table
            if not first["carried"][0].is_valid:
                table = pa.ipc.open_stream(
                    first["payload"][0].as_buffer()
                ).read_next_batch()
                first = first[1:]
            for rows, texts in _iter_text_slices(chain([first], batches)):
                text_keys, offsets = keys.of(texts)
                text_keys = text_keys.dictionary_encode()
                row_indices = find_indices(
                    table["key"].cast(text_keys.type.value_type), text_keys.dictionary
                )
                if (row_indices < 0).any():
                    raise ValueError(
                        "a key has no answer; the documents changed during the job"
                    )
                columns = aggregate(
                    table, row_indices[text_keys.indices.to_numpy()], offsets
                )
                result_batch = record_batch(columns, to_arrow_schema(result_schema))
                yield result_batch.add_column(0, "carried", rows["carried"])
            del table
            pa.default_memory_pool().release_unused()

        return self._finished(lookup_tables, process_block, result_schema)

    def _finished(
        self,
        lookup_tables: DataFrame,
        process_block: Callable,
        result_schema: StructType,
    ) -> DataFrame:
        combined = self._rows.unionByName(lookup_tables, allowMissingColumns=True)
        partitioned = combined.repartitionById(self._blocks, "block")
        # Sort each block's lookup table first so that its documents can be streamed.
        sorted_rows = partitioned.sortWithinPartitions("block", isnotnull("carried"))
        output_schema = StructType([combined.schema["carried"], *result_schema])
        results = sorted_rows.groupBy("block").applyInArrow(
            process_block, output_schema
        )
        return results.select("carried.*", *result_schema.names)


def _iter_text_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield a block's rows and their decompressed texts in slices of bounded size."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, buffered_bytes = [], 0
        for stop, payload in enumerate(batch["payload"], 1):
            texts.append(decompress(payload.as_buffer()))
            buffered_bytes += len(texts[-1])
            if buffered_bytes >= _SLICE_BYTES or stop == len(batch):
                yield batch[stop - len(texts) : stop], pa.array(texts, pa.string())
                texts, buffered_bytes = [], 0


def _distinct_keys(
    keys: KeyExtractor, text_slices: Iterable[pa.Array]
) -> pa.Array | pa.ChunkedArray:
    """Return the distinct keys. BIGINT keys are deduplicated by sorting, which is faster than hashing."""
    if keys.sql_type != "BIGINT":
        return _aggregate_key_counts(keys, text_slices)["key"]

    def merge_distinct(arrays: list[np.ndarray]) -> np.ndarray:
        values = np.concatenate(arrays)
        values.sort()
        return values[run_starts(values)]

    partials = []
    for texts in text_slices:
        partials.append(merge_distinct([keys.of(texts)[0].to_numpy()]))
        if sum(map(len, partials[1:])) > max(_MAX_UNMERGED_COUNTS, len(partials[0])):
            partials = [merge_distinct(partials)]
    return pa.array(merge_distinct(partials))


def _aggregate_key_counts(
    keys: KeyExtractor, text_slices: Iterable[pa.Array]
) -> pa.Table:
    """Return ``key, count`` for one or more text slices. Memory scales with the distinct key count."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        # Workers are reused across tasks, so release the hash table's memory for NumPy to use.
        pa.default_memory_pool().release_unused()
        return sums

    partials = []
    for texts in text_slices:
        partials.append(
            pa.table(pc.value_counts(keys.of(texts)[0]).flatten(), ["key", "count"])
        )
        if sum(map(len, partials[1:])) > max(_MAX_UNMERGED_COUNTS, len(partials[0])):
            partials = [merge_counts(partials)]
    return merge_counts(partials)
