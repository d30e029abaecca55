"""Dictionary-encoded texts, tokenised once for word counts and joins to word tables.

Each run of documents has a dictionary of its distinct words, and a text is stored as *codes*, the
indices of its words in that dictionary. Only the dictionaries are hashed, counted and looked up.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    to_list_array,
    slice_by_bytes,
)
from playtally.llm.bundles import (
    RESPONSE_SCHEMA,
    Dealing,
    with_run_keys,
    replies,
    unpack_bundles,
    join_responses,
)
from playtally.llm.frames import configure_session, sanitize_text
from playtally.sources.scratch import materialize_at, new_scratch_path

# Returns each text's 64-bit word keys, followed by an end-of-text key, and their offsets.
TokenKeys = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

TOKEN_ID_DTYPE = np.dtype("<u4")
# Token ids are stored with one column per byte, because the high bytes compress well.
_BYTE_FIELDS = [f"byte{index}" for index in range(TOKEN_ID_DTYPE.itemsize)]
TOKENS_SCHEMA = (
    f"tokens STRUCT<{', '.join(f'{name}: BINARY' for name in _BYTE_FIELDS)}>"
)

_BLOCK_BYTES = 64 * 1024 * 1024
_RUN_BYTES = 12 * 1024 * 1024
_ROWS_PER_SHARD = 2_000_000
# A stored row holds an encoded text, a run's dictionary, or a bundle of word keys and counts.
_STORAGE_SCHEMA = (
    f"place INT, {TOKENS_SCHEMA}, words STRING, shard INT, keys BINARY, counts BINARY"
)


class EncodedRun(NamedTuple):
    """A run of rows whose texts are ragged ``codes`` that index into ``words`` and ``values``."""

    block: int
    number: int
    carried: pa.StructArray
    codes: np.ndarray
    bounds: np.ndarray
    words: pa.Array
    values: np.ndarray


class DictionaryEncodedTexts:
    """The ``text`` of ``docs`` split on ASCII whitespace, with an empty word as end-of-text marker.

    Other columns pass through in the ``carried`` struct. Partitioning is sized for about ``size``
    bytes of text (computed if omitted) and a lookup table of ``table_rows`` rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        keys: TokenKeys,
        table_rows: int = 0,
        size: int | None = None,
        run_bytes: int = _RUN_BYTES,
        path: str | None = None,
    ) -> None:
        spark = docs.sparkSession
        configure_session(spark)
        size = count_text_bytes(docs) if size is None else size
        self.blocks = max(size // _BLOCK_BYTES, spark.sparkContext.defaultParallelism)
        self._shards = max(table_rows // _ROWS_PER_SHARD, self.blocks)
        rows = docs.select(
            pmod(xxhash64("doc_id", "text"), lit(self.blocks))
            .cast("int")
            .alias("block"),
            expr("struct(* EXCEPT (text)) AS carried"),
            sanitize_text().alias("text"),
        ).repartitionById(self.blocks, "block")
        schema = StructType.fromDDL("block INT, run INT")
        schema = [
            *schema.add("carried", rows.schema["carried"].dataType),
            *schema.fromDDL(_STORAGE_SCHEMA),
        ]
        encoded = rows.mapInArrow(
            partial(_encode_partition, keys, self._shards, run_bytes),
            StructType(schema),
        )
        self._stored = materialize_at(encoded, path or new_scratch_path(spark, "codes"))
        self.carried = self._stored.schema["carried"]

    def word_lists(self) -> DataFrame:
        """Return one row per run, with its distinct ``words`` separated by single spaces."""
        return self._stored.select("words").dropna()

    def counts(self) -> DataFrame:
        """Return ``key, count`` over all texts."""

        def sum_counts(bundles: pa.Table) -> pa.Table:
            group_ids, keys = pd.factorize(unpack_bundles(bundles["keys"]))
            counts = np.bincount(
                group_ids, unpack_bundles(bundles["counts"], np.uint32)
            )
            return pa.table({"key": keys, "count": counts.astype(np.int64)})

        bundles = self._stored.select("shard", "keys", "counts").where(
            isnotnull("shard")
        )
        shards = bundles.repartitionById(self._shards, "shard").groupBy("shard")
        return shards.applyInArrow(sum_counts, "key BIGINT, count BIGINT")

    def look_up(
        self,
        table: DataFrame,
        process_run: Callable[[EncodedRun], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Look up each run's words in ``table`` and apply ``process_run`` to the run.

        ``table`` holds unique keys and their values, both BIGINT. Unmatched words get the value 0.
        """
        shards = self._shards

        def shard_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entries in _coalesce_batches(batches, _RUN_BYTES):
                keys, values = (column.to_numpy() for column in entries.columns)
                yield Dealing.by_hash(keys, shards).bundles(keys=keys, entries=values)

        def join_shard(requests: pa.Table, table_bundles: pa.Table) -> pa.Table:
            indices = pd.Index(unpack_bundles(table_bundles["keys"])).get_indexer(
                unpack_bundles(requests["keys"])
            )
            return replies(
                requests,
                np.append(unpack_bundles(table_bundles["entries"]), 0)[indices],
            )

        def unpack_and_process(rows: pa.Table, values: pa.ChunkedArray) -> pa.Table:
            words = pc.split_pattern(rows["words"].drop_null(), " ")[0].values
            texts = (
                rows.select(["place", "carried", "tokens"]).drop_null().sort_by("place")
            )
            block_id, run_id = (rows[name][0].as_py() for name in ("block", "run"))
            passthrough, tokens = (
                texts[name].combine_chunks() for name in ("carried", "tokens")
            )
            codes, offsets = unpack_token_ids(tokens)
            return process_run(
                EncodedRun(
                    block_id,
                    run_id,
                    passthrough,
                    codes,
                    offsets,
                    words,
                    unpack_bundles(values),
                )
            )

        requests = self._stored.select("block", "run", "shard", "keys").where(
            isnotnull("shard")
        )
        table_bundles = table.mapInArrow(
            shard_table, "shard INT, keys BINARY, entries BINARY"
        )
        requests, table_bundles = (
            side.repartitionById(shards, "shard").groupBy("shard")
            for side in (requests, table_bundles)
        )
        responses = requests.cogroup(table_bundles).applyInArrow(
            join_shard, RESPONSE_SCHEMA
        )
        rows = self._stored.where(isnull("shard")).drop("shard", "keys", "counts")
        return join_responses(rows, responses, self.blocks, unpack_and_process, schema)


def count_text_bytes(docs: DataFrame) -> int:
    return docs.select(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def compute_word_keys(keys: TokenKeys, words: pa.Array) -> np.ndarray:
    """Return each word's key by treating the word as a text and taking its first token's key."""
    slice_results = (keys(words[span]) for span in slice_by_bytes(words, 256 * 1024))
    return np.concatenate(
        [token_keys[offsets[:-1]] for token_keys, offsets in slice_results]
    ).view(np.int64)


def pack_token_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ragged token ids into a ``tokens`` column."""
    columns = (
        token_ids.astype(TOKEN_ID_DTYPE)
        .view(np.uint8)
        .reshape(-1, TOKEN_ID_DTYPE.itemsize)
        .T
    )
    return pa.StructArray.from_arrays(
        [to_binary_array(column, offsets) for column in columns], _BYTE_FIELDS
    )


def unpack_token_ids(tokens: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a ``tokens`` column into flat token ids and offsets."""
    columns, offsets = zip(*map(flat_bytes, tokens.flatten()))
    token_ids = columns[-1].astype(TOKEN_ID_DTYPE)
    for column in columns[-2::-1]:
        token_ids <<= 8
        token_ids |= column
    return token_ids, offsets[0]


def count_tokens(texts: DataFrame) -> int:
    return (
        texts.select(F.sum(octet_length(col("tokens")[_BYTE_FIELDS[-1]]))).first()[0]
        or 0
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], run_bytes: int
) -> Iterator[pa.Table]:
    buffered, size = [], 0
    for batch in batches:
        buffered.append(batch)
        size += batch.nbytes
        if size >= run_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, size = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tokenize(texts: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(texts)
    # A trailing space produces the empty end-of-text word. An empty text already splits to just that.
    terminated = pc.binary_join_element_wise(
        trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    words = pc.ascii_split_whitespace(terminated)
    offsets = sizes_to_offsets(pc.list_value_length(words).to_numpy())
    return pc.list_flatten(words).combine_chunks().dictionary_encode(), offsets


def _encode_run(keys: TokenKeys, shards: int, rows: pa.Table) -> pa.Table:
    encoded, offsets = _tokenize(rows["text"])
    codes = encoded.indices.to_numpy()
    word_keys = compute_word_keys(keys, encoded.dictionary)
    sharding = Dealing.by_hash(word_keys, shards)
    texts = {
        "carried": rows["carried"].combine_chunks(),
        "place": np.arange(len(rows), dtype=np.int32),
        "tokens": pack_token_ids(
            sharding.restored(np.arange(len(word_keys), dtype=TOKEN_ID_DTYPE))[codes],
            offsets,
        ),
    }
    words = to_list_array(
        encoded.dictionary.take(sharding.order), sizes_to_offsets([len(word_keys)])
    )
    bundles = sharding.bundles(
        keys=word_keys, counts=np.bincount(codes).astype(np.uint32)
    )
    tables = map(pa.table, (texts, {"words": pc.binary_join(words, " ")}, bundles))
    return pa.concat_tables(tables, promote_options="default")


def _encode_partition(
    keys: TokenKeys, shards: int, run_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId()
    slices = (
        batch[span] for batch in batches for span in slice_by_bytes(batch["text"])
    )
    for run_id, rows in enumerate(_coalesce_batches(slices, run_bytes)):
        yield from with_run_keys(
            _encode_run(keys, shards, rows), block_id, run_id
        ).to_batches()
    pa.default_memory_pool().release_unused()
