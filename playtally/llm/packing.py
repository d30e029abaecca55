"""Pack tokenised documents into training sequences, splitting only those that exceed capacity."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from playtally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_bytes,
    to_list_array,
    parent_indices,
    places,
    slice_by_bytes,
)
from playtally.llm.byte_bpe import byte_bpe
from playtally.llm.cutting_stock import plan_patterns
from playtally.llm.frames import configure_session, sanitize_text
from playtally.session import get_shuffle_partitions
from playtally.sources.scratch import materialize

# Capped because the linear program holds a square matrix with one row per length.
MAX_CAPACITY = 4096

_TEXT_BYTES_PER_BATCH = 5 * 1024 * 1024
_SALTS_PER_TASK = 8
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and pack into sequences of up to ``capacity`` ids.

    ``tokenizer_path`` is a byte-level ``tokenizers`` file, read on the driver. Documents are split
    only at multiples of ``capacity`` tokens. The result has one row per piece: ``doc_id, start,
    length, doc_tokens, sequence_id, offset, token_ids``. Sequences are numbered from 0, and their
    pieces are contiguous from offset 0.

    Null or empty text yields only ``end_id``. Every row is packed, even if its ``doc_id`` is null
    or duplicated. Empty input produces an empty result. Other columns are ignored.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be from 1 to {MAX_CAPACITY}")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not 0 <= end_id < byte_bpe(tokenizer_json).size:
        raise ValueError("end_id must be an id of the tokenizer")
    id_type = byte_bpe(tokenizer_json).id_type

    @arrow_udf("ARRAY<INT>")
    def unpack_ids(blobs: pa.Array) -> pa.Array:
        data, offsets = flat_bytes(blobs)
        return to_list_array(
            data.view(id_type).astype(np.int32), offsets // id_type.itemsize
        )

    packed = place_pieces(
        _tokenize_into_pieces(docs, tokenizer_json, end_id, capacity), capacity
    )
    return packed.withColumn("token_ids", unpack_ids("ids")).drop("ids")


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise and split documents into pieces, storing ``ids`` as binary for a cheaper shuffle."""

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_bpe(tokenizer_json)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_BATCH):
                ids, offsets = tokenizer.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], end_id)
                doc_lengths = np.diff(offsets) + 1
                piece_offsets = sizes_to_offsets(
                    (doc_lengths + capacity - 1) // capacity
                )
                doc_index = parent_indices(piece_offsets)
                start = capacity * places(piece_offsets)
                length = np.minimum(doc_lengths[doc_index] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_index),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_lengths[doc_index],
                        "ids": to_binary_array(ids, sizes_to_offsets(length)),
                    }
                )

    configure_session(docs.sparkSession)
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_partition,
        f"doc_id {doc_id_type}, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY",
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id, start, length``.

    Only the length histogram is collected to the driver. The packing patterns planned from it have
    as many slots of each length as there are pieces, and pieces are assigned to slots by rank. To
    avoid skew on common lengths, ranks are computed within salted groups and then offset.
    """
    spark = pieces.sparkSession
    n_salts = _SALTS_PER_TASK * get_shuffle_partitions(spark)
    # Salt by row id to spread duplicate rows too. The ids are nondeterministic, so materialize.
    salt_expr = f"pmod(xxhash64(monotonically_increasing_id()), {n_salts}) AS salt"
    salted = materialize(pieces.selectExpr("*", salt_expr), "pieces")
    histogram = dict(salted.groupBy("length").count().collect())
    slots = _build_slots(spark, plan_patterns(histogram, capacity))

    group_counts = salted.groupBy("length", "salt").count()
    rank_offset = (
        "sum(count) OVER (PARTITION BY length ORDER BY salt) - count AS earlier"
    )
    local_rank = (
        "row_number() OVER (PARTITION BY length, salt ORDER BY doc_id, start) - 1"
    )
    with_offsets = salted.join(
        group_counts.selectExpr("length", "salt", rank_offset), ["length", "salt"]
    )
    return (
        with_offsets.selectExpr("*", f"earlier + {local_rank} AS rank")
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _build_slots(
    spark: SparkSession, plan: list[tuple[dict[int, int], int]]
) -> DataFrame:
    """Build a table of rank ranges per pattern and length. The capacity bounds its row count."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in plan:
        offset = 0
        for length, copies in pattern.items():
            first_rank = next_rank[length]
            next_rank[length] += copies * n_sequences
            slots.append(
                (length, first_rank, next_rank[length], copies, sequence_id, offset)
            )
            offset += copies * length
        sequence_id += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS))
