"""SentencePiece encoding using a lattice built with joins over a corpus's distinct words.

Each word's substrings are joined to the piece table to form the lattice edges. The edges are
collected per word, and Spark's ``aggregate`` function reduces them to the best path.

A BPE model does not maximise a sum of scores; it greedily applies the best available merge. Any
other segmentation prevents one of those merges and applies a later one, or none, instead. An edge's
weight is therefore the sorted list of merges within its piece, a path's weight is the sorted
concatenation of its edge weights, and the lexicographically smallest path is selected. With this
ordering, Viterbi produces exactly the same ids as the SentencePiece library.
"""

import base64
import json
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    struct,
    substr,
    transform,
    when,
)

from playtally.llm.arrays import flatten_lists, to_list_array
from playtally.llm.blocks import KeyExtractor, TextBlocks
from playtally.llm.frames import Columns, sanitize_text
from playtally.llm.piece_model import (
    KEY_PER_PLACE,
    MAX_WORD_CHARS,
    PIECE_KEYS,
    PLACE_BITS,
    RANK_BITS,
    STEP_SHIFT,
    PieceModel,
    piece_model,
)
from playtally.session import get_shuffle_partitions
from playtally.sources.scratch import materialize

_WORDS_PER_TASK = 50_000

# Edges are sorted by end position, so ``best`` holds the best path to every position so far. Piece
# keys sort last in a path's weight: they carry its ids and make an extra merge rank ahead of none.
_VITERBI = f"""
    aggregate(
        sort_array(edges),
        CAST(array(array()) AS ARRAY<ARRAY<BIGINT>>),
        (best, edge) -> array_append(
            slice(best, 1, edge.stop),
            least(get(best, edge.stop), sort_array(concat(best[edge.start], edge.weight)))),
        best -> transform(
            filter(element_at(best, -1), entry -> entry >= {PIECE_KEYS}L),
            entry -> int(shiftright(entry, {PLACE_BITS}) % {2**RANK_BITS})))
"""


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text`` into ``piece_ids``, dropping ``text`` and any existing ``piece_ids``.

    ``model_path`` is read on the driver and must be a SentencePiece BPE model with byte fallback
    and no user-defined symbols. Null or empty text yields no ids. All rows are preserved, including
    duplicates. Ties between merges are resolved in favour of the leftmost.
    """
    model_bytes = Path(model_path).read_bytes()

    def assemble_piece_ids(
        results: pa.RecordBatch, indices: np.ndarray, offsets: np.ndarray
    ) -> Columns:
        ids, word_offsets = flatten_lists(results["ids"].take(indices))
        return {"piece_ids": to_list_array(ids, word_offsets[offsets])}

    @arrow_udf("ARRAY<INT>")
    def encode_with_library(words: pa.Array) -> pa.Array:
        return piece_model(model_bytes).encode_words(words)

    def lookup_piece_ids(requests: DataFrame) -> DataFrame:
        words = materialize(requests.select("key").distinct(), "words")
        # The aggregation is quadratic in word length, so the few overlong words use the library.
        within_limit = length("key") <= MAX_WORD_CHARS
        encoded = segment_words(
            words.filter(within_limit), piece_model(model_bytes)
        ).unionByName(
            words.filter(~within_limit).withColumn("ids", encode_with_library("key"))
        )
        return requests.join(materialize(encoded, "word-ids"), "key")

    key_extractor = KeyExtractor(
        lambda texts: piece_model(model_bytes).words(texts), "STRING"
    )
    return TextBlocks(docs.drop("piece_ids"), key_extractor).resolve(
        lookup_piece_ids, assemble_piece_ids, "piece_ids ARRAY<INT>"
    )


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``key, ids`` for distinct, non-empty words in ``key``, using only Spark built-ins."""
    spark = words.sparkSession
    max_piece_length = max(map(len, model.table["piece"].to_pylist()))
    # Partition by word before exploding, so the much more numerous edges are never shuffled.
    num_partitions = max(
        words.count() // _WORDS_PER_TASK, get_shuffle_partitions(spark)
    )
    substrings = (
        words.repartition(num_partitions, "key")
        .selectExpr("key", "explode(sequence(1, length(key))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(stop - {max_piece_length}, 0), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(key, start + 1, stop - start) AS piece")
    )
    byte_keys = lit([PIECE_KEYS | byte_id << PLACE_BITS for byte_id in model.byte_ids])
    byte_fallback_weight = transform(
        regexp_extract_all(F.hex("piece"), lit("(..)")),
        lambda byte, step: byte_keys[conv(byte, 16, 10).cast("int")]
        + step * 2**STEP_SHIFT,
    )
    edge_weight = transform(
        coalesce("weight", byte_fallback_weight),
        lambda key: key + col("start") * KEY_PER_PLACE,
    )
    return (
        substrings.join(broadcast(spark.createDataFrame(model.table)), "piece", "left")
        .filter("weight IS NOT NULL OR stop - start = 1")
        .groupBy("key")
        .agg(
            collect_list(struct("stop", "start", edge_weight.alias("weight"))).alias(
                "edges"
            )
        )
        .selectExpr("key", f"{_VITERBI} AS ids")
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, replacing any existing column. No shuffle is required.

    Null lists and control symbols decode to the empty string. Null or out-of-vocabulary ids decode
    to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    model = piece_model(Path(model_path).read_bytes())
    surfaces = model.surfaces()
    # A single byte may be invalid UTF-8, so embed pieces as base64 and validate once concatenated.
    vocab_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in surfaces]
    )
    vocab = from_json(lit(vocab_json), "ARRAY<BINARY>").cast("ARRAY<STRING>")
    unk_surface = surfaces[model.processor.unk_id()].decode()
    text = sanitize_text(
        array_join(transform("piece_ids", partial(get, vocab)), "", unk_surface)
    )
    if model.prefix:
        # Strip the dummy prefix space, which encoding only ever adds as part of a normal piece.
        literal_space_ids = [model.byte_ids[ord(" ")], model.processor.unk_id()]
        empty_ids = [
            piece_id for piece_id, surface in enumerate(surfaces) if not surface
        ]
        first_id = get(reduce(array_remove, empty_ids, col("piece_ids")), 0)
        has_dummy_prefix = get(vocab, first_id).startswith(" ") & ~first_id.isin(
            literal_space_ids
        )
        text = substr(text, when(has_dummy_prefix, 2).otherwise(1))
    return encoded.withColumn("text", text)
