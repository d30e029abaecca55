"""Predefined reports on the ``documents`` table, each a function of ``(spark, data_dir)``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, expr, xxhash64

from playtally.llm.arrays import flatten_lists
from playtally.llm.frames import sanitize_text
from playtally.llm.jaccard_join import (
    JoinSettings,
    near_duplicate_groups,
    near_duplicate_links,
)
from playtally.llm.language_id import fit_language_model, identify_languages
from playtally.llm.lm_scoring import CorpusModel
from playtally.llm.packing import pack_documents
from playtally.llm.piece_lattice import decode_pieces, encode_pieces
from playtally.llm.quality import classify_quality, trusted_ids
from playtally.llm.repetition import check_repetition
from playtally.llm.secret_scan import scan_secrets
from playtally.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 0

_SIMILARITY_SETTINGS = JoinSettings(width=4, threshold=0.85)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def _is_held_out(num_folds: int) -> Column:
    """Flag documents in the first of ``num_folds`` folds. A null ``doc_id`` is never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and ``kept`` flag.

    ``base_failed`` flags documents with under 20 words or over 30% of their words in repeats.
    """
    base_failed = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return check_repetition(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        *("repeat_chars", "longest_repeat", "repeat_spans"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of pattern matches."""

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def build_count_expr(kind: str) -> str:
        return f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"

    pattern_spans = format_spans("filter(secrets, s -> s.kind != 'random')")
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir), tokenizer_file(BYTE_BPE_RANKS)
    )
    return scanned.selectExpr(
        "doc_id",
        *map(build_count_expr, ["assign", "access", "hex"]),
        f"sha2({pattern_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        build_count_expr("random"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% and flagging the rest as ``held_out``."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _is_held_out(5))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 1,024-token sequences and its checksum."""

    @arrow_udf("BIGINT")
    def compute_checksum(token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(token_ids)
        return pa.array(
            map(zlib.crc32, np.split(ids.astype("<u4"), offsets[1:-1])), pa.int64()
        )

    docs = read_corpus_table(spark, data_dir)
    return pack_documents(docs, tokenizer_file(BYTE_BPE), END_OF_DOCUMENT).select(
        *("doc_id", "start", "length"),
        compute_checksum("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by at least 85% Jaccard similarity of four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), _SIMILARITY_SETTINGS
    )


# Reference implementation in plain DuckDB SQL; not designed to scale.
SIMILAR_DOCUMENTS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n_words
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                                          lead(word, 3) OVER own) AS shingle
        FROM words WINDOW own AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place = 1 OR place + 3 <= n_words),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS other FROM documents UNION
        SELECT reach.doc_id, links.other FROM reach JOIN links ON reach.other = links.doc_id)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM documents LEFT JOIN sizes USING (doc_id)
    JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY ALL) USING (doc_id)"""


def similar_document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of :func:`similar_documents` with each document's direct link count."""
    return near_duplicate_links(
        read_corpus_table(spark, data_dir), _SIMILARITY_SETTINGS
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, training on the trusted documents."""
    trusted = trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    return classify_quality(read_corpus_table(spark, data_dir), trusted).drop(
        "document_key"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", _is_held_out(10), "text")
    return CorpusModel(docs.filter("NOT held_out")).score(docs)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = tokenizer_file(PIECE_MODEL)
    docs = read_corpus_table(spark, data_dir)
    docs = docs.select("doc_id", "text", xxhash64(sanitize_text()).alias("text_hash"))
    return decode_pieces(encode_pieces(docs, model_path), model_path).selectExpr(
        "doc_id",
        "bigint(size(piece_ids)) AS n_pieces",
        "piece_ids",
        "xxhash64(text) = text_hash AS round_trip",
    )
