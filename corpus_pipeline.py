"""Pipeline that converts raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
input tables. All stages except the last preserve the columns of ``docs`` and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, length, size, struct, when

from playtally.llm.frames import exclude_documents
from playtally.llm.jaccard_join import drop_near_duplicates
from playtally.llm.packing import pack_documents
from playtally.llm.quality import classify_quality, trusted_ids
from playtally.llm.queries import (
    BYTE_BPE,
    BYTE_BPE_RANKS,
    END_OF_DOCUMENT,
    read_corpus_table,
    tokenizer_file,
)
from playtally.llm.repetition import check_repetition
from playtally.llm.secret_scan import scan_secrets
from playtally.sources.scratch import materialize


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in ``row`` so result columns cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty ones."""
    return check_repetition(_wrap_rows_in_struct(docs)).filter("kept").select("row.*")


def drop_perplexing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those dissimilar to the trusted documents in ``labels``."""
    classified = classify_quality(
        docs, trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    )
    # Rows with the same id and text but different languages are dropped only if all are rejected.
    by_key = classified.groupBy("document_key").agg(F.max("kept").alias("kept"))
    return exclude_documents(docs, materialize(by_key.filter("NOT kept"), "rejected"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for the affected rows. Null text stays null."""
    scanned = scan_secrets(_wrap_rows_in_struct(docs), tokenizer_file(BYTE_BPE_RANKS))
    masked = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        masked = masked.withField("n_chars", n_chars)
    row = when(size("secrets") > 0, masked).otherwise(col("row"))
    return scanned.select(inline(array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids as chunks with their positions in 1,024-token sequences."""
    return pack_documents(docs, tokenizer_file(BYTE_BPE), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", drop_repetitive),
    ("quality_classifier", drop_perplexing),
    ("near_duplicates", drop_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
