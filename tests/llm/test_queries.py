"""Tests for the built-in report queries on the sample corpus."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playtally.llm import queries
from playtally.sources.tables import table_path
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(spark, sample_dir):
    """Return a function that runs a query and joins it to the documents and labels in pandas."""
    docs, labels = (
        pq.read_table(table_path(sample_dir, name)).to_pandas()
        for name in ("documents", "labels")
    )
    labelled_docs = docs.merge(labels, how="left")
    return lambda query: query(spark, sample_dir).toPandas().merge(labelled_docs)


def in_first_fold(df, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == 0 for doc_id in df.doc_id]


def test_similar_documents_match_reference_sql(spark, sample_dir):
    db = duckdb.connect()
    db.register("documents", pq.read_table(table_path(sample_dir, "documents")))
    groups = queries.similar_documents(spark, sample_dir).toArrow()
    assert_matches_sql(groups, db, queries.SIMILAR_DOCUMENTS_SQL)


def test_language_id_accuracy_on_held_out_documents(run):
    report_df = run(queries.predicted_languages)
    assert list(report_df.held_out) == in_first_fold(report_df, 5)
    assert (report_df.lang_pred == report_df.lang)[report_df.held_out].mean() >= 0.97


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(run):
    report_df = run(queries.language_model_scores)
    assert list(report_df.held_out) == in_first_fold(report_df, 10)
    assert set(report_df.train_tokens) == {
        report_df.n_tokens[~report_df.held_out].sum()
    }
    assert (report_df.score > report_df.base_score)[report_df.held_out].mean() >= 0.9


def test_combined_repetition_and_perplexity_filters_agree_with_labels(run):
    repetition_df = run(queries.repetition_report).set_index("doc_id")
    passes_filters = (
        repetition_df.kept & run(queries.perplexity_verdicts).set_index("doc_id").kept
    )
    assert not (repetition_df.kept & repetition_df.base_failed).any()
    assert passes_filters[repetition_df.quality == 1].mean() >= 0.93
    assert passes_filters[repetition_df.quality == 0].mean() <= 0.05


def test_packed_chunk_checksums_match_token_ids(run):
    report_df = run(queries.packing_layout)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_BPE))
    tokens_by_text = {
        text: [*tokenizer.encode(text).ids, 0] for text in set(report_df.text)
    }
    for row in report_df.itertuples():
        chunk_tokens = tokens_by_text[row.text][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.length}I", *chunk_tokens)
        )
    assert report_df.length.sum() >= 0.99 * 1024 * report_df.sequence_id.nunique()


def test_tokenization_round_trips_all_texts(run):
    assert run(queries.piece_round_trip).round_trip.all()


def test_secret_digest_covers_only_known_patterns(run):
    report_df = run(queries.secret_report)
    assert report_df.n_assign.sum() > 0
    for row in report_df.itertuples():
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
