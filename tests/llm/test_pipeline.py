from tokenizers import Tokenizer

import corpus_pipeline
from playtally.llm.queries import BYTE_BPE, tokenizer_file
from playtally.sources.scratch import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    clean_texts = [generate_text(seed, 300) for seed in range(60)]
    # The corrupted texts and the password are synthetic test data.
    dirty_texts = {
        60: "la " * 100,
        61: None,
        62: generate_text(62, 300).upper(),
        63: clean_texts[40],
        64: replace_random_words(clean_texts[41], 1, 1).replace("edit1at", "ka"),
        65: f"{generate_text(65, 20_000)} password=made-up-value",
    }
    docs = documents(spark, [*clean_texts, *dirty_texts.values()]).selectExpr(
        "*",
        "'north' AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs = with_conflicting_columns(
        docs, "kept", "row", "secrets", "redacted", "document_key"
    )
    labels_df = docs.filter("doc_id < 30").selectExpr(
        "doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    expected_dtypes = docs.dtypes
    remaining_ids = set(range(66))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{60, 61}, {62}, {63, 64}, set()]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        remaining_ids = remaining_ids - dropped_ids
        rows = collect_sorted_by_id(docs)
        assert docs.dtypes == expected_dtypes
        assert [row.doc_id for row in rows] == sorted(remaining_ids), name
    expected_texts = [
        *clean_texts,
        dirty_texts[65].replace("made-up-value", "[SECRET]"),
    ]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected_texts
    ]

    chunks = sorted(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    expected_tokens = [
        token for text in expected_texts for token in (*tokenizer.encode(text).ids, 0)
    ]
    assert [token for chunk in chunks for token in chunk.token_ids] == expected_tokens


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    docs = documents(spark, [], lang=[])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
