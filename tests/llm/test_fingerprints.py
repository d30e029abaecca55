import pytest
from pyspark.sql.functions import col

from playtally.llm.fingerprints import ScaledSketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)

SKETCH = ScaledSketch()


def evaluate_pairs(spark, sketch_op, pairs):
    df = documents(
        spark, [pair[0] for pair in pairs], other=[pair[1] for pair in pairs]
    )
    df = df.select(
        "doc_id", SKETCH.of("text").alias("a"), SKETCH.of("other").alias("b")
    )
    return [
        row[1]
        for row in collect_sorted_by_id(
            df.select("doc_id", sketch_op(col("a"), col("b")))
        )
    ]


def test_sketch_keeps_all_hashes_below_threshold(spark):
    texts = [*EDGE_CASE_TEXTS[:5], generate_text(1, 100_000), "la " * 500]
    docs = documents(spark, texts).withColumn(
        "every", ScaledSketch(fraction=1).of("text")
    )
    docs = docs.withColumn("rescaled", SKETCH.scale(col("every")))
    for text, row in zip(
        texts, collect_sorted_by_id(SKETCH.fingerprint(docs)), strict=True
    ):
        assert len(row.every) == len(get_shingles(text, 5))
        below_threshold = [value for value in row.every if value < 2**63 / 8]
        assert row.sketch == row.rescaled == (below_threshold or row.every[:1])


def test_jaccard_estimate_approximates_exact_similarity(spark):
    text = generate_text(2, 5000)
    pairs = [
        (text, replace_random_words(text, num_edits, 1))
        for num_edits in (0, 50, 400, 5000)
    ]
    shingle_sets = [(get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs]
    expected = [len(a & b) / len(a | b) for a, b in shingle_sets]
    assert evaluate_pairs(spark, SKETCH.jaccard, pairs) == pytest.approx(
        expected, abs=0.05
    )


def test_short_and_empty_texts_match_only_if_equal_after_normalization(spark):
    pairs = [(None, " "), ("Two words", "two  WORDS"), ("one", "other"), ("", "one")]
    assert evaluate_pairs(spark, SKETCH.jaccard, pairs) == [1, 1, 0, 0]


def test_containment_detects_paragraph_in_long_document(spark):
    paragraph = generate_text(3, 400)
    long_doc = f"{generate_text(4, 30_000)} {paragraph} {generate_text(5, 30_000)}"
    pairs = [
        (paragraph, long_doc),
        (f"{paragraph} {generate_text(6, 400)}", long_doc),
        (None, long_doc),
    ]
    assert evaluate_pairs(spark, SKETCH.containment, pairs) == [
        1,
        pytest.approx(0.5, abs=0.15),
        None,
    ]


def test_merging_overlapping_halves_matches_full_sketch(spark):
    words = generate_text(7, 600).split()
    pairs = [(" ".join(words[:304]), " ".join(words[300:])), (" ".join(words), None)]
    merged_sketch, full_sketch = evaluate_pairs(spark, SKETCH.merge, pairs)
    assert merged_sketch == full_sketch


def test_containment_in_pooled_collection(spark):
    collection = SKETCH.fingerprint(
        documents(spark, [generate_text(seed % 5, 300) for seed in range(9)])
    )
    query_docs = SKETCH.fingerprint(
        documents(spark, [generate_text(3, 200), generate_text(50, 200), None])
    )
    results = collect_sorted_by_id(
        SKETCH.containment_in(query_docs, SKETCH.pool(collection))
    )
    assert [row.containment for row in results] == [1, 0, None]


def test_fingerprint_handles_edge_cases_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, 1] * 8), "sketch", "words"
    )
    sketched = SKETCH.fingerprint(docs)
    rows = sketched.collect()
    assert sketched.columns == docs.columns and rows[:8] == rows[8:]
    plan = sketched._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert SKETCH.fingerprint(documents(spark, [])).collect() == []
