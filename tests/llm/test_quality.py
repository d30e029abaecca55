import math
import random
from collections import Counter, defaultdict

import pytest

from playtally.llm.kneser_ney import KneserNey
from playtally.llm.quality import classify_quality, trusted_ids
from playtally.llm.queries import read_corpus_table
from playtally.session import overridden
from playtally.sources.scratch import ship_library
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

ORDER = 4
TRAINING_TEXTS = [
    *(generate_text(seed, 12, "south") for seed in range(15)),
    generate_text(1, 9, "west"),
    None,
]


def get_ngrams(text):
    padded = b"\xff" * (ORDER - 1) + (text or "").encode() + b"\xfe"
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_perplexities(texts):
    counts = {
        ORDER: Counter(ngram for text in TRAINING_TEXTS for ngram in get_ngrams(text))
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for order, ngram_counts in counts.items():
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)
        n, discounts[order] = Counter(ngram_counts.values()), [0, 0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            discounts[order] = (
                [0, *estimates] if min(estimates) > 0 else discounts[order]
            )

    def compute_probability(ngram):
        if not ngram:
            return 1 / 255
        context_counts = counts_by_context[ngram[:-1]]
        backoff_prob = compute_probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        backoff_mass = sum(discount[min(c, 3)] for c in context_counts)
        return (
            (count - discount[min(count, 3)] + backoff_mass * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    log_probs_by_doc = [
        [math.log(compute_probability(ngram)) for ngram in get_ngrams(text)]
        for text in texts
    ]
    return [
        math.exp(-sum(log_probs) / len(log_probs)) for log_probs in log_probs_by_doc
    ]


@pytest.fixture(scope="module")
def model(spark):
    return KneserNey(documents(spark, TRAINING_TEXTS), ORDER)


def test_perplexities_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(99, 8000, "south"),
        generate_text(1, 30, "east"),
    ]
    scored_df = model.perplexities(
        with_conflicting_columns(documents(spark, texts), "perplexity", "block")
    )
    assert (
        scored_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
    rows = collect_sorted_by_id(scored_df)
    assert [row.perplexity for row in rows] == pytest.approx(
        reference_perplexities(texts), rel=1e-5
    )
    assert {(row.block, row["a.b"]) for row in rows} == {("clash", "clash")}


def test_probabilities_sum_to_one_for_seen_and_unseen_contexts(spark, model):
    contexts = [b"\x01dro", b"\x01QQo", b"\x01\xff\xff\xff"]
    keys = [
        (int.from_bytes(context) * 256 + byte,)
        for context in contexts
        for byte in range(255)
    ]
    sums = Counter()
    for key, log_prob in model.log_probabilities(
        spark.createDataFrame(keys, ["key"])
    ).collect():
        sums[key >> 8] += math.exp(log_prob)
    assert list(sums.values()) == pytest.approx([1, 1, 1], abs=1e-5)


def test_rejects_corrupted_texts_using_per_language_thresholds(spark):
    rng = random.Random(1)
    languages = ["north", "north", "south", "east"] * 50
    clean_texts = [
        generate_text(seed, 150, language) for seed, language in enumerate(languages)
    ]
    # Synthetic texts, deliberately corrupted.
    corrupted_texts = [
        "".join(rng.sample(clean_texts[0], 400)),
        clean_texts[1].replace(" ", "$$ "),
        None,
        " ",
    ]
    labels = [None if language == "east" else language for language in languages]
    docs = documents(
        spark,
        clean_texts + corrupted_texts,
        lang=[*labels, "north", "north", "north", "rare"],
    )
    # No "east" text is trusted, so all have high perplexity, but none is an outlier in its group.
    trusted_df = docs.filter("doc_id < 80 AND lang IS NOT NULL")
    rows = collect_sorted_by_id(
        classify_quality(
            with_conflicting_columns(docs, "kept", "trusted"),
            trusted_df.union(trusted_df),
        )
    )
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        corrupted_texts
    )
    thresholds = {row.lang: row.max_perplexity for row in rows}
    assert thresholds[None] > 10 * thresholds["north"]
    assert sum(row.trusted for row in rows) == 60


def test_rejects_word_salad_and_keyword_lists(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir).select("doc_id", "text", "lang")
    trusted_df = trusted_ids(read_corpus_table(spark, sample_dir, "labels"))
    trusted_rows = collect_sorted_by_id(
        docs.join(trusted_df, "doc_id").filter("lang = 'en'")
    )
    vocabulary = sorted(
        {word for row in trusted_rows for word in row.text.split() if word.isalpha()}
    )
    held_out_rows = [row for row in trusted_rows if row.doc_id % 4 == 0]
    rng = random.Random(1)
    # Synthetic word salad and keyword lists built from correctly spelled words.
    random_texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(20)]
    keywords = [
        word for row in held_out_rows for word in row.text.split() if len(word) > 5
    ]
    keyword_texts = [
        " ".join(dict.fromkeys(rng.sample(keywords, 100))) for _ in range(20)
    ]
    low_quality_df = documents(
        spark, random_texts + keyword_texts, ids=range(-40, 0), lang=["en"] * 40
    )
    classified_df = classify_quality(
        docs.union(low_quality_df), trusted_df.filter("doc_id % 4 != 0")
    )
    kept_ids = {row.doc_id for row in classified_df.collect() if row.kept}
    assert min(kept_ids) >= 0
    assert sum(row.doc_id in kept_ids for row in held_out_rows) >= 0.93 * len(
        held_out_rows
    )


def test_handles_edge_case_inputs(spark):
    docs = documents(
        spark, ["a b", "a b", "c", None], ids=[1, 1, None, 2], lang=[None] * 4
    )
    rows = collect_sorted_by_id(classify_quality(docs, docs.limit(0)))
    assert [row.kept for row in rows] == [True, True, False, True]
    assert classify_quality(docs.limit(0), docs).collect() == []


def test_trusted_ids_require_positive_labels_without_conflicts(spark):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (4, 1, 0),
        (5, None, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")
    assert [row.doc_id for row in collect_sorted_by_id(trusted_ids(labels_df))] == [
        1,
        2,
    ]


def test_cleans_up_intermediate_model_tables(spark, tmp_path):
    texts = [generate_text(seed, 2000) for seed in range(40)]
    docs = documents(spark, texts, lang=["north"] * len(texts))
    ship_library(spark)
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            classified_df = classify_quality(docs, docs.filter("doc_id < 30"))
    assert len(classified_df.collect()) == len(texts)
    remaining_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert 0 < remaining_bytes < sum(map(len, texts)) / 10
