import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import lm_scoring
from playtally.llm.lm_scoring import CorpusModel, ScoringSettings
from playtally.llm.log_bilinear import LogBilinear, trigrams
from playtally.llm.normalisers import log_normalisers
from playtally.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.workload import rows_moved


def counting(seed, words=300):
    """Generate synthetic text of numbered words that increase by one or two, modulo 40."""
    rng, numbers = random.Random(seed), [0]
    for _ in range(words):
        numbers.append((numbers[-1] + rng.randint(1, 2)) % 40)
    return " ".join(f"n{number}" for number in numbers)


TRAINING_TEXTS = [*map(counting, range(600)), generate_text(1, 500), *EDGE_CASE_TEXTS]


def tokenize(text):
    return [*words_of(text, lower=True), None]


@pytest.fixture(scope="module")
def model(spark):
    return CorpusModel(documents(spark, TRAINING_TEXTS), ScoringSettings(shortlist=30))


def test_counts_and_base_scores_match_brute_force(spark, model):
    corpus_counts = Counter(
        token for text in TRAINING_TEXTS for token in tokenize(text)
    )
    smoothed_total = corpus_counts.total() + 0.1 * (len(corpus_counts) + 1)
    texts = [*EDGE_CASE_TEXTS, "N1 ONE unseen äÖ", generate_text(2, 400_000)]
    for text, row in zip(
        texts, collect_sorted_by_id(model.score(documents(spark, texts))), strict=True
    ):
        token_counts = [corpus_counts[token] for token in tokenize(text)]
        assert row[1:4] == (
            len(token_counts),
            sum(map(bool, token_counts)),
            corpus_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0


def test_model_learns_word_order(spark, model):
    unseen_text = counting(1000)
    shuffled_text = " ".join(random.Random(1).sample(unseen_text.split(), 301))
    ordered_row, shuffled_row = collect_sorted_by_id(
        model.score(documents(spark, [unseen_text, shuffled_text]))
    )
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert ordered_row.score > ordered_row.base_score / 2
    assert shuffled_row.score < shuffled_row.base_score


def test_distinguishes_out_of_shortlist_words_with_same_suffix(spark):
    rng = random.Random(1)
    phrases = [
        "eating food",
        "reading books",
        "food",
        "books",
        "cook baking",
        "study writing",
    ]
    phrases, weights = [*phrases, "cook", "study"], [2, 2, 8, 8, 8, 1, 2, 9]
    texts = [" so ".join(rng.choices(phrases, weights, k=200)) for _ in range(2000)]
    model = CorpusModel(documents(spark, texts), ScoringSettings(shortlist=5))
    eval_texts = ["eating food so reading books", "eating books so reading food"]
    eval_texts += ["cook baking so study writing so", "cook writing so study baking so"]
    rows = collect_sorted_by_id(
        model.score(documents(spark, [f"food so {text}" for text in eval_texts]))
    )
    for ordered_row, swapped_row in (rows[:2], rows[2:]):
        assert ordered_row.base_score == pytest.approx(swapped_row.base_score)
        assert ordered_row.score > swapped_row.score + 1


def test_untrained_network_returns_base_score(spark):
    docs = documents(spark, [generate_text(seed, 200) for seed in range(5)])
    untrained_model = CorpusModel(
        docs.filter("doc_id > 0"), ScoringSettings(shortlist=20, averagings=0)
    )
    for row in untrained_model.score(docs).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_trained_probabilities_are_normalised_and_use_both_context_words():
    symbols = np.tile([0, 0, 1, 1], 100_000)
    network = LogBilinear(np.array([0.45, 0.45, 0.1]), 8)
    network.learn(
        trigrams(symbols, np.array([0, len(symbols)]), 2), np.random.default_rng(1)
    )
    all_trigrams = np.array(list(product(range(3), repeat=3)))
    probabilities = np.exp(network.log_probabilities(all_trigrams)).reshape(3, 3, 3)
    assert probabilities.sum(axis=0) == pytest.approx(1, abs=1e-5)
    assert min(probabilities[1, 0, 0], probabilities[0, 0, 1]) > 0.9


def test_token_exponentials_are_reused_across_contexts(monkeypatch):
    network = LogBilinear(np.full(256, 1 / 256), 8, buckets=50)
    input_sizes = []
    original_exp = np.exp
    rows = np.random.default_rng(1).integers(256 * 51, size=(20_000, 3))
    monkeypatch.setattr(
        np,
        "exp",
        lambda x, **kwargs: input_sizes.append(x.size) or original_exp(x, **kwargs),
    )
    assert network.log_probabilities(rows) == pytest.approx(-math.log(256))
    assert sum(input_sizes) < 256 * len(rows) / 10


@pytest.mark.parametrize("spread", [0.1, 2, 50])
def test_normalisers_match_logsumexp_including_large_scores(spread):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, spread, (60, 6))
    output_weights = rng.normal(0, 1, (300, 6))
    tokens = rng.integers(60, size=(2, 900))
    pairs = rng.zipf(1.3, (2, 4000)) % 900
    bias = rng.normal(-8, 3, 300)
    scores = embeddings[tokens[:, pairs]].sum(axis=(0, 1)) @ output_weights.T + bias
    actual = log_normalisers(
        np.float32(embeddings),
        tokens,
        pairs,
        np.float32(output_weights),
        np.float32(bias),
    )
    np.testing.assert_allclose(
        actual, np.logaddexp.reduce(scores, axis=1), rtol=1e-5, atol=1e-5
    )


def test_handles_edge_case_inputs(spark, model):
    docs = with_conflicting_columns(
        documents(spark, ["n1 n2"] * 3, ids=[1, 1, None]), "score", "key"
    )
    rows = model.score(docs).collect()
    assert len(rows) == 3 and len({row[1:] for row in rows}) == 1
    assert model.score(docs.limit(0)).collect() == []
    empty_model_row = CorpusModel(docs.limit(0)).score(docs).first()
    assert empty_model_row[-5:] == pytest.approx((3, 0, 0, 0, 0), abs=1e-5)


def test_scoring_does_not_shuffle_one_row_per_word_or_context(spark, model, tmp_path):
    # Synthetic texts in which every word is unique.
    texts = [
        " ".join(f"w{doc_id}x{position}" for position in range(1000))
        for doc_id in range(50)
    ]
    with rows_moved(spark, tmp_path / "log") as row_counts:
        model.score(documents(spark, texts)).collect()
    assert row_counts["shuffled"] < 50 * 1000 / 20


def test_batched_scores_match_per_document_scores(spark, model, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_RUN_BYTES", 1)
    corpus_counts = Counter(
        token for text in TRAINING_TEXTS for token in tokenize(text)
    )
    texts = [*EDGE_CASE_TEXTS, *map(counting, range(2000, 2030)), generate_text(1, 700)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        rows = collect_sorted_by_id(model.score(documents(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        token_counts = np.array([corpus_counts[token] for token in tokenize(text)])
        tokens = model._vocabulary.tokens(pa.array([*words_of(text), ""]), token_counts)
        log_probs = model._network.log_probabilities(
            trigrams(tokens, np.array([0]), tokens[-1])
        )
        within_class_probs = (token_counts + 0.1) / model._mass[
            tokens % model._vocabulary.symbols
        ]
        assert row.score == pytest.approx(
            (log_probs + np.log(within_class_probs)).sum() / math.log(10)
        )
