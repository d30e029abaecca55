import math
import random
from collections import Counter
from statistics import fmean

import pytest

from playtally.llm.gram_passes import PassSizes
from playtally.llm.word_model import WordModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.workload import rows_moved

ORDER = 5
TRAINING_TEXTS = [
    *(
        replace_random_words(generate_text(seed % 23, 40), 4, seed % 31)
        for seed in range(70)
    ),
    "one",
    None,
]


def get_ngrams(tokens):
    padded = [None] * (ORDER - 1) + [*tokens, ""]
    return [tuple(padded[start : start + ORDER]) for start in range(len(tokens) + 1)]


def build_reference_model(sequences, vocab_size):
    discounted_counts = Counter()
    context_totals = Counter()
    backoff_mass = Counter()
    ngram_counts = Counter(
        ngram for tokens in sequences for ngram in get_ngrams(tokens)
    )
    for _ in range(ORDER):
        n, discounts = Counter(ngram_counts.values()), [0.5, 1, 1.5]
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
            discounts = estimates if min(estimates) > 0 else discounts
        for ngram, count in ngram_counts.items():
            discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
            context_totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
        ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def probability(ngram):
        if not ngram:
            return 1 / vocab_size
        context = ngram[:-1]
        lower_order_prob = probability(ngram[1:])
        return (
            (discounted_counts[ngram] + backoff_mass[context] * lower_order_prob)
            / context_totals[context]
            if context_totals[context]
            else lower_order_prob
        )

    return lambda ngram: math.log(probability(ngram))


def test_perplexities_match_kneser_ney_reference_and_depend_on_word_order(spark):
    vocabulary = {"", *(word for text in TRAINING_TEXTS for word in words_of(text))}
    word_log_prob = build_reference_model(
        map(words_of, TRAINING_TEXTS), len(vocabulary) + 1
    )
    byte_log_prob = build_reference_model(map(str.encode, vocabulary), 255)

    def score(ngram):
        oov_log_prob = (
            0
            if ngram[-1] in vocabulary
            else fmean(map(byte_log_prob, get_ngrams(ngram[-1].encode())))
        )
        return word_log_prob(ngram) + oov_log_prob

    # The shuffled text is synthetic test data.
    shuffled_text = " ".join(random.Random(1).sample(generate_text(1, 40).split(), 40))
    texts = [
        generate_text(1, 40),
        shuffled_text,
        *EDGE_CASE_TEXTS,
        TRAINING_TEXTS[0],
        generate_text(99, 8000),
        generate_text(1, 30, "east"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "perplexity", "block", "shard"
    )
    rows = collect_sorted_by_id(
        WordModel(documents(spark, TRAINING_TEXTS), ORDER).perplexities(docs_df)
    )
    expected = [
        math.exp(-fmean(map(score, get_ngrams(words_of(text))))) for text in texts
    ]
    assert [row.perplexity for row in rows] == pytest.approx(expected, rel=1e-5)
    assert rows[1].perplexity > 10 * rows[0].perplexity
    assert {(row.block, row.shard, row["a.b"]) for row in rows} == {("clash",) * 3}


def test_multiple_passes_and_skewed_contexts_do_not_change_perplexity(spark):
    training_texts = [
        *TRAINING_TEXTS,
        *(f"a b c d e {generate_text(seed, 3)}" for seed in range(40)),
    ]
    vocabulary = {"", *(word for text in training_texts for word in words_of(text))}
    word_log_prob = build_reference_model(
        map(words_of, training_texts), len(vocabulary) + 1
    )
    # The reversed text is synthetic test data.
    texts = [
        *training_texts[::5],
        None,
        "a b c d e a b",
        " ".join(words_of(training_texts[0])[::-1]),
    ]
    pass_sizes = PassSizes(crowded_tokens=12, pass_tokens=1000, max_passes=3)
    model = WordModel(documents(spark, training_texts), ORDER, pass_sizes)
    expected = [
        math.exp(-fmean(map(word_log_prob, get_ngrams(words_of(text)))))
        for text in texts
    ]
    rows = collect_sorted_by_id(model.perplexities(documents(spark, texts)))
    assert [row.perplexity for row in rows] == pytest.approx(expected, rel=1e-5)


def test_training_shuffles_fewer_rows_than_input_words(spark, tmp_path):
    rng = random.Random(1)
    # Synthetic texts of random words, so nearly all higher-order n-grams are distinct.
    random_texts = [
        " ".join(f"w{rng.randrange(50)}" for _ in range(1000)) for _ in range(100)
    ]
    with rows_moved(spark, tmp_path / "log") as metrics:
        WordModel(documents(spark, random_texts), ORDER)
    assert metrics["shuffled"] < 100 * 1000 / 4


def test_scoring_scans_input_once_for_size_and_once_for_tokens(spark):
    docs_df = documents(spark, TRAINING_TEXTS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    model = WordModel(docs_df.filter("doc_id < 10"), 2)
    assert len(
        model.perplexities(docs_df.mapInArrow(count_rows, docs_df.schema)).collect()
    ) == len(TRAINING_TEXTS)
    assert rows_read.value == 2 * len(TRAINING_TEXTS)
