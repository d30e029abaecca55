import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.repetition import RepetitionRules, check_repetition, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)


@settings(deadline=None)
@given(st.lists(st.integers(1, 2), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp[1:]) == [
        len(os.path.commonprefix(pair)) for pair in pairwise(suffixes)
    ]


def find_repeated_positions(words, width):
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return sorted({start + offset for start in starts for offset in range(width)})


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        " ".join(rng.choices(["é", "bb\n"], k=rng.randint(5, 70))) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:3],
        generate_text(1, 50),
        generate_text(1, 50),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(check_repetition(documents(spark, texts))),
        strict=True,
    ):
        text, words = text or "", words_of(text)
        repeated_words = [
            words[position] for position in find_repeated_positions(words, 8)
        ]
        lines = [line for line in text.split("\n") if words_of(line)]
        widths = [
            width
            for width in range(8, len(words))
            if find_repeated_positions(words, width)
        ]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert (row.n_repeat_words, row.repeat_chars) == (
            len(repeated_words),
            sum(map(len, repeated_words)),
        )
        assert row.longest_repeat == max(widths, default=0)
        assert (
            words_of(" ".join(text[start:end] for start, end in row.repeat_spans))
            == repeated_words
        )


def test_each_threshold_is_enforced_independently(spark):
    def make_text_with_repeat(n_repeated, n_filler):
        words = [f"w{i:04}" for i in range(n_repeated + n_filler)]
        return " ".join(words + words[:n_repeated])

    cases = {
        generate_text(1, 20): True,
        generate_text(1, 19): False,
        None: False,
        make_text_with_repeat(15, 70): True,
        make_text_with_repeat(15, 69): False,
        make_text_with_repeat(200, 1200): True,
        make_text_with_repeat(201, 1200): False,
        make_text_with_repeat(201, 3000): True,
    }
    rows = collect_sorted_by_id(
        check_repetition(documents(spark, list(cases)), RepetitionRules())
    )
    assert [row.kept for row in rows] == list(cases.values())


def test_handles_very_long_texts(spark):
    repetitive_row, clean_row = collect_sorted_by_id(
        check_repetition(documents(spark, ["la " * 400_000, generate_text(2, 200_000)]))
    )
    assert (
        repetitive_row.n_repeat_words,
        repetitive_row.longest_repeat,
        repetitive_row.kept,
    ) == (400_000, 399_999, False)
    assert (clean_row.n_words, clean_row.kept) == (200_000, True)


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(1, 30)] * 3, ids=[1, 1, None]),
        "kept",
        "N_WORDS",
    )
    rows = check_repetition(docs).collect()
    assert [(row.n_words, row.kept, row["a.b"]) for row in rows] == [
        (30, True, "clash")
    ] * 3
    assert check_repetition(documents(spark, [])).collect() == []
    assert [
        row.n_words for row in check_repetition(documents(spark, [None])).collect()
    ] == [0]
