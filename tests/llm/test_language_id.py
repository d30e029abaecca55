from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from playtally.llm.language_id import (
    build_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    LANGUAGES,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    labels = [*LANGUAGES * 10, *["north"] * 60]
    texts = [generate_text(seed, 60, language) for seed, language in enumerate(labels)]
    return fit_language_model(
        documents(spark, [*texts, None, "abc"], lang=[*labels, "mute", None])
    )


def test_identifies_language_of_unseen_short_texts(spark, model):
    labels = LANGUAGES * 25
    texts = [
        generate_text(1000 + seed, 6, language).upper()
        for seed, language in enumerate(labels)
    ]
    rows = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    assert model.languages == tuple(sorted(LANGUAGES))
    assert [row.lang_pred for row in rows] == labels
    assert all(0.9 <= row.score <= 1 and not row.ambiguous for row in rows)


def test_texts_without_known_features_are_ambiguous(spark, model):
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, [None, "", "12 + 3 🎵", "日本語"]), model)
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3].lang_pred in LANGUAGES
    assert all(row.ambiguous for row in rows)


def test_long_texts_are_not_truncated(spark, model):
    text = f"{generate_text(1, 20_000, 'west')} {generate_text(2, 200_000, 'south')}"
    assert (
        identify_languages(documents(spark, [text]), model).first().lang_pred == "south"
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits(model):
    for bit in range(model.code.shape[1]):
        margins = 3.0 * model.code
        margins[:, bit] *= -1
        assert list(model.decode(margins)[0]) == [0, 1, 2, 3]
    ambiguous_margins = 3.0 * model.code[:1] + 3.1 * model.code[1:2]
    reliability = model.reliability.copy()
    reliability[0, model.code[0] != model.code[1]] /= 2
    assert model.decode(ambiguous_margins)[0] == 1
    assert replace(model, reliability=reliability).decode(ambiguous_margins)[0] == 0


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_meet_minimum_hamming_distance(languages):
    codewords = build_codewords(languages)
    assert min(np.mean(a != b) for a, b in combinations(codewords, 2)) >= 0.25
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_handles_edge_case_inputs(spark, model):
    texts = [generate_text(1, 9, "east")] * 3
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, None]), "score", "lang", "label"
    )
    assert len({row[-3:] for row in identify_languages(docs, model).collect()}) == 1
    assert identify_languages(docs, fit_language_model(docs)).first()[-3:] == (
        "clash",
        1,
        False,
    )
    assert (
        identify_languages(docs, fit_language_model(docs.limit(0))).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).collect() == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(
            documents(spark, ["a", "b"], lang=["x", "y"]), max_languages=1
        )
