"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

import pytest

from playtally.llm.queries import BYTE_BPE_RANKS, tokenizer_file
from playtally.llm.secret_scan import scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture
def scan(spark):
    ranks_path = tokenizer_file(BYTE_BPE_RANKS)
    return lambda texts: collect_sorted_by_id(
        scan_secrets(documents(spark, texts), ranks_path)
    )


def random_key(seed, size=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=size)
    )


def test_detects_and_redacts_known_patterns(scan):
    cases = {
        '🎵 API_Key" : "made-up-value" end': [("assign", 2, 27)],
        "token=elevenchars token=twelve.chars": [("assign", 18, 36)],
        "token=token=x toKen=made-up-value": [],
        f"AKIA{'X' * 13} AKIA{'X' * 14}": [("access", 18, 36)],
        f"{'a' * 15} x{'a' * 16}x": [("hex", 17, 33)],
        f"secret: {'0f' * 10}": [("assign", 0, 28), ("hex", 8, 28)],
    }
    rows = scan(list(cases))
    assert [list(map(tuple, row.secrets)) for row in rows] == list(cases.values())
    assert rows[0].redacted == '🎵 API_Key" : "[SECRET]" end'
    assert rows[-1].redacted == "secret: [SECRET]"


def test_detects_random_strings_without_keywords(scan):
    rows = scan(
        [f"héllo {random_key(seed, 24 + seed % 40)}, bye" for seed in range(300)]
    )
    redacted_rows = [row for row in rows if row.redacted == "héllo [SECRET], bye"]
    assert len(redacted_rows) >= 294
    assert {row.secrets[0].kind for row in redacted_rows} == {"random"}


@pytest.mark.parametrize(
    ("alphabet", "size", "form"),
    [
        (string.ascii_lowercase, 32, "{}"),
        (string.ascii_uppercase, 32, "{}"),
        (string.ascii_lowercase, 32, "made_up_{}42"),
        (string.ascii_letters + string.digits, 16, "{}"),
        (string.ascii_lowercase + string.digits, 16, "{}"),
    ],
)
def test_detects_short_and_single_case_keys(scan, alphabet, size, form):
    keys = (
        "".join(random.Random(seed).choices(alphabet, k=size)) for seed in range(300)
    )
    rows = scan([f"use {form.format(key)}, bye" for key in keys])
    assert sum(row.redacted == "use [SECRET], bye" for row in rows) >= 280


def test_ignores_long_single_case_words_and_short_identifiers(scan):
    text = "keitstlichschenverpf Donaudampfschifffahrtsgesellschaft electroencephalography2"
    identifiers = (
        "convertUTF8ToUTF16 Win32APIWrapper2 x86_64-linux-gnu INV202503030001234"
    )
    assert [row.secrets for row in scan([text.lower(), text.upper(), identifiers])] == [
        [],
        [],
        [],
    ]


def test_ignores_digests_identifiers_and_words(scan):
    benign_texts = [
        "123e4567-e89b-12d3-a456-426614174000",
        "D41D8CD98F00B204E9800998ECF8427E",
        f"sha256-{random_key(1, 43)}=",
        "AbstractSingletonProxyFactoryBean XMLHttpRequestEventTarget2D",
        "MAX_RETRIES_PER_HTTP2_STREAM https://example.org/docs/v2/zzqx/getting-started",
        "Donaudampfschifffahrtsgesellschaft 2025-03-03T101500Z-000123",
        generate_text(1, 300).replace(" ", ""),
        *EDGE_CASE_TEXTS,
    ]
    assert [(row.secrets, row.redacted) for row in scan(benign_texts)] == [
        ([], text or "") for text in benign_texts
    ]


def test_scans_very_long_texts_without_truncation(scan):
    long_text = generate_text(2, 200_000)
    trailing_key_row, long_key_row = scan(
        [f"{long_text} {random_key(3)}", random_key(4, 300_000)]
    )
    assert trailing_key_row.redacted == f"{long_text} [SECRET]"
    assert long_key_row.redacted == "[SECRET]"


def test_handles_edge_case_inputs(spark):
    ranks_path = tokenizer_file(BYTE_BPE_RANKS)
    docs = with_conflicting_columns(
        documents(spark, [random_key(1)] * 3, ids=[1, 1, None]), "secrets"
    )
    assert [len(row.secrets) for row in scan_secrets(docs, ranks_path).collect()] == [
        1,
        1,
        1,
    ]
    assert scan_secrets(documents(spark, []), ranks_path).collect() == []
