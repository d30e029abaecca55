import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtally.llm.byte_bpe import byte_bpe
from playtally.llm.cutting_stock import plan_patterns, solve_relaxation
from playtally.llm.packing import pack_documents
from playtally.llm.queries import BYTE_BPE, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1f",
    "'s",
    "'",
    "the",
    "é",
    "1",
    ".",
    "<",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(ids_of, texts):
    encoder = byte_bpe(Path(tokenizer_file(BYTE_BPE)).read_text(encoding="utf-8"))
    flat_ids, offsets = encoder.encode(pa.array(texts))
    assert [list(token_ids) for token_ids in np.split(flat_ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**11)))
def test_patterns_respect_capacity_and_match_histogram(histogram):
    packed_counts = Counter()
    for pattern, n_sequences in plan_patterns(histogram, 40):
        assert (
            n_sequences > 0
            and sum(size * count for size, count in pattern.items()) <= 40
        )
        packed_counts.update(
            {size: count * n_sequences for size, count in pattern.items()}
        )
    assert packed_counts == histogram


def test_column_generation_outperforms_first_fit():
    # First fit needs 11,000 sequences; 51 + 26 + 23 and 27 + 27 + 23 + 23 fill 9,000 exactly.
    plan = plan_patterns({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
    assert sum(n_sequences for _, n_sequences in plan) == 9000
    _, pattern_counts = solve_relaxation(
        np.array([45, 36, 31, 14]), np.array([97, 610, 395, 211]), 100, 0
    )
    assert pattern_counts.sum() == pytest.approx(452.25)


def sequence_sizes(chunks):
    sizes = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sizes[chunk.sequence_id]
        sizes[chunk.sequence_id] += chunk.length
    assert sorted(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_packs_every_token_once_with_little_padding(spark, ids_of):
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randint(1, 90)) for seed in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        " a" * 127,
        *[generate_text(2, 11)] * 300,
    ]
    chunks = pack_documents(
        documents(spark, texts), tokenizer_file(BYTE_BPE), 0, 128
    ).collect()
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(chunk.token_ids),
        )
        assert chunk.length == min(chunk.doc_tokens - chunk.start, 128)
        tokens_by_doc[chunk.doc_id] += chunk.token_ids
    assert tokens_by_doc == {
        doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(texts)
    }
    sizes = sequence_sizes(chunks)
    assert max(sizes) <= 128 and sum(sizes) >= 0.99 * 128 * len(sizes)


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        documents(spark, ["a b"] * 4, ids=[1, 1, None, None]), "length", "salt"
    )
    chunks = pack_documents(docs, tokenizer_file(BYTE_BPE), 0, 7).collect()
    assert Counter(chunk.doc_id for chunk in chunks) == {1: 2, None: 2}
    assert sequence_sizes(chunks) == [6, 6]
    assert pack_documents(docs.limit(0), tokenizer_file(BYTE_BPE), 0).collect() == []
