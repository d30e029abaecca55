import random

import pytest
from sentencepiece import SentencePieceProcessor

from playtally.llm.piece_lattice import decode_pieces, encode_pieces
from playtally.llm.queries import PIECE_MODEL, tokenizer_file
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(PIECE_MODEL)


def test_encoding_matches_sentencepiece_and_round_trips(spark, path):
    tokenizer = SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    pieces = [
        tokenizer.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, len(tokenizer))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, 500, language) for language in LANGUAGES),
        generate_text(2, 100_000),
        "<s> </s> <unk> <0x41> \U0010ffff ﬁ",
        # Runs of a repeated character cause a tie at every merge.
        *(
            f"a{character * size}b"
            for character in " a-.="
            for size in (*range(1, 40), 254, 300)
        ),
        *("".join(rng.choices(pieces, k=40)) for _ in range(200)),
        *("".join(rng.choices("aeinst  ", k=200)) for _ in range(100)),
    ]
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(documents(spark, texts), path), path)
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.piece_ids == tokenizer.encode(text or "")
        assert row.text == (text or "")


def test_decodes_missing_special_and_invalid_ids(spark, path):
    tokenizer = SentencePieceProcessor(model_file=path)
    id_lists = [
        None,
        [],
        [1, *tokenizer.encode("hi"), 2],
        [0],
        [None],
        [-1],
        [10**6],
        [3 + 0xC3],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id INT, piece_ids ARRAY<INT>"
    )
    texts = [
        row.text
        for row in collect_sorted_by_id(decode_pieces(encoded_df.coalesce(1), path))
    ]
    assert texts == ["", "", "hi", *[tokenizer.decode([0])] * 4, "�"]


def test_decoding_spaces_and_space_markers_matches_sentencepiece(spark, path):
    tokenizer = SentencePieceProcessor(model_file=path)
    space_id, *marker_ids = (
        tokenizer.piece_to_id(f"<0x{byte:02X}>") for byte in " ▁".encode()
    )
    word_ids = tokenizer.encode("hi")
    indented_ids = tokenizer.encode("  hi")
    id_lists = [
        [space_id, *word_ids],
        [1, space_id, *word_ids],
        [*marker_ids, *word_ids, *marker_ids],
        [1, 2, *indented_ids],
        indented_ids,
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_lists), "doc_id INT, piece_ids ARRAY<INT>"
    )
    texts = [
        row.text
        for row in collect_sorted_by_id(decode_pieces(encoded_df.coalesce(1), path))
    ]
    assert texts == tokenizer.decode(id_lists)


def test_handles_edge_case_inputs(spark, path):
    docs = with_conflicting_columns(
        documents(spark, [None, None, ""], ids=[1, 1, None]), "piece_ids", "key"
    )
    rows = collect_sorted_by_id(encode_pieces(docs, path))
    assert [(row.doc_id, row.key, row.piece_ids) for row in rows] == [
        (doc_id, "clash", []) for doc_id in (1, 1, None)
    ]
    assert decode_pieces(encode_pieces(docs.limit(0), path), path).collect() == []
