import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm.arrays import sizes_to_offsets, mix64
from playtally.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_links,
)
from playtally.llm.partenum import PARTS, shingle_sets, signatures
from playtally.llm.postings import PostingRouter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_text,
    get_shingles,
    with_conflicting_columns,
)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 300), st.integers(30, 100), st.floats(0, 1), st.integers(1, 10**9)
)
def test_sets_at_threshold_share_enough_signatures(overlap, threshold_pct, skew, seed):
    union_size = overlap * 100 // threshold_pct
    features = mix64(seed + np.arange(union_size))
    n_left_only = int(skew * (union_size - overlap))
    sets = [features[: n_left_only + overlap], features[n_left_only:]]
    left, right = (
        np.hstack(
            list(
                signatures(
                    hashes,
                    sizes_to_offsets([len(hashes)]),
                    Fraction(threshold_pct, 100),
                )
            )
        )
        for hashes in sets
    )
    band = min(map(len, sets)).bit_length()
    left = left[:, left[0] % 64 == band]
    right = right[:, right[0] % 64 == band]
    matches = (left[0] == right[0]).reshape(-1, PARTS)
    score = matches.any(axis=1).sum() + matches.all(axis=1).sum()
    assert score >= max(left[2, 0], right[2, 0]) >= 1


def test_duplicates_and_boilerplate_do_not_skew_shards():
    router = PostingRouter(Fraction(4, 5), shards=200)
    shard_sizes = Counter()
    footer = generate_text(1, 30)
    for batch in range(300):
        texts = [footer, *(f"page{batch}-{i} {footer}" for i in range(4))]
        for bundle in router.bundles(*shingle_sets(pa.array(texts), 5)).to_pylist():
            shard_sizes[bundle["shard"]] += len(bundle["postings"])
    assert max(shard_sizes.values()) < 1.5 * shard_sizes.total() / 200
    assert len(router.bundles(*shingle_sets(pa.array([footer]), 5))) == 0


def brute_force_clusters(texts, join_settings):
    sets = [get_shingles(text, join_settings.width) for text in texts]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= join_settings.ratio * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(sets[doc_id]), cluster_ids[doc_id]) for doc_id in range(len(texts))
    ]


def brute_force_edges(texts, join_settings):
    sets = [get_shingles(text, join_settings.width) for text in texts]
    edge_counts = [0] * len(texts)
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= join_settings.ratio * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            edge_counts[a] += 1
            edge_counts[b] += 1
    return edge_counts


@pytest.mark.parametrize("join", [JoinSettings(), JoinSettings(4, 0.85, block_sets=8)])
def test_groups_match_brute_force(spark, join):
    rng = random.Random(1)
    tokens = [f"w{i}" for i in range(500)]
    long_text = generate_text(1, 40_000)
    footer = generate_text(2, 70)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "TWO WORDS",
            "äö ÄÖ",
            "ÄÖ äö",
            long_text,
            replace_random_words(long_text, 300, 1),
            replace_random_words(long_text, 3000, 2),
        ],
        # Variants of one text, with pairwise similarities above and below the threshold.
        *(
            replace_random_words(generate_text(3, 130), rng.randint(1, 4), seed)
            for seed in range(150)
        ),
        # Transitively connected sliding windows; the first and last do not overlap.
        *(" ".join(tokens[start : start + 70]) for start in range(0, 400, 5)),
        *(
            f"{generate_text(seed, rng.randint(2, 40))} {footer}"
            for seed in range(100, 180)
        ),
        # Prefixes, some exactly at the threshold and in different size bands.
        *(
            generate_text(size, n_words)
            for size in range(20, 40)
            for n_words in (size, size + 3 + size % 3)
        ),
        *[generate_text(4, 50)] * 60,
    ]
    rng.shuffle(texts)
    group_rows = collect_sorted_by_id(
        near_duplicate_groups(documents(spark, texts), join)
    )
    assert list(map(tuple, group_rows)) == brute_force_clusters(texts, join)
    link_rows = collect_sorted_by_id(
        near_duplicate_links(documents(spark, texts), join)
    )
    assert [row[:3] for row in link_rows] == group_rows
    assert [row.n_links for row in link_rows] == brute_force_edges(texts, join)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (7, text),
        (7, text),
        (None, text),
        (9, replace_random_words(text, 1, 1)),
        (9, other_text),
    ]
    rows += [(None, generate_text(3, 9)), (3, None), (4, "")]
    docs = documents(spark, [row[1] for row in rows], ids=[row[0] for row in rows])
    docs = with_conflicting_columns(docs, "document_key", "set_id", "component_id")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], *rows[4:]]
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_input_without_shingles(spark, texts):
    group_rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert list(map(tuple, group_rows)) == [(0, 0, 0)] * len(texts)
    assert near_duplicate_links(documents(spark, texts)).collect() == [
        (0, 0, 0, 0)
    ] * len(texts)
