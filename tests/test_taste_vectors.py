"""Tests for taste vectors and the shuffle cost of the queries built on them."""

import numpy as np
import pytest

from playtally.models.taste import distinct_user_song_pairs
from playtally.models.taste_vectors import AXES, taste_vectors
from playtally.plans import named_queries
from playtally.session import HOT_KEY_ROWS, overridden
from playtally.sources.tables import read_table
from tests.rows import to_sorted_tuples
from tests.workload import rows_moved

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def bytes_per_pair(spark, sample_dir, tmp_path):
    def measure(query_name):
        with overridden(spark, LARGE_SCALE_CONF), rows_moved(
            spark, tmp_path / "log"
        ) as metrics:
            named_queries()[query_name](spark, sample_dir).collect()
        pairs = distinct_user_song_pairs(read_table(spark, sample_dir, "plays"))
        return metrics["shuffled_bytes"] / pairs.count()

    return measure


@pytest.fixture(scope="module")
def moved_per_pair(spark, tmp_path_factory):
    """Return vector training workload metrics per user-song pair, on data with little partial aggregation."""
    id_exprs = (
        "hex(hash(id DIV 20)) AS user_id",
        "hex(hash(pmod(hash(id), 6000))) AS song_id",
    )
    pairs = distinct_user_song_pairs(spark.range(60_000).selectExpr(*id_exprs))
    log_path = tmp_path_factory.mktemp("vectors") / "log"
    with overridden(spark, LARGE_SCALE_CONF), rows_moved(spark, log_path) as metrics:
        taste_vectors(pairs)
    pair_count = pairs.count()
    return {name: total / pair_count for name, total in metrics.items()}


def test_vectors_match_numpy_reference_with_skewed_song_and_user_keys(spark):
    user_expr = "if(id < 300, 0, id DIV 4 - 74)"
    song_expr = "if(id < 300, id, if(id % 4 = 0, 0, pmod(hash(id), 300)))"
    plays = spark.range(1500).selectExpr(
        f"string({user_expr}) user_id", f"string({song_expr}) song_id"
    )
    pairs = distinct_user_song_pairs(plays)
    interactions = np.zeros((301, 300))
    for user_id, song_id in pairs.collect():
        interactions[int(user_id), int(song_id)] = 1
    init_exprs = (
        f"xxhash64({axis}, string(id)) / power(2, 63)" for axis in range(len(AXES))
    )
    expected = np.array(
        spark.range(len(interactions)).selectExpr(*init_exprs).collect()
    )
    for _ in range(3):
        expected = interactions @ (
            interactions.T @ expected / interactions.sum(axis=0)[:, None]
        )
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    with overridden(spark, {HOT_KEY_ROWS: "1"}):
        vectors = taste_vectors(pairs).selectExpr(
            "int(user_id) AS id", "song_count", *AXES
        )
    actual = np.array(to_sorted_tuples(vectors))
    assert actual[:, 1].tolist() == interactions.sum(axis=1).tolist()
    np.testing.assert_allclose(actual[:, 2:], expected, atol=1e-6)


def test_recommendations_shuffle_few_bytes_per_pair(bytes_per_pair):
    assert bytes_per_pair("recommend_songs") < 400


def test_segment_charts_shuffle_few_bytes_per_pair(bytes_per_pair):
    assert bytes_per_pair("taste_segment_charts") < 420


def test_segments_shuffle_few_bytes_per_pair(bytes_per_pair):
    assert bytes_per_pair("listener_taste_segments") < 300


def test_sparse_partial_sums_are_compressed_for_shuffle(moved_per_pair):
    assert moved_per_pair["shuffled_bytes"] < 255


def test_vector_training_shuffles_far_fewer_rows_than_pairs(moved_per_pair):
    assert moved_per_pair["shuffled"] < 0.25


def test_partial_sums_for_popular_songs_are_not_shuffled_as_separate_vectors(
    spark, tmp_path
):
    id_exprs = (
        "hex(hash(id DIV 10)) AS user_id",
        "hex(hash(pmod(hash(id), 400))) AS song_id",
    )
    pairs = distinct_user_song_pairs(spark.range(100_000).selectExpr(*id_exprs))
    with overridden(spark, LARGE_SCALE_CONF), rows_moved(
        spark, tmp_path / "log"
    ) as metrics:
        taste_vectors(pairs)
    assert metrics["shuffled_bytes"] / pairs.count() < 100
