"""Tests for operators that mitigate data skew by distributing hot keys across tasks."""

from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from playtally.operators import joins
from playtally.operators.audience import similar_audiences
from playtally.operators.graph import components, find_connected_components, page_rank
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.session import HOT_KEY_ROWS, overridden
from playtally.sources.scratch import materialize
from tests.rows import to_sorted_tuples
from tests.workload import rows_moved

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def no_broadcast(spark):
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "1"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half of the rows share one key."""
    key_expr = r"if(id % 2 = 0, 'hot \"\\ 🎵', concat('k', id % 301)) AS key"
    return materialize(
        spark.range(6000).selectExpr(key_expr, "id * id - 99 AS seq", "id % 7 AS n"),
        "t",
    )


def test_range_chunks_split_hot_key_and_preserve_next_row(skewed):
    rows = sorted(RangeChunker(skewed, ["key", "seq"]).with_next().collect())
    assert [row.next for row in rows] == [*(row[:3] for row in rows[1:]), None]
    chunk_ids = [row.chunk for row in rows]
    assert chunk_ids == sorted(chunk_ids)
    assert max(Counter(chunk_ids).values()) < len(rows) / 20


def test_next_row_stays_within_group(skewed):
    rows = sorted(RangeChunker(skewed, ["key", "seq"]).with_next(by=["key"]).collect())
    for _, group in groupby(rows, lambda row: row.key):
        group_rows = list(group)
        assert [row.next for row in group_rows] == [
            *(row[:3] for row in group_rows[1:]),
            None,
        ]


@pytest.mark.parametrize("count", [1, 2, 5, 6000])
def test_running_sums_carry_across_chunks(skewed, count):
    chunked_df = RangeChunker(skewed, ["key", "seq"], lambda row_count: count).assign(
        skewed
    )
    running_sums_df = with_preceding_aggregate(
        chunked_df, "before", "sum", "n", order="seq", by=["key"]
    )
    for _, group in groupby(
        to_sorted_tuples(running_sums_df, "key", "seq", "n", "before"),
        lambda row: row[0],
    ):
        _, _, values, preceding_sums = zip(*group)
        assert list(preceding_sums) == [0, *accumulate(values[:-1])]


def test_single_chunk_scans_input_only_once(spark, tmp_path):
    with rows_moved(spark, tmp_path / "log") as metrics:
        chunker = RangeChunker(spark.range(100), ["id"], count=lambda row_count: 1)
    assert (chunker.last, metrics["read"]) == (0, 100)


def test_range_chunker_handles_empty_input(skewed):
    assert (
        RangeChunker(skewed.filter("n < 0"), ["key", "seq"]).with_next().collect() == []
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_hot_and_null_keys(
    spark, no_broadcast, how
):
    fact_df = spark.range(9000).selectExpr("id", "array(0, NULL, id)[id % 3] AS k")
    lookup_df = spark.range(5000).selectExpr("id AS k", "-id AS value")
    with overridden(spark, NO_COALESCE_CONF):
        joined_df = joins.lookup_join(fact_df, lookup_df, "k", "id", how)
        partition_sizes = Counter(
            to_sorted_tuples(joined_df.selectExpr("spark_partition_id()"))
        )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        fact_df.join(lookup_df, "k", how)
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 4


def test_hot_key_requires_both_high_row_count_and_large_share(spark):
    def find_hot_keys(row_count):
        df = spark.range(row_count).selectExpr("if(id % 3 = 0, -1, id % 50) AS k")
        return to_sorted_tuples(df.filter(joins.HotKeys(df, "k").matches).distinct())

    assert find_hot_keys(3_000) == []
    assert find_hot_keys(3_000_000) == [(-1,)]


def test_skew_handling_does_not_change_similar_audiences(spark):
    song_id_expr = "string(if(id % 3 = 0, -1, pmod(hash(id), 60))) AS song_id"
    plays_df = spark.range(2000).selectExpr("string(id DIV 5) AS user_id", song_id_expr)
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS: "1"}
    ):
        actual = to_sorted_tuples(similar_audiences(plays_df, hits=5))
    assert len(actual) == 50 and actual == to_sorted_tuples(
        similar_audiences(plays_df, hits=5)
    )


def test_only_small_tables_are_broadcast(spark, skewed):
    assert joins.fits_broadcast(skewed)
    assert not joins.fits_broadcast(spark.range(10**9))


def test_finds_connected_components_of_chain_and_star_across_tasks(spark):
    chain_edges = [
        (f"c{member:03}", f"link{member + step}")
        for member in range(300)
        for step in (0, 1)
    ]
    star_edges = [(f"h{member:03}", "hub") for member in range(200)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, ("alone", "own")], "member STRING, link STRING"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assignments = to_sorted_tuples(
            find_connected_components(materialize(edges_df, "t"), "member", "link")
        )
    assert assignments == sorted(
        {(member, f"{member[0]}000") for member, _ in [*chain_edges, *star_edges]}
    )


def test_contracts_graphs_exceeding_edges_per_task(spark):
    edges_df = (
        spark.range(3000).filter("id % 1000 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assignments = to_sorted_tuples(components(edges_df, edges_per_task=300))
    assert [node for node, _ in assignments] == list(range(3000))
    assert len({root for _, root in assignments}) == 3
    assert all(node // 1000 == root // 1000 for node, root in assignments)


def test_page_rank_matches_power_iteration_without_broadcasts(spark, no_broadcast):
    rng, node_count = Random(1), 30
    weights = np.zeros((node_count, node_count))
    for _ in range(90):
        weights[rng.choice([0, rng.randrange(20)]), rng.randrange(25)] += 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / node_count
    )
    expected = np.full(node_count, 1 / node_count)
    for _ in range(3):
        expected = 0.15 / node_count + 0.85 * expected @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    edges = materialize(
        spark.createDataFrame(edges, "node LONG, target LONG, weight LONG"), "t"
    )
    scores = to_sorted_tuples(
        page_rank(spark.range(node_count).toDF("node"), edges, iterations=3)
    )
    np.testing.assert_allclose([score for _, score in scores], expected, rtol=1e-12)
