"""Iterative graph algorithms, checkpointed to limit recomputation after an executor failure."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playtally.operators.grouping import aggregate
from playtally.operators.joins import HotKeys, estimate_input_bytes, lookup_join
from playtally.session import get_shuffle_partitions
from playtally.sources.scratch import materialize, ship_library

_EDGES_PER_TASK = 500_000
# Task startup overhead would dominate for edge partitions smaller than this.
_EDGE_PARTITION_BYTES = 512 * 1024
_ITERATIONS_PER_CHECKPOINT = 5
_HUB_NODE_ID = -1


def find_connected_components(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Group the strings in ``member_col`` that share a ``link_col`` value, directly or transitively.

    Returns ``member_col`` and ``group_id``, the smallest member of the component. Members that
    share no link are omitted. Each member connects to one hub per link, avoiding all-pairs edges.
    """
    hubs = aggregate(
        memberships, [link_col], f"min({member_col}) AS hub", "count(*) AS members"
    )
    hubs = materialize(hubs.where("members > 1").drop("members"), "hubs")
    edges = lookup_join(memberships, hubs, link_col, member_col).selectExpr(
        f"{member_col} AS a", "hub AS b"
    )
    nodes = components(edges.where("a != b"))
    group_ids = materialize(
        aggregate(nodes, ["leader"], "min(node) AS group_id"), "group-ids"
    )
    return lookup_join(nodes, group_ids, "leader", "node").selectExpr(
        f"node AS {member_col}", "group_id"
    )


def components(edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK) -> DataFrame:
    """Return ``node, leader`` for each endpoint of edges ``a, b``; connected nodes share a leader.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges nodes into a neighbour using a new pseudo-random order,
    so even a chain of n nodes takes about log n iterations. Contraction stops once at most
    ``edges_per_task`` edges remain, and a single task resolves the rest.
    """
    leader_mappings = []
    for iteration in count():
        edges = materialize(edges, "edges")
        if edges.count() <= edges_per_task:
            break
        symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").hint(
            "rebalance", "a"
        )
        local_roots = _find_local_components(
            symmetric_edges.sortWithinPartitions("a"), iteration, edges_per_task
        )
        local_roots = materialize(local_roots, "forests")
        leader_expr = f"min(struct(xxhash64(root, {iteration}), root)).root AS leader"
        leaders = materialize(aggregate(local_roots, ["node"], leader_expr), "leaders")
        leader_mappings.append(leaders)
        leader_root_pairs = (
            local_roots.join(leaders, "node")
            .selectExpr("leader AS a", "root AS node")
            .distinct()
        )
        contracted = lookup_join(leader_root_pairs, leaders, "node", "a").selectExpr(
            "a", "leader AS b"
        )
        edges = contracted.where("a != b").distinct()
    final_roots = _find_local_components(edges.coalesce(1), iteration, edges_per_task)
    nodes = materialize(final_roots.withColumnRenamed("root", "leader"), "components")
    for mapping in reversed(leader_mappings):
        final_leaders = nodes.selectExpr("node AS leader", "leader AS final")
        resolved = lookup_join(
            mapping, final_leaders, "leader", "node", "left"
        ).selectExpr("node", "coalesce(final, leader) AS leader")
        nodes = materialize(resolved, "components")
    return nodes


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        low = np.minimum(roots[src], roots[dst])
        high = np.maximum(roots[src], roots[dst])
        np.minimum.at(roots, high, low)
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_local_components(
    edges: DataFrame, iteration: int, edge_buffer_size: int
) -> DataFrame:
    """Compute partition-local components as ``node, root`` to reduce the number of iterations."""

    def compute_roots(edges_pdf: pd.DataFrame) -> pd.DataFrame:
        endpoint_codes, nodes = pd.factorize(
            np.concatenate([edges_pdf["a"], edges_pdf["b"]])
        )
        priorities = np.empty(len(nodes), dtype=np.int64)
        priorities[endpoint_codes] = np.concatenate(
            [edges_pdf["a_priority"], edges_pdf["b_priority"]]
        )
        order = np.argsort(priorities)
        nodes, (src, dst) = nodes[order], np.argsort(order)[endpoint_codes].reshape(
            2, -1
        )
        return pd.DataFrame(
            {"node": nodes, "root": nodes[find_component_roots(src, dst, len(nodes))]}
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edge_buffer_size:
                yield compute_roots(pd.concat(buffer))
                buffer = []
        if buffer:
            yield compute_roots(pd.concat(buffer))

    ship_library(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    with_priorities = edges.selectExpr(
        "*",
        f"xxhash64(a, {iteration}) AS a_priority",
        f"xxhash64(b, {iteration}) AS b_priority",
    )
    return with_priorities.mapInPandas(
        process_partition, f"node {node_type}, root {node_type}"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over edges ``node, target, weight``, starting from uniform scores.

    Dangling nodes distribute their score evenly over all nodes. This and teleportation add the
    same amount to every node, so that amount is stored once in a virtual *hub* node. Each iteration
    is then a single join and sum, with no global aggregation between iterations.
    """
    # Numeric ids are much cheaper join keys than strings. Materializing keeps them stable.
    indexed_nodes = materialize(
        nodes.selectExpr("node", "monotonically_increasing_id() AS id"), "nodes"
    )
    num_nodes = max(indexed_nodes.count(), 1)
    transitions = materialize(
        _build_transition_edges(indexed_nodes, edges, num_nodes, damping), "links"
    )
    ranks = nodes.sparkSession.range(1).selectExpr(
        f"{_HUB_NODE_ID}L AS id", f"{1 / num_nodes}D AS amount"
    )

    # Partition and cache the edges once so that each iteration shuffles only the ranks.
    hot_keys = HotKeys(transitions, "id")
    join_keys = ["id", "salt"]
    num_partitions = min(
        get_shuffle_partitions(transitions.sparkSession),
        estimate_input_bytes(transitions) // _EDGE_PARTITION_BYTES + 1,
    )
    partitioned_edges = (
        hot_keys.spread(transitions, "target")
        .repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )
    partitioned_edges.persist()
    try:
        for remaining in reversed(range(iterations)):
            contributions = partitioned_edges.join(hot_keys.copy(ranks), join_keys)
            ranks = aggregate(
                contributions, ["target AS id"], "sum(share * amount) AS amount"
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                ranks = materialize(ranks, "ranks")
    finally:
        partitioned_edges.unpersist()
    base_score = ranks.where(f"id = {_HUB_NODE_ID}").selectExpr("sum(amount)").scalar()
    return indexed_nodes.join(ranks, "id", "left").select(
        "node", (expr("coalesce(amount, 0)") + base_score).alias("score")
    )


def _build_transition_edges(
    indexed_nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build ``id, target, share`` edges, where ``share`` scales the rank sent in each iteration."""
    out_weights = aggregate(edges, ["node"], "sum(weight) AS total")
    sources = materialize(
        indexed_nodes.join(out_weights, "node", "left"), "out-weights"
    )
    targets = indexed_nodes.selectExpr("node AS target", "id AS target_id")
    out_edges = lookup_join(edges, sources, "node", "target")
    indexed_edges = lookup_join(
        out_edges, targets, "target", "node", hot=HotKeys(edges, "target")
    )
    teleport_expr = f"if(total IS NULL, 1, {1 - damping}D) / {num_nodes} AS share"
    node_transitions = sources.selectExpr(
        "id", f"{_HUB_NODE_ID}L AS target", teleport_expr
    ).unionByName(
        indexed_edges.selectExpr(
            "id", "target_id AS target", f"{damping}D * weight / total AS share"
        )
    )
    # The hub's rank applies to every node, so its out-edges are the sum of all nodes' out-edges.
    hub_transitions = aggregate(node_transitions, ["target"], "sum(share) AS share")
    return node_transitions.unionByName(
        hub_transitions.selectExpr(f"{_HUB_NODE_ID}L AS id", "target", "share")
    )
