"""Near-duplicate grouping using an exact Jaccard self-join on word shingles.

Identical shingle sets are deduplicated into one node. PartEnum signatures generate candidates,
which are verified exactly in tiles of bounded size. Each tile returns only a spanning forest of its
links, or a link count per set, so no step materializes all pairs of a large group.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from playtally.llm.arrays import (
    to_binary_array,
    flat_bytes,
    flatten_lists,
    in_duplicate_run,
    parent_indices,
    run_starts,
)
from playtally.llm.frames import (
    Columns,
    annotate,
    broadcast_if_small,
    document_key,
    select_distinct_documents,
    sanitize_text,
    exclude_documents,
)
from playtally.llm.partenum import (
    BAND,
    GROUP,
    MIN_THRESHOLD,
    PARTS,
    set_ids,
    shingle_sets,
)
from playtally.llm.postings import shared_postings
from playtally.operators.graph import components, find_component_roots
from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.session import get_shuffle_partitions
from playtally.sources.scratch import (
    materialize,
    materialize_at,
    new_scratch_path,
    temporary_scratch,
)

_SHINGLES_PER_SHARD = 1_000_000
_FEATURES_PER_BATCH = 4096


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking texts whose ``width``-word shingles reach a Jaccard ``threshold``.

    A block holds about ``block_sets`` sets, or fewer if they total ``block_shingles`` shingles.
    These limits bound task memory and do not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    block_sets: int = 256
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.width < 1 or not MIN_THRESHOLD <= self.threshold <= 1:
            raise ValueError(
                f"width must be positive and threshold from {MIN_THRESHOLD} to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the minimum ID among directly or transitively linked documents. Text is
    split on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle width forms
    a single shingle. Shingles and sets are compared by 64-bit hashes. The threshold is inclusive.

    Null or blank texts have no shingles and no links. Rows with a duplicate or null ID are treated
    as ordinary documents, and null IDs sort last. Other columns are ignored.
    """
    return _assign_groups(docs, settings).selectExpr(
        "document_key.doc_id", "n_shingles", "first_key.doc_id AS component_id"
    )


def near_duplicate_links(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Like :func:`near_duplicate_groups`, but add ``n_links``, the number of other similar rows.

    Only direct links are counted, including those to identical texts. The count is exact, so the
    runtime is quadratic in the number of distinct sets in a near-duplicate group.
    """
    return _assign_groups(docs, settings, count_links=True).selectExpr(
        *("document_key.doc_id", "n_shingles", "first_key.doc_id AS component_id"),
        "coalesce(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate group, preserving all columns.

    Rows with the same ID and text count as one document. Documents without words are all kept.
    """
    is_duplicate = "max(document_key != first_key) AS is_copy"
    keys = aggregate(
        _assign_groups(docs, settings),
        ["document_key"],
        is_duplicate,
        "count(*) AS rows",
    )
    duplicate_keys = materialize(keys.filter("is_copy OR rows > 1"), "copies")
    deduplicated = select_distinct_documents(docs, duplicate_keys.filter("NOT is_copy"))
    return exclude_documents(docs, duplicate_keys).unionByName(deduplicated)


def _assign_groups(
    docs: DataFrame, settings: JoinSettings, count_links: bool = False
) -> DataFrame:
    """Return each row's ``document_key`` and ``n_shingles`` with its group's ``first_key``."""

    def fingerprint_texts(texts: pa.Array) -> Columns:
        shingles, bounds = shingle_sets(texts, settings.width)
        return {"set_id": set_ids(shingles, bounds), "n_shingles": np.diff(bounds)}

    texts = docs.select(
        document_key().alias("document_key"), sanitize_text().alias("text")
    )
    members = annotate(
        texts, fingerprint_texts, "set_id BIGINT, n_shingles BIGINT"
    ).drop("text")
    members = materialize(members, "members")
    output_path = new_scratch_path(docs.sparkSession, "groups")
    with temporary_scratch(docs.sparkSession):
        groups = materialize_at(
            _find_representative_keys(members, texts, settings, count_links),
            output_path,
        )
    grouped = lookup_join(members, groups, "set_id", "document_key", "left")
    return grouped.withColumn("first_key", coalesce("first_key", "document_key"))


def _find_representative_keys(
    members: DataFrame, texts: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Return ``set_id, first_key``, and optionally ``n_links``, for each distinct non-empty set."""
    min_key = "min(struct(isnull(document_key.doc_id), document_key)).document_key"
    nodes = aggregate(
        members.filter("n_shingles > 0"), ["set_id"], f"{min_key} AS document_key"
    )
    num_shingles = members.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    shards = max(
        num_shingles // _SHINGLES_PER_SHARD, get_shuffle_partitions(texts.sparkSession)
    )

    candidates = _find_candidates(
        shared_postings(texts, settings.width, settings.ratio, shards)
    )
    sets = _build_candidate_sets(candidates, nodes, texts, settings)
    leaders = _find_components(candidates, sets, settings)
    labeled = _with_leader(nodes, leaders)
    representatives = materialize(
        aggregate(labeled, ["leader"], f"{min_key} AS first_key"), "firsts"
    )
    groups = lookup_join(labeled, representatives, "leader", "set_id").select(
        "set_id", "first_key"
    )
    if not count_links:
        return groups
    doc_counts = aggregate(
        members.filter("n_shingles > 0"), ["set_id"], "count(*) AS copies"
    )
    tiles = _build_counting_tiles(_with_leader(candidates, leaders), sets)
    tiles = tiles.join(
        sets.select("set_id", "shingles").join(doc_counts, "set_id"), "set_id"
    )
    links = _count_tile_links(tiles, settings).union(
        doc_counts.selectExpr("set_id", "copies - 1")
    )
    return groups.join(
        aggregate(links, ["set_id"], "sum(n_links) AS n_links"), "set_id"
    )


def _find_candidates(postings: DataFrame) -> DataFrame:
    """Return ``signature, set_id, hub`` such that any two similar sets share a signature.

    Applies prefix filtering, with each set's signatures sorted by descending frequency. The rarest
    signature shared by two similar sets follows all their other shared signatures, so it is at or
    past the position where the cumulative group score reaches ``needed``. Earlier signatures
    (boilerplate) can be pruned. ``hub`` is the minimum ID of the sets that retain the signature.
    """
    partition_by = f"PARTITION BY set_id, {BAND}"
    postings = postings.repartition("set_id").distinct()
    eligible = postings.selectExpr(
        "*", f"count(*) OVER ({partition_by}) >= needed AS hopeful"
    )
    eligible = materialize(eligible.filter("hopeful").drop("hopeful"), "postings")
    frequencies = aggregate(eligible, ["signature"], "count(*) AS sets").filter(
        "sets > 1"
    )
    order_by = "ORDER BY sets DESC, signature"
    rare_postings = (
        lookup_join(
            eligible, materialize(frequencies, "signatures"), "signature", "set_id"
        )
        .repartition("set_id")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_by}, {GROUP} {order_by}) IN (1, {PARTS}) AS scores",
        )
        .selectExpr("*", f"count_if(scores) OVER ({partition_by} {order_by}) AS score")
        .filter("score >= needed")
    )
    rare_postings = materialize(
        rare_postings.select("signature", "set_id"), "rare-postings"
    )
    hubs = aggregate(
        rare_postings, ["signature"], "min(set_id) AS hub", "count(*) AS sets"
    )
    hubs = materialize(hubs.filter("sets > 1").drop("sets"), "hubs")
    return materialize(
        lookup_join(rare_postings, hubs, "signature", "set_id"), "candidates"
    )


def _build_candidate_sets(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``set_id, hub, shingles, weight`` per candidate. A full block's weights sum to 1."""

    def compute_shingles(batch: pa.Array) -> Columns:
        return {"shingles": to_binary_array(*shingle_sets(batch, settings.width))}

    candidate_nodes = nodes.join(
        aggregate(candidates, ["set_id"], "min(hub) AS hub"), "set_id"
    )
    matched = texts.join(
        broadcast_if_small(candidate_nodes), "document_key"
    ).dropDuplicates(["set_id"])
    block_bytes = 8 * settings.block_shingles
    weight = f"greatest(length(shingles) / {block_bytes}, 1 / {settings.block_sets})"
    sets = annotate(matched, compute_shingles, "shingles BINARY")
    return materialize(
        sets.selectExpr("set_id", "hub", "shingles", f"{weight} AS weight"), "sets"
    )


def _find_components(
    candidates: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return connected components as ``node, leader`` for sets with at least one link.

    A linear-time first pass compares each set with two blocks of sets that share its minimum hub,
    which connects most groups. A second pass handles signatures that still span several components.
    For each of their hubs, it compares the sets outside the largest component with all others.
    """
    blocks = materialize(
        aggregate(sets, ["hub"], "ceil(sum(weight)) AS blocks"), "blocks"
    )
    tile_ids = "if(block = 0, sequence(1, greatest(blocks - 1, 1)), array(block))"
    tiles = (
        lookup_join(sets, blocks, "hub", "set_id")
        .selectExpr("*", "pmod(set_id, blocks) AS block")
        .selectExpr("*", f"explode({tile_ids}) AS tile")
    )
    links = materialize(_verify_candidates(tiles, settings), "links")
    leaders = components(links)

    labeled = _with_leader(candidates, leaders)
    unresolved = aggregate(
        labeled, ["signature"], "min(leader) != max(leader) AS apart"
    ).filter("apart")
    unresolved = materialize(unresolved, "open-signatures")
    if unresolved.isEmpty():
        return leaders
    cells = lookup_join(labeled, unresolved, "signature", "set_id").select(
        "hub", "set_id", "leader"
    )
    cells = materialize(
        cells.distinct().join(sets.select("set_id", "weight"), "set_id"), "cells"
    )
    tiles = _build_non_core_tiles(cells).join(
        sets.select("set_id", "shingles"), "set_id"
    )
    return components(links.unionByName(_verify_candidates(tiles, settings)))


def _build_non_core_tiles(cells: DataFrame) -> DataFrame:
    """Return ``hub, tile, set_id``, where each tile is a pair of blocks.

    At least one block of each pair is outside the hub's largest component (``core``).
    """
    component_weights = aggregate(cells, ["hub", "leader"], "sum(weight) AS weight")
    block_counts = aggregate(
        component_weights,
        ["hub"],
        "max(struct(weight, leader)).leader AS core",
        "ceil(max(weight)) AS core_blocks",
        "ceil(sum(weight) - max(weight)) AS loose_blocks",
    )
    block = """if(leader = core,
        loose_blocks + pmod(set_id, core_blocks), pmod(set_id, loose_blocks))"""
    other_blocks = "sequence(0, loose_blocks - 1 + if(leader = core, 0, core_blocks))"
    return (
        lookup_join(cells, materialize(block_counts, "shapes"), "hub", "set_id")
        .selectExpr(
            "hub", "set_id", f"{block} AS block", f"explode({other_blocks}) AS other"
        )
        .filter("block != other")
        .selectExpr(
            "hub",
            "set_id",
            "least(block, other) || '-' || greatest(block, other) AS tile",
        )
    )


def _build_counting_tiles(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``cell, tile, block, set_id, earlier``, with a tile per block or block pair in a cell.

    Similar sets share a component and a hub. Each component forms one cell, or one cell per hub
    if that yields fewer pairs. ``earlier`` lists the set's cells that sort before this one.
    """
    members = materialize(
        candidates.select("leader", "hub", "set_id").distinct(), "hub-members"
    )
    hub_costs = aggregate(members, ["leader", "hub"], "pow(count(*), 2) AS pairs")
    component_costs = aggregate(
        members, ["leader"], "pow(count(DISTINCT set_id), 2) AS all_pairs"
    )
    costs = aggregate(hub_costs, ["leader"], "sum(pairs) AS pairs").join(
        component_costs, "leader"
    )
    members = lookup_join(members, materialize(costs, "costs"), "leader", "set_id")
    cell = "if(all_pairs <= pairs, leader, xxhash64(leader, hub))"
    cells = (
        aggregate(members, ["set_id"], f"sort_array(collect_set({cell})) AS cells")
        .join(sets.select("set_id", "weight"), "set_id")
        .selectExpr("*", "posexplode(cells) AS (place, cell)")
        .selectExpr("cell", "set_id", "weight", "slice(cells, 1, place) AS earlier")
    )
    cells = materialize(cells, "counting-cells")
    cell_sizes = aggregate(
        cells, ["cell"], "ceil(sum(weight)) AS blocks", "count(*) AS sets"
    )
    tile = "least(block, other) * blocks + greatest(block, other) AS tile"
    return (
        lookup_join(
            cells,
            materialize(cell_sizes.filter("sets > 1"), "shapes"),
            "cell",
            "set_id",
        )
        .selectExpr(
            "*",
            "pmod(set_id, blocks) AS block",
            "explode(sequence(0, blocks - 1)) other",
        )
        .selectExpr("cell", tile, "block", "set_id", "earlier")
    )


def _count_tile_links(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``set_id, n_links`` per tile, counting each pair only in its first shared cell."""
    threshold = settings.ratio

    def count_neighbors(tile: pa.Table) -> pa.Table:
        similar = _similarity_mask(tile, threshold)
        similar &= (
            _intersection_sizes(*flatten_lists(tile["earlier"].combine_chunks())) == 0
        )
        np.fill_diagonal(similar, False)
        block = tile["block"].to_numpy()
        if block.min() != block.max():
            similar &= block != block[:, None]
        return pa.table(
            {"set_id": tile["set_id"], "n_links": similar @ tile["copies"].to_numpy()}
        )

    return tiles.groupBy("cell", "tile").applyInArrow(
        count_neighbors, "set_id BIGINT, n_links BIGINT"
    )


def _with_leader(df: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = df.join(leaders.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("leader", coalesce("leader", "set_id"))


def _verify_candidates(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the edges ``a, b`` of a spanning forest of each tile's exact similarity components."""
    threshold = settings.ratio

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        similar = _similarity_mask(tile, threshold)
        ids = tile["set_id"].to_numpy()
        roots = ids[find_component_roots(*np.nonzero(np.triu(similar, 1)), len(ids))]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    grouped = tiles.select("hub", "tile", "set_id", "shingles").groupBy("hub", "tile")
    return grouped.applyInArrow(build_spanning_forest, "a BIGINT, b BIGINT")


def _similarity_mask(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix marking the pairs of distinct sets that meet the threshold."""
    data, bounds = flat_bytes(tile["shingles"].combine_chunks())
    overlap = _intersection_sizes(data.view(np.uint64), bounds // 8)
    sizes = np.diff(bounds) // 8
    return threshold.denominator * overlap >= threshold.numerator * (
        sizes + sizes[:, None] - overlap
    )


def _intersection_sizes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between distinct sets by multiplying binary incidence matrices."""
    order = np.argsort(shingles)
    is_first = run_starts(shingles[order])
    row = parent_indices(bounds)[order[in_duplicate_run(is_first)]]
    column = np.cumsum(is_first[in_duplicate_run(is_first)]) - 1
    overlap = np.zeros((len(bounds) - 1,) * 2, np.int64)
    splits = np.flatnonzero(np.diff(column // _FEATURES_PER_BATCH)) + 1
    for rows, columns in zip(
        np.split(row, splits), np.split(column % _FEATURES_PER_BATCH, splits)
    ):
        incidence = np.zeros((len(overlap), columns.max(initial=0) + 1), np.float32)
        incidence[rows, columns] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
