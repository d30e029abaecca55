"""Listening sequence analysis: song transitions, PageRank and sessionization."""

from pyspark.sql import DataFrame

from playtally.config import SESSION_GAP_MS
from playtally.functions.time import floor_to
from playtally.operators.audience import filter_attributed_plays
from playtally.operators.graph import page_rank
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.joins import HotKeys, repartition_by_input_size
from playtally.operators.ordering import RangeChunker
from playtally.operators.windows import filter_countable_plays
from playtally.sources.scratch import materialize


def transitions(plays: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Count transitions from ``song_id`` to a different ``next_song_id`` within ``gap_ms``."""
    user_plays = filter_attributed_plays(filter_countable_plays(plays)).selectExpr(
        "user_id", "ts_ms", "seq", "song_id"
    )
    consecutive_plays = RangeChunker(user_plays, ["user_id", "ts_ms", "seq"]).with_next(
        by=["user_id"]
    )
    song_transitions = consecutive_plays.filter(
        f"next.song_id != song_id AND next.ts_ms - ts_ms <= {gap_ms}"
    )
    return aggregate(
        song_transitions,
        ["song_id", "next.song_id AS next_song_id"],
        "count(*) AS transitions",
    )


def rank_next_songs(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each song's top ``k`` next songs and their share of its outgoing transitions."""
    transition_counts = transitions(plays)
    outgoing_totals = aggregate(
        transition_counts, ["song_id"], "sum(transitions) AS leaving"
    )
    top_transitions = top_k(
        transition_counts, k, ["song_id"], "transitions DESC, next_song_id"
    )
    return top_transitions.join(outgoing_totals, "song_id").selectExpr(
        "song_id",
        "rank",
        "next_song_id",
        "transitions",
        "transitions / leaving AS share",
    )


def compute_song_page_rank(plays: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each played song's PageRank over the transition graph, excluding self-loops."""
    nodes = (
        filter_attributed_plays(filter_countable_plays(plays))
        .selectExpr("song_id AS node")
        .distinct()
    )
    edges = materialize(
        transitions(plays).toDF("node", "target", "weight"), "transitions"
    )
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "song_id")


def to_session_fragments(plays: DataFrame) -> DataFrame:
    """Convert each play to a session fragment that starts and ends at its event time."""
    return filter_attributed_plays(filter_countable_plays(plays)).selectExpr(
        "user_id",
        "song_id",
        "ts_ms AS first_ms",
        "ts_ms AS last_ms",
        "1L AS play_count",
    )


def merge_session_fragments(
    fragments: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Merge a listener's fragments into sessions when they are at most ``gap_ms`` apart.

    Returns one row per session and song, with the session's bounds, so the result can be merged
    incrementally with later fragments.
    """
    salted = repartition_by_input_size(
        _salt_session_fragments(fragments, gap_ms), "user_id", "salt", source=fragments
    )
    user_window_spec = "PARTITION BY user_id, salt ORDER BY first_ms, last_ms"
    previous_end_expr = f"max(last_ms) OVER ({user_window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = salted.selectExpr(
        "*",
        f"if(first_ms - {previous_end_expr} <= {gap_ms}, NULL, first_ms) AS opens_ms",
    ).selectExpr("*", f"max(opens_ms) OVER ({user_window_spec}) AS session_ms")
    session_songs = aggregate(
        sessionized,
        ["user_id", "salt", "session_ms", "song_id"],
        "max(last_ms) AS last_ms",
        "sum(play_count) AS play_count",
    )
    session_end_expr = (
        "max(last_ms) OVER (PARTITION BY user_id, salt, session_ms) AS last_ms"
    )
    return session_songs.selectExpr(
        "user_id", "song_id", "session_ms AS first_ms", session_end_expr, "play_count"
    ).filter("song_id IS NOT NULL")


def _salt_session_fragments(fragments: DataFrame, gap_ms: int) -> DataFrame:
    """Salt hot ``user_id`` keys by song so that every salt yields the same session bounds.

    Fragments that start in the same ``gap_ms`` time block always share a session. A hot key's
    fragments are therefore pre-aggregated per song and block, and the bounds of all its blocks are
    replicated to every salt as rows without plays.
    """
    hot_keys = HotKeys(fragments, "user_id")
    bounds_exprs = ("min(first_ms) AS first_ms", "max(last_ms) AS last_ms")
    block_key = ["user_id", f"{floor_to('first_ms', gap_ms)} AS block"]
    hot_fragments = fragments.filter(hot_keys.matches)
    merged_fragments = aggregate(
        hot_fragments,
        [*block_key, "song_id"],
        *bounds_exprs,
        "sum(play_count) AS play_count",
    )
    replicated_bounds = hot_keys.copy(
        aggregate(hot_fragments, block_key, *bounds_exprs).drop("block")
    )
    plays = fragments.filter(~hot_keys.matches).unionByName(
        merged_fragments.drop("block")
    )
    return hot_keys.spread(plays, "song_id").unionByName(
        replicated_bounds, allowMissingColumns=True
    )


def summarize_sessions(merged_fragments: DataFrame) -> DataFrame:
    """Count the plays and distinct songs in each session from :func:`merge_session_fragments`."""
    session_key = ["user_id", "first_ms", "last_ms"]
    return aggregate(
        merged_fragments,
        session_key,
        "sum(play_count) AS play_count",
        "count(*) AS song_count",
    )
