"""Audience analytics: play totals, top songs per listener, audience overlap and replay abuse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from playtally.config import HOUR_MS, HOURLY, ChartSpec
from playtally.functions.time import floor_to, utc_date
from playtally.operators.graph import find_connected_components
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.joins import HotKeys, repartition_by_input_size, lookup_join
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.operators.windows import (
    filter_countable_plays,
    compute_window_counts_for_keys,
    flatten,
    merge_tallies,
    explode_window_ranges,
)
from playtally.sources.scratch import materialize

USER_SONG_KEY = ("user_id", "song_id")


def filter_attributed_plays(plays: DataFrame) -> DataFrame:
    """Return the plays with a non-null ``song_id`` and ``user_id``."""
    return plays.filter("song_id IS NOT NULL AND user_id IS NOT NULL")


def most_played(plays: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` songs by row count in ``plays``, with ``play_count`` and ``rank``."""
    return top_k(aggregate(plays, ["song_id"], "count(*) AS play_count"), k)


def totals_rollup(plays: DataFrame) -> DataFrame:
    """Roll up exact play and distinct listener counts by day, artist and song."""
    keys = ("play_date", "artist", "song_id")
    agg_exprs = (
        "element_at(map(0, 'song', 1, 'artist', 3, 'day', 7, 'all'), int(grouping_id())) AS level",
        "count(*) AS play_count",
        "count(DISTINCT user_id) AS listeners",
    )
    dated_plays = filter_countable_plays(plays).selectExpr(
        "*", f"{utc_date('ts_ms')} AS play_date"
    )
    totals = dated_plays.rollup(*keys).agg(*map(expr, agg_exprs))
    return totals.selectExpr("level", *keys, "play_count", "listeners")


def overall_ranks(plays: DataFrame) -> DataFrame:
    """Rank all songs by total plays without a single-partition sort."""
    sort_cols = ["behind", "song_id"]
    totals = materialize(
        aggregate(plays, ["song_id"], "-count(*) AS behind"), "song-totals"
    )
    chunked = RangeChunker(totals, sort_cols).assign(totals)
    ranked = with_preceding_aggregate(
        chunked, "ahead", "sum", "1", order=", ".join(sort_cols)
    )
    return ranked.selectExpr("song_id", "ahead + 1 AS overall_rank")


def top_songs_per_listener(plays: DataFrame, k: int = 10) -> DataFrame:
    """Return each listener's ``k`` most played songs, with each song's overall rank."""
    countable_plays = filter_countable_plays(plays)
    user_song_counts = aggregate(
        filter_attributed_plays(countable_plays),
        USER_SONG_KEY,
        "count(*) AS play_count",
        "max(ts_ms) AS last_played_ms",
    )
    ranks = materialize(overall_ranks(countable_plays), "overall-ranks")
    return lookup_join(
        top_k(user_song_counts, k, ["user_id"]), ranks, "song_id", "user_id"
    ).selectExpr(
        "user_id", "rank", "song_id", "play_count", "last_played_ms", "overall_rank"
    )


def similar_audiences(plays: DataFrame, hits: int = HOURLY.k, k: int = 10) -> DataFrame:
    """For each of the top ``hits`` songs, return the ``k`` songs with the most similar audience.

    Similarity is the exact Jaccard index of the listener sets. A listener's songs are paired only
    with the top songs they played, so fan-out is at most ``hits`` even for very active accounts.
    """
    user_songs = materialize(
        aggregate(filter_attributed_plays(plays), USER_SONG_KEY, "count(*) AS plays"),
        "pairs",
    )
    song_stats = aggregate(
        user_songs, ["song_id"], "sum(plays) AS play_count", "count(*) AS audience"
    )
    song_stats = materialize(song_stats, "audiences")
    top_songs = broadcast(
        top_k(song_stats, hits).selectExpr("song_id", "rank AS hit", "audience")
    )
    user_hits = aggregate(
        user_songs.join(top_songs, "song_id"), ["user_id"], "collect_list(hit) AS hits"
    )
    user_song_hits = lookup_join(
        user_songs, materialize(user_hits, "fans"), "user_id", "song_id"
    )
    overlaps = _count_shared_listeners(
        user_song_hits, song_stats, HotKeys(user_songs, "song_id"), plays
    )
    jaccard_expr = "shared_listeners / (audience + other_audience - shared_listeners) AS similarity"
    scored_pairs = (
        overlaps.withColumnsRenamed(
            {"song_id": "other_song_id", "audience": "other_audience"}
        )
        .join(top_songs, "hit")
        .filter("song_id != other_song_id")
        .selectExpr("song_id", "other_song_id", "shared_listeners", jaccard_expr)
    )
    return top_k(
        scored_pairs, k, ["song_id"], "similarity DESC, other_song_id"
    ).selectExpr("song_id", "rank", "other_song_id", "shared_listeners", "similarity")


def _count_shared_listeners(
    user_song_hits: DataFrame,
    song_stats: DataFrame,
    hot_keys: HotKeys,
    plays: DataFrame,
) -> DataFrame:
    """Count ``shared_listeners`` per song and ``hit``, keeping the song's ``audience`` size.

    The ``hits`` arrays are exploded after the shuffle by song, so each task aggregates only its
    own songs. The few hot songs are pre-aggregated before the shuffle to avoid skew.
    """
    hot_pairs = user_song_hits.filter(hot_keys.matches).selectExpr(
        "song_id", "explode(hits) AS hit"
    )
    hot_counts = aggregate(
        hot_pairs, ["song_id", "array(hit) AS hits"], "count(*) AS listeners"
    )
    non_hot_rows = user_song_hits.filter(~hot_keys.matches).selectExpr(
        "song_id", "hits", "1L AS listeners"
    )
    combined = repartition_by_input_size(
        non_hot_rows.unionByName(hot_counts), "song_id", source=plays
    )
    audiences = repartition_by_input_size(
        song_stats.select("song_id", "audience"), "song_id", source=plays
    )
    exploded = combined.join(audiences, "song_id").selectExpr(
        "*", "explode(hits) AS hit"
    )
    return aggregate(
        exploded, ["song_id", "audience", "hit"], "sum(listeners) AS shared_listeners"
    )


def find_replay_rings(plays: DataFrame, min_plays: int = 10) -> DataFrame:
    """Group listeners connected by songs they played at least ``min_plays`` times in a clock hour."""
    hourly_counts = aggregate(
        filter_attributed_plays(filter_countable_plays(plays)),
        [*USER_SONG_KEY, floor_to("ts_ms", HOUR_MS)],
        "count(*) AS plays",
    )
    replay_pairs = materialize(
        hourly_counts.filter(f"plays >= {min_plays}").select(*USER_SONG_KEY).distinct(),
        "loops",
    )
    groups = materialize(
        find_connected_components(replay_pairs, "user_id", "song_id"), "rings"
    )
    ring_pairs = lookup_join(
        replay_pairs, groups, "user_id", "song_id", "left"
    ).selectExpr(*USER_SONG_KEY, "coalesce(group_id, user_id) AS ring_id")
    ring_sizes = aggregate(
        ring_pairs,
        ["ring_id"],
        "count(DISTINCT user_id) AS ring_listeners",
        "count(DISTINCT song_id) AS ring_songs",
    )
    members = ring_pairs.select("user_id", "ring_id").distinct()
    return lookup_join(
        members, materialize(ring_sizes, "ring-sizes"), "ring_id", "user_id"
    ).selectExpr("user_id", "ring_id", "ring_listeners", "ring_songs")


def detect_excessive_replays(
    tallies: DataFrame, spec: ChartSpec, min_plays: int
) -> DataFrame:
    """Find windows where a listener played a song at least ``min_plays`` times, with their share.

    ``tallies`` must include ``user_id``. User-song pairs whose total over all windows is below the
    threshold (nearly all of them) are filtered out before computing per-window counts.
    """
    user_tallies = merge_tallies(tallies.filter("user_id IS NOT NULL"), USER_SONG_KEY)
    total_plays_expr = "sum(play_count) OVER (PARTITION BY user_id, song_id) AS ever"
    candidates = (
        user_tallies.selectExpr("*", total_plays_expr)
        .filter(f"ever >= {min_plays}")
        .drop("ever")
    )
    flagged_spans = flatten(candidates, spec, USER_SONG_KEY).filter(
        f"play_count >= {min_plays}"
    )
    alerts = materialize(explode_window_ranges(flagged_spans, spec), "replays")

    join_keys = ["window_start_ms", "song_id"]
    song_counts = compute_window_counts_for_keys(
        alerts.select("song_id").distinct(), tallies, spec
    )
    totals = song_counts.selectExpr(*join_keys, "play_count AS song_plays")
    return alerts.join(totals, join_keys).selectExpr(
        "window_start_ms",
        *USER_SONG_KEY,
        "play_count",
        "song_plays",
        "play_count / song_plays AS share",
    )
