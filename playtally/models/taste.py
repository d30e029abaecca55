"""Listener segmentation by play history, and segment-based song recommendations."""

from itertools import accumulate

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, get, lit, pmod, xxhash64

from playtally.config import HOURLY, ChartSpec
from playtally.models.fitting import assemble_features
from playtally.models.taste_vectors import AXES, taste_vectors
from playtally.operators.audience import USER_SONG_KEY, filter_attributed_plays
from playtally.operators.charts import build_window_charts
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.joins import HotKeys, lookup_join
from playtally.operators.ordering import RangeChunker, with_preceding_aggregate
from playtally.operators.windows import tally
from playtally.session import get_shuffle_partitions
from playtally.sources.scratch import materialize

SEGMENTS = 8

_LISTENERS_PER_TASK = 2500
_PAGE_SIZE = 1024


def distinct_user_song_pairs(plays: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, song_id`` pairs, materialized for reuse."""
    return materialize(
        filter_attributed_plays(plays).select(*USER_SONG_KEY).distinct(), "pairs"
    )


def _assign_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``prediction`` cluster ID using k-means with at most ``num_clusters`` clusters."""
    num_listeners = vectors.count()
    max_partitions = get_shuffle_partitions(vectors.sparkSession)
    if min(num_listeners, num_clusters) < 2:
        return vectors.withColumn("prediction", lit(0))
    # K-means initialization depends on row position, so fix partitioning and order for determinism.
    partitioned_df = vectors.repartition(
        min(num_listeners // _LISTENERS_PER_TASK + 1, max_partitions), "user_id"
    )
    points = partitioned_df.sortWithinPartitions("user_id").select(
        "user_id", "song_count", assemble_features(AXES)
    )
    # Spark's block solver fails if there are fewer distinct points than clusters.
    model = KMeans(k=num_clusters, seed=1, maxIter=10, tol=0.01, solver="row").fit(
        points
    )
    return model.transform(points)


def taste_segments(pairs: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Return each listener's 1-based ``segment`` and ``song_count``, by k-means on taste vectors.

    If there are fewer clusters than segments, the largest are split by a hash of ``user_id``.
    """
    clustered_df = _assign_clusters(taste_vectors(pairs), segments)
    sizes = dict(clustered_df.groupBy("prediction").count().collect())
    segment_counts = [int(cluster in sizes) for cluster in range(segments)]
    while sizes and sum(segment_counts) < segments:
        segment_counts[
            max(
                sorted(sizes),
                key=lambda cluster: sizes[cluster] / segment_counts[cluster],
            )
        ] += 1
    first_segment = get(lit(list(accumulate(segment_counts, initial=1))), "prediction")
    offset = pmod(xxhash64("user_id"), get(lit(segment_counts), "prediction"))
    return clustered_df.select(
        "user_id", (first_segment + offset).alias("segment"), "song_count"
    )


def segment_charts(
    plays: DataFrame, user_segments: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Build a chart per window and segment, excluding listeners not in ``user_segments``."""
    segmented_plays = lookup_join(
        plays, user_segments.select("user_id", "segment"), "user_id", "seq"
    )
    return build_window_charts(
        tally(segmented_plays, spec, "segment"), spec, per=["segment"]
    ).selectExpr("window_start_ms", "segment", "rank", "song_id", "play_count")


def recommendations(
    plays: DataFrame, k: int = 10, segments: int = SEGMENTS
) -> DataFrame:
    """Recommend to each listener the ``k`` unplayed songs with the most listeners in their segment.

    Larger audiences support more ``segments``. Ties are broken by overall listener count. For a
    listener with n played songs, the top n + k of a ranking always include ``k`` unplayed ones, so
    the result is exact and cost scales with the number of pairs rather than listeners times songs.
    """
    pairs = distinct_user_song_pairs(plays)
    user_segments = materialize(taste_segments(pairs, segments), "segments")
    rankings = materialize(_rank_songs_by_segment(pairs, user_segments), "song-lists")

    ranking_lengths = broadcast(aggregate(rankings, ["segment"], "count(*) AS length"))
    search_depths = user_segments.join(ranking_lengths, "segment").selectExpr(
        "user_id",
        f"song_count + {k} AS depth",
        f"explode(if(length < song_count + {k}, array(segment, 0), array(segment))) AS segment",
    )
    join_key_expr = f"place * {segments + 1} + segment AS slot"
    user_slots = _explode_positions(search_depths).selectExpr("user_id", join_key_expr)
    matched_songs = lookup_join(
        user_slots,
        rankings.selectExpr(join_key_expr, "song_id", "score"),
        "slot",
        "user_id",
    )
    # Give played songs a negative score so one shuffle both flags them and deduplicates candidates.
    candidates = aggregate(
        matched_songs.select(*USER_SONG_KEY, "score").unionByName(
            pairs.selectExpr(*USER_SONG_KEY, "-1D AS score")
        ),
        USER_SONG_KEY,
        "max(score) AS score",
        "min(score) < 0 AS played",
    )
    top_songs = top_k(
        candidates.filter("NOT played"), k, ["user_id"], "score DESC, song_id"
    )
    return top_songs.selectExpr("user_id", "rank", "song_id", "score")


def _explode_positions(search_depths: DataFrame) -> DataFrame:
    """Emit a row per ``place`` below ``depth``, partitioning by page to limit heavy-user skew."""
    pages = search_depths.selectExpr(
        "*", f"explode(sequence(0L, depth - 1, {_PAGE_SIZE}L)) AS page"
    )
    return pages.repartition("user_id", "page").selectExpr(
        "*", f"explode(sequence(page, least(page + {_PAGE_SIZE}, depth) - 1)) AS place"
    )


def _rank_songs_by_segment(pairs: DataFrame, user_segments: DataFrame) -> DataFrame:
    """Rank songs per segment, with ``score`` and 0-based ``place``. Segment 0 is all listeners."""
    listener_counts = aggregate(
        lookup_join(pairs, user_segments, "user_id", "song_id"),
        ["song_id", "segment"],
        "count(*) AS fans",
    )
    songs = aggregate(
        listener_counts,
        ["song_id"],
        "sum(fans) AS audience",
        "collect_list(struct(segment, fans)) AS splits",
    )
    scored_df = (
        materialize(songs, "segment-fans")
        .selectExpr(
            "*", "inline(array_append(splits, struct(0L AS segment, 0L AS fans)))"
        )
        .selectExpr(
            "segment", "-fans AS behind", "-audience AS behind_overall", "song_id"
        )
    )
    chunked_df = RangeChunker(scored_df, scored_df.columns).assign(scored_df)
    order_by = "behind, behind_overall, song_id"
    return with_preceding_aggregate(
        chunked_df, "place", "sum", "1", order_by, by=["segment"]
    ).selectExpr(
        "segment",
        "place",
        "song_id",
        "behind_overall / (behind_overall - 1) - behind AS score",
    )
