"""Cumulative, non-windowed song popularity metrics."""

from pyspark.sql import DataFrame

from playtally.operators.grouping import aggregate
from playtally.operators.joins import lookup_join
from playtally.operators.ordering import RangeChunker
from playtally.sources.scratch import materialize

_POWERS_OF_TEN = f"array({', '.join(f'{10**digits}L' for digits in range(1, 19))})"
_CROSSES_MILESTONE_CONDITION = (
    f"exists({_POWERS_OF_TEN}, m -> m > earlier AND m <= earlier + plays)"
)


def milestones(
    plays: DataFrame, batch_counts: DataFrame, previous_totals: DataFrame
) -> DataFrame:
    """Return the plays at which a song's cumulative play count reaches a power of ten.

    ``batch_counts`` has each song's ``plays`` in this batch, and ``previous_totals`` has its
    earlier plays in one or more rows. Only the few songs that cross a milestone are processed
    further. Per-chunk counts locate each milestone, and only those chunks are row-numbered.
    """
    matched_totals = previous_totals.join(batch_counts, "song_id", "left_semi")
    previous_counts = aggregate(matched_totals, ["song_id"], "sum(plays) AS earlier")
    milestone_songs = (
        batch_counts.join(previous_counts, "song_id", "left")
        .fillna({"earlier": 0})
        .filter(_CROSSES_MILESTONE_CONDITION)
    )
    milestone_songs = materialize(milestone_songs.drop("plays"), "passing-songs")
    plays = materialize(
        lookup_join(plays, milestone_songs.select("song_id"), "song_id", "seq"),
        "their-plays",
    )

    order_columns = ["song_id", "seq"]
    chunked_plays = RangeChunker(
        plays.selectExpr(*order_columns), order_columns
    ).assign(plays)
    chunk_counts = aggregate(
        chunked_plays, ["song_id", "chunk"], "count(*) AS plays"
    ).unionByName(
        milestone_songs.selectExpr("song_id", "-1 AS chunk", "earlier AS plays")
    )
    preceding_plays_expr = (
        "sum(plays) OVER (PARTITION BY song_id ORDER BY chunk) - plays AS earlier"
    )
    milestone_chunks = chunk_counts.selectExpr("*", preceding_plays_expr).filter(
        f"chunk >= 0 AND {_CROSSES_MILESTONE_CONDITION}"
    )
    running_count_expr = (
        "earlier + row_number() OVER (PARTITION BY song_id, chunk ORDER BY seq)"
    )
    return (
        chunked_plays.join(milestone_chunks, ["song_id", "chunk"])
        .selectExpr(
            "song_id",
            f"{running_count_expr} AS milestone",
            "seq",
            "user_id",
            "arrived_at",
        )
        .filter(f"array_contains({_POWERS_OF_TEN}, milestone)")
    )


def decay_scores(scores: DataFrame, as_of_ms: int, half_life_ms: int) -> DataFrame:
    """Exponentially decay scores from their own ``as_of_ms`` to a later one and sum them per song.

    Weights only decrease, so very old plays decay to zero and nothing can overflow.
    """
    return aggregate(
        scores,
        ["song_id"],
        f"sum(score * power(0.5D, ({as_of_ms}L - as_of_ms) / {half_life_ms})) AS score",
        "sum(play_count) AS play_count",
        "max(last_played_ms) AS last_played_ms",
    ).selectExpr("*", f"{as_of_ms}L AS as_of_ms")
