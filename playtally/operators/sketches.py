"""Approximate aggregations using mergeable sketches whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from playtally.config import HOUR_MS, HOURLY, ChartSpec
from playtally.functions.time import ARRIVAL_MS, arrival_period, utc_date
from playtally.operators.audience import filter_attributed_plays, most_played
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.windows import (
    RANGE,
    filter_countable_plays,
    explode_window_ranges,
    tally,
    build_window_range_exprs,
)
from playtally.sources.scratch import materialize

# With this many counters, a frequent-items sketch's error is below 1/35,000 of its total plays.
FREQUENT_SONGS = 90_000

# Base-2 logarithms of sketch sizes. The standard error is about 0.8% at 14 and 0.4% at 16.
_DISTINCT_LOG_SIZE = 14
_OVERLAP_LOG_SIZE = 16

# The count-min sketch overestimates by 1/10,000 of all plays with probability below 1 in 1,800.
_COUNT_MIN_DEPTH = 4
_COUNT_MIN_WIDTH = 65_536

_QUANTILE_ACCURACY = 10_000


def _hashed(column: str) -> str:
    """Build a null-preserving hash expression, since distinct-count sketches skip empty strings."""
    return f"if({column} IS NULL, NULL, xxhash64({column}))"


def build_approximate_charts(
    plays: DataFrame, spec: ChartSpec = HOURLY, counters: int = FREQUENT_SONGS
) -> DataFrame:
    """Build charts from one frequent-items sketch per slide, merged into one per window."""
    slide_sketches = aggregate(
        filter_countable_plays(plays),
        build_window_range_exprs(spec),
        f"approx_top_k_accumulate(song_id, {counters}) AS sketch",
        "count(*) AS plays",
    )
    window_estimates = aggregate(
        explode_window_ranges(slide_sketches, spec),
        ["window_start_ms"],
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {counters}), {spec.k}) AS top",
        "sum(plays) AS window_plays",
    )
    window_estimates = materialize(window_estimates, "sketched-windows")
    window_columns = ["window_start_ms", "window_plays"]
    entries = window_estimates.selectExpr(
        *window_columns, "inline(top) AS (song_id, estimated_plays)"
    )

    top_plays_expr = "aggregate(top.count, 0L, (total, plays) -> total + plays)"
    incomplete_windows = window_estimates.filter(
        f"size(top) < {spec.k} AND {top_plays_expr} < window_plays"
    )
    if not incomplete_windows.isEmpty():
        padded_entries = entries.unionByName(
            _find_fallback_songs(
                plays, incomplete_windows.select(*window_columns), spec, counters
            )
        )
        entries = aggregate(
            padded_entries,
            [*window_columns, "song_id"],
            "max(estimated_plays) AS estimated_plays",
        )
    return top_k(
        entries, spec.k, ["window_start_ms"], "estimated_plays DESC, song_id"
    ).selectExpr(
        "window_start_ms", "rank", "song_id", "estimated_plays", "window_plays"
    )


def _find_fallback_songs(
    plays: DataFrame, windows: DataFrame, spec: ChartSpec, num_buckets: int
) -> DataFrame:
    """Find songs to pad the charts of windows whose sketch returns fewer than ``k`` items.

    Any song the sketch omits has a play count of at most twice its error bound, so any played song
    is acceptable. Keeping one per hash bucket and slide means this summary is also bounded in size.
    """
    bucket_expr = f"pmod(xxhash64(song_id), {num_buckets})"
    bucket_songs = aggregate(
        tally(plays, spec), [*RANGE, bucket_expr], "min(song_id) AS song_id"
    )
    fallback_songs = top_k(
        bucket_songs.select(*RANGE, "song_id"), spec.k, RANGE, "song_id"
    )
    return (
        explode_window_ranges(fallback_songs, spec)
        .join(windows, "window_start_ms")
        .selectExpr(*windows.columns, "song_id", "1L AS estimated_plays")
    )


def _build_count_min_cell_exprs() -> list[str]:
    return [
        f"{row * _COUNT_MIN_WIDTH} + pmod(xxhash64({row}, song_id), {_COUNT_MIN_WIDTH})"
        for row in range(_COUNT_MIN_DEPTH)
    ]


def build_daily_play_sketches(plays: DataFrame) -> DataFrame:
    """Build a count-min sketch per UTC date as ``play_date, cell, plays``, mergeable by summing."""
    cells = filter_countable_plays(plays).selectExpr(
        f"{utc_date('ts_ms')} AS play_date",
        f"explode(array({', '.join(_build_count_min_cell_exprs())})) AS cell",
    )
    return aggregate(cells, ["play_date", "cell"], "count(*) AS plays")


def estimate_song_plays(sketches: DataFrame, songs: DataFrame) -> DataFrame:
    """Estimate each song's plays across all dates in ``sketches``. Never underestimates."""
    # Safe to broadcast: the merged sketch has at most depth * width rows.
    merged_sketch = broadcast(aggregate(sketches, ["cell"], "sum(plays) AS plays"))
    first_row_cells = sketches.filter(f"cell < {_COUNT_MIN_WIDTH}")
    total_plays = first_row_cells.selectExpr("coalesce(sum(plays), 0)").first()[0]
    estimates = songs.selectExpr("song_id", f"{total_plays}L AS estimated_plays")
    for cell_expr in _build_count_min_cell_exprs():
        estimates = (
            estimates.selectExpr("*", f"{cell_expr} AS cell")
            .join(merged_sketch, "cell", "left")
            .selectExpr(
                "song_id",
                "least(estimated_plays, coalesce(plays, 0)) AS estimated_plays",
            )
        )
    return estimates.selectExpr("*", f"{total_plays}L AS total_plays")


def estimate_window_audiences(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Estimate distinct listeners and songs per window from per-slide theta sketches.

    A merged theta sketch depends only on the set of values, so duplicates and order have no effect.
    """
    columns_by_metric = {"listeners": "user_id", "songs": "song_id"}
    slide_sketches = aggregate(
        filter_countable_plays(plays),
        build_window_range_exprs(spec),
        "count(*) AS plays",
        *(
            f"theta_sketch_agg({_hashed(column)}, {_DISTINCT_LOG_SIZE}) AS {metric}"
            for metric, column in columns_by_metric.items()
        ),
    )
    return aggregate(
        explode_window_ranges(slide_sketches, spec),
        ["window_start_ms"],
        "sum(plays) AS play_count",
        *(
            f"theta_sketch_estimate(theta_union_agg({metric}, {_DISTINCT_LOG_SIZE}))"
            f" AS estimated_{metric}"
            for metric in columns_by_metric
        ),
    )


def build_daily_artist_sketches(plays: DataFrame) -> DataFrame:
    """Compute the exact play count and a HyperLogLog listener sketch per artist and UTC date."""
    return aggregate(
        plays.filter(
            "artist IS NOT NULL AND user_id IS NOT NULL AND ts_ms IS NOT NULL"
        ),
        ["artist", f"{utc_date('ts_ms')} AS play_date"],
        "count(*) AS play_count",
        f"hll_sketch_agg({_hashed('user_id')}, {_DISTINCT_LOG_SIZE}) AS listeners",
    )


def estimate_artist_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each artist's listeners on every date with a play and over the trailing ``days``."""
    exploded_sketches = sketches.selectExpr(
        "*", f"explode(sequence(0, {days - 1})) AS age"
    )
    return aggregate(
        exploded_sketches,
        ["artist", "date_add(play_date, age) AS play_date"],
        "sum(play_count) FILTER (WHERE age = 0) AS play_count",
        "hll_sketch_estimate(hll_union_agg(listeners) FILTER (WHERE age = 0)) AS day_listeners",
        "hll_sketch_estimate(hll_union_agg(listeners)) AS week_listeners",
    ).filter("play_count IS NOT NULL")


def estimate_delay_quantiles(plays: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the maximum arrival delay per arrival hour."""
    delay_expr = f"{ARRIVAL_MS} - ts_ms"
    return aggregate(
        plays.filter("ts_ms IS NOT NULL"),
        [f"{arrival_period(HOUR_MS)} AS arrival_hour"],
        "count(*) AS play_count",
        f"percentile_approx({delay_expr}, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY}) AS q",
        f"max({delay_expr}) AS max_ms",
    ).selectExpr(
        "arrival_hour",
        "play_count",
        "q[0] AS p50_ms",
        "q[1] AS p95_ms",
        "q[2] AS p99_ms",
        "max_ms",
    )


def estimate_audience_overlaps(
    plays: DataFrame, num_songs: int = HOURLY.k
) -> DataFrame:
    """Estimate the Jaccard index between the audiences of each pair of the most played songs.

    Avoids a self-join on listeners: each song has one theta sketch of at most a megabyte, and only
    the sketches are compared.
    """
    attributed_plays = filter_attributed_plays(plays)
    top_songs = broadcast(
        most_played(attributed_plays, num_songs).select("song_id", "rank")
    )
    sketches = aggregate(
        attributed_plays.join(top_songs, "song_id"),
        ["song_id", "rank"],
        f"theta_sketch_agg({_hashed('user_id')}, {_OVERLAP_LOG_SIZE}) AS audience",
    )
    sketches = materialize(sketches, "hit-audiences")
    num_partitions = min(num_songs, plays.sparkSession.sparkContext.defaultParallelism)
    other_sketches = (
        sketches.filter("rank > 1")
        .repartition(num_partitions, "rank")
        .selectExpr(
            "song_id AS rival",
            "audience AS rival_audience",
            "explode(sequence(1L, rank - 1)) AS rank",
        )
    )
    union_expr = f"theta_union(audience, rival_audience, {_OVERLAP_LOG_SIZE}) AS either"
    # Restrict the intersection to the union's sample so that the ratio is unbiased.
    intersection_expr = (
        "theta_intersection(theta_intersection(audience, rival_audience), either)"
    )
    return (
        other_sketches.join(broadcast(sketches), "rank")
        .selectExpr("*", union_expr)
        .selectExpr(
            "least(song_id, rival) AS song_a",
            "greatest(song_id, rival) AS song_b",
            f"theta_sketch_estimate({intersection_expr}) / theta_sketch_estimate(either) AS overlap",
        )
    )
