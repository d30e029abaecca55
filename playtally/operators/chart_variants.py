"""Chart variants: calendar-period, trending, unique-listener and artist charts."""

from pyspark.sql import DataFrame

from playtally.config import HOURLY, ChartSpec
from playtally.functions.time import utc_date
from playtally.operators.charts import build_window_charts
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.joins import lookup_join
from playtally.operators.windows import (
    LABEL_EXPR,
    RANGE,
    filter_countable_plays,
    compute_window_counts_for_keys,
    flatten,
    merge_tallies,
    explode_window_ranges,
    tally,
)
from playtally.sources.scratch import materialize

_PERIOD_STACK_EXPR = """stack(3,
    'day', play_date,
    'week', date_sub(play_date, weekday(play_date)),
    'all', DATE'1970-01-01'
) AS (period, period_start)"""


def build_period_charts(plays: DataFrame, k: int = HOURLY.k) -> DataFrame:
    """Rank the top songs per UTC day, week (starting Monday) and all time, with share of plays."""
    period_keys = ["period", "period_start"]
    dated_plays = filter_countable_plays(plays).selectExpr(
        "*", f"{utc_date('ts_ms')} AS play_date"
    )
    daily_counts = aggregate(
        dated_plays,
        ["play_date", "song_id"],
        "count(*) AS n",
        f"max({LABEL_EXPR}) AS label",
    )
    period_counts = aggregate(
        daily_counts.selectExpr("*", _PERIOD_STACK_EXPR),
        ["song_id", *period_keys],
        "sum(n) AS play_count",
        "max(label) AS label",
    )
    daily_totals = aggregate(dated_plays, ["play_date"], "count(*) AS n").selectExpr(
        "n", _PERIOD_STACK_EXPR
    )
    period_totals = aggregate(daily_totals, period_keys, "sum(n) AS period_plays")
    return (
        top_k(period_counts, k, period_keys)
        .join(period_totals, period_keys)
        .selectExpr(
            *period_keys,
            "rank",
            "song_id",
            "label.song_name",
            "label.artist",
            "play_count",
            "play_count / period_plays AS share",
        )
    )


def build_trending_charts(plays: DataFrame, spec: ChartSpec = HOURLY) -> DataFrame:
    """Rank songs in each window by play count gain over the window that ends where it starts."""
    if spec.size_ms % spec.slide_ms:
        raise ValueError(
            "no window ends where another starts unless the slide divides the size"
        )
    current_and_shifted_expr = f"""stack(2,
        first_window, last_window, play_count, 0L,
        first_window + {spec.size_ms}, last_window + {spec.size_ms}, 0L, play_count
    ) AS (first_window, last_window, play_count, previous_count)"""
    tallies = merge_tallies(tally(plays, spec)).selectExpr(
        "song_id", current_and_shifted_expr
    )
    gains = flatten(tallies, spec).selectExpr(
        "*", "play_count - previous_count AS gain"
    )
    positive_gains = explode_window_ranges(gains.filter("gain > 0"), spec)
    return top_k(
        positive_gains, spec.k, ["window_start_ms"], "gain DESC, song_id"
    ).selectExpr(
        "window_start_ms", "rank", "song_id", "play_count", "previous_count", "gain"
    )


def build_unique_listener_charts(
    plays: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank the top songs in each window by exact distinct listener count.

    A play adds a listener only to windows not covered by that listener's previous play of the
    same song. This reduces the distinct count to a sum of tallies.
    """
    user_tallies = tally(plays.filter("user_id IS NOT NULL"), spec, "user_id")
    window_spec = "PARTITION BY song_id, user_id ORDER BY last_window, first_window"
    with_first_new_window = merge_tallies(
        user_tallies, ["song_id", "user_id"]
    ).selectExpr(
        "*",
        f"greatest(first_window, lag(last_window) OVER ({window_spec}) + {spec.slide_ms}) AS new",
    )
    repeat_and_new_expr = f"""stack(2,
        first_window, new - {spec.slide_ms}, 0L,
        new, last_window, 1L
    ) AS (first_window, last_window, listeners)"""
    tallies = with_first_new_window.selectExpr(
        "song_id", "play_count", repeat_and_new_expr
    )
    tallies = materialize(
        tallies.filter("first_window <= last_window"), "listener-tallies"
    )
    return build_window_charts(tallies, spec, score="listeners").selectExpr(
        "window_start_ms", "rank", "song_id", "listeners", "play_count"
    )


def build_artist_charts(
    plays: DataFrame, songs: DataFrame, spec: ChartSpec = HOURLY
) -> DataFrame:
    """Rank the most played artists in each window, with their song count and top song.

    The artist comes from the catalogue, falling back to the value on the play. Names are trimmed
    and lower-cased; joint credits are not split.
    """
    artist_lookup = songs.selectExpr("song_id", "lower(trim(artist)) AS listed_key")
    joined = lookup_join(
        tally(plays, spec, "seq", "artist"), artist_lookup, "song_id", "seq", how="left"
    )
    with_artist_key = joined.selectExpr(
        "song_id",
        "coalesce(listed_key, lower(trim(artist))) AS artist_key",
        *RANGE,
        "play_count",
    )
    tallies = materialize(with_artist_key, "artist-tallies").filter("artist_key != ''")
    charts = materialize(
        build_window_charts(tallies.drop("song_id"), spec, item="artist_key"), "charts"
    )

    # Compute per-song counts only for artists who appear in at least one chart.
    artists = charts.select("artist_key").distinct()
    song_counts = compute_window_counts_for_keys(
        artists, tallies, spec, by=["song_id", "artist_key"]
    )
    join_keys = ["window_start_ms", "artist_key"]
    artist_songs = song_counts.selectExpr(
        *join_keys, "song_id", "play_count AS plays"
    ).join(charts, join_keys)
    return aggregate(
        artist_songs,
        ["window_start_ms", "rank", "artist_key", "play_count"],
        "count(*) AS song_count",
        "min(struct(-plays, song_id)).song_id AS top_song_id",
    )
