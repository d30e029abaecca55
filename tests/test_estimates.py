"""Compare sketches with exact results, including on data large enough to force approximation."""

import pytest

from playtally.config import ChartSpec
from playtally.jobs.summaries import ArtistSummaries, PlaySummaries
from playtally.operators import sketches
from playtally.plans import estimates
from playtally.plans import sql_parts as sql
from playtally.sources.tables import read_table
from tests.comparison import connect_duckdb
from tests.rows import T0, to_sorted_tuples


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write 20 minutes of plays whose song and listener cardinalities far exceed sketch capacity."""
    data_dir = tmp_path_factory.mktemp("crowded")
    plays_df = spark.range(600_000).selectExpr(
        "id AS seq",
        "concat('s', if(id % 5 < 3, id % 5, pmod(hash(id), 1 + id))) AS song_id",
        "concat('u', pmod(hash(id, 1), 200000)) AS user_id",
        f"{T0} + pmod(hash(id, 2), 1200000) AS ts_ms",
        "'name' AS song_name",
        "concat('a', id % 3) AS artist",
        f"timestamp_millis({T0} + id * 10) AS arrived_at",
    )
    plays_df.write.parquet(str(data_dir / "plays.parquet"))
    songs_df = spark.range(50_000).selectExpr("concat('s', id) AS song_id")
    songs_df.write.parquet(str(data_dir / "songs.parquet"))
    return str(data_dir)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def holds(request, spark):
    """Return a function asserting that SQL over a query's ``result`` yields one all-true row."""
    data_dir = request.getfixturevalue(request.param)

    def assert_conditions(query, assertion_sql):
        conn = connect_duckdb(data_dir)
        conn.register("result", query(spark, data_dir).toArrow())
        assert conn.sql(assertion_sql).fetchall() == [
            (True,) * len(conn.sql(assertion_sql).columns)
        ]

    return assert_conditions


def close(estimate_col: str, exact_col: str) -> str:
    normalized_error = (
        f"abs({estimate_col} - {exact_col}) / greatest(0.05 * {exact_col}, 2)"
    )
    return f"avg(({normalized_error} <= 1)::INT) >= 0.99, max({normalized_error}) <= 3"


def test_approx_topk_is_within_error_bounds(holds):
    holds(
        estimates.approx_topk_per_window,
        f"""WITH windows AS (
            SELECT count(rank) = least(100, count(*)) AND count(play_count) = count(*) AS complete,
                   list(rank ORDER BY estimated_plays DESC, song_id) FILTER (rank > 0)
                       = range(1, count(rank) + 1) AS ranked,
                   max(window_plays) = sum(play_count) AS totalled,
                   max(abs(estimated_plays - play_count)) / sum(play_count) AS error,
                   (max(if(rank IS NULL, play_count, 0)) - min(play_count) FILTER (rank > 0))
                       / sum(play_count) AS overlooked
            FROM {sql.COUNTS} FULL JOIN result USING (window_start_ms, song_id)
            GROUP BY window_start_ms)
        SELECT bool_and(complete), bool_and(ranked), bool_and(totalled),
               max(error) <= 1 / 10000, max(overlooked) <= 1 / 5000
        FROM windows""",
    )


def test_approx_chart_has_k_entries_with_few_heavy_hitters(spark):
    plays_df = spark.range(3000).selectExpr(
        "string(if(id < 500, 0, id)) AS song_id", "0L AS ts_ms"
    )
    chart_df = sketches.build_approximate_charts(
        plays_df, ChartSpec(k=60, size_ms=1, slide_ms=1), counters=90
    )
    songs = [song for _, song in to_sorted_tuples(chart_df, "rank", "song_id")]
    assert songs[0] == "0" and len(set(songs)) == len(songs) == 60


def test_approx_song_play_lookup_is_within_error_bounds(holds):
    holds(
        estimates.approx_song_play_lookup,
        f"""SELECT count(*) = (SELECT count(*) FROM songs),
               bool_and(total_plays = (SELECT count(*) FROM {sql.COUNTABLE_PLAYS})),
               bool_and(estimated_plays BETWEEN coalesce(plays, 0) AND total_plays),
               avg((estimated_plays - coalesce(plays, 0) <= total_plays / 10000)::INT) >= 0.99
        FROM result
        LEFT JOIN (SELECT song_id, count(*) AS plays FROM {sql.COUNTABLE_PLAYS} GROUP BY ALL)
            USING (song_id)""",
    )


def test_approx_window_listeners_are_within_error_bounds(holds):
    holds(
        estimates.approx_window_listeners,
        f"""SELECT bool_and(play_count IS NOT DISTINCT FROM plays),
               {close("estimated_listeners", "users")}, {close("estimated_songs", "titles")}
        FROM result FULL JOIN (
            SELECT window_start_ms, count(*) AS plays, count(DISTINCT user_id) AS users,
                   count(DISTINCT song_id) AS titles
            FROM {sql.explode_windows(sql.COUNTABLE_PLAYS)} GROUP BY ALL) USING (window_start_ms)""",
    )


def test_audience_estimates_ignore_duplicates_and_row_order(spark, crowded_dir):
    plays_df = read_table(spark, crowded_dir, "plays")
    duplicated_df = plays_df.union(plays_df.filter("seq < 200000")).repartition(3)
    expected_df, actual_df = (
        sketches.estimate_window_audiences(df).drop("play_count")
        for df in (plays_df, duplicated_df)
    )
    assert to_sorted_tuples(expected_df) == to_sorted_tuples(actual_df)


def test_approx_artist_reach_is_within_error_bounds(holds):
    holds(
        estimates.approx_artist_reach,
        f"""WITH heard AS (
            SELECT artist, user_id, epoch_ms(ts_ms)::DATE AS heard_on FROM plays
            WHERE artist || user_id || ts_ms IS NOT NULL),
        truth AS (
            SELECT artist, play_date, count(*) FILTER (heard_on = play_date) AS plays,
                   count(DISTINCT user_id) FILTER (heard_on = play_date) AS daily,
                   count(DISTINCT user_id) AS weekly
            FROM (SELECT DISTINCT artist, heard_on AS play_date FROM heard)
            JOIN heard USING (artist) WHERE play_date - heard_on BETWEEN 0 AND 6 GROUP BY ALL)
        SELECT bool_and(play_count IS NOT DISTINCT FROM plays),
               {close("day_listeners", "daily")}, {close("week_listeners", "weekly")}
        FROM result FULL JOIN truth USING (artist, play_date)""",
    )


def test_approx_delay_quantiles_are_within_error_bounds(holds):
    rank_error_checks = ", ".join(
        f"bool_or(delay = p{percentile}_ms AND abs(place - {percentile / 100} * n) <= n / 500 + 1)"
        for percentile in (50, 95, 99)
    )
    holds(
        estimates.approx_delay_quantiles,
        f"""WITH delays AS (
            SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS arrival_hour,
                   epoch_us(arrived_at) // 1000 - ts_ms AS delay,
                   row_number() OVER (PARTITION BY arrival_hour ORDER BY delay) AS place,
                   count(*) OVER (PARTITION BY arrival_hour) AS n
            FROM plays WHERE ts_ms IS NOT NULL)
        SELECT bool_and(coalesce(COLUMNS(*), false)) FROM (
            SELECT max(play_count) = max(n), max(max_ms) = max(delay), {rank_error_checks}
            FROM result FULL JOIN delays USING (arrival_hour) GROUP BY arrival_hour)""",
    )


def test_approx_audience_overlap_is_within_error_bounds(holds):
    holds(
        estimates.approx_audience_overlap,
        """WITH hits AS (
            SELECT song_id, count(DISTINCT user_id) AS fans FROM plays
            WHERE song_id || user_id IS NOT NULL
            GROUP BY song_id ORDER BY count(*) DESC, song_id LIMIT 100),
        pairs AS (SELECT DISTINCT song_id, user_id FROM plays SEMI JOIN hits USING (song_id)),
        shared AS (
            SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS n
            FROM pairs a JOIN pairs b USING (user_id) GROUP BY ALL),
        sizes AS (
            SELECT a.song_id AS song_a, b.song_id AS song_b, a.fans + b.fans AS fans
            FROM hits a JOIN hits b ON a.song_id < b.song_id),
        errors AS (
            SELECT abs(overlap - coalesce(n, 0) / (fans - coalesce(n, 0))) AS error
            FROM result LEFT JOIN sizes USING (song_a, song_b)
            LEFT JOIN shared USING (song_a, song_b))
        SELECT count(error) = 4950, avg((error <= 0.01)::INT) >= 0.99, max(error) <= 0.03
        FROM errors""",
    )


def test_incremental_summaries_match_full_load(spark, awkward_dir, tmp_path):
    plays_df = read_table(spark, awkward_dir, "plays")
    songs_df = read_table(spark, awkward_dir, "songs")
    play_summaries = PlaySummaries(spark, str(tmp_path / "plays"))
    artist_summaries = ArtistSummaries(spark, str(tmp_path / "artists"))
    for batch_id, predicate in [(0, "seq < 300"), (1, "seq >= 300"), (1, "seq >= 300")]:
        play_summaries.load(batch_id, plays_df.filter(predicate))
        artist_summaries.load(batch_id, plays_df.filter(predicate))
    full_load_df = estimates.approx_song_play_lookup(spark, awkward_dir)
    assert to_sorted_tuples(play_summaries.song_plays(songs_df)) == to_sorted_tuples(
        full_load_df
    )
    assert to_sorted_tuples(artist_summaries.reach()) == to_sorted_tuples(
        estimates.approx_artist_reach(spark, awkward_dir)
    )
