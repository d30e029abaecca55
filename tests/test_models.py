"""Models must beat simple baselines on held-out data without data leakage."""

import numpy as np
import pytest

from playtally.config import HOUR_MS
from playtally.models import bots, forecast, taste
from playtally.plans import predictions
from playtally.plans import sql_parts as sql
from playtally.plans.predictions import CUTOFF_MS
from playtally.sources.tables import read_table
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.rows import create_df, play, to_sorted_tuples

HOURLY_SQL = f"""(
    SELECT song_id, {sql.floor_to_step("ts_ms", HOUR_MS)} AS hour_ms, count(*) AS play_count
    FROM {sql.COUNTABLE_PLAYS} GROUP BY ALL)"""
PAIRS_SQL = (
    "SELECT DISTINCT user_id, song_id FROM plays WHERE user_id || song_id IS NOT NULL"
)


def with_result(data_dir, result):
    db = connect_duckdb(data_dir)
    db.register("result", result)
    return db


def read_plays_before_noon(spark, data_dir):
    noon_ms = CUTOFF_MS + 12 * HOUR_MS
    return read_table(spark, data_dir, "plays").where(f"ts_ms < {noon_ms}"), noon_ms


def assert_same_until(hour_ms, left_pdf, right_pdf, column):
    left_values, right_values = (
        pdf.query(f"hour_start_ms <= {hour_ms}").sort_values(
            ["hour_start_ms", "song_id"]
        )[column]
        for pdf in (left_pdf, right_pdf)
    )
    np.testing.assert_allclose(left_values, right_values, atol=1e-6)


def test_forecasts_beat_previous_hour_baseline_without_leakage(spark, sample_dir):
    result = predictions.forecast_song_plays(spark, sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast"),
        connect_duckdb(sample_dir),
        f"""WITH hourly AS {HOURLY_SQL}, leaders AS (
            SELECT song_id FROM hourly WHERE hour_ms < {CUTOFF_MS}
            GROUP BY song_id ORDER BY sum(play_count) DESC, song_id LIMIT 100)
        SELECT song_id, hour_start_ms,
               sum(if(hour_ms = hour_start_ms, play_count, 0))::BIGINT AS actual,
               sum(if(hour_ms = hour_start_ms - {HOUR_MS}, play_count, 0))::BIGINT AS previous
        FROM leaders JOIN hourly USING (song_id),
             range({CUTOFF_MS}, {CUTOFF_MS + 24 * HOUR_MS}, {HOUR_MS}) hours(hour_start_ms)
        GROUP BY song_id, hour_start_ms""",
    )
    pdf = result.to_pandas()
    assert (pdf.forecast >= 0).all()
    assert ((pdf.forecast - pdf.actual) ** 2).sum() < (
        (pdf.previous - pdf.actual) ** 2
    ).sum()

    morning_plays, noon_ms = read_plays_before_noon(spark, sample_dir)
    morning_pdf = forecast.play_forecasts(morning_plays, CUTOFF_MS).toPandas()
    assert_same_until(noon_ms, pdf, morning_pdf, "forecast")


def test_chart_probabilities_beat_constant_baseline_without_leakage(spark, sample_dir):
    result = predictions.predict_chart_entries(spark, sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("probability"),
        connect_duckdb(sample_dir),
        f"""WITH hourly AS {HOURLY_SQL}, charts AS {sql.top_k_per_group("hourly", by="hour_ms")}
        SELECT h.hour_ms + {HOUR_MS} AS hour_start_ms, h.song_id, rank IS NOT NULL AS charted
        FROM hourly h
        LEFT JOIN charts c ON c.song_id = h.song_id AND c.hour_ms = h.hour_ms + {HOUR_MS}
        WHERE hour_start_ms BETWEEN {CUTOFF_MS} AND {CUTOFF_MS + 23 * HOUR_MS}""",
    )
    pdf = result.to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert ((pdf.probability - pdf.charted) ** 2).mean() < 0.95 * pdf.charted.var(
        ddof=0
    )

    morning_plays, noon_ms = read_plays_before_noon(spark, sample_dir)
    morning_pdf = forecast.predict_chart_probabilities(
        morning_plays, CUTOFF_MS
    ).toPandas()
    assert_same_until(noon_ms, pdf, morning_pdf, "probability")


def test_bot_scores_separate_holdout_classes_without_label_leakage(spark, sample_dir):
    result = predictions.classify_bot_listeners(spark, sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("bot_score"),
        connect_duckdb(sample_dir),
        """SELECT user_id, user_id[-1] BETWEEN '0' AND '3' AS held_out, count(seq) AS play_count
        FROM listeners LEFT JOIN plays USING (user_id) GROUP BY ALL""",
    )
    area_under_curve = with_result(sample_dir, result).execute(
        """WITH judged AS (FROM result JOIN listeners USING (user_id) WHERE held_out)
        SELECT avg(sign(bot.bot_score - human.bot_score) + 1) / 2
        FROM judged bot, judged human WHERE bot.bot_label AND NOT human.bot_label"""
    )
    assert area_under_curve.fetchone()[0] >= 0.8

    flipped_labels = read_table(spark, sample_dir, "listeners").selectExpr(
        "user_id",
        f"if({bots.HOLDOUT_PREDICATE}, NOT bot_label, bot_label) AS bot_label",
    )
    flipped_result = bots.bot_scores(
        read_table(spark, sample_dir, "plays"), flipped_labels
    ).toArrow()
    np.testing.assert_allclose(
        result.sort_by("user_id")["bot_score"],
        flipped_result.sort_by("user_id")["bot_score"],
        atol=1e-9,
    )


def test_segments_cluster_listeners_of_same_song(spark, sample_dir):
    result = predictions.listener_taste_segments(spark, sample_dir).toArrow()
    assert_matches_sql(
        result.drop_columns("segment"),
        connect_duckdb(sample_dir),
        f"SELECT user_id, count(*) AS song_count FROM ({PAIRS_SQL}) GROUP BY ALL",
    )
    assert set(result["segment"].to_pylist()) == set(range(1, 9))
    pairs = with_result(sample_dir, result).sql(
        f"FROM ({PAIRS_SQL}) JOIN result USING (user_id)"
    )
    user_counts = (
        pairs.df().groupby(["song_id", "segment"]).size().unstack(fill_value=0)
    )
    totals = user_counts.sum(axis=1)
    cohesion = (
        (user_counts * (user_counts - 1)).sum(axis=1) / (totals * (totals - 1))
    )[totals > 1].mean()
    assert cohesion >= 1.5 * ((user_counts.sum() / totals.sum()) ** 2).sum()


def test_segment_charts_count_only_plays_by_segment_members(spark, awkward_dir):
    user_segments = predictions.listener_taste_segments(spark, awkward_dir)
    assert_matches_sql(
        predictions.taste_segment_charts(spark, awkward_dir).toArrow(),
        with_result(awkward_dir, user_segments.toArrow()),
        f"""WITH counts AS (
            SELECT {sql.floor_to_step("ts_ms", 24 * HOUR_MS)} AS window_start_ms, segment, song_id,
                   count(*) AS play_count
            FROM {sql.COUNTABLE_PLAYS} JOIN result USING (user_id) GROUP BY ALL)
        SELECT window_start_ms, segment, rank, song_id, play_count
        FROM {sql.top_k_per_group("counts", by="window_start_ms, segment")}""",
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    db = with_result(data_dir, predictions.recommend_songs(spark, data_dir).toArrow())
    db.execute(
        f"""CREATE VIEW known AS {PAIRS_SQL} AND ts_ms < {CUTOFF_MS};
        CREATE VIEW later AS {PAIRS_SQL} AND ts_ms >= {CUTOFF_MS};
        CREATE TABLE candidates AS
        FROM (FROM (SELECT DISTINCT user_id FROM known),
                   (SELECT song_id, count(*) AS fans FROM known GROUP BY ALL))
        ANTI JOIN known USING (user_id, song_id);
        CREATE VIEW popular AS
        FROM {sql.top_k_per_group("candidates", "user_id", "fans DESC, song_id", 10)}"""
    )

    def count_rows(relation):
        return db.execute(f"SELECT count(*) FROM {relation}").fetchone()[0]

    ranks_sql = "SELECT user_id, list(rank ORDER BY {} DESC, song_id) FROM {} GROUP BY 1 ORDER BY 1"
    assert (
        db.sql(ranks_sql.format("score", "result")).fetchall()
        == db.sql(ranks_sql.format("fans", "popular")).fetchall()
    )
    assert count_rows(
        "candidates SEMI JOIN result USING (user_id, song_id)"
    ) == count_rows("result")
    if tables == "sample_dir":
        assert count_rows("result NATURAL JOIN later") > count_rows(
            "popular NATURAL JOIN later"
        )


def test_recommendations_are_independent_of_post_cutoff_plays_and_partitioning(
    spark, tiny_dir
):
    training_plays = read_table(spark, tiny_dir, "plays").where(f"ts_ms < {CUTOFF_MS}")
    actual = taste.recommendations(training_plays.repartition(5, "artist"))
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        predictions.recommend_songs(spark, tiny_dir)
    )


@pytest.mark.parametrize("hours", [[], [-1], [0], [-2, -1, 0], [-20_000]], ids=str)
def test_predictions_are_finite_with_minimal_history(spark, hours):
    rows = [
        play(seq, "A", 0, ts_ms=CUTOFF_MS + hour * HOUR_MS)
        for seq, hour in enumerate(hours)
    ]
    plays = create_df(spark, "plays", rows)
    forecasts = forecast.play_forecasts(plays, CUTOFF_MS).toPandas()
    assert len(forecasts) == (24 if any(hour < 0 for hour in hours) else 0)
    assert forecasts.notna().all().all() and forecasts.forecast.between(0, 10).all()
    probabilities = forecast.predict_chart_probabilities(plays, CUTOFF_MS).toPandas()
    assert len(probabilities) == sum(hour >= -1 for hour in hours)
    assert probabilities.probability.between(0, 1).all()


def test_models_learn_from_history_of_any_age(spark, sample_dir):
    """Models still beat their baselines when plays over an hour before the cutoff shift back 3,650 days."""
    shifted_ts_expr = (
        f"ts_ms - if(ts_ms < {CUTOFF_MS - HOUR_MS}, {3650 * 24 * HOUR_MS}, 0) AS ts_ms"
    )
    plays = read_table(spark, sample_dir, "plays").selectExpr(
        "song_id", shifted_ts_expr
    )
    pdf = forecast.predict_chart_probabilities(plays, CUTOFF_MS).toPandas()
    assert ((pdf.probability - pdf.charted) ** 2).mean() < 0.95 * pdf.charted.var(
        ddof=0
    )
    pdf = forecast.play_forecasts(plays, CUTOFF_MS).toPandas()
    assert ((pdf.forecast - pdf.actual) ** 2).sum() < (
        (pdf.previous - pdf.actual) ** 2
    ).sum()


def test_constant_play_rate_is_forecast_exactly_with_long_history_and_epoch_outlier(
    spark,
):
    timestamps = [
        0,
        *(CUTOFF_MS + hour * HOUR_MS for hour in range(-9000, 24) for _ in range(3)),
    ]
    plays = create_df(
        spark,
        "plays",
        [play(seq, "A", 0, ts_ms=ms) for seq, ms in enumerate(timestamps)],
    )
    forecasts = forecast.play_forecasts(plays, CUTOFF_MS).toPandas().forecast
    assert list(forecasts) == pytest.approx([3] * 24)


def create_fan_plays(spark, listeners, tastes):
    """Create plays where each listener plays all five songs in one taste group."""
    return spark.range(listeners * 5).selectExpr(
        "id AS seq",
        "concat('u', id DIV 5) AS user_id",
        f"concat('s', id DIV 5 % {tastes}, id % 5) AS song_id",
        "0L AS ts_ms",
    )


@pytest.mark.parametrize("listeners, tastes", [(0, 1), (1, 1), (2, 1), (2, 2)])
def test_taste_models_handle_few_or_no_listeners(spark, listeners, tastes):
    plays = create_fan_plays(spark, listeners, tastes)
    user_segments = taste.taste_segments(taste.distinct_user_song_pairs(plays))
    assert user_segments.where("segment BETWEEN 1 AND 8").count() == listeners
    charts = taste.segment_charts(plays, user_segments).collect()
    assert sum(row.play_count for row in charts) == listeners * 5 * 12
    assert taste.recommendations(plays).count() == (10 if tastes == 2 else 0)


def test_few_taste_groups_are_split_to_fill_all_segments(spark):
    user_segments = taste.taste_segments(
        taste.distinct_user_song_pairs(create_fan_plays(spark, 600, tastes=4))
    ).collect()
    segment_taste_pairs = {
        (row.segment, int(row.user_id[1:]) % 4) for row in user_segments
    }
    assert sorted(segment for segment, _ in segment_taste_pairs) == list(range(1, 9))
    assert sorted(taste_id for _, taste_id in segment_taste_pairs) == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
