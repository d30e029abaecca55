"""Bot detection based on listening behavior."""

from pyspark.sql import DataFrame

from playtally.config import HOUR_MS, HOURLY
from playtally.functions.time import ARRIVAL_MS, floor_to
from playtally.models.fitting import fit_probability
from playtally.operators.grouping import aggregate
from playtally.sources.scratch import materialize

# Hold out a quarter of the accounts from training for evaluation.
HOLDOUT_PREDICATE = "right(user_id, 1) IN ('0', '1', '2', '3')"

_FEATURES = (
    "log1p(play_count)",
    "log1p(top_song_plays)",
    "log1p(busiest_hour_plays)",
    "log1p(play_count / greatest(active_hours, 1))",
    "(songs + 2) / (play_count + 2)",
    "top_song_plays / (play_count + 2)",
    "delayed_plays / (play_count + 2)",
)


def listening_profiles(plays: DataFrame) -> DataFrame:
    """Aggregate play volume, song diversity and hourly activity for each listener."""
    attributed_plays = plays.filter("user_id IS NOT NULL")
    per_song = aggregate(
        attributed_plays,
        ["user_id", "song_id"],
        "count(*) AS plays",
        f"count_if({ARRIVAL_MS} - ts_ms > {HOURLY.delay_ms}) AS delayed",
    )
    per_hour = aggregate(
        attributed_plays.filter("ts_ms IS NOT NULL"),
        ["user_id", floor_to("ts_ms", HOUR_MS)],
        "count(*) AS plays",
    )
    song_stats = aggregate(
        per_song,
        ["user_id"],
        "sum(plays) AS play_count",
        "count(*) AS songs",
        "max(plays) AS top_song_plays",
        "sum(delayed) AS delayed_plays",
    )
    hourly_stats = aggregate(
        per_hour,
        ["user_id"],
        "count(*) AS active_hours",
        "max(plays) AS busiest_hour_plays",
    )
    return song_stats.join(hourly_stats, "user_id", "left")


def bot_scores(
    plays: DataFrame, listeners: DataFrame, holdout_predicate: str = HOLDOUT_PREDICATE
) -> DataFrame:
    """Predict each listener's bot probability, training on labeled accounts outside the holdout."""
    accounts = listeners.selectExpr(
        "user_id", "bot_label", f"{holdout_predicate} AS held_out"
    )
    profiles = accounts.join(listening_profiles(plays), "user_id", "left").fillna(0)
    profiles = materialize(profiles, "profiles")
    training_df = profiles.filter("bot_label IS NOT NULL AND NOT held_out")
    score_expr = fit_probability(training_df, _FEATURES, "bot_label")
    return profiles.selectExpr(
        "user_id", "held_out", "play_count", f"{score_expr} AS bot_score"
    )
