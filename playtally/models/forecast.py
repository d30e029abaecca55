"""One-hour-ahead forecasts of top songs' play counts and of which songs will chart.

Both models are trained on all hours before a cutoff, which must fall on an hour boundary, and
predict the hours from the cutoff onward. An hour's features use only plays before that hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, median

from playtally.config import HOUR_MS, HOURLY
from playtally.functions.time import floor_to
from playtally.models.fitting import fit_linear, fit_probability
from playtally.operators.grouping import aggregate, top_k
from playtally.operators.joins import lookup_join
from playtally.operators.windows import filter_countable_plays
from playtally.sources.scratch import materialize

_HALF_LIVES_H = {"short": 2, "medium": 12, "long": 96}
_SURGE_FACTOR = 5
# Weights double every half-life, so they reset each fixed-length era to avoid overflowing a double.
_HALF_LIVES_PER_ERA = 400
_SONG_WINDOW_SPEC = "PARTITION BY song_id ORDER BY hour"


def _hourly_plays(plays: DataFrame, cutoff_ms: int, horizon_hours: int) -> DataFrame:
    """Count ``plays`` by ``song_id`` and ``hour``, where ``hour`` is relative to the cutoff."""
    if cutoff_ms % HOUR_MS:
        raise ValueError("the cutoff must be a full hour")
    hour_expr = f"({floor_to('ts_ms', HOUR_MS)} - {cutoff_ms}L) DIV {HOUR_MS} AS hour"
    eligible_plays = filter_countable_plays(plays).filter(
        f"ts_ms < {cutoff_ms + horizon_hours * HOUR_MS}"
    )
    return materialize(
        aggregate(eligible_plays, ["song_id", hour_expr], "count(*) AS plays"),
        "hourly-plays",
    )


def _service_totals(hourly: DataFrame) -> DataFrame:
    """Return the ``total`` plays across all songs for each ``hour`` with any plays."""
    return aggregate(hourly, ["hour"], "sum(plays) AS total")


def _daily_seasonality(hourly: DataFrame) -> list[float]:
    """Return the median total plays per hour of day. Medians are robust to one-off surges."""
    history = (
        _service_totals(hourly)
        .filter("hour < 0")
        .selectExpr("pmod(hour, 24) AS of_day", "total")
    )
    medians = dict(history.rollup("of_day").agg(median("total")).collect())
    return [medians.get(hour) or medians.get(None) or 1 for hour in range(24)]


def _seasonal_baseline(seasonality: list[float], hour_expr: str) -> str:
    return f"array({', '.join(f'{plays}D' for plays in seasonality)})[pmod({hour_expr}, 24)]"


def play_forecasts(
    plays: DataFrame, cutoff_ms: int, horizon_hours: int = 24, num_songs: int = HOURLY.k
) -> DataFrame:
    """Return forecast and actual plays of the top songs for each hour from the cutoff onward.

    A song's level is the ratio of its recent plays to the service's seasonal baseline,
    exponentially smoothed with a short, a medium and a long half-life. The forecast is a learned
    blend of the three levels, scaled by the baseline for the forecast hour.
    """
    hourly = _hourly_plays(plays, cutoff_ms, horizon_hours)
    series = _with_levels(
        _top_song_series(hourly, horizon_hours, num_songs), _daily_seasonality(hourly)
    )
    series = materialize(series, "series")

    # Fit the blend as a correction to the medium level so that its weights sum to one.
    level_deltas = ["short_level - medium_level", "long_level - medium_level"]
    training_df = series.filter("hour < 0 AND previous IS NOT NULL AND NOT surge")
    forecast_expr = "medium_level"
    if not training_df.filter(
        "actual != medium_level AND short_level != medium_level"
    ).isEmpty():
        forecast_expr += (
            f" + {fit_linear(training_df, level_deltas, 'actual - medium_level')}"
        )
    return series.filter("hour >= 0").selectExpr(
        "song_id",
        f"{cutoff_ms}L + hour * {HOUR_MS} AS hour_start_ms",
        f"greatest({forecast_expr}, 0) AS forecast",
        "actual",
        "previous",
    )


def _top_song_series(
    hourly: DataFrame, horizon_hours: int, num_songs: int
) -> DataFrame:
    """Return hourly ``actual`` plays and the service ``total`` for the top pre-cutoff songs.

    From its first play onward, a song has a row for each hour with any service activity and for
    each forecast hour. A play timestamped decades ago thus adds one hour, not the entire gap.
    """
    before_cutoff = aggregate(
        hourly.filter("hour < 0"),
        ["song_id"],
        "sum(plays) AS play_count",
        "min(hour) AS first_hour",
    )
    top_songs = materialize(top_k(before_cutoff, num_songs), "leaders")
    top_songs_array = top_songs.selectExpr(
        "collect_list(struct(song_id, first_hour))"
    ).scalar()
    horizon_df = hourly.sparkSession.range(-1, horizon_hours).selectExpr(
        "id AS hour", "0L AS total"
    )
    grid = (
        _service_totals(hourly)
        .unionByName(horizon_df)
        .select("*", top_songs_array.alias("leaders"))
    )
    time_spine = grid.selectExpr("hour", "total", "inline(leaders)").filter(
        "hour >= first_hour"
    )
    top_song_plays = hourly.join(broadcast(top_songs), "song_id", "left_semi")
    return aggregate(
        top_song_plays.unionByName(time_spine, allowMissingColumns=True),
        ["song_id", "hour"],
        "coalesce(sum(plays), 0) AS actual",
        "max(total) AS total",
    )


def _with_levels(series: DataFrame, seasonality: list[float]) -> DataFrame:
    """Add expected plays for each half-life, excluding service-wide surges from the smoothing."""
    baseline = _seasonal_baseline(seasonality, "hour")
    series = series.selectExpr(
        "*", f"{baseline} usual", f"total > {_SURGE_FACTOR} * {baseline} AS surge"
    )

    def build_level_expr(half_life: int) -> str:
        actual_sum, baseline_sum = (
            _decayed_sum(column, half_life) for column in ("actual", "usual")
        )
        return f"coalesce(usual * try_divide({actual_sum}, {baseline_sum}), 0)"

    level_exprs = (
        f"{build_level_expr(hours)} AS {name}_level"
        for name, hours in _HALF_LIVES_H.items()
    )
    previous_expr = f"sum(actual) OVER ({_SONG_WINDOW_SPEC} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return series.repartition("song_id").selectExpr(
        "*", f"{previous_expr} AS previous", *level_exprs
    )


def _decayed_sum(column: str, half_life: int) -> str:
    """Build SQL for an exponentially decayed sum of ``column`` over a song's earlier hours.

    The result is scaled by a per-row factor. Only the current and previous eras are included, since
    older weights are below double precision relative to a recent hour.
    """
    era_hours = half_life * _HALF_LIVES_PER_ERA
    era = f"floor(hour / {era_hours})"
    weighted_sum = (
        f"sum(if(surge, 0, {column} * power(2, pmod(hour, {era_hours}) / {half_life})))"
    )
    current_era = (
        f"song_id, {era} ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    previous_era = f"song_id ORDER BY {era} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    current_sum, previous_sum = (
        f"coalesce({weighted_sum} OVER (PARTITION BY {w}), 0)"
        for w in (current_era, previous_era)
    )
    return f"({current_sum} + {previous_sum} / power(2, {_HALF_LIVES_PER_ERA}))"


def predict_chart_probabilities(
    plays: DataFrame, cutoff_ms: int, horizon_hours: int = 24, k: int = HOURLY.k
) -> DataFrame:
    """Predict each forecast hour's chart probabilities for songs played in the previous hour.

    Features compare a song's recent plays with the latest chart threshold. At low play counts many
    ranks are decided by ties, so whether the song would win the latest tie-break is also a feature.
    """
    hourly = _hourly_plays(plays, cutoff_ms, horizon_hours)
    thresholds = aggregate(
        top_k(hourly, k, ["hour"], "plays DESC, song_id"),
        ["hour"],
        "max(struct(-plays AS behind, song_id)) AS cut",
        f"count(*) = {k} AS full",
    )
    next_thresholds = thresholds.selectExpr("hour - 1 AS hour", "cut AS next_cut")
    thresholds = materialize(thresholds.join(next_thresholds, "hour", "left"), "cuts")
    seasonality = _daily_seasonality(hourly)
    rolling_stats = hourly.selectExpr(
        "*",
        f"sum(plays) OVER ({_SONG_WINDOW_SPEC} RANGE 5 PRECEDING) AS last_6",
        f"sum(plays) OVER ({_SONG_WINDOW_SPEC} RANGE 23 PRECEDING) AS last_24",
        f"count(*) OVER ({_SONG_WINDOW_SPEC} RANGE 23 PRECEDING) AS hours_played",
        f"sum(plays) OVER ({_SONG_WINDOW_SPEC} RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING) AS upcoming",
    )
    label_expr = (
        "upcoming IS NOT NULL AND struct(-upcoming AS behind, song_id) <= next_cut"
    )
    examples = lookup_join(rolling_stats, thresholds, "hour", "song_id")
    examples = materialize(
        examples.selectExpr("*", f"{label_expr} AS charted"), "chart-cases"
    )

    features = (
        "ln(plays)",
        "ln(last_6)",
        "ln(last_24)",
        "hours_played",
        "ln(-cut.behind)",
        "full",
        "struct(-plays AS behind, song_id) <= cut",
        "full AND song_id <= cut.song_id",
        f"ln({_seasonal_baseline(seasonality, 'hour')})",
        f"ln({_seasonal_baseline(seasonality, 'hour + 1')})",
    )
    probability_expr = fit_probability(
        examples.filter("hour + 1 < 0"), features, "charted"
    )
    return examples.filter(f"hour + 1 BETWEEN 0 AND {horizon_hours - 1}").selectExpr(
        f"{cutoff_ms}L + (hour + 1) * {HOUR_MS} AS hour_start_ms",
        "song_id",
        f"{probability_expr} AS probability",
        "charted",
    )
