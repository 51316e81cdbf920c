"""Next-gameweek points forecasts for players and squads.

Each forecast uses the target gameweek's fixtures, but only earlier gameweeks' attributes and picks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadbook.functions.scoring import gross_points, is_active
from squadbook.models.linear import to_numeric_features, fit_ridge
from squadbook.operators.joins import broadcast_if_small
from squadbook.plans.fixtures import team_schedule
from squadbook.plans.picks import with_players
from squadbook.scratch import materialize
from squadbook.sources.folder import Tables

_RIDGE_PENALTY = 0.1

# Midpoint of the 1-5 fixture difficulty scale.
_NEUTRAL_DIFFICULTY = 3


def expected_vs_actual(tables: Tables) -> DataFrame:
    """Compare each manager's points with the provider's forecasts for their active picks.

    A gameweek's ``xpts`` is the forecast for the next one. ``luck`` is the ratio of actual to
    expected points, and ``beaten`` counts the picks that outscored their forecast.
    """
    forecasts = tables["player_attributes"].select(
        (F.col("gw") + 1).alias("gw"), F.col("id").alias("el_id"), "xpts"
    )
    expected = F.sum(F.col("mult") * F.col("xpts"))
    return (
        tables["picks"]
        .filter(is_active())
        .join(broadcast_if_small(forecasts), ["gw", "el_id"])
        .groupBy("ent_id")
        .agg(
            F.count("*").alias("pick_count"),
            expected.alias("expected_points"),
            gross_points().alias("actual_points"),
            F.when(expected > 0, gross_points() / expected).alias("luck"),
            F.count_if(F.col("points") > F.col("xpts")).alias("beaten"),
        )
    )


def upcoming_player_points(tables: Tables, gameweek: int) -> DataFrame:
    """Fit on all earlier gameweeks and forecast every player whose team plays in ``gameweek``."""
    schedule = broadcast_if_small(team_schedule(tables).filter(F.col("gw") == gameweek))
    target_keys = (
        tables["players"]
        .join(schedule, "team")
        .select("gw", F.col("id").alias("el_id"))
    )
    forecasts = _predict_player_points(tables, gameweek - 1, also=target_keys).join(
        target_keys, ["gw", "el_id"]
    )
    return forecasts.select("gw", F.col("el_id").alias("id"), "predicted")


def forecast_player_points(tables: Tables, last_training_gameweek: int) -> DataFrame:
    """Fit on the training gameweeks and forecast every player's points in each later one."""
    forecasts = _predict_player_points(tables, last_training_gameweek)
    is_holdout = (F.col("gw") > last_training_gameweek) & F.col("actual").isNotNull()
    return forecasts.filter(is_holdout).withColumnRenamed("el_id", "id")


def forecast_manager_points(tables: Tables, last_training_gameweek: int) -> DataFrame:
    """Fit on the training gameweeks and forecast every squad's gross points in each later one.

    Player forecasts are weighted by the squad's multipliers and summed. A second regression on the
    training squads corrects for selection bias: picked players may score above or below average.
    """
    player_forecasts = _predict_player_points(tables, last_training_gameweek).drop(
        "actual"
    )
    squads = materialize(
        tables["picks"]
        .filter(is_active())
        .join(broadcast_if_small(player_forecasts), ["gw", "el_id"])
        .groupBy("gw", "ent_id")
        .agg(
            gross_points().alias("actual"),
            F.sum(F.col("mult") * F.col("predicted")).alias("summed_forecast"),
        )
    )
    is_training = F.col("gw") <= last_training_gameweek
    model = fit_ridge(
        squads.filter(is_training), ["summed_forecast"], "actual", _RIDGE_PENALTY
    )
    predicted = model.prediction().alias("predicted")
    return squads.filter(~is_training).select("gw", "ent_id", "actual", predicted)


def _predict_player_points(
    tables: Tables, last_training_gameweek: int, also: DataFrame | None = None
) -> DataFrame:
    """Predict points for :func:`_build_player_week_features` rows, with ``actual`` where known."""
    prior_window = (
        Window.partitionBy("el_id")
        .orderBy("gw")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # A player with attributes or picks had a match, even if it is missing from the fixtures.
    matches = F.coalesce("matches", F.lit(1))
    difficulty = F.try_divide("total_difficulty", "rated_matches") - _NEUTRAL_DIFFICULTY
    points_per_match = F.avg(F.col("event_points") / matches).over(prior_window)
    lag_features = {
        name: F.last(name, ignorenulls=True).over(prior_window)
        for name in ("xpts", "form", "ict", "value", "pick_share")
    }
    features = {
        **{f"last_{name}": value for name, value in lag_features.items()},
        "newcomer": points_per_match.isNull(),
        "usual_points": points_per_match * matches,
        "usual_ict": F.avg("ict").over(prior_window) * matches,
        "usual_xpts": F.avg("xpts").over(prior_window) * matches,
        "extra_matches": matches - 1,
        "home_matches": F.col("home_matches"),
        "difficulty": difficulty,
        "points_at_stake": difficulty * points_per_match,
    }
    features_df = materialize(
        _build_player_week_features(tables, also)
        .withColumns(to_numeric_features(features))
        .select("gw", "el_id", F.col("event_points").alias("actual"), *features)
    )
    train_df = features_df.filter(
        (F.col("gw") <= last_training_gameweek) & F.col("actual").isNotNull()
    )
    model = fit_ridge(train_df, list(features), "actual", _RIDGE_PENALTY)
    return features_df.select(
        "gw", "el_id", "actual", model.prediction().alias("predicted")
    )


def _build_player_week_features(tables: Tables, also: DataFrame | None) -> DataFrame:
    """Join attributes, pick share and fixtures per gameweek and player.

    Includes every ``(gw, el_id)`` key that has attributes or picks, or appears in ``also``.
    """
    pick_counts = tables["picks"].groupBy("gw", "el_id").count()
    share = F.col("count") / F.sum("count").over(Window.partitionBy("gw"))
    attributes = tables["player_attributes"].withColumnRenamed("id", "el_id")
    player_weeks = attributes.join(
        pick_counts.withColumn("pick_share", share), ["gw", "el_id"], "full"
    )
    if also is not None:
        player_weeks = player_weeks.join(also, ["gw", "el_id"], "full")
    return with_players(player_weeks, tables, "team", how="left").join(
        broadcast_if_small(team_schedule(tables)), ["gw", "team"], "left"
    )
