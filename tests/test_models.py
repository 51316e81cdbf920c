"""Test the models for held-out accuracy, row coverage and leakage of future data."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from squadbook import DataFolder
from squadbook.models import forecasts, queries, sales, styles
from squadbook.models.recommender import recommend_players
from tests.brute_force import reference_ratings
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    fetch_sql_rows,
)


def perturb_future_gameweeks(tables, since):
    """Return the tables with altered points, metrics and transfer costs from gameweek ``since`` on."""
    perturbed_tables = {name: tables[name] for name in INPUT_TABLES}
    outcome_columns = {
        "player_attributes": ["event_points", "ict", "form", "value", "xpts"],
        "picks": ["points"],
        "transfer_history": ["cost"],
    }
    for name, columns in outcome_columns.items():
        for column in columns:
            perturbed_col = F.when(F.col("gw") >= since, 9 - F.col(column)).otherwise(
                F.col(column)
            )
            perturbed_tables[name] = perturbed_tables[name].withColumn(
                column, perturbed_col
            )
    return perturbed_tables


@pytest.mark.parametrize("league", ["sample_dir", "awkward_dir"])
def test_ratings_match_reference_implementation(spark, request, league):
    data_dir = request.getfixturevalue(league)
    scores = {
        (gw, manager): score
        for gw, manager, score, _ in fetch_sql_rows("weekly_scores", data_dir)
    }
    assert_same_rows(
        queries.manager_ratings(spark, data_dir).collect(), reference_ratings(scores)
    )


def test_player_forecast_beats_mean_baseline(spark, sample_dir):
    held_out = queries.forecast_player_points(spark, sample_dir).toPandas()
    training_points = fetch_sql_rows(
        "SELECT event_points FROM player_attributes WHERE gw <= 13", sample_dir
    )
    error = np.linalg.norm(held_out.actual - held_out.predicted)
    assert error <= 0.92 * np.linalg.norm(held_out.actual - np.mean(training_points))


def test_upcoming_gameweek_forecasts_match_held_out_forecasts(spark, small_dir):
    tables = DataFolder(spark, small_dir)
    history_tables = {name: tables[name] for name in ("players", "fixtures")}
    history_tables |= {
        name: tables[name].where("gw < 14") for name in ("picks", "player_attributes")
    }
    upcoming = dict(
        forecasts.upcoming_player_points(history_tables, 14).drop("gw").collect()
    )
    scheduled_players_sql = "SELECT id FROM players JOIN fixtures ON event = 14 AND team IN (team_h, team_a)"
    assert set(upcoming) == {
        player for (player,) in fetch_sql_rows(scheduled_players_sql, small_dir)
    }
    held_out = forecasts.forecast_player_points(tables, 13).where("gw = 14").collect()
    expected = {row.id: row.predicted for row in held_out if row.id in upcoming}
    assert expected and expected == pytest.approx(
        {key: upcoming[key] for key in expected}
    )


def test_squad_forecast_correlates_with_actual_scores(spark, sample_dir):
    held_out = queries.forecast_manager_points(spark, sample_dir).toPandas()
    assert (
        np.mean(
            [week.actual.corr(week.predicted) for _, week in held_out.groupby("gw")]
        )
        >= 0.3
    )
    assert held_out.predicted.mean() == pytest.approx(held_out.actual.mean(), rel=0.1)


@pytest.mark.parametrize(
    "forecast, targets",
    [
        (
            forecasts.forecast_player_points,
            "SELECT gw, id, event_points FROM player_attributes",
        ),
        (
            forecasts.forecast_manager_points,
            "SELECT gw, ent_id, sum(mult * points) FROM picks WHERE mult > 0 GROUP BY gw, ent_id",
        ),
    ],
    ids=["players", "squads"],
)
def test_forecasts_cover_all_targets_without_leakage(
    spark, awkward_dir, forecast, targets
):
    tables = DataFolder(spark, awkward_dir)
    baseline = forecast(tables, 13).collect()
    expected = fetch_sql_rows(f"FROM ({targets}) WHERE gw > 13", awkward_dir)
    assert_same_rows([row[:3] for row in baseline], expected)
    assert np.isfinite([row.predicted for row in baseline]).all()
    perturbed_df = (
        forecast(perturb_future_gameweeks(tables, since=15), 13)
        .where("gw <= 15")
        .drop("actual")
    )
    assert_same_rows(
        perturbed_df.collect(),
        [(*row[:2], row.predicted) for row in baseline if row.gw <= 15],
    )


def test_sale_probabilities_meet_auc_threshold_and_are_calibrated(spark, sample_dir):
    predictions = queries.predict_player_sales(spark, sample_dir).toPandas()
    n_pos = predictions.sold.sum()
    n_neg = (~predictions.sold).sum()
    auc = (
        predictions.probability.rank()[predictions.sold].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.7
    assert predictions.probability.mean() == pytest.approx(
        predictions.sold.mean(), abs=0.02
    )


def test_sale_predictions_cover_all_targets_without_leakage(spark, awkward_dir):
    tables = DataFolder(spark, awkward_dir)
    baseline = sales.predict_player_sales(tables, 12).collect()
    expected = [
        (gw - 1, manager, player, move == "sold")
        for gw, manager, player, move in fetch_sql_rows("squad_moves", awkward_dir)
        if move != "bought" and gw - 1 > 12
    ]
    assert_same_rows([row[:4] for row in baseline], expected)
    assert all(0 <= row.probability <= 1 for row in baseline)

    perturbed_tables = perturb_future_gameweeks(tables, since=15)
    shifted_player_id = F.when(F.col("gw") >= 15, F.col("el_id") + 1).otherwise(
        F.col("el_id")
    )
    perturbed_tables["picks"] = perturbed_tables["picks"].withColumn(
        "el_id", shifted_player_id
    )
    perturbed_df = (
        sales.predict_player_sales(perturbed_tables, 12).where("gw < 15").drop("sold")
    )
    assert_same_rows(
        perturbed_df.collect(),
        [(*row[:3], row.probability) for row in baseline if row.gw < 15],
    )


def get_players_by_manager(condition, data_dir):
    players_by_manager = defaultdict(set)
    for manager, player in fetch_sql_rows(
        f"SELECT ent_id, el_id FROM picks WHERE {condition}", data_dir
    ):
        players_by_manager[manager].add(player)
    return players_by_manager


@pytest.mark.parametrize("league, lift", [("sample_dir", 7), ("awkward_dir", 0)])
def test_recommendations_are_complete_top_k_lists_of_unowned_players(
    spark, request, league, lift
):
    data_dir = request.getfixturevalue(league)
    owned = get_players_by_manager("gw <= 13", data_dir)
    held_out = get_players_by_manager("gw > 13", data_dir)
    known_players = set().union(*owned.values())
    recommendations = defaultdict(list)
    for row in queries.recommend_players(spark, data_dir).orderBy("place").collect():
        recommendations[row.ent_id].append(row)
    hits = expected_random_hits = 0
    for manager, players in owned.items():
        candidates, rows = known_players - players, recommendations.pop(manager, [])
        recommended_ids = {row.el_id for row in rows}
        assert recommended_ids <= candidates and len(recommended_ids) == min(
            10, len(candidates)
        )
        assert [row.place for row in rows] == list(range(1, len(recommended_ids) + 1))
        assert rows == sorted(rows, key=lambda row: -row.affinity)
        hits += len(recommended_ids & held_out[manager])
        expected_random_hits += (
            len(candidates & held_out[manager])
            * len(recommended_ids)
            / max(len(candidates), 1)
        )
    assert not recommendations
    assert hits >= lift * expected_random_hits


def test_recommendations_are_personalized_by_pick_history(spark):
    squads = [[1, 2]] * 20 + [[3, 4]] * 30 + [[1], [3]]
    picks = [
        (1, manager, player, 1, 0)
        for manager, squad in enumerate(squads)
        for player in squad
    ]
    top_df = recommend_players({"picks": frame(spark, "picks", picks)}, 1, top=1)
    assert collect_sorted_rows(
        top_df.where("ent_id >= 50").select("ent_id", "el_id")
    ) == [(50, 2), (51, 4)]


@pytest.mark.parametrize("league", ["sample_dir", "awkward_dir"])
def test_styles_have_low_within_cluster_variance(spark, request, league):
    data_dir = request.getfixturevalue(league)
    managers = queries.cluster_manager_styles(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in managers], fetch_sql_rows("manager_habits", data_dir)
    )
    features = np.array([row[1:5] for row in managers])
    labels = np.array([row.style for row in managers])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([scaled[labels == label].mean(axis=0) for label in range(5)])
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.5 * (scaled**2).sum()
    nearest_centroid = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.98


@pytest.mark.parametrize("managers", [1, 7])
def test_identical_managers_share_one_cluster(spark, managers):
    tables = {
        "picks": frame(
            spark, "picks", [(1, manager, 1, None, 2) for manager in range(managers)]
        ),
        "transfer_history": frame(spark, "transfer_history", []),
    }
    assert (
        collect_sorted_rows(styles.cluster_manager_styles(tables).select("style"))
        == [(0,)] * managers
    )
