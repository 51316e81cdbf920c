"""Entry points that run each report against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from squadbook.plans import (
    captains,
    fixtures,
    leagues,
    lineups,
    ownership,
    progress,
    selections,
    standings,
    transfers,
)
from squadbook.scratch import tidy
from squadbook.sources.folder import DataFolder


@tidy
def captain_summary(
    spark: SparkSession, data_dir: str, gameweek: int = 16
) -> DataFrame:
    """Return each manager's captain, chip and transfer penalty for one gameweek."""
    return captains.captain_summary(DataFolder(spark, data_dir), gameweek)


@tidy
def chip_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise squad scores by chip, including squads that played no chip."""
    return captains.chip_returns(DataFolder(spark, data_dir))


@tidy
def captain_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each manager lost through suboptimal captain choices."""
    return captains.captain_regret(DataFolder(spark, data_dir))


@tidy
def points_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top players, positions, teams and opponents by mean points per active pick."""
    return selections.points_means(DataFolder(spark, data_dir))


@tidy
def pick_counts_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the season's active picks by player, position, team and opponent."""
    return selections.pick_counts(DataFolder(spark, data_dir))


@tidy
def pick_counts_gameweek(
    spark: SparkSession, data_dir: str, gameweek: int = 15
) -> DataFrame:
    """Count one gameweek's active picks by player, position, team and opponent."""
    return selections.pick_counts(DataFolder(spark, data_dir), gameweek)


@tidy
def points_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of active picks over gameweek, team and position, with all subtotals."""
    return selections.points_cube(DataFolder(spark, data_dir))


@tidy
def standings_by_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season standings with one row per manager id."""
    return standings.standings_by_entry(DataFolder(spark, data_dir))


@tidy
def standings_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season standings for each league."""
    return leagues.standings_by_league(DataFolder(spark, data_dir))


@tidy
def standings_since_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's standings, counting only the gameweeks since each member joined."""
    return leagues.standings_since_joining(DataFolder(spark, data_dir))


@tidy
def explain_leader_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each member's points gap to their league's leader."""
    return leagues.explain_leader_gap(DataFolder(spark, data_dir))


@tidy
def league_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's total and rank within each league after every gameweek."""
    return leagues.league_rank_history(DataFolder(spark, data_dir))


@tidy
def league_gameweek_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners for each league and gameweek."""
    return leagues.league_gameweek_winners(DataFolder(spark, data_dir))


@tidy
def all_play_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's wins, draws and losses against all other members of the league."""
    return leagues.all_play_all(DataFolder(spark, data_dir))


@tidy
def strongest_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leagues by the season totals of their top five members."""
    return leagues.strongest_leagues(DataFolder(spark, data_dir))


@tidy
def pick_counts_by_league(
    spark: SparkSession, data_dir: str, gameweek: int = 15
) -> DataFrame:
    """Return each league's top ten players by active pick count for one gameweek."""
    return leagues.pick_counts_by_league(DataFolder(spark, data_dir), gameweek)


@tidy
def gameweek_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score statistics, winner and penalties for each gameweek."""
    return progress.gameweek_overview(DataFolder(spark, data_dir))


@tidy
def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's total and overall rank after every gameweek."""
    return progress.rank_history(DataFolder(spark, data_dir))


@tidy
def manager_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's rolling mean score and streak of above-average gameweeks."""
    return progress.manager_form(DataFolder(spark, data_dir))


@tidy
def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return owner, starter and captain counts per player and gameweek."""
    return ownership.player_ownership(DataFolder(spark, data_dir))


@tidy
def leaders_ownership(
    spark: SparkSession, data_dir: str, gameweek: int = 16
) -> DataFrame:
    """Compare one gameweek's player ownership between the top 10% of managers and the rest."""
    return ownership.leaders_ownership(DataFolder(spark, data_dir), gameweek)


@tidy
def differential_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's points from low-ownership players."""
    return ownership.differential_points(DataFolder(spark, data_dir))


@tidy
def holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous ownership spell per manager and player, with the points earned."""
    return ownership.holding_spells(DataFolder(spark, data_dir))


@tidy
def squad_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's squad value by gameweek."""
    return ownership.squad_value_history(DataFolder(spark, data_dir))


@tidy
def transfer_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the managers who bought, sold and kept each player in each gameweek."""
    return transfers.transfer_market(DataFolder(spark, data_dir))


@tidy
def transfer_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's points gain from transfers over three gameweeks, net of penalties."""
    return transfers.transfer_payoff(DataFolder(spark, data_dir))


@tidy
def dormant_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return managers who have stopped making transfers, with their last active gameweek."""
    return transfers.dormant_managers(DataFolder(spark, data_dir))


@tidy
def suggest_transfers(
    spark: SparkSession, data_dir: str, gameweek: int = 16
) -> DataFrame:
    """Suggest the best affordable same-position transfer for each squad in one gameweek."""
    return transfers.suggest_transfers(DataFolder(spark, data_dir), gameweek)


@tidy
def bench_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points each manager left on the bench."""
    return lineups.bench_regret(DataFolder(spark, data_dir))


@tidy
def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's top three players by points contributed."""
    return lineups.top_contributors(DataFolder(spark, data_dir))


@tidy
def points_by_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate picks and points by venue and match difficulty."""
    return fixtures.points_by_difficulty(DataFolder(spark, data_dir))


@tidy
def fixture_outlook(
    spark: SparkSession, data_dir: str, gameweek: int = 16
) -> DataFrame:
    """Summarise upcoming blanks, doubles and difficult fixtures for each squad in one gameweek."""
    return fixtures.fixture_outlook(DataFolder(spark, data_dir), gameweek)
