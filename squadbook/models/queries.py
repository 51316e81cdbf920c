"""Entry points that fit and apply models on a data folder, holding out later gameweeks to score."""

from pyspark.sql import DataFrame, SparkSession

from squadbook.models import forecasts, ratings, recommender, sales, styles
from squadbook.scratch import tidy
from squadbook.sources.folder import DataFolder


@tidy
def expected_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manager's points with the provider's forecasts."""
    return forecasts.expected_vs_actual(DataFolder(spark, data_dir))


@tidy
def upcoming_player_points(
    spark: SparkSession, data_dir: str, gameweek: int = 18
) -> DataFrame:
    """Forecast points for every player with a match in an upcoming gameweek."""
    return forecasts.upcoming_player_points(DataFolder(spark, data_dir), gameweek)


@tidy
def forecast_player_points(
    spark: SparkSession, data_dir: str, train_until: int = 13
) -> DataFrame:
    """Return predicted and actual points for every player in the holdout gameweeks."""
    return forecasts.forecast_player_points(DataFolder(spark, data_dir), train_until)


@tidy
def forecast_manager_points(
    spark: SparkSession, data_dir: str, train_until: int = 13
) -> DataFrame:
    """Return predicted and actual gross points for every squad in the holdout gameweeks."""
    return forecasts.forecast_manager_points(DataFolder(spark, data_dir), train_until)


@tidy
def predict_player_sales(
    spark: SparkSession, data_dir: str, train_until: int = 12
) -> DataFrame:
    """Return the sale probability and actual outcome for every pick in the holdout gameweeks."""
    return sales.predict_player_sales(DataFolder(spark, data_dir), train_until)


@tidy
def recommend_players(
    spark: SparkSession, data_dir: str, train_until: int = 13
) -> DataFrame:
    """Return the top ten player recommendations for each manager."""
    return recommender.recommend_players(DataFolder(spark, data_dir), train_until)


@tidy
def manager_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each manager's expected score in an average gameweek."""
    return ratings.manager_ratings(DataFolder(spark, data_dir))


@tidy
def cluster_manager_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster managers into five playing styles and return each one's features and cluster."""
    return styles.cluster_manager_styles(DataFolder(spark, data_dir))
