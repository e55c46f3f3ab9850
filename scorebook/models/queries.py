"""Named model queries, each taking a Spark session and a data directory.

Every call retrains its model and saves it to a new path in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebook.models import (
    archetypes,
    contributions,
    innings,
    resources,
    wickets,
    winners,
)
from scorebook.models.evaluation import compute_calibration
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.sources.tables import DataFolder
from scorebook.workspace import new_temp_path


def chase_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chasing team's win probability after each over of the latest season."""
    balls = DataFolder(spark, data_dir).balls
    return innings.chase_win_probability(balls, new_temp_path(spark, "chase-model"))


def chase_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed chase win rates for the latest season."""
    return compute_calibration(
        chase_win_probability(spark, data_dir), "win_probability", "chase_won"
    )


def first_innings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest season's first-innings totals from the first ten overs."""
    balls = DataFolder(spark, data_dir).balls
    return innings.first_innings_projection(
        balls, new_temp_path(spark, "projection-model")
    )


def wicket_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the wicket probability for each delivery of the latest season."""
    balls = DataFolder(spark, data_dir).balls
    return wickets.wicket_probability(balls, new_temp_path(spark, "wicket-model"))


def match_winner_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's pre-match win probability for each match of the latest season."""
    data = DataFolder(spark, data_dir)
    model_dir = new_temp_path(spark, "winner-model")
    return winners.match_winner_forecast(
        data.matches, data.sheets, data.balls, model_dir
    )


def batter_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into five scoring styles."""
    deliveries = filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    return archetypes.batter_archetypes(deliveries, new_temp_path(spark, "archetypes"))


def rain_adjusted_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute par scores after each over of every chase, flagging where rain ended play."""
    data = DataFolder(spark, data_dir)
    model_dir = new_temp_path(spark, "resource-model")
    return resources.rain_adjusted_targets(data.balls, data.matches, model_dir)


def player_win_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's batting and bowling win probability added per season."""
    data = DataFolder(spark, data_dir)
    model_dir = new_temp_path(spark, "win-model")
    return contributions.player_win_contribution(data.balls, data.matches, model_dir)
