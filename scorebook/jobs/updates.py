"""Incremental update jobs, each reading a data folder and writing to a table location.

The first run seeds the table from the folder's typed tables. Every run merges the folder's export
or correction messages under the load ID ``load`` and returns the table.
"""

from pyspark.sql import DataFrame

from scorebook.jobs.merges import CorrectedDeliveries, DeliveryHistory, PlayerRegistry
from scorebook.sources.csv_lines import read_export, read_tolerant
from scorebook.sources.tables import DataFolder


def update_players(data: DataFolder, location: str, load: str) -> DataFrame:
    """Upsert the exported player files into the player registry."""
    registry = PlayerRegistry(data.spark, location)
    registry.seed(data.players)
    lines = read_export(data.spark, data.location)
    registry.merge(read_tolerant(lines, "player", keep=["line_id"]), load)
    return registry.read()


def update_matches(data: DataFolder, location: str, load: str) -> DataFrame:
    """Add the export's matches to the history, replacing reissued ones. Returns a row per match."""
    history = DeliveryHistory(data.spark, location)
    history.seed(data.balls)
    lines = read_export(data.spark, data.location)
    history.replace_matches(read_tolerant(lines, "ball_by_ball"), load)
    return history.match_summary()


def update_deliveries(data: DataFolder, location: str, load: str) -> DataFrame:
    """Merge the scorers' correction messages into the deliveries."""
    deliveries = CorrectedDeliveries(data.spark, location)
    deliveries.seed(data.balls)
    deliveries.merge(data.table("ball_feed"), load)
    return deliveries.read()
