"""Named queries that run the streaming jobs, given a Spark session and a data folder.

Each call uses a new location in the shared folder, processes all available files and returns the
stored result. To resume a job or run it continuously, instantiate it directly with a location.
"""

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.tables import DataFolder
from scorebook.streaming.ingest import DeliveryIngest, file_summary
from scorebook.streaming.leaders import SeasonRunLeaders
from scorebook.streaming.monitors import (
    CorrectionPairs,
    HighImpactAlerts,
    PlaySessions,
    ScoringWindows,
)
from scorebook.streaming.scoreboard import LiveChaseOdds, LiveScoreboard
from scorebook.workspace import new_temp_path


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV delivery records exactly once and return a per-file summary."""
    job = DeliveryIngest(spark, new_temp_path(spark, "ingest"))
    return file_summary(job.catch_up(DataFolder(spark, data_dir).stream(job.source)))


def stream_live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score of every innings from the scorers' messages."""
    job = LiveScoreboard(spark, new_temp_path(spark, "scoreboard"))
    return job.catch_up(DataFolder(spark, data_dir).stream(job.source))


def stream_chase_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical matches and predict each live chase's win probability per over."""
    data = DataFolder(spark, data_dir)
    job = LiveChaseOdds.trained_on(data.balls, new_temp_path(spark, "odds"))
    return job.catch_up(data.stream(job.source))


def stream_high_impact_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert, with player names, per message that reports a high-impact ball."""
    data = DataFolder(spark, data_dir)
    job = HighImpactAlerts(spark, new_temp_path(spark, "alerts"), data.players)
    return job.catch_up(data.stream(job.source))


def stream_scoring_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring per match over sliding ten-minute windows."""
    job = ScoringWindows(spark, new_temp_path(spark, "windows"))
    return job.catch_up(DataFolder(spark, data_dir).stream(job.source))


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each live match into sessions of continuous play."""
    job = PlaySessions(spark, new_temp_path(spark, "sessions"))
    return job.catch_up(DataFolder(spark, data_dir).stream(job.source))


def stream_correction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live corrections to the original messages they amend."""
    job = CorrectionPairs(spark, new_temp_path(spark, "pairs"))
    return job.catch_up(DataFolder(spark, data_dir).stream(job.source))


def stream_season_run_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's top ten run scorers from the delivery stream."""
    data = DataFolder(spark, data_dir)
    job = SeasonRunLeaders(spark, new_temp_path(spark, "leaders"), data.players)
    return job.catch_up(data.stream(job.source))
