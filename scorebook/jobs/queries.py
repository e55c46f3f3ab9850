"""Batch jobs exposed as named queries, each taking a Spark session and a data directory.

Each call writes to a new path in the shared directory and returns the stored result. To persist
a warehouse or table across runs, call the underlying jobs with an explicit location.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs import marts, updates
from scorebook.jobs.analysis import analyse
from scorebook.jobs.reporting import (
    build_chart_data,
    publish_and_report,
    build_standard_reports,
)
from scorebook.jobs.totals import BatterTotals, build_season_batches
from scorebook.jobs.warehouse import Warehouse, load_feed, load_feeds, load_warehouse
from scorebook.operators.rows import preview
from scorebook.plans.queries import AS_OF_YEAR
from scorebook.plans.transforms import filter_legal_deliveries, transform_feed
from scorebook.schemas import DELIVERY_KEY, FEEDS
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.csv_files import unpack_export
from scorebook.sources.csv_lines import read_export, read_strict, read_tolerant
from scorebook.sources.tables import DataFolder
from scorebook.workspace import new_temp_path

# Runs by team, win margin category and batter type. Deliveries are pre-aggregated and duplicate
# dimension rows are collapsed into weights to avoid join fan-out.
BATTING_MIX_STATEMENT = """
WITH batting AS (
    SELECT match_id, striker, team_batting, count(*) AS balls, sum(runs_scored) AS runs,
           count_if(high_impact) AS high_impact_balls, max(running_total_runs) AS highest_total
    FROM external_ball_by_ball
    WHERE match_id IS NOT NULL AND striker IS NOT NULL AND team_batting IS NOT NULL
    GROUP BY ALL
),
sheets AS (
    SELECT match_id, player_id, veteran_status, count(*) AS n FROM live_player_match GROUP BY ALL
),
matches AS (SELECT match_id, win_margin_category, count(*) AS n FROM live_match GROUP BY ALL),
players AS (SELECT player_id, batting_style, count(*) AS n FROM live_player GROUP BY ALL),
teams AS (SELECT team_name, count(*) AS n FROM live_team GROUP BY ALL),
weighted AS (
    SELECT b.*, team_name, win_margin_category, veteran_status, batting_style,
           sheets.n * matches.n * players.n * teams.n AS weight
    FROM batting b
    JOIN sheets ON sheets.match_id = b.match_id AND sheets.player_id = b.striker
    JOIN matches ON matches.match_id <=> b.match_id
    JOIN players ON players.player_id <=> b.striker
    JOIN teams ON teams.team_name <=> b.team_batting
)
SELECT team_name, win_margin_category, veteran_status, batting_style,
       sum(weight * balls) AS balls, coalesce(sum(weight * runs), 0) AS runs,
       sum(weight * high_impact_balls) AS high_impact_balls, max(highest_total) AS highest_total
FROM weighted
GROUP BY ALL
"""


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in the shared directory with a unique database name."""
    return Warehouse(
        new_temp_path(spark, "warehouse"), f"cricket_{uuid.uuid4().hex[:12]}"
    )


def _load(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    df = read_strict(read_export(spark, data_dir), feed)
    return load_feed(feed, df, create_warehouse(spark), AS_OF_YEAR)["live"]


def load_ball_by_ball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legal deliveries with running totals and high-impact flags."""
    return _load(spark, data_dir, "ball_by_ball")


def load_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the matches with calendar fields, margin category and toss result."""
    return _load(spark, data_dir, "match_info")


def load_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the players with normalized names and missing styles filled in."""
    return _load(spark, data_dir, "player")


def load_player_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the team sheets with veteran status and years since the season."""
    return _load(spark, data_dir, "player_match")


def load_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the teams unchanged."""
    return _load(spark, data_dir, "team")


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the export into CSV files and load all five feeds into all three layers."""
    warehouse = create_warehouse(spark)
    raw_dir = f"{warehouse.location}/raw"
    unpack_export(read_export(spark, data_dir, spread=False), raw_dir)
    return load_warehouse(
        spark, raw_dir, warehouse, header=False, as_of_year=AS_OF_YEAR
    )


def warehouse_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the transformed tables and write all eight standard reports from them."""
    tables = DataFolder(spark, data_dir).feeds()
    return publish_and_report(spark, tables, create_warehouse(spark), AS_OF_YEAR)


def published_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables, then query them from a new session using only their location."""
    warehouse = create_warehouse(spark)
    load_feeds(DataFolder(spark, data_dir).feeds(), warehouse, AS_OF_YEAR)
    new_session = spark.newSession()
    reopened = Warehouse(warehouse.location, f"{warehouse.database}_later")
    preview(reopened.read(new_session, "external_ball_by_ball"), count=3).show()
    return reopened.query(new_session, BATTING_MIX_STATEMENT)


def report_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for all six report bar charts in one DataFrame."""
    feeds = DataFolder(spark, data_dir).feeds()
    tables = {feed: transform_feed(feed, df) for feed, df in feeds.items()}
    return build_chart_data(build_standard_reports(tables))


def analysis_session_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into temporary views and return the top ten rows of seven reports."""
    lines = read_export(spark, data_dir)
    return analyse({feed: read_strict(lines, feed) for feed in FEEDS}, AS_OF_YEAR)


def load_mixed_format_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load legacy and current delivery files, in any column order, into one typed table."""
    deliveries = read_tolerant(
        read_export(spark, data_dir), "ball_by_ball", keep=["line_id"]
    )
    return overwrite_folder(deliveries, new_temp_path(spark, "deliveries")).select(
        "line_id",
        *DELIVERY_KEY,
        "team_batting",
        "runs_scored",
        "legbyes",
        "byes",
        "out_type",
        "bowler_wicket",
        "match_date",
        "player_out",
    )


def publish_enriched_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transformed delivery history, partitioned by season."""
    deliveries = DataFolder(spark, data_dir).balls
    enriched_df = marts.publish_enriched_deliveries(
        deliveries, new_temp_path(spark, "enriched")
    )
    return enriched_df.select(
        "season",
        *DELIVERY_KEY,
        "striker",
        "runs_scored",
        "running_total_runs",
        "high_impact",
    )


def delivery_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one denormalized row per delivery with its match, batter and bowler attributes."""
    data = DataFolder(spark, data_dir)
    wide_df = marts.publish_wide_table(
        data.balls,
        data.matches,
        data.players,
        data.sheets,
        new_temp_path(spark, "wide"),
    )
    return wide_df.select(
        *DELIVERY_KEY, "striker", "bowler", "runs_scored", *marts.DETAILS
    )


def upsert_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported player files into the player registry."""
    location = new_temp_path(spark, "register")
    return updates.update_players(DataFolder(spark, data_dir), location, load="export")


def replace_reissued_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the delivery history, replacing all rows of reissued matches."""
    location = new_temp_path(spark, "history")
    return updates.update_matches(DataFolder(spark, data_dir), location, load="export")


def apply_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scorers' correction messages into the stored deliveries."""
    location = new_temp_path(spark, "corrected")
    return updates.update_deliveries(
        DataFolder(spark, data_dir), location, load="feed"
    ).select(
        *DELIVERY_KEY,
        "striker",
        "bowler",
        "runs_scored",
        "extra_runs",
        "player_out",
        "origin",
    )


def incremental_batter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build career totals incrementally by season, stopping after one batch and then resuming."""
    batches = build_season_batches(
        filter_legal_deliveries(DataFolder(spark, data_dir).balls)
    )
    location = new_temp_path(spark, "totals")
    BatterTotals(spark, location).catch_up(batches, max_loads=1)
    resumed = BatterTotals(spark, location)
    resumed.catch_up(batches)
    return resumed.read()
