"""Reporting job: publish the transformed tables, then write the reports built from them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.numbers import total
from scorebook.jobs.warehouse import Warehouse
from scorebook.operators.rows import union_with_label
from scorebook.plans import reports
from scorebook.plans.transforms import transform_feed
from scorebook.schemas import FEEDS
from scorebook.session import run_concurrently
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.tables import read_folder

# The expression summed as each report's control total, so consumers can verify completeness.
CONTROL_TOTAL_COLUMNS = {
    "match_runs_by_batting_position": "total_runs",
    "season_runs_by_batting_position": "total_runs",
    "powerplay_economy": "total_wickets",
    "toss_outcomes": "int(match_outcome = 'Won')",
    "runs_in_wins": "innings_played",
    "scores_by_venue": "highest_score",
    "dismissal_frequency": "frequency",
    "toss_win_record": "wins_after_toss",
}


def build_standard_reports(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the eight standard reports from the transformed tables, given by feed name."""
    deliveries = tables["ball_by_ball"]
    matches = tables["match_info"]
    players = tables["player"]
    team_sheets = tables["player_match"]
    teams = tables["team"]
    position_column = "striker_batting_position"
    return {
        "match_runs_by_batting_position": reports.match_player_runs(
            deliveries, matches, teams, players, batter_key=position_column
        ),
        "season_runs_by_batting_position": reports.player_runs_per_season(
            deliveries, matches, team_sheets, players, batter_key=position_column
        ),
        "powerplay_economy": reports.powerplay_economy(
            deliveries, team_sheets, players
        ),
        "toss_outcomes": reports.toss_outcomes(matches),
        "runs_in_wins": reports.runs_in_wins(deliveries, team_sheets, players, matches),
        "scores_by_venue": reports.scores_by_venue(deliveries, matches),
        "dismissal_frequency": reports.dismissal_frequency(deliveries),
        "toss_win_record": reports.toss_win_record(matches),
    }


def write_reports(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write every report from the live tables, overwriting the previous run's output.

    Returns each stored report's ``row_count`` and ``control_total``.
    """
    live_tables = {feed: spark.table(warehouse.table("live", feed)) for feed in FEEDS}
    write_tasks = {
        name: partial(overwrite_folder, report_df, warehouse.folder("reports", name))
        for name, report_df in build_standard_reports(live_tables).items()
    }
    control_totals = {
        name: stored_df.select(
            F.count("*").alias("row_count"),
            total(F.expr(CONTROL_TOTAL_COLUMNS[name])).alias("control_total"),
        )
        for name, stored_df in run_concurrently(spark, write_tasks).items()
    }
    return union_with_label(control_totals, "report")


def build_chart_data(report_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build data for six bar charts from :func:`build_standard_reports`, for any plotting tool.

    Each row is one bar: its ``chart``, its ``label`` on the axis, its ``series`` and its ``value``.
    """

    def to_bars(
        df: DataFrame, label: str, value: str, series: str | None = None
    ) -> DataFrame:
        return df.select(
            F.col(label).alias("label"),
            (F.lit(value) if series is None else F.col(series)).alias("series"),
            F.col(value).cast("double").alias("value"),
        )

    bowlers = reports.most_economical_bowlers(report_dfs["powerplay_economy"])
    tosses = reports.toss_outcome_counts(report_dfs["toss_outcomes"])
    batters = reports.top_scorers_in_wins(report_dfs["runs_in_wins"])
    charts = {
        "most_economical_bowlers": to_bars(bowlers, "player_name", "avg_runs_per_ball"),
        "toss_outcome_counts": to_bars(
            tosses, "toss_winner", "match_count", series="match_outcome"
        ),
        "top_scorers_in_wins": to_bars(batters, "player_name", "avg_runs_in_wins"),
        "scores_by_venue": to_bars(
            report_dfs["scores_by_venue"], "venue_name", "avg_score"
        ),
        "dismissal_frequency": to_bars(
            report_dfs["dismissal_frequency"], "out_type", "frequency"
        ),
        "toss_win_record": to_bars(
            report_dfs["toss_win_record"], "team1", "wins_after_toss"
        ),
    }
    return union_with_label(charts, "chart")


def write_chart_data(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the :func:`build_chart_data` output alongside the stored reports and return it."""
    report_dfs = {
        name: read_folder(spark, warehouse.folder("reports", name))
        for name in CONTROL_TOTAL_COLUMNS
    }
    return overwrite_folder(
        build_chart_data(report_dfs), warehouse.folder("reports", "charts")
    )


def publish_and_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of_year: int | None = None,
) -> DataFrame:
    """Transform the five typed tables into the live tables, then run :func:`write_reports`."""
    warehouse.prepare(spark)
    publish_tasks = {
        feed: partial(
            warehouse.publish_live, feed, transform_feed(feed, tables[feed], as_of_year)
        )
        for feed in FEEDS
    }
    run_concurrently(spark, publish_tasks)
    return write_reports(spark, warehouse)
