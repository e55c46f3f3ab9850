"""Ad hoc analysis: register the feeds as temporary views and preview the reports built on them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.ranking import top_n_rows
from scorebook.operators.rows import union_with_label
from scorebook.plans import reports
from scorebook.plans.transforms import transform_feed
from scorebook.schemas import table_name
from scorebook.session import run_concurrently
from scorebook.sinks.catalog import register_views
from scorebook.workspace import materialize

# Columns required by the seven reports.
_REPORT_COLUMNS = {
    "ball_by_ball": (
        "match_id",
        "over_id",
        "striker",
        "bowler",
        "runs_scored",
        "bowler_wicket",
        "out_type",
    ),
    "match_info": (
        "match_id",
        "season_year",
        "team1",
        "venue_name",
        "toss_winner",
        "toss_name",
        "match_winner",
    ),
    "player": ("player_id", "player_name"),
    "player_match": ("match_id", "player_id", "player_team"),
}


def create_temp_views(
    feeds: Mapping[str, DataFrame], as_of_year: int | None = None
) -> dict[str, DataFrame]:
    """Register the transformed feeds as temp views (``ball_by_ball``, ``match``, ``player``, etc.).

    Returns the underlying DataFrames, keyed by feed name.
    """
    views = {feed: transform_feed(feed, df, as_of_year) for feed, df in feeds.items()}
    register_views({table_name(feed): df for feed, df in views.items()})
    return views


def report_highlights(views: Mapping[str, DataFrame], limit: int = 10) -> DataFrame:
    """Return the top rows of seven reports on the transformed feeds, as ``label`` and ``measure``.

    Several reports read each view, so the required columns are materialized to avoid reparsing.
    """
    tasks = {
        feed: partial(materialize, views[feed].select(*columns))
        for feed, columns in _REPORT_COLUMNS.items()
    }
    materialized = run_concurrently(views["player"].sparkSession, tasks)
    deliveries, matches, players, appearances = (
        materialized[feed] for feed in _REPORT_COLUMNS
    )

    def select_top_rows(
        report: DataFrame, label_col: str, measure_col: str | None, *order_by: Column
    ) -> DataFrame:
        order_by = order_by or [F.desc(measure_col)]
        value = F.lit(None) if measure_col is None else F.col(measure_col)
        return top_n_rows(report, [*order_by, F.asc(label_col)], limit).select(
            "position",
            F.col(label_col).cast("string").alias("label"),
            value.cast("double").alias("measure"),
        )

    highlights = {
        "season_runs_by_batter": select_top_rows(
            reports.player_runs_per_season(deliveries, matches, appearances, players),
            "player_name",
            "total_runs",
            F.asc("season_year"),
            F.desc("total_runs"),
        ),
        "powerplay_economy": select_top_rows(
            reports.powerplay_economy(deliveries, appearances, players),
            "player_name",
            "avg_runs_per_ball",
            F.asc("avg_runs_per_ball"),
            F.desc("total_wickets"),
        ),
        "toss_outcomes": select_top_rows(
            reports.toss_outcomes(matches), "match_id", None, F.asc("match_id")
        ),
        "runs_in_wins": select_top_rows(
            reports.runs_in_wins(deliveries, appearances, players, matches),
            "player_name",
            "avg_runs_in_wins",
        ),
        "scores_by_venue": select_top_rows(
            reports.scores_by_venue(deliveries, matches), "venue_name", "avg_score"
        ),
        "dismissal_frequency": select_top_rows(
            reports.dismissal_frequency(deliveries), "out_type", "frequency"
        ),
        "toss_win_record": select_top_rows(
            reports.toss_win_record(matches), "team1", "wins_after_toss"
        ),
    }
    return union_with_label(highlights, "report")


def analyse(feeds: Mapping[str, DataFrame], as_of_year: int | None = None) -> DataFrame:
    """Create temp views over the typed feeds and return the highlights. No table is published."""
    return report_highlights(create_temp_views(feeds, as_of_year))
