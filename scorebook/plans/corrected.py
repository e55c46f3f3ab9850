"""Corrected versions of the standard reports that compute the metrics their titles describe.

They identify players by id and use the latest record per dimension key, so players with the same
name are not merged and nothing is double-counted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio, total, years_since
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import top_n_per_group
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import sum_by
from scorebook.plans.innings import innings_scores
from scorebook.plans.registers import (
    APPEARANCE_KEY,
    get_latest_appearances,
    latest_matches,
    with_player_name,
)
from scorebook.plans.reports import powerplay_economy


def _aggregate_batter_runs(deliveries: DataFrame, *keys: str) -> DataFrame:
    batter = F.col("striker").alias("player_id")
    valid_deliveries = filter_not_null(deliveries, "striker", *keys)
    return valid_deliveries.groupBy(*keys, batter).agg(
        total("runs_scored").alias("total_runs")
    )


def match_runs_by_batter(
    deliveries: DataFrame, matches: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Sum runs by match, team and striker, where all three exist in their dimension tables."""
    team_names = teams.select(F.col("team_name").alias("team_batting")).distinct()
    runs = _aggregate_batter_runs(deliveries, "match_id", "team_batting")
    runs = lookup_join(runs, team_names, "team_batting", "inner")
    runs = lookup_join(runs, latest_matches(matches, "match_date"), "match_id", "inner")
    return with_player_name(runs, players, how="inner").select(
        "match_id",
        "team_batting",
        "player_id",
        "match_date",
        "player_name",
        "total_runs",
    )


def batting_position_profile(balls: DataFrame) -> DataFrame:
    """Aggregate batting statistics by season and batting position for the regular innings.

    Reports by batting position only support this grain; their player names are not meaningful.
    ``dismissals`` counts only dismissals of the striker.
    """
    position = F.col("striker_batting_position")
    runs = F.col("runs_scored")
    position_stats = (
        filter_not_null(balls, "season")
        .filter(
            cricket.is_main_innings() & position.between(1, cricket.PLAYERS_PER_SIDE)
        )
        .groupBy("season", position.alias("batting_position"))
        .agg(
            F.count_if(cricket.is_ball_faced()).alias("balls"),
            total(runs).alias("runs"),
            F.count_if(runs.isin(4, 6)).alias("boundaries"),
            F.count_if(F.col("player_out") == F.col("striker")).alias("dismissals"),
        )
    )
    return position_stats.withColumns(
        {
            "strike_rate": ratio("runs", "balls", 100),
            "batting_average": ratio("runs", "dismissals"),
            "share_of_runs": ratio(
                "runs", F.sum("runs").over(Window.partitionBy("season"))
            ),
        }
    )


def top_scorer_per_season(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the top run scorer of each season, breaking ties by lowest player id."""
    seasons = filter_not_null(latest_matches(matches, "season_year"), "season_year")
    runs = lookup_join(
        _aggregate_batter_runs(deliveries, "match_id"), seasons, "match_id", "inner"
    )
    totals = sum_by(runs, ["season_year", "player_id"], ["total_runs"])
    top_scorers = top_n_per_group(
        totals, ["season_year"], [F.desc("total_runs"), "player_id"], 1
    )
    return with_player_name(top_scorers, players).select(
        "season_year", "player_id", "player_name", "total_runs"
    )


def powerplay_wickets(
    deliveries: DataFrame, team_sheets: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the powerplay report, still by name, with ``total_wickets`` counting wickets taken."""
    return powerplay_economy(
        deliveries, team_sheets, players, wickets=F.count_if("bowler_wicket")
    )


def bowler_phase_economy(balls: DataFrame) -> DataFrame:
    """Compute credited wickets and economy rate by bowler and phase for the regular innings."""
    in_regular_over = F.col("over_id").between(1, cricket.OVERS_PER_INNINGS)
    return (
        filter_not_null(balls, "bowler")
        .filter(cricket.is_main_innings() & in_regular_over)
        .groupBy("bowler", cricket.innings_phase().alias("phase"))
        .agg(
            F.count_if(cricket.is_legal()).alias("legal_balls"),
            total(cricket.runs_conceded()).alias("runs_conceded"),
            F.count_if("bowler_wicket").alias("wickets"),
        )
        .withColumn(
            "economy", ratio("runs_conceded", "legal_balls", cricket.BALLS_PER_OVER)
        )
    )


def runs_per_innings_in_wins(
    deliveries: DataFrame, team_sheets: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute each batter's innings count and runs per innings in matches their team won."""
    winners = latest_matches(matches, F.col("match_winner").alias("player_team"))
    appearances = get_latest_appearances(team_sheets, "player_team")
    winning_appearances = lookup_join(
        appearances, winners, ["match_id", "player_team"], "inner"
    )
    return (
        _aggregate_batter_runs(deliveries, "match_id", "innings_no")
        .join(winning_appearances, APPEARANCE_KEY)
        .groupBy("player_id")
        .agg(
            F.count("*").alias("innings_played"),
            total("total_runs").alias("total_runs"),
        )
        .withColumn("avg_runs_per_innings", ratio("total_runs", "innings_played"))
    )


def innings_scores_by_venue(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Summarize first and second innings totals by normalized venue name.

    The median is exact. Spark computes it from a count per distinct score, and score cardinality
    is low.
    """
    venues = filter_not_null(
        latest_matches(matches, normalize_text("venue_name").alias("venue")), "venue"
    )
    return (
        innings_scores(balls.filter(cricket.is_main_innings()))
        .join(venues, "match_id")
        .groupBy("venue", "innings_no")
        .agg(
            F.count("*").alias("innings_count"),
            F.avg("score").alias("avg_score"),
            F.median("score").alias("median_score"),
            F.max("score").alias("highest_score"),
        )
    )


def years_since_first_season(
    team_sheets: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return each appearance with the player's earliest season and the years elapsed since."""
    debuts = team_sheets.groupBy("player_id").agg(
        F.min("season_year").alias("first_season")
    )
    return lookup_join(team_sheets, debuts, "player_id").select(
        "player_match_sk",
        "player_id",
        "season_year",
        "first_season",
        years_since("first_season", as_of_year).alias("years_since_first_season"),
        F.try_subtract("season_year", "first_season").alias("years_at_match"),
    )
