"""Cleaning and enrichment applied to each feed before it is loaded into the warehouse."""

from pyspark.sql import DataFrame

from scorebook.functions import cricket
from scorebook.functions.labels import label_equal
from scorebook.functions.numbers import years_since
from scorebook.functions.text import clean_text
from scorebook.operators.rows import add_date_parts, fill_defaults
from scorebook.operators.totals import running_total
from scorebook.schemas import INNINGS_KEY

# Default values for missing batting and bowling styles in the player table.
PLAYER_DEFAULTS = {"batting_hand": "unknown", "bowling_skill": "unknown"}


def filter_legal_deliveries(balls: DataFrame) -> DataFrame:
    """Drop wides and no-balls, including those with dismissals, and rows where either is null."""
    return balls.filter(cricket.is_legal())


def transform_deliveries(
    balls: DataFrame, high_impact_runs: int = cricket.HIGH_IMPACT_RUNS
) -> DataFrame:
    """Keep legal deliveries and add end-of-over ``running_total_runs`` and a ``high_impact`` flag."""
    deliveries = running_total(
        filter_legal_deliveries(balls),
        INNINGS_KEY,
        "over_id",
        "runs_scored",
        "running_total_runs",
    )
    return deliveries.withColumn(
        "high_impact", cricket.is_high_impact(high_impact_runs)
    )


def transform_matches(matches: DataFrame) -> DataFrame:
    """Add date parts, ``win_margin_category`` and ``toss_match_winner``."""
    return add_date_parts(matches, "match_date").withColumns(
        {
            "win_margin_category": cricket.win_margin_category(),
            "toss_match_winner": label_equal(
                "toss_winner", "match_winner", "Yes", "No"
            ),
        }
    )


def transform_players(players: DataFrame) -> DataFrame:
    """Clean player names, fill in missing styles and add ``batting_style``."""
    return fill_defaults(players, PLAYER_DEFAULTS).withColumns(
        {
            "player_name": clean_text("player_name"),
            "batting_style": cricket.batting_style(),
        }
    )


def transform_sheets(sheets: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Add ``veteran_status`` and ``years_since_debut``, which counts from the row's own season."""
    return sheets.withColumns(
        {
            "veteran_status": cricket.veteran_status(),
            "years_since_debut": years_since("season_year", as_of_year),
        }
    )


def transform_feed(
    feed: str, df: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Apply the feed's warehouse transform to its typed rows. Teams pass through unchanged."""
    transforms = {
        "ball_by_ball": transform_deliveries,
        "match_info": transform_matches,
        "player": transform_players,
        "player_match": lambda sheets: transform_sheets(sheets, as_of_year),
        "team": lambda teams: teams,
    }
    return transforms[feed](df)
