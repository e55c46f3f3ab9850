"""How the venue, the toss and the time of year bear on matches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import (
    Z_95_PERCENT,
    or_zero,
    ratio,
    total,
    wilson_interval,
)
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import add_date_parts, filter_not_null
from scorebook.plans.innings import innings_scores
from scorebook.plans.registers import unpivot_match_teams, latest_matches
from scorebook.plans.teams import get_valid_fixtures


def venue_par_score(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Each first-innings score beside the mean of those made at the venue on earlier days.

    The running mean is taken over one row per venue and day, however busy the venue is.
    """
    day = ["venue", "match_date"]
    hosted = latest_matches(
        matches, normalize_text("venue_name").alias("venue"), "match_date"
    )
    scores = innings_scores(balls.filter(F.col("innings_no") == 1)).join(
        filter_not_null(hosted, *day), "match_id"
    )
    earlier = (
        Window.partitionBy("venue")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_matches = F.sum("matches").over(earlier)
    pars = (
        scores.groupBy(*day)
        .agg(F.count("*").alias("matches"), total("score").alias("runs"))
        .select(
            *day,
            or_zero(prior_matches).alias("prior_matches"),
            ratio(F.sum("runs").over(earlier), prior_matches).alias("par_score"),
        )
    )
    above_par = (F.col("score") > F.col("par_score")).alias("above_par")
    return lookup_join(scores, pars, day).select(
        "match_id", *day, "score", "prior_matches", "par_score", above_par
    )


def toss_decision_by_venue(matches: DataFrame, z: float = Z_95_PERCENT) -> DataFrame:
    """How often batting or fielding first paid for the toss winner, with a confidence interval."""
    tosses = latest_matches(
        matches,
        normalize_text("venue_name").alias("venue"),
        normalize_text("toss_name").alias("decision"),
        "team1",
        "team2",
        "toss_winner",
        "match_winner",
    )
    low, high = wilson_interval(F.col("wins"), F.col("match_count"), z)
    return (
        filter_not_null(tosses, "venue")
        .filter(F.col("decision").isin("bat", "field"))
        .filter(cricket.is_playing("toss_winner") & cricket.is_playing("match_winner"))
        .groupBy("venue", "decision")
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(cricket.is_won_by("toss_winner")).alias("wins"),
        )
        .withColumns(
            {
                "win_share": ratio("wins", "match_count"),
                "share_low": low,
                "share_high": high,
            }
        )
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Each team's decided matches at home and away, and by how much its win share differs."""
    sides = unpivot_match_teams(
        get_valid_fixtures(matches).filter(cricket.is_decided())
    )
    at_home = F.col("team") == F.col("team1")
    won = cricket.is_won_by("team")
    records = sides.groupBy("team").agg(
        F.count_if(at_home).alias("home_played"),
        F.count_if(at_home & won).alias("home_won"),
        F.count_if(~at_home).alias("away_played"),
        F.count_if(~at_home & won).alias("away_won"),
    )
    advantage = ratio("home_won", "home_played") - ratio("away_won", "away_played")
    return records.withColumn("advantage", advantage)


def win_margin_calendar(matches: DataFrame) -> DataFrame:
    """Matches per calendar month by margin category, with the share won by the toss winner."""
    latest = latest_matches(
        matches, "match_date", "win_margin", "toss_winner", "match_winner"
    )
    category = cricket.win_margin_category()
    return (
        add_date_parts(latest, "match_date")
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("match_count"),
            *(
                F.count_if(category == name).alias(f"{name}_margin")
                for name in ("high", "medium", "low")
            ),
            ratio(F.count_if(cricket.is_won_by("toss_winner")), F.count("*")).alias(
                "toss_win_share"
            ),
        )
    )


def high_impact_rollup(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Scoring and high-impact balls by venue (``level`` 3), city, country and overall (0)."""
    place = ["country_name", "city_name", "venue_name"]
    measures = ["balls", "runs", "high_impact_balls"]
    per_match = deliveries.groupBy("match_id").agg(
        F.count("*").alias("balls"),
        total("runs_scored").alias("runs"),
        F.count_if(cricket.is_high_impact()).alias("high_impact_balls"),
    )
    level = (len(place) - F.bit_count(F.grouping_id())).alias("level")
    return (
        per_match.join(latest_matches(matches, *place), "match_id")
        .rollup(*place)
        .agg(
            level,
            F.count("*").alias("match_count"),
            *(total(m).alias(m) for m in measures),
        )
        .select("level", *place, "match_count", *measures)
    )
