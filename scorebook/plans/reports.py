"""Standard reports and chart data built on the transformed warehouse tables.

These preserve the definitions that existing consumers expect: players are grouped by cleaned name,
so players sharing a name are merged, and a delivery counts once per matching dimension row, so
duplicate matches or players are double-counted. See :mod:`scorebook.plans.corrected` for stricter versions.

Deliveries are pre-aggregated by match and player, and duplicate dimension rows are collapsed into
weights, which reduces shuffle volume and avoids join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.cricket import LAST_POWERPLAY_OVER
from scorebook.functions.labels import label_equal
from scorebook.functions.numbers import ratio
from scorebook.operators.entries import count_by, join_with_multiplicity
from scorebook.operators.ranking import bottom_k, top_k
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import group_totals, sum_by
from scorebook.plans.registers import APPEARANCE_KEY
from scorebook.schemas import INNINGS_KEY

CHART_BARS = 20


def aggregate_by_role(
    deliveries: DataFrame,
    appearances: DataFrame,
    role_col: str,
    measures: dict[str, Column],
) -> DataFrame:
    """Aggregate ``measures`` by match and the player in ``role_col``, then multiply by ``entries``.

    ``appearances`` must have one row per match and player. Unmatched deliveries are dropped.
    """
    totals = deliveries.groupBy("match_id", F.col(role_col).alias("player_id")).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.join(appearances, APPEARANCE_KEY).select(
        *APPEARANCE_KEY,
        *((F.col(name) * F.col("entries")).alias(name) for name in measures)
    )


def _count_appearances(sheets: DataFrame) -> DataFrame:
    return count_by(sheets, APPEARANCE_KEY, "entries")


def _sum_by_player_name(
    totals: DataFrame,
    players: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    player_totals = sum_by(totals, ["player_id", *keys], measures)
    totals_with_names = join_with_multiplicity(
        player_totals, players, ["player_id"], measures, ["player_name"], hot_keys=False
    )
    return sum_by(totals_with_names, ["player_name", *keys], measures)


def innings_run_totals(deliveries: DataFrame) -> DataFrame:
    """Return total and average runs off the bat for each innings."""
    return group_totals(
        deliveries, INNINGS_KEY, "runs_scored", "total_runs", "average_runs"
    )


def match_player_runs(
    deliveries: DataFrame,
    matches: DataFrame,
    teams: DataFrame,
    players: DataFrame,
    batter_key: str = "striker_batting_position",
) -> DataFrame:
    """Sum runs by match, team and player name, highest first.

    ``batter_key`` is the delivery column joined to ``player_id``. The standard report uses
    batting position, so it shows the names of the players with IDs 1 to 11.
    """
    measures = ["total_runs"]
    runs = deliveries.groupBy(
        "match_id", "team_batting", F.col(batter_key).alias("player_id")
    ).agg(F.sum("runs_scored").alias("total_runs"))
    team_names = teams.select(F.col("team_name").alias("team_batting"))
    runs = join_with_multiplicity(
        runs, players, ["player_id"], measures, ["player_name"]
    )
    runs = join_with_multiplicity(runs, team_names, ["team_batting"], measures)
    runs = join_with_multiplicity(runs, matches, ["match_id"], measures, ["match_date"])
    keys = ["match_id", "match_date", "team_batting", "player_name"]
    return sum_by(runs, keys, measures).orderBy(F.desc("total_runs"))


def player_runs_per_season(
    deliveries: DataFrame,
    matches: DataFrame,
    sheets: DataFrame,
    players: DataFrame,
    batter_key: str = "striker",
) -> DataFrame:
    """Sum runs by player name and season, with each season's highest scorers first.

    ``batter_key`` is the delivery column joined to ``player_id`` in the team sheets.
    """
    measures = {"total_runs": F.sum("runs_scored")}
    runs = aggregate_by_role(
        deliveries, _count_appearances(sheets), batter_key, measures
    )
    runs = join_with_multiplicity(
        runs, matches, ["match_id"], list(measures), ["season_year"]
    )
    season_totals = _sum_by_player_name(runs, players, list(measures), ["season_year"])
    return season_totals.orderBy("season_year", F.desc("total_runs"))


def powerplay_economy(
    deliveries: DataFrame,
    sheets: DataFrame,
    players: DataFrame,
    max_over: int = LAST_POWERPLAY_OVER,
    min_balls: int = 1,
    wickets: Column | None = None,
) -> DataFrame:
    """Return runs off the bat conceded per ball by each bowler up to ``max_over``, lowest first.

    ``wickets`` is the aggregate expression for ``total_wickets``. The default counts all non-null
    wicket flags, whether true or false, for compatibility with the standard report.
    """
    measures = {
        "runs": F.sum("runs_scored"),
        "scored_balls": F.count("runs_scored"),
        "balls": F.count("*"),
        "total_wickets": F.count("bowler_wicket") if wickets is None else wickets,
    }
    powerplay = deliveries.filter(F.col("over_id") <= max_over)
    bowler_totals = aggregate_by_role(
        powerplay, _count_appearances(sheets), "bowler", measures
    )
    return (
        _sum_by_player_name(bowler_totals, players, list(measures))
        .filter(F.col("balls") >= min_balls)
        .select(
            "player_name",
            ratio("runs", "scored_balls").alias("avg_runs_per_ball"),
            "total_wickets",
        )
        .orderBy("avg_runs_per_ball", F.desc("total_wickets"))
    )


def toss_outcomes(matches: DataFrame) -> DataFrame:
    """Label each match with a toss as ``Won`` or ``Lost`` by the toss winner. No result is a loss."""
    outcome = label_equal("toss_winner", "match_winner", "Won", "Lost").alias(
        "match_outcome"
    )
    return (
        filter_not_null(matches, "toss_name")
        .select("match_id", "toss_winner", "toss_name", "match_winner", outcome)
        .orderBy("match_id")
    )


def runs_in_wins(
    deliveries: DataFrame, sheets: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return each batter's runs per ball in matches their team won, highest first.

    Despite its name, ``innings_played`` counts balls.
    """
    winners = matches.select("match_id", F.col("match_winner").alias("player_team"))
    appearances = sheets.select(
        *APPEARANCE_KEY, "player_team", F.lit(1).cast("long").alias("entries")
    )
    player_wins = join_with_multiplicity(
        appearances, winners, ["match_id", "player_team"], ["entries"]
    )
    measures = {
        "runs": F.sum("runs_scored"),
        "scored_balls": F.count("runs_scored"),
        "innings_played": F.count("*"),
    }
    totals = aggregate_by_role(
        deliveries,
        sum_by(player_wins, APPEARANCE_KEY, ["entries"]),
        "striker",
        measures,
    )
    return (
        _sum_by_player_name(totals, players, list(measures))
        .select(
            "player_name",
            ratio("runs", "scored_balls").alias("avg_runs_in_wins"),
            "innings_played",
        )
        .orderBy(F.desc("avg_runs_in_wins"))
    )


def scores_by_venue(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the average and highest match score (both teams' runs off the bat) at each venue."""
    runs = deliveries.groupBy("match_id").agg(F.sum("runs_scored").alias("runs"))
    venues = count_by(matches, ["match_id", "venue_name"], "entries")
    score = F.col("runs") * F.col("entries")
    return (
        runs.join(venues, "match_id")
        .groupBy("venue_name")
        .agg(F.avg(score).alias("avg_score"), F.max(score).alias("highest_score"))
        .orderBy(F.desc("avg_score"))
    )


def dismissal_frequency(deliveries: DataFrame) -> DataFrame:
    """Count dismissals by raw ``out_type`` value, most frequent first."""
    dismissals = filter_not_null(deliveries, "out_type")
    return count_by(dismissals, ["out_type"], "frequency").orderBy(F.desc("frequency"))


def toss_win_record(matches: DataFrame) -> DataFrame:
    """Count each home team's toss wins (``matches_played``) and its wins in those matches."""
    home_team = F.col("team1")
    return (
        matches.filter(F.col("toss_winner") == home_team)
        .groupBy("team1")
        .agg(
            F.count("*").alias("matches_played"),
            F.count_if(F.col("match_winner") == home_team).alias("wins_after_toss"),
        )
        .orderBy(F.desc("wins_after_toss"))
    )


def most_economical_bowlers(economy: DataFrame, k: int = CHART_BARS) -> DataFrame:
    """Return the ``k`` most economical bowlers from :func:`powerplay_economy` for charting."""
    tiebreakers = [F.desc("total_wickets"), F.asc_nulls_last("player_name")]
    return bottom_k(economy, "avg_runs_per_ball", k, tiebreakers)


def top_scorers_in_wins(batting_stats: DataFrame, k: int = CHART_BARS) -> DataFrame:
    """Return the top ``k`` batters from :func:`runs_in_wins` for charting."""
    rates = batting_stats.select("player_name", "avg_runs_in_wins")
    return top_k(rates, "avg_runs_in_wins", k, [F.asc_nulls_last("player_name")])


def toss_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Count :func:`toss_outcomes` rows by toss winner and outcome for charting."""
    valid_outcomes = filter_not_null(outcomes, "toss_winner")
    return count_by(valid_outcomes, ["toss_winner", "match_outcome"], "match_count")
