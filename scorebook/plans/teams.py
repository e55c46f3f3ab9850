"""Tables, records and line-ups of teams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio, total
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_rank
from scorebook.operators.rows import filter_not_null
from scorebook.operators.sequences import collapse_consecutive_runs, with_previous_rows
from scorebook.operators.totals import sum_by
from scorebook.plans.registers import (
    MATCH_ORDER,
    unpivot_match_teams,
    get_latest_appearances,
    latest_matches,
    with_match_date,
    with_team_names,
)
from scorebook.workspace import materialize

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def get_valid_fixtures(matches: DataFrame, *columns: str) -> DataFrame:
    """The latest entry of each match between two different teams, with its winner if any."""
    latest = latest_matches(matches, "team1", "team2", "match_winner", *columns)
    return latest.filter(cricket.has_two_teams())


def _scoring_for_and_against(balls: DataFrame) -> DataFrame:
    """Per match and team, the runs and legal balls of its batting and of its bowling."""
    innings = (
        balls.filter(cricket.is_main_innings())
        .groupBy("match_id", "team_batting", "team_bowling")
        .agg(
            total(cricket.team_runs()).alias("runs"),
            F.count_if(cricket.is_legal()).alias("balls"),
        )
    )
    roles = F.posexplode(F.array("team_batting", "team_bowling")).alias("role", "team")
    return (
        innings.select("match_id", "runs", "balls", roles)
        .groupBy("match_id", "team")
        .agg(
            *(
                total(F.when(F.col("role") == role, F.col(name))).alias(
                    f"{name}_{side}"
                )
                for role, side in enumerate(("for", "against"))
                for name in ("runs", "balls")
            )
        )
    )


def season_standings(matches: DataFrame, balls: DataFrame) -> DataFrame:
    """The points table of every season with net run rates. Teams level on points share a rank."""
    sides = unpivot_match_teams(
        filter_not_null(get_valid_fixtures(matches, "season_year"), "season_year")
    )
    won = cricket.is_won_by("team")
    lost = cricket.is_won_by("opponent")
    points = F.when(won, POINTS_FOR_WIN).when(lost, 0).otherwise(POINTS_FOR_NO_RESULT)

    def rate(side: str) -> Column:
        runs = F.sum(f"runs_{side}")
        legal_balls = F.sum(f"balls_{side}")
        return ratio(runs, legal_balls, cricket.BALLS_PER_OVER).alias(f"rate_{side}")

    table = (
        sides.join(_scoring_for_and_against(balls), ["match_id", "team"], "left")
        .groupBy("season_year", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(won).alias("won"),
            F.count_if(lost).alias("lost"),
            total(points).alias("points"),
            rate("for"),
            rate("against"),
        )
        .withColumn("net_run_rate", F.col("rate_for") - F.col("rate_against"))
    )
    return with_rank(
        materialize(table), ["season_year"], "points", "season_rank", highest_first=True
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """The all-time record between every two teams that have met, named in alphabetical order."""
    pairs = get_valid_fixtures(matches, "match_date").withColumns(
        {"team_a": F.least("team1", "team2"), "team_b": F.greatest("team1", "team2")}
    )
    decided = cricket.is_playing("match_winner")
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("played"),
        F.count_if(cricket.is_won_by("team_a")).alias("wins_a"),
        F.count_if(cricket.is_won_by("team_b")).alias("wins_b"),
        (F.count("*") - F.count_if(decided)).alias("undecided"),
        F.max("match_date").alias("last_date"),
        F.max_by("match_winner", F.when(decided, F.struct(*MATCH_ORDER))).alias(
            "last_winner"
        ),
    )


def team_win_streaks(matches: DataFrame) -> DataFrame:
    """Each team's longest run of wins (the earliest on ties) and its current one.

    Matches without a winner or a date neither extend a streak nor break it.
    """
    decided = filter_not_null(
        get_valid_fixtures(matches, "match_date"), "match_date"
    ).filter(cricket.is_decided())
    results = unpivot_match_teams(decided).withColumn("won", cricket.is_won_by("team"))
    wins = F.when(F.col("won"), F.col("length")).otherwise(0)
    merit = F.when(F.col("won"), F.struct("length", -F.col("run_no")))
    return (
        collapse_consecutive_runs(results, ["team"], MATCH_ORDER, "won")
        .groupBy("team")
        .agg(
            total("length").alias("decided"),
            F.max(wins).alias("longest_streak"),
            F.max_by("first.match_date", merit).alias("streak_start"),
            F.max_by("last.match_date", merit).alias("streak_end"),
            F.max_by(wins, "run_no").alias("current_streak"),
        )
    )


def lineup_changes(sheets: DataFrame, matches: DataFrame) -> DataFrame:
    """Who came into and went out of each team's side since its previous match."""
    appearances = get_latest_appearances(
        sheets, normalize_text("player_team").alias("team")
    )
    sides = (
        filter_not_null(appearances, "team")
        .groupBy("team", "match_id")
        .agg(F.collect_list("player_id").alias("side"))
    )
    history = with_previous_rows(
        with_match_date(sides, matches), ["team"], MATCH_ORDER, ["match_id", "side"]
    )
    now = F.col("side")
    before = F.col("previous")[0]["side"]

    def only_in(side: Column, other: Column) -> Column:
        return F.array_join(
            F.sort_array(F.array_except(side, other)).cast("array<string>"), ","
        )

    return history.filter(F.size("previous") > 0).select(
        "team",
        "match_id",
        F.col("previous")[0]["match_id"].alias("previous_match_id"),
        F.size(F.array_intersect(now, before)).cast("long").alias("retained"),
        only_in(now, before).alias("players_in"),
        only_in(before, now).alias("players_out"),
    )


def captain_records(sheets: DataFrame, matches: DataFrame) -> DataFrame:
    """Each captain's results, and what they made of the toss. Undecided matches have no share."""
    appearances = get_latest_appearances(
        sheets, normalize_text("player_team").alias("side"), "role_desc"
    )
    captains = appearances.filter(F.col("role_desc").contains("Captain"))
    sides = unpivot_match_teams(get_valid_fixtures(matches, "toss_winner", "toss_name"))
    won = cricket.is_won_by("team")
    won_toss = F.col("toss_winner") == F.col("team")
    return (
        lookup_join(
            captains,
            sides.withColumn("side", normalize_text("team")),
            ["match_id", "side"],
            "inner",
        )
        .groupBy("player_id")
        .agg(
            F.count("*").alias("matches"),
            F.count_distinct("side").alias("teams"),
            F.count_if(won).alias("won"),
            F.count_if(cricket.is_won_by("opponent")).alias("lost"),
            F.count_if(won_toss).alias("tosses_won"),
            F.count_if(won_toss & (normalize_text("toss_name") == "bat")).alias(
                "chose_to_bat"
            ),
            F.count_if(won_toss & won).alias("won_after_toss"),
        )
        .withColumn("win_share", ratio("won", F.col("won") + F.col("lost")))
    )


def extras_by_team(balls: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """The extras that each bowling side gave away per season, which no standing report shows.

    A side counts under the name that it played the match by, also where the rows give its id.
    """
    counts = ["legal_balls", *cricket.EXTRA_KINDS]
    innings = (
        filter_not_null(balls, "season", "team_bowling")
        .groupBy("season", "match_id", "team_bowling")
        .agg(
            F.count_if(cricket.is_legal()).alias("legal_balls"),
            *(total(kind).alias(kind) for kind in cricket.EXTRA_KINDS),
            total("extra_runs").alias("extras"),
            total(cricket.team_runs()).alias("runs"),
        )
    )
    named = with_team_names(innings, matches, teams, {"team_bowling": "team"})
    seasons = sum_by(
        named.withColumn("team", normalize_text("team")),
        ["season", "team"],
        [*counts, "extras", "runs"],
    )
    return seasons.select(
        "season",
        "team",
        *counts,
        ratio("extras", "legal_balls", cricket.BALLS_PER_OVER).alias("extras_per_over"),
        ratio("extras", "runs").alias("share_of_runs"),
    )
