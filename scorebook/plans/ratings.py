"""Player and team ratings, and batter similarity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio, total
from scorebook.operators.joins import broadcast_if_small, lookup_join
from scorebook.operators.neighbours import nearest_neighbours
from scorebook.operators.rows import filter_not_null
from scorebook.plans.registers import unpivot_match_teams
from scorebook.plans.teams import get_valid_fixtures
from scorebook.workspace import iterate, materialize, materialize_and_measure

PROFILE_FEATURES = ["dot_share", "running_share", "four_share", "six_share"]
ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400
ELO_K_FACTOR = 16


def batter_profiles(deliveries: DataFrame, min_balls: int = 60) -> DataFrame:
    """Return shares of dot balls, 1-3 runs, fours and sixes per batter with at least ``min_balls``."""
    runs = F.col("runs_scored")
    outcomes = (runs == 0, runs.between(1, 3), runs == 4, runs == 6)
    return (
        filter_not_null(deliveries, "striker", "runs_scored")
        .groupBy("striker")
        .agg(
            F.count("*").alias("balls"),
            *(
                ratio(F.count_if(outcome), F.count("*")).alias(name)
                for name, outcome in zip(PROFILE_FEATURES, outcomes)
            ),
        )
        .filter(F.col("balls") >= min_balls)
    )


def similar_batters(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """Find each batter's exact ``k`` nearest neighbours by scoring profile, for scouting."""
    neighbours = nearest_neighbours(
        batter_profiles(deliveries), "striker", PROFILE_FEATURES, k
    )
    return neighbours.withColumnRenamed("neighbour", "similar_striker")


def opponent_adjusted_ratings(
    deliveries: DataFrame, iterations: int = 10, prior_balls: int = 60
) -> DataFrame:
    """Return runs per ball for batters and bowlers, adjusted for opponent strength.

    Runs per ball are modelled as the global mean plus batter and bowler effects, fitted
    alternately. ``prior_balls`` is a pseudo-count that shrinks small samples towards the mean.
    """
    raw_rate = ratio(F.sum("runs"), F.sum("balls"))
    matchups, global_mean = materialize_and_measure(
        filter_not_null(deliveries, "striker", "bowler", "runs_scored")
        .groupBy(F.col("striker").alias("batter"), "bowler")
        .agg(F.count("*").alias("balls"), total("runs_scored").alias("runs")),
        raw_rate,
    )
    player_count = (
        matchups.select(F.explode(F.array("batter", "bowler"))).distinct().count()
    )
    residual = F.col("runs") - F.col("balls") * (
        global_mean + F.coalesce("effect", F.lit(0.0))
    )

    def fit_effects(role: str, opponents: DataFrame) -> DataFrame:
        opponent_role = "bowler" if role == "batter" else "batter"
        opponent_effects = broadcast_if_small(
            opponents.select(opponent_role, "effect"), player_count
        )
        return (
            lookup_join(matchups, opponent_effects, opponent_role)
            .groupBy(role)
            .agg(
                total("balls").alias("balls"),
                raw_rate.alias("raw_rate"),
                (F.sum(residual) / (F.sum("balls") + prior_balls)).alias("effect"),
            )
        )

    def to_ratings(role: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            F.lit(role).alias("role"),
            F.col(role).alias("player_id"),
            "balls",
            "raw_rate",
            (global_mean + F.col("effect")).alias("adjusted_rate"),
        )

    initial_effects = matchups.select("bowler", F.lit(0.0).alias("effect")).limit(0)
    bowlers = iterate(
        initial_effects,
        lambda df: fit_effects("bowler", fit_effects("batter", df)),
        iterations - 1,
        store_every=2,
    )
    batters = materialize(fit_effects("batter", bowlers))
    return to_ratings("batter", batters).unionByName(
        to_ratings("bowler", fit_effects("bowler", batters))
    )


def _update_elo_ratings(
    matchups: DataFrame, ratings: DataFrame, k_factor: float = ELO_K_FACTOR
) -> DataFrame:
    """Update Elo ratings from one season's ``matchups``. Inactive teams keep their rating."""
    team_elo, opponent_elo = (
        F.coalesce(name, F.lit(ELO_INITIAL_RATING)) for name in ("own", "other")
    )
    wins_above_expected = F.col("won") - F.col("played") / (
        1 + F.pow(10.0, (opponent_elo - team_elo) / ELO_SCALE)
    )
    prior_ratings = ratings.toDF("team", "own")
    joined = lookup_join(
        lookup_join(matchups, prior_ratings, "team"),
        ratings.toDF("opponent", "other"),
        "opponent",
    )
    return (
        joined.unionByName(prior_ratings, allowMissingColumns=True)
        .groupBy("team")
        .agg(
            F.max("season_year").alias("season_year"),
            total("played").alias("played"),
            total("won").alias("won"),
            F.max(team_elo).alias("rating_before"),
            (F.max(team_elo) + k_factor * total(wins_above_expected)).alias(
                "rating_after"
            ),
        )
        .select("season_year", "team", "played", "won", "rating_before", "rating_after")
    )


def team_elo_by_season(matches: DataFrame, k_factor: float = ELO_K_FACTOR) -> DataFrame:
    """Return team Elo ratings, updated once per season and carried forward.

    Expected wins use start-of-season ratings, so each season is a single parallel step that
    depends only on its own matchups and the previous step's output.
    """
    decided_matches = filter_not_null(
        get_valid_fixtures(matches, "season_year"), "season_year"
    ).filter(cricket.is_decided())
    matchups = materialize(
        unpivot_match_teams(decided_matches)
        .groupBy("season_year", "team", "opponent")
        .agg(
            F.count("*").alias("played"),
            F.count_if(cricket.is_won_by("team")).alias("won"),
        )
    )
    empty_ratings = _update_elo_ratings(
        matchups, matchups.select("team", F.lit(ELO_INITIAL_RATING))
    ).limit(0)
    season_ratings = [empty_ratings]
    for (year,) in sorted(matchups.select("season_year").distinct().collect()):
        prior_ratings = season_ratings[-1].select("team", "rating_after")
        season_matchups = matchups.filter(F.col("season_year") == year)
        season_ratings.append(
            materialize(_update_elo_ratings(season_matchups, prior_ratings, k_factor))
        )
    return reduce(DataFrame.union, season_ratings).filter(F.col("played") > 0)
