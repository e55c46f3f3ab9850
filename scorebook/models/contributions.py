"""Win probability added (WPA): each player's ball-by-ball effect on their team's win probability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.text import normalize_text
from scorebook.models.innings import chase_features
from scorebook.models.linear import Features, LinearModel, fit
from scorebook.models.situations import build_ball_states
from scorebook.operators.rows import filter_not_null
from scorebook.plans.teams import get_valid_fixtures
from scorebook.schemas import DELIVERY_KEY
from scorebook.session import run_concurrently
from scorebook.workspace import materialize


def first_innings_features(
    score: Column, balls_left: Column, wickets_down: Column
) -> Features:
    """Build first-innings features from the score and the remaining balls and wickets."""
    wickets_left = 1 - wickets_down / cricket.WICKETS_PER_INNINGS
    time_left = balls_left / cricket.BALLS_PER_INNINGS
    return {
        "score": score / 100,
        "time_left": time_left,
        "time_with_wickets": time_left * wickets_left,
        "wickets_left": F.sqrt(time_left) * wickets_left,
    }


def _is_chase_won() -> Column:
    return F.col("second_total") > F.col("first_total")


def _runs_needed(score: Column) -> Column:
    return F.col("first_total") + 1 - score


def _is_chase_in_progress(
    score: Column, balls_left: Column, wickets_down: Column
) -> Column:
    has_wickets = wickets_down < cricket.WICKETS_PER_INNINGS
    return (_runs_needed(score) > 0) & (balls_left > 0) & has_wickets


def get_decided_ball_states(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ball states, with ``season_year``, for matches that one team won outright.

    Matches whose deliveries contradict the recorded winner are excluded, since either source
    could be wrong. If the deliveries do not identify the chasing team, their result is trusted.
    """
    fixtures = filter_not_null(
        get_valid_fixtures(matches, "season_year"), "season_year"
    )
    chasing_teams = (
        balls.filter(F.col("innings_no") == 2)
        .groupBy("match_id", "team_batting")
        .count()
        .groupBy("match_id")
        .agg(
            normalize_text(
                F.max(F.struct("count", "team_batting"))["team_batting"]
            ).alias("chaser")
        )
    )
    chaser = F.col("chaser")
    recorded_chase_won = F.when(
        chaser.isin(normalize_text("team1"), normalize_text("team2")),
        chaser == normalize_text("match_winner"),
    )
    decided_matches = (
        fixtures.filter(cricket.is_decided())
        .join(chasing_teams, "match_id")
        .select("match_id", "season_year", recorded_chase_won.alias("as_recorded"))
    )
    return (
        build_ball_states(balls)
        .filter(F.col("first_total") != F.col("second_total"))
        .join(decided_matches, "match_id")
        .filter(F.coalesce(F.col("as_recorded") == _is_chase_won(), F.lit(True)))
        .drop("as_recorded")
    )


def train_win_models(ball_states: DataFrame, model_dir: str) -> None:
    """Train and save one model per innings for the probability that the chasing team wins."""
    spark = ball_states.sparkSession
    score, *resources = F.col("score"), F.col("balls_left"), F.col("wickets_down")
    is_chasing = F.col("innings_no") == 2

    def fit_model(condition: Column, features: Features) -> LinearModel:
        return fit(
            ball_states.filter(condition),
            features,
            _is_chase_won(),
            "binomial",
            penalty=1e-4,
        )

    training_jobs = {
        "setting": lambda: fit_model(
            ~is_chasing, first_innings_features(score, *resources)
        ),
        "chasing": lambda: fit_model(
            is_chasing & _is_chase_in_progress(score, *resources),
            chase_features(_runs_needed(score), *resources),
        ),
    }
    for stage, model in run_concurrently(spark, training_jobs).items():
        model.save(spark, f"{model_dir}/{stage}")


def with_win_probability_change(ball_states: DataFrame, model_dir: str) -> DataFrame:
    """Add ``swing``, each ball's change in the batting team's win probability, using saved models.

    The probability starts at the first-innings model's prediction for 0 runs and 0 wickets, and
    ends at the actual result. Each ball starts from the previous ball's probability, so a match's
    changes sum to exactly the difference between those endpoints.
    """
    first_innings_model, chase_model = (
        LinearModel.load(ball_states.sparkSession, f"{model_dir}/{stage}")
        for stage in ("setting", "chasing")
    )
    result = _is_chase_won().cast("double")

    def predict_first_innings(*state: Column) -> Column:
        return first_innings_model.probability(first_innings_features(*state))

    def predict_chase(score: Column, *resources: Column) -> Column:
        probability = chase_model.probability(
            chase_features(_runs_needed(score), *resources)
        )
        return F.when(_is_chase_in_progress(score, *resources), probability).otherwise(
            result
        )

    initial = (F.lit(0), F.lit(cricket.BALLS_PER_INNINGS), F.lit(0))
    before = (
        F.col("score") - F.col("runs"),
        F.col("balls_before"),
        F.col("wickets_before"),
    )
    after = (F.col("score"), F.col("balls_left"), F.col("wickets_down"))
    is_last_ball = F.col("closes_innings")
    first_innings_prob_after = F.when(is_last_ball, predict_chase(*initial)).otherwise(
        predict_first_innings(*after)
    )
    chase_prob_after = F.when(is_last_ball, result).otherwise(predict_chase(*after))
    change = F.when(
        F.col("innings_no") == 1,
        predict_first_innings(*before) - first_innings_prob_after,
    )
    return ball_states.withColumn(
        "swing", change.otherwise(chase_prob_after - predict_chase(*before))
    )


def win_probability_changes(
    balls: DataFrame, matches: DataFrame, model_dir: str
) -> DataFrame:
    """Train on decided matches and return each of their deliveries with its ``swing``."""
    ball_states = materialize(get_decided_ball_states(balls, matches))
    train_win_models(ball_states, model_dir)
    return with_win_probability_change(ball_states, model_dir).select(
        "season_year", *DELIVERY_KEY, "striker", "bowler", "swing"
    )


def player_win_contribution(
    balls: DataFrame, matches: DataFrame, model_dir: str
) -> DataFrame:
    """Aggregate batting and bowling win probability added by season and player.

    The striker is credited with each ball's ``swing`` and the bowler with its negation.
    """
    roles = F.posexplode(F.array("striker", "bowler")).alias("role", "player_id")
    is_batting = F.col("role") == 0
    contribution = F.when(is_batting, F.col("swing")).otherwise(-F.col("swing"))
    return (
        win_probability_changes(balls, matches, model_dir)
        .select("season_year", "swing", roles)
        .filter(F.col("player_id").isNotNull())
        .groupBy("season_year", "player_id")
        .agg(
            F.count_if(is_batting).alias("balls_batted"),
            F.count_if(~is_batting).alias("balls_bowled"),
            F.sum(F.when(is_batting, contribution).otherwise(0.0)).alias(
                "batting_wins_added"
            ),
            F.sum(F.when(~is_batting, contribution).otherwise(0.0)).alias(
                "bowling_wins_added"
            ),
            F.sum(contribution).alias("wins_added"),
        )
    )
