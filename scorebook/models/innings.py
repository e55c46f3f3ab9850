"""Predict chase outcomes and first-innings totals from the state of an innings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import total
from scorebook.models.history import get_latest_season, split_train_test
from scorebook.models.linear import Features, LinearModel, fit
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import cumulative_window
from scorebook.plans.innings import progress_measures
from scorebook.schemas import OVER_KEY
from scorebook.workspace import materialize

HALFWAY_OVER = 10
# Maximum absolute log-odds of a close chase (a win probability of about 18% to 82%).
CLOSE_CHASE_LOG_ODDS = 1.5


def chase_features(
    runs_needed: Column, balls_left: Column, wickets_down: Column
) -> Features:
    """Build features for an in-progress chase.

    Remaining runs are roughly normally distributed, with a standard deviation that grows with the
    square root of the balls left, so the runs needed are divided by that square root.
    """
    sqrt_balls_left = F.sqrt(balls_left)
    wickets_left = cricket.WICKETS_PER_INNINGS - wickets_down
    return {
        "ask": runs_needed / sqrt_balls_left,
        "time": sqrt_balls_left,
        "wickets_down": wickets_down,
        "time_lost_to_wickets": sqrt_balls_left
        * wickets_down
        / cricket.WICKETS_PER_INNINGS,
        "ask_per_wicket": F.sqrt(runs_needed) / wickets_left,
    }


def _duplication_factor(balls_per_over: Column) -> Column:
    """Estimate how many copies of an innings were stored, to scale features to a single copy."""
    return F.greatest(F.round(balls_per_over / cricket.BALLS_PER_OVER), F.lit(1.0))


def get_in_progress_chases(overs: DataFrame, chases: DataFrame) -> DataFrame:
    """Return ``runs_needed`` and ``wickets_down`` after each of overs 1-19 of in-progress chases.

    ``overs`` has the ``runs`` and ``wickets`` of each over. ``chases`` has one row per match with
    its ``target``, and its other columns are passed through.
    """
    window = cumulative_window(["match_id"], ["over_id"])
    return (
        overs.filter(F.col("innings_no") == 2)
        .filter(F.col("over_id").between(1, cricket.OVERS_PER_INNINGS - 1))
        .select("match_id", "over_id", "runs", "wickets")
        .join(chases, "match_id")
        .select(
            "match_id",
            "over_id",
            (F.col("target") - F.sum("runs").over(window)).alias("runs_needed"),
            F.sum("wickets").over(window).alias("wickets_down"),
            *chases.drop("match_id", "target").columns,
        )
        .filter(
            (F.col("runs_needed") > 0)
            & (F.col("wickets_down") < cricket.WICKETS_PER_INNINGS)
        )
    )


def chase_states(balls: DataFrame) -> DataFrame:
    """Build historical :func:`get_in_progress_chases` rows with their ``season`` and outcome.

    ``copies`` is the match's duplication factor, estimated from its first innings.
    """
    overs = materialize(
        filter_not_null(balls, "match_id")
        .groupBy(*OVER_KEY)
        .agg(*progress_measures(), F.max("season").alias("season"))
    )
    first_total, second_total = (
        F.sum(F.when(F.col("innings_no") == n, F.col("runs"))) for n in (1, 2)
    )
    balls_per_over = F.avg(F.when(F.col("innings_no") == 1, F.col("legal_balls")))
    outcomes = overs.groupBy("match_id").agg(
        F.max("season").alias("season"),
        _duplication_factor(balls_per_over).alias("copies"),
        (first_total + 1).alias("target"),
        (second_total > first_total).alias("chase_won"),
    )
    return get_in_progress_chases(
        overs, filter_not_null(outcomes, "season", "chase_won")
    )


def _over_end_features() -> Features:
    balls_left = (cricket.OVERS_PER_INNINGS - F.col("over_id")) * cricket.BALLS_PER_OVER
    num_copies = F.col("copies")
    return chase_features(
        F.col("runs_needed") / num_copies,
        balls_left,
        F.col("wickets_down") / num_copies,
    )


def _piecewise_log_odds(log_odds: Column) -> Features:
    """Split log-odds into three additive segments, for unlikely, close and likely chases."""
    return {
        "unlikely": F.least(log_odds + CLOSE_CHASE_LOG_ODDS, F.lit(0.0)),
        "open": F.greatest(
            F.least(log_odds, F.lit(CLOSE_CHASE_LOG_ODDS)), F.lit(-CLOSE_CHASE_LOG_ODDS)
        ),
        "likely": F.greatest(log_odds - CLOSE_CHASE_LOG_ODDS, F.lit(0.0)),
    }


def train_chase_model(states: DataFrame, model_dir: str) -> None:
    """Train a chase win probability model on :func:`chase_states` output and save it.

    Interrupted chases are labelled as losses regardless of their state, which makes a single
    logistic fit underconfident. A second fit applies piecewise-linear calibration to its log-odds.
    """
    spark = states.sparkSession
    label = F.col("chase_won")
    model = fit(states, _over_end_features(), label, "binomial", penalty=1e-4)
    scored = states.withColumn(
        "log_odds", F.round(model.score(_over_end_features()), 2)
    )
    calibrator = fit(
        scored, _piecewise_log_odds(F.col("log_odds")), label, "binomial", penalty=1e-4
    )
    non_negative_slopes = {
        name: max(slope, 0.0) for name, slope in calibrator.weights.items()
    }
    LinearModel(calibrator.intercept, non_negative_slopes).save(
        spark, f"{model_dir}/calibration"
    )
    model.save(spark, model_dir)


def predict_chases(states: DataFrame, model_dir: str) -> DataFrame:
    """Add ``win_probability`` to :func:`get_in_progress_chases` rows that include ``copies``."""
    model, calibrator = (
        LinearModel.load(states.sparkSession, path)
        for path in (model_dir, f"{model_dir}/calibration")
    )
    scored = states.withColumn("log_odds", model.score(_over_end_features()))
    probability = calibrator.probability(_piecewise_log_odds(F.col("log_odds")))
    return scored.withColumn("win_probability", probability).drop("log_odds")


def chase_win_probability(balls: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier seasons and predict chase win probabilities for the latest season."""
    train_df, test_df = split_train_test(chase_states(balls), get_latest_season(balls))
    train_chase_model(train_df, model_dir)
    return predict_chases(test_df, model_dir).drop("season", "copies")


def halfway_states(balls: DataFrame) -> DataFrame:
    """Return the ten-over state and final total of each first innings longer than ten overs."""
    in_first_half = F.col("over_id").between(1, HALFWAY_OVER)
    runs = cricket.team_runs()
    return (
        filter_not_null(balls.filter(F.col("innings_no") == 1), "match_id")
        .groupBy("match_id")
        .agg(
            F.max("season").alias("season"),
            F.sum(F.when(in_first_half, runs)).alias("runs_at_10"),
            F.count_if(in_first_half & cricket.is_dismissal()).alias("wickets_at_10"),
            F.count_if(in_first_half & cricket.is_legal()).alias("balls_at_10"),
            total(runs).alias("final_score"),
            F.max("over_id").alias("last_over"),
        )
        .filter(F.col("runs_at_10").isNotNull() & (F.col("last_over") > HALFWAY_OVER))
    )


def _halfway_duplication_factor() -> Column:
    return _duplication_factor(F.col("balls_at_10") / HALFWAY_OVER)


def _halfway_features() -> Features:
    runs, wickets = (
        F.col(name) / _halfway_duplication_factor()
        for name in ("runs_at_10", "wickets_at_10")
    )
    return {"runs": runs, "wickets": wickets, "wickets_squared": wickets * wickets}


def train_projection_model(states: DataFrame, model_dir: str) -> None:
    """Train a score projection model on :func:`halfway_states` output and save it.

    The label is the residual from a baseline of twice the ten-over score.
    """
    residual = (
        F.col("final_score") - 2 * F.col("runs_at_10")
    ) / _halfway_duplication_factor()
    model = fit(states, _halfway_features(), residual, "gaussian", penalty=1e-3)
    model.save(states.sparkSession, model_dir)


def project_totals(states: DataFrame, model_dir: str) -> DataFrame:
    """Add ``projected_score`` based on the runs, wickets and balls of the first ten overs."""
    runs = F.col("runs_at_10")
    model = LinearModel.load(states.sparkSession, model_dir)
    projected = 2 * runs + _halfway_duplication_factor() * model.score(
        _halfway_features()
    )
    return states.withColumn("projected_score", F.greatest(projected, runs))


def first_innings_projection(balls: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier seasons and project first-innings totals for the latest season."""
    train_df, test_df = split_train_test(
        materialize(halfway_states(balls)), get_latest_season(balls)
    )
    train_projection_model(train_df, model_dir)
    return project_totals(test_df, model_dir).select(
        "match_id", "runs_at_10", "wickets_at_10", "final_score", "projected_score"
    )
