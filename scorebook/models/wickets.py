"""Predict the probability of a wicket on the next ball."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.models.history import (
    get_latest_season,
    sum_prior_seasons,
    split_train_test,
)
from scorebook.models.linear import Features, LinearModel, fit
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.schemas import DELIVERY_KEY
from scorebook.workspace import materialize

# Smooth each player's wicket rate with a prior of this many balls at the baseline rate.
PRIOR_BALLS = 200
BASELINE_WICKET_RATE = 0.05
_MIDDLE_POSITION = 5


def _compute_prior_wicket_rates(deliveries: DataFrame, role: str) -> DataFrame:
    """Return the log ratio of prior-season wicket rate to the baseline, per player and season.

    Values are rounded to steps of 0.05 (about 5%) to limit the distinct training examples.
    """
    outcomes = deliveries.select(
        role,
        "season",
        F.lit(1).alias("balls"),
        F.col("bowler_wicket").cast("int").alias("wickets"),
    )
    relative_rate = (F.col("wickets") / BASELINE_WICKET_RATE + PRIOR_BALLS) / (
        F.col("balls") + PRIOR_BALLS
    )
    return sum_prior_seasons(outcomes, role, ["balls", "wickets"]).select(
        role,
        "season",
        (F.round(F.log(relative_rate) * 20) / 20).alias(f"{role}_record"),
    )


def _clamp(value: Column, low: int, high: int) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def wicket_features() -> Features:
    """Build pre-delivery features: the over, batting position and both players' wicket rates."""
    over = _clamp(F.col("over_id"), 1, cricket.OVERS_PER_INNINGS)
    position = F.coalesce("striker_batting_position", F.lit(_MIDDLE_POSITION))
    return {
        "over": over / cricket.OVERS_PER_INNINGS,
        "powerplay": (over <= cricket.LAST_POWERPLAY_OVER).cast("int"),
        "death": (over > cricket.LAST_MIDDLE_OVER).cast("int"),
        "position": _clamp(position, 1, cricket.PLAYERS_PER_SIDE) / 10,
        "striker_record": F.col("striker_record"),
        "bowler_record": F.col("bowler_record"),
    }


def build_wicket_examples(balls: DataFrame) -> DataFrame:
    """Join fully recorded legal deliveries to both players' prior-season wicket rates."""
    deliveries = filter_not_null(
        filter_legal_deliveries(balls),
        "season",
        "over_id",
        "striker",
        "bowler",
        "bowler_wicket",
    )
    examples = deliveries
    for role in ("striker", "bowler"):
        rates = materialize(_compute_prior_wicket_rates(deliveries, role))
        examples = lookup_join(examples, rates, [role, "season"])
    return examples


def train_wicket_model(examples: DataFrame, model_dir: str) -> None:
    """Train a bowler wicket probability model on :func:`build_wicket_examples` output and save it."""
    model = fit(
        examples, wicket_features(), F.col("bowler_wicket"), "binomial", penalty=1e-4
    )
    model.save(examples.sparkSession, model_dir)


def predict_wickets(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``wicket_chance`` to the output of :func:`build_wicket_examples`."""
    model = LinearModel.load(examples.sparkSession, model_dir)
    return examples.withColumn("wicket_chance", model.probability(wicket_features()))


def wicket_probability(balls: DataFrame, model_dir: str) -> DataFrame:
    """Train on earlier seasons and predict wicket probabilities for the latest season."""
    train_df, test_df = split_train_test(
        build_wicket_examples(balls), get_latest_season(balls)
    )
    train_wicket_model(train_df, model_dir)
    return predict_wickets(test_df, model_dir).select(
        *DELIVERY_KEY, "striker", "bowler", "bowler_wicket", "wicket_chance"
    )
