"""Par scores for rain-interrupted chases.

The remaining fraction of an innings' runs is modelled as ``f * (1 - exp(-decay * t / f))``, where
``t`` is the time left and ``f = (1 - wickets / 10) ** wicket_power`` is the wicket factor. The
shape follows Duckworth and Lewis, "A fair method for resetting the target in interrupted one-day
cricket matches", 1998. Time is measured in expected runs rather than balls, since scoring rates
are higher in the powerplay and death overs. Even with sparse data, the fraction decreases
monotonically as balls are bowled or wickets fall.
"""

from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    WICKETS_PER_INNINGS,
)
from scorebook.functions.text import normalize_text
from scorebook.models.situations import build_ball_states
from scorebook.operators.rows import filter_not_null
from scorebook.plans.registers import latest_matches
from scorebook.sinks import files
from scorebook.workspace import materialize

_DECAY_GRID = np.geomspace(0.01, 3.0, 40)
_WICKET_EXPONENT_GRID = np.linspace(0.5, 4.0, 36)
# Smooth the scoring rate at each stage of an innings with this many balls at the mean rate.
_PRIOR_BALLS = 30


def _linear_resource_curve() -> list[float]:
    return np.linspace(0, 1, BALLS_PER_INNINGS + 1).tolist()


@dataclass(frozen=True)
class ResourceCurve:
    """Resource curve parameters, with defaults for when there is no training data.

    ``time_left`` is indexed by balls left.
    """

    time_left: list[float] = field(default_factory=_linear_resource_curve)
    decay: float = 0.3
    wicket_power: float = 1.5

    def share_left(self, balls_left: Column, wickets_down: Column) -> Column:
        """Return the expected fraction of an innings' runs remaining: 1 at the start, 0 at the end."""
        time_left = F.get(F.lit(np.array(self.time_left)), balls_left.cast("int"))
        wicket_factor = F.pow(1 - wickets_down / WICKETS_PER_INNINGS, self.wicket_power)
        remaining = F.when(
            wicket_factor > 0,
            wicket_factor * F.expm1(-self.decay * time_left / wicket_factor),
        )
        return F.coalesce(remaining / F.expm1(F.lit(-self.decay)), F.lit(0.0))


def fit_curve(first_innings: DataFrame) -> ResourceCurve:
    """Fit a least-squares resource curve to the ball states of completed first innings.

    Spark aggregates the history by balls left and wickets down. The result has at most 120 * 10
    rows and is collected to the driver for a grid search over the two parameters.
    """
    state_totals = (
        first_innings.filter(F.col("wickets_down") < WICKETS_PER_INNINGS)
        .filter((F.col("balls_left") < BALLS_PER_INNINGS) & (F.col("first_total") > 0))
        .groupBy("balls_left", "wickets_down")
        .agg(
            F.count_if("is_legal"), F.sum("runs"), F.sum("score"), F.sum("first_total")
        )
        .collect()
    )
    if not state_totals:
        return ResourceCurve()
    balls_left, wickets_down, balls, runs, scores, totals = np.array(state_totals).T

    runs_by_stage, balls_by_stage = (
        np.bincount(balls_left, n, BALLS_PER_INNINGS) for n in (runs, balls)
    )
    mean_rate = max(runs.sum(), 1) / max(balls.sum(), 1)
    smoothed_rates = (runs_by_stage.clip(0) + _PRIOR_BALLS * mean_rate) / (
        balls_by_stage + _PRIOR_BALLS
    )
    time_left = np.append(0, smoothed_rates.cumsum())
    time_left /= time_left[-1]

    def compute_loss(parameters: tuple[float, float]) -> float:
        decay, wicket_power = parameters
        wicket_factor = (1 - wickets_down / WICKETS_PER_INNINGS) ** wicket_power
        predicted = (
            wicket_factor
            * np.expm1(-decay * time_left[balls_left] / wicket_factor)
            / np.expm1(-decay)
        )
        return balls @ (1 - scores / totals - predicted) ** 2

    best_params = min(
        ((decay, power) for decay in _DECAY_GRID for power in _WICKET_EXPONENT_GRID),
        key=compute_loss,
    )
    return ResourceCurve(time_left.tolist(), *map(float, best_params))


def rain_adjusted_targets(
    balls: DataFrame, matches: DataFrame, model_dir: str
) -> DataFrame:
    """Compute the par score that would apply if rain ended play after each over of a chase.

    ``par_score`` is the first-innings total times the fraction of resources used, and a team with
    positive ``runs_ahead`` would be declared the winner. ``rain_stopped`` flags the last over
    played in matches recorded as having no result.
    """
    spark = balls.sparkSession
    is_innings_end = (F.col("balls_left") < BALLS_PER_OVER) | (
        F.col("wickets_down") == WICKETS_PER_INNINGS
    )
    is_complete = F.bool_or(is_innings_end).over(
        Window.partitionBy("match_id", "innings_no")
    )
    unused_cols = (
        "striker",
        "bowler",
        "is_wicket",
        "wickets_before",
        "balls_before",
        "second_total",
    )
    ball_states = materialize(
        build_ball_states(balls)
        .drop(*unused_cols)
        .withColumn("played_out", is_complete)
    )
    first_innings = ball_states.filter((F.col("innings_no") == 1) & F.col("played_out"))
    files.create_version(spark, model_dir, asdict(fit_curve(first_innings)))
    curve = ResourceCurve(**files.read_latest_version(spark, model_dir))

    over_end_states = (
        filter_not_null(ball_states.filter(F.col("innings_no") == 2), "first_total")
        .groupBy("match_id", "over_id")
        .agg(
            F.min("balls_left").alias("balls_left"),
            F.max("wickets_down").alias("wickets_down"),
            F.max_by("score", "ball_id").alias("score"),
            F.max("first_total").alias("first_total"),
            F.bool_or("closes_innings").alias("closes_innings"),
        )
    )
    outcomes = latest_matches(matches, normalize_text("outcome_type").alias("outcome"))
    resources_left = curve.share_left(F.col("balls_left"), F.col("wickets_down"))
    par_score = F.floor(F.col("first_total") * (1 - resources_left))
    is_no_result = F.col("outcome").eqNullSafe("no result")
    return over_end_states.join(outcomes, "match_id", "left").select(
        "match_id",
        "over_id",
        "balls_left",
        "wickets_down",
        resources_left.alias("resources_left"),
        "first_total",
        par_score.alias("par_score"),
        "score",
        (F.col("score") - par_score).alias("runs_ahead"),
        (F.col("closes_innings") & is_no_result).alias("rain_stopped"),
    )
