"""Match state after each ball, used as training data for the ball-level models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.labels import flag_when
from scorebook.operators.rows import filter_not_null
from scorebook.operators.spreading import spread
from scorebook.operators.totals import cumulative_window
from scorebook.plans.innings import BALL_ORDER
from scorebook.schemas import DELIVERY_KEY, INNINGS_KEY

_OUTCOME_COLUMNS = [
    "striker",
    "bowler",
    "runs_scored",
    "extra_runs",
    "wides",
    "noballs",
    "player_out",
]


def build_ball_states(balls: DataFrame) -> DataFrame:
    """Return the match state for each deduplicated delivery of the regular innings.

    If duplicates conflict, the whole record with the most non-null fields is kept, with ties
    broken by most runs. ``score``, ``wickets_down`` and ``balls_left`` describe the innings after
    the ball, and ``wickets_before`` and ``balls_before`` describe it before the ball.
    ``closes_innings`` flags the last ball of an innings. ``first_total`` and ``second_total`` are
    the final innings scores, or null if that innings is missing.
    """
    non_null_flags = (F.col(name).isNotNull().cast("int") for name in _OUTCOME_COLUMNS)
    record = F.struct(
        sum(non_null_flags).alias("filled"),
        cricket.team_runs().alias("runs"),
        cricket.is_dismissal().alias("is_wicket"),
        flag_when(cricket.is_legal()).alias("is_legal"),
        "striker",
        "bowler",
    )
    max_rows = balls.count()
    candidates = filter_not_null(
        balls.filter(cricket.is_main_innings()), *DELIVERY_KEY
    ).select(
        *DELIVERY_KEY, record.alias("copy"), F.spark_partition_id().alias("source")
    )
    # Deduplicate per source partition first, so a skewed match's rows never all go to one task.
    partially_deduplicated = (
        spread(candidates, max_rows, "match_id", "source")
        .groupBy(*DELIVERY_KEY, "source")
        .agg(F.max("copy").alias("copy"))
    )
    deduplicated = (
        spread(partially_deduplicated, max_rows, "match_id")
        .groupBy(*DELIVERY_KEY)
        .agg(F.max("copy").alias("copy"))
        .select(*DELIVERY_KEY, "copy.*")
        .drop("filled")
    )
    innings_window = cumulative_window(INNINGS_KEY, BALL_ORDER)
    wickets = F.count_if("is_wicket").over(innings_window)
    balls_left = cricket.BALLS_PER_INNINGS - F.count_if("is_legal").over(innings_window)
    next_ball_over_id = F.lead("over_id").over(
        Window.partitionBy(*INNINGS_KEY).orderBy(*BALL_ORDER)
    )
    max_wickets = F.lit(cricket.WICKETS_PER_INNINGS)
    zero = F.lit(0)
    state_cols = {
        "score": F.sum("runs").over(innings_window),
        "wickets_down": F.least(wickets, max_wickets),
        "balls_left": F.greatest(balls_left, zero),
        "wickets_before": F.least(
            wickets - F.col("is_wicket").cast("int"), max_wickets
        ),
        "balls_before": F.greatest(balls_left + F.col("is_legal").cast("int"), zero),
        "closes_innings": next_ball_over_id.isNull(),
    }
    match_window = Window.partitionBy("match_id")
    total_cols = {
        name: F.sum(F.when(F.col("innings_no") == innings_no, F.col("runs"))).over(
            match_window
        )
        for innings_no, name in ((1, "first_total"), (2, "second_total"))
    }
    # This order lets the innings and match windows share a single shuffle and sort.
    return deduplicated.withColumns(state_cols).withColumns(total_cols)
