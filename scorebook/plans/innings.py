"""Scorecards and innings progression.

Rows are pre-aggregated by over or delivery key. This bounds each window partition by the distinct
deliveries of one innings, even when a match id is skewed or has duplicate rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.numbers import ratio, total
from scorebook.functions.text import normalize_text
from scorebook.operators.joins import lookup_join
from scorebook.operators.ranking import with_rank
from scorebook.operators.rows import filter_not_null
from scorebook.operators.totals import cumulative_window
from scorebook.schemas import DELIVERY_KEY, INNINGS_KEY, OVER_KEY
from scorebook.workspace import materialize

BALL_ORDER = ["over_id", "ball_id"]
HAT_TRICK = 3


def progress_measures() -> list[Column]:
    """Return the aggregate expressions for ``runs``, ``wickets`` and ``legal_balls``."""
    return [
        total(cricket.team_runs()).alias("runs"),
        F.count("player_out").alias("wickets"),
        F.count_if(cricket.is_legal()).alias("legal_balls"),
    ]


def innings_scores(balls: DataFrame) -> DataFrame:
    """Return the ``score`` of each innings, including extras."""
    valid_balls = filter_not_null(balls, *INNINGS_KEY)
    return valid_balls.groupBy(*INNINGS_KEY).agg(
        total(cricket.team_runs()).alias("score")
    )


def batter_innings(balls: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate batting statistics by innings and batter, including those who faced no balls.

    ``extra_keys`` are additional grouping expressions over ``out_type`` and ``is_out``.
    """
    roles = F.posexplode(F.array("striker", "non_striker", "player_out")).alias(
        "role", "player_id"
    )
    on_strike = F.col("role") == 0
    is_out = F.col("role") == 2
    runs = F.when(on_strike, F.col("runs_scored"))
    return (
        filter_not_null(balls, *INNINGS_KEY)
        .select(*INNINGS_KEY, "runs_scored", "wides", "out_type", roles)
        .filter(F.col("player_id").isNotNull())
        .withColumn("is_out", is_out)
        .groupBy(*INNINGS_KEY, "player_id", *extra_keys)
        .agg(
            total(runs).alias("runs"),
            F.count_if(on_strike & cricket.is_ball_faced()).alias("balls"),
            F.count_if(runs == 4).alias("fours"),
            F.count_if(runs == 6).alias("sixes"),
            F.bool_or(is_out).alias("dismissed"),
        )
    )


def batting_scorecard(balls: DataFrame) -> DataFrame:
    """Build the batting scorecard: runs, balls, boundaries and dismissal by innings and batter."""
    keys = [*INNINGS_KEY, "player_id"]
    measures = ["runs", "balls", "fours", "sixes"]
    scorecards = (
        batter_innings(
            balls, F.when(F.col("is_out"), F.col("out_type")).alias("how_out")
        )
        .groupBy(*keys)
        .agg(
            *(total(name).alias(name) for name in measures),
            F.bool_or("dismissed").alias("dismissed"),
            F.min(normalize_text("how_out")).alias("how_out"),
        )
    )
    strike_rate = ratio("runs", "balls", 100).alias("strike_rate")
    return scorecards.select(*keys, *measures, strike_rate, "dismissed", "how_out")


def bowling_scorecard(balls: DataFrame) -> DataFrame:
    """Build the bowling scorecard per innings. A maiden is a full over with no runs conceded."""
    keys = [*INNINGS_KEY, "bowler"]
    runs_conceded = cricket.runs_conceded()
    overs = (
        filter_not_null(balls, *keys)
        .groupBy(*keys, "over_id")
        .agg(
            F.count_if(cricket.is_legal()).alias("legal_balls"),
            total(runs_conceded).alias("runs_conceded"),
            F.count_if("bowler_wicket").alias("wickets"),
            F.bool_and(runs_conceded == 0).alias("scoreless"),
        )
    )
    is_full_over = F.col("over_id").isNotNull() & (
        F.col("legal_balls") >= cricket.BALLS_PER_OVER
    )
    return (
        overs.groupBy(*keys)
        .agg(
            *(
                total(name).alias(name)
                for name in ("legal_balls", "runs_conceded", "wickets")
            ),
            F.count_if(is_full_over & F.col("scoreless")).alias("maidens"),
        )
        .withColumn(
            "economy", ratio("runs_conceded", "legal_balls", cricket.BALLS_PER_OVER)
        )
    )


def over_by_over_progress(balls: DataFrame) -> DataFrame:
    """Return runs and wickets per over, with the cumulative score and run rate."""
    overs = (
        filter_not_null(balls, *OVER_KEY).groupBy(*OVER_KEY).agg(*progress_measures())
    )
    window = cumulative_window(INNINGS_KEY, ["over_id"])
    score = F.sum("runs").over(window)
    return overs.select(
        *OVER_KEY,
        F.col("runs").alias("over_runs"),
        F.col("wickets").alias("over_wickets"),
        score.alias("score"),
        F.sum("wickets").over(window).alias("wickets_down"),
        ratio(score, F.sum("legal_balls").over(window), cricket.BALLS_PER_OVER).alias(
            "run_rate"
        ),
    )


def partnerships(balls: DataFrame) -> DataFrame:
    """Return each partnership with its runs and the team score when it ended.

    A wicket delivery counts toward the partnership it ends.
    """
    delivery_totals = (
        filter_not_null(balls, *DELIVERY_KEY)
        .groupBy(*DELIVERY_KEY)
        .agg(
            *progress_measures(),
            F.min(F.least("striker", "non_striker")).alias("batter_a"),
            F.max(F.greatest("striker", "non_striker")).alias("batter_b"),
        )
    )
    is_wicket = F.col("wickets") > 0
    prior_wickets = F.count_if(is_wicket).over(
        cumulative_window(INNINGS_KEY, BALL_ORDER)
    ) - is_wicket.cast("long")
    return (
        delivery_totals.withColumn("wicket_no", prior_wickets + 1)
        .groupBy(*INNINGS_KEY, "wicket_no")
        .agg(
            F.min("batter_a").alias("batter_a"),
            F.max("batter_b").alias("batter_b"),
            total("runs").alias("runs"),
            total("legal_balls").alias("balls"),
            F.bool_or(is_wicket).alias("broken"),
        )
        .withColumn(
            "score_at_end",
            F.sum("runs").over(cumulative_window(INNINGS_KEY, ["wicket_no"])),
        )
    )


def chase_progress(balls: DataFrame) -> DataFrame:
    """Return runs needed and balls and wickets remaining after each second-innings delivery."""
    balls = filter_not_null(balls, *DELIVERY_KEY)
    targets = (
        balls.filter(F.col("innings_no") == 1)
        .groupBy("match_id")
        .agg((total(cricket.team_runs()) + 1).alias("target"))
    )
    delivery_totals = (
        balls.filter(F.col("innings_no") == 2)
        .groupBy("match_id", *BALL_ORDER)
        .agg(*progress_measures())
    )

    def get_remaining(initial: Column | int, measure: str) -> Column:
        return F.greatest(
            initial - F.sum(measure).over(cumulative_window(["match_id"], BALL_ORDER)),
            F.lit(0),
        )

    return (
        delivery_totals.join(targets, "match_id")
        .select(
            "match_id",
            *BALL_ORDER,
            "target",
            get_remaining(F.col("target"), "runs").alias("runs_needed"),
            get_remaining(cricket.BALLS_PER_INNINGS, "legal_balls").alias("balls_left"),
            get_remaining(cricket.WICKETS_PER_INNINGS, "wickets").alias("wickets_left"),
        )
        .withColumn(
            "required_rate", ratio("runs_needed", "balls_left", cricket.BALLS_PER_OVER)
        )
    )


def _filter_groups_by_min_total(
    df: DataFrame, keys: Sequence[str], measure: Column, min_total: int
) -> DataFrame:
    """Keep rows of groups whose ``measure`` sums to at least ``min_total``, to reduce sorting."""
    groups = (
        df.groupBy(*keys)
        .agg(F.sum(measure).alias("reach"))
        .filter(F.col("reach") >= min_total)
    )
    return lookup_join(df, materialize(groups.drop("reach")), keys, "left_semi")


def batting_milestones(
    balls: DataFrame, milestones: Sequence[int] = (50, 100)
) -> DataFrame:
    """Find the delivery on which each milestone was reached, ranked all-time by fewest balls."""
    keys = [*INNINGS_KEY, "striker"]
    non_negative_runs = F.greatest("runs_scored", F.lit(0))
    candidates = _filter_groups_by_min_total(
        filter_not_null(balls, *DELIVERY_KEY, "striker"),
        keys,
        non_negative_runs,
        min(milestones),
    )
    delivery_totals = candidates.groupBy(*keys, *BALL_ORDER).agg(
        total("runs_scored").alias("runs"),
        F.count_if(cricket.is_ball_faced()).alias("balls"),
    )
    window = cumulative_window(keys, BALL_ORDER)
    running_totals = delivery_totals.select(
        *keys,
        *BALL_ORDER,
        F.sum("runs").over(window).alias("score"),
        F.sum("balls").over(window).alias("balls_faced"),
    )
    reached = (
        running_totals.withColumn("milestone", F.explode(F.lit(list(milestones))))
        .filter(F.col("score") >= F.col("milestone"))
        .groupBy(*keys, "milestone")
        .agg(F.min(F.struct(*BALL_ORDER, "balls_faced")).alias("first"))
        .select(*keys, "milestone", "first.*")
    )
    return with_rank(
        materialize(reached),
        ["milestone"],
        "balls_faced",
        "speed_rank",
        highest_first=False,
    )


def bowler_wicket_streaks(deliveries: DataFrame, min_length: int = 2) -> DataFrame:
    """Find wicket streaks on a bowler's consecutive balls in a match, including across overs."""
    keys = ["match_id", "bowler"]
    order_cols = ["innings_no", *BALL_ORDER]
    candidates = _filter_groups_by_min_total(
        filter_not_null(deliveries, *keys, *order_cols),
        keys,
        F.col("bowler_wicket").cast("int"),
        min_length,
    )
    wicket_flags = candidates.groupBy(*keys, *order_cols).agg(
        (F.count_if("bowler_wicket") > 0).alias("is_wicket")
    )
    return (
        wicket_flags.withColumn(
            "misses",
            F.count_if(~F.col("is_wicket")).over(cumulative_window(keys, order_cols)),
        )
        .filter("is_wicket")
        .groupBy(*keys, "misses")
        .agg(F.min(F.struct(*order_cols)).alias("first"), F.count("*").alias("wickets"))
        .filter(F.col("wickets") >= min_length)
        .select(
            *keys,
            "first.*",
            "wickets",
            (F.col("wickets") >= HAT_TRICK).alias("hat_trick"),
        )
    )
