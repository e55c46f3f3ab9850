"""Quality checks on the delivery history: scoring rules, over completeness and duplicates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import cricket
from scorebook.functions.labels import all_present, flag_when
from scorebook.functions.numbers import total
from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null
from scorebook.schemas import DELIVERY_KEY, INNINGS_KEY, OVER_KEY
from scorebook.sinks.folders import overwrite_folder
from scorebook.workspace import materialize

MAX_RUNS_PER_BALL = 6


def scoring_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition. A null result is not a violation."""
    striker = F.col("striker")
    non_striker = F.col("non_striker")
    player_out = F.col("player_out")
    itemised_extras = sum(F.col(kind).cast("long") for kind in cricket.EXTRA_KINDS)
    return {
        "missing_key": ~all_present(*DELIVERY_KEY),
        "over_range": ~F.col("over_id").between(1, cricket.OVERS_PER_INNINGS),
        "runs_range": ~F.col("runs_scored").between(0, MAX_RUNS_PER_BALL),
        "extras_sum": F.col("extra_runs") != itemised_extras,
        "same_batter": striker == non_striker,
        "wrong_player_out": (player_out != striker) & (player_out != non_striker),
        "wicket_without_player": F.col("bowler_wicket") & player_out.isNull(),
    }


def quarantine_violations(balls: DataFrame, output_path: str) -> DataFrame:
    """Write invalid rows in full with their ``broken_rules``, and return one row per violation."""
    rules = scoring_rules()
    broken_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    invalid_rows = balls.filter(flag_when(*rules.values())).withColumn(
        "broken_rules", broken_rules
    )
    quarantined = overwrite_folder(invalid_rows, output_path)
    return quarantined.select(*DELIVERY_KEY, F.explode("broken_rules").alias("rule"))


def irregular_overs(balls: DataFrame) -> DataFrame:
    """Return overs with duplicate or missing balls, or the wrong number of legal deliveries.

    The last over of an innings may be short. Ball numbers are aggregated into 64-bit bitmaps,
    nearly always one per over, so the shuffle is at over rather than ball granularity.
    """
    ball_mask = F.expr("shiftleft(1L, ball_id & 63)")

    def count_distinct_balls(condition: Column) -> Column:
        return F.bit_count(F.bit_or(F.when(condition, ball_mask)))

    bitmap_counts = (
        filter_not_null(balls, *DELIVERY_KEY)
        .groupBy(*OVER_KEY, F.shiftright("ball_id", 6))
        .agg(
            (F.count("*") - F.bit_count(F.bit_or(ball_mask))).alias("repeats"),
            count_distinct_balls(cricket.is_legal()).alias("legal"),
            count_distinct_balls(F.col("ball_id") >= 1).alias("present"),
            F.max("ball_id").alias("highest"),
        )
    )
    overs = (
        bitmap_counts.repartition(*INNINGS_KEY)
        .groupBy(*OVER_KEY)
        .agg(
            total("legal").alias("legal_balls"),
            total("repeats").alias("repeated_rows"),
            (F.greatest(F.max("highest"), F.lit(0)) - total("present")).alias(
                "missing_balls"
            ),
        )
    )
    has_later_over = F.col("over_id") < F.max("over_id").over(
        Window.partitionBy(*INNINGS_KEY)
    )
    legal_balls = F.col("legal_balls")
    is_irregular = (
        (F.col("repeated_rows") > 0)
        | (F.col("missing_balls") > 0)
        | (legal_balls > cricket.BALLS_PER_OVER)
        | ((legal_balls < cricket.BALLS_PER_OVER) & has_later_over)
    )
    return (
        overs.withColumn("irregular", is_irregular)
        .filter("irregular")
        .drop("irregular")
    )


def select_most_complete_deliveries(balls: DataFrame) -> DataFrame:
    """Return the most complete row per delivery, counting its ``copies`` and distinct ``versions``.

    Ties are broken by most runs off the bat, then most extras. Duplicates are detected using only
    the key columns, so only those rows, usually few, are compared across all columns.
    """
    balls = filter_not_null(balls, *DELIVERY_KEY)
    duplicate_keys = materialize(
        count_by(balls, DELIVERY_KEY, "rows").filter(F.col("rows") > 1)
    )
    default_count = F.lit(1).cast("long")
    unique_rows = lookup_join(
        balls, duplicate_keys, DELIVERY_KEY, "left_anti"
    ).withColumns({"copies": default_count, "versions": default_count})

    duplicate_rows = lookup_join(balls, duplicate_keys, DELIVERY_KEY, "left_semi")
    non_null_count = F.expr(
        " + ".join(f"int({name} IS NOT NULL)" for name in balls.columns)
    )
    row = F.struct(*balls.columns)
    best_row = F.max(
        F.struct(non_null_count, "runs_scored", "extra_runs", row.alias("row"))
    )
    deduplicated = (
        count_by(duplicate_rows, balls.columns, "copies")
        .groupBy(*DELIVERY_KEY)
        .agg(
            best_row.alias("best"),
            total("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("best.row.*", "copies", "versions")
    )
    return unique_rows.unionByName(deduplicated)


def deduplicate_deliveries(balls: DataFrame, output_path: str) -> DataFrame:
    """Write and return one row per delivery, quarantining rows with an incomplete key."""
    overwrite_folder(
        balls.filter(~all_present(*DELIVERY_KEY)), f"{output_path}/quarantine"
    )
    return overwrite_folder(
        select_most_complete_deliveries(balls), f"{output_path}/deliveries"
    )
