"""Grouped aggregations and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def cumulative_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over a group's rows up to and including the current row."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum the ``measures`` per group, keeping their column names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    total_column: str,
    average_column: str,
) -> DataFrame:
    """Return the sum and mean of each group's non-null values, or nulls if there are none."""
    return df.groupBy(*keys).agg(
        F.sum(value_column).alias(total_column),
        F.avg(value_column).alias(average_column),
    )


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    step_column: str,
    value_column: str,
    total_column: str,
) -> DataFrame:
    """Add each group's running total of ``value_column``, ordered by ``step_column``.

    Rows in the same step all get the total at the end of that step. Null keys form a group, and a
    null step sorts first. The window runs over one pre-aggregated row per step, so a group can be
    any size as long as it has few distinct steps, such as the overs of an innings.

    The totals are collected into one row per group and joined back with a hash join. The input
    rows, however wide, are never sorted, and a group's rows stay adjacent in the shuffle, so they
    compress well.

    The join key is the same struct that the totals were grouped by. Spark then knows that the join
    cannot duplicate rows, and prunes it from queries that do not read the total.
    """
    group_key = F.struct(*keys)
    step_totals = df.groupBy(*keys, step_column).agg(
        F.sum(value_column).alias(total_column)
    )
    step_totals = step_totals.select(group_key, step_column, total_column).toDF(
        "_group", "step", "total"
    )
    cumulative = step_totals.withColumn(
        "total", F.sum("total").over(cumulative_window(["_group"], ["step"]))
    )
    totals_by_group = (
        cumulative.groupBy("_group")
        .agg(F.sort_array(F.collect_list(F.struct("step", "total"))).alias("course"))
        .selectExpr("_group", "course.step AS _steps", "course.total AS _totals")
    )
    # The second join key forces a separate shuffle, which lets Spark split a skewed group.
    join_conditions = [
        group_key == F.col("_group"),
        F.hash(group_key) == F.hash("_group"),
    ]
    step_position = F.coalesce(
        F.array_position("_steps", F.col(step_column)), F.lit(1)
    ).cast("int")
    return (
        df.join(totals_by_group.hint("shuffle_hash"), join_conditions, "left")
        .withColumn(total_column, F.get("_totals", step_position - 1))
        .drop("_group", "_steps", "_totals")
    )
