"""Top-N selection and ranking without sorting an entire table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.totals import cumulative_window


def top_n_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a 1-based ``position`` column prepended.

    Each task keeps its local top ``n``, and the window runs only on the final ``n`` rows.
    """
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_k(
    df: DataFrame, measure: str, k: int, tiebreakers: Sequence[Column]
) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, sorting nulls last."""
    return top_n_rows(df, [F.desc_nulls_last(measure), *tiebreakers], k)


def bottom_k(
    df: DataFrame, measure: str, k: int, tiebreakers: Sequence[Column]
) -> DataFrame:
    """Return the ``k`` rows with the lowest ``measure``, sorting nulls last."""
    return top_n_rows(df, [F.asc_nulls_last(measure), *tiebreakers], k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    For small ``n``, Spark applies the group limit within each partition before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    rank_column: str,
    highest_first: bool,
) -> DataFrame:
    """Add each row's 1-based rank by ``measure`` in its group. Ties share a rank and leave gaps.

    Ranks are computed from a histogram of the measure, which suits integers such as points: the
    window holds one row per distinct value, regardless of group size.
    """
    sort_order = F.desc(measure) if highest_first else F.asc(measure)
    rank = (
        F.sum("_tied").over(cumulative_window(keys, [sort_order])) - F.col("_tied") + 1
    )
    histogram = count_by(df, [*keys, measure], "_tied")
    ranks = histogram.select(*keys, measure, rank.alias(rank_column))
    return lookup_join(df, ranks, [*keys, measure], match_nulls=True)
