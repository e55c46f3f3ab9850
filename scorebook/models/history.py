"""Season-based train/test splits and prior-season aggregates that prevent data leakage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.numbers import or_zero
from scorebook.operators.totals import sum_by


def get_latest_season(df: DataFrame, season_col: str = "season") -> int | None:
    """Return the latest season in ``df``, or ``None`` if there is none."""
    return df.agg(F.max(season_col)).first()[0]


def split_train_test(
    df: DataFrame, test_season: int | None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into a training set of earlier seasons and a test set of ``test_season``."""
    return df.filter(F.col("season") < test_season), df.filter(
        F.col("season") == test_season
    )


def sum_prior_seasons(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over all earlier seasons for each ``key`` and ``season`` in ``df``."""
    prior_window = (
        Window.partitionBy(key)
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return sum_by(df, [key, "season"], measures).select(
        key,
        "season",
        *(or_zero(F.sum(name).over(prior_window)).alias(name) for name in measures)
    )
