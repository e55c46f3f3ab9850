"""Row-level filters and derived columns that do not require a shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.labels import all_present


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. The filter supports predicate pushdown."""
    return df.filter(all_present(*columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls in each named column with its default."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def add_date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Add ``year``, ``month`` and ``dayofmonth`` columns, which are null if the date is null."""
    extractors = {"year": F.year, "month": F.month, "dayofmonth": F.dayofmonth}
    return df.withColumns(
        {name: extract(date_column) for name, extract in extractors.items()}
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the DataFrames by name, prepending each one's key in ``dfs`` as ``label_column``."""
    labelled_dfs = (
        df.select(F.lit(label).alias(label_column), "*") for label, df in dfs.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def preview(df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows. For a sorted DataFrame, these are the top rows."""
    return df.limit(count)
