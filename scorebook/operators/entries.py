"""Handle duplicate keys by keeping the latest record or counting occurrences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import filter_not_null


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[Column | str],
) -> DataFrame:
    """Return ``columns`` from the record with the highest ``order_by`` values for each key.

    Rows with a null in any key column are dropped; nulls in ``columns`` are preserved. This is an
    aggregation, so each task deduplicates its own rows before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by))
    deduplicated = filter_not_null(df, *keys).groupBy(*keys).agg(latest.alias("entry"))
    return deduplicated.select(*keys, "entry.*")


def count_by(
    df: DataFrame, columns: Sequence[Column | str], count_col: str
) -> DataFrame:
    """Count the rows for each distinct combination of ``columns``."""
    return df.groupBy(*columns).agg(F.count("*").alias(count_col))


def join_with_multiplicity(
    totals: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    columns: Sequence[str] = (),
    hot_keys: bool = True,
) -> DataFrame:
    """Inner-join ``totals`` to ``lookup_df``, multiplying ``measures`` by the matching row count.

    ``lookup_df`` is pre-aggregated by ``keys`` and the requested ``columns``, so a key that is
    duplicated on both sides does not cause a join explosion. Set ``hot_keys`` to false when
    ``totals`` is not skewed, so that the join reuses the pre-aggregation's shuffle.
    """
    counts = count_by(lookup_df, [*keys, *columns], "_entries")
    joined = (
        lookup_join(totals, counts, keys, "inner")
        if hot_keys
        else totals.join(counts, [*keys])
    )
    scaled_measures = {name: F.col(name) * F.col("_entries") for name in measures}
    return joined.withColumns(scaled_measures).drop("_entries")
