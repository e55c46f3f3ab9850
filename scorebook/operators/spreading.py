"""Repartitioning based on row count."""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Repartition ``rows`` by ``keys``, scaling the partition count with ``max_rows``.

    Spark sizes partitions by compressed bytes, and delivery rows compress very well. A task that
    has to sort its partition would otherwise receive many millions of rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(max_rows / ROWS_PER_TASK), parallelism), *keys
    )
