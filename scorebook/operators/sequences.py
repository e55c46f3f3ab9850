"""Ordered window operations on groups that may be too large for one task.

A plain window sends all rows of a key to one task. Here the rows are first range-partitioned evenly
by (keys, order_by), so a large group spans many partitions. Windows run within each partition, and
a second window over one summary row per partition carries state across the boundaries.

Keys must not be null, and (keys, order_by) must uniquely identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.totals import cumulative_window
from scorebook.workspace import materialize


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], slices: int | None
) -> DataFrame:
    """Range-partition the rows and add the partition id as ``_slice``.

    Range boundaries are sampled, so the result is materialized to keep the ids stable.
    """
    partition_args = [] if slices is None else [slices]
    partitioned = df.repartitionByRange(*partition_args, *keys, *order_by)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def with_previous_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    depth: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Add a ``previous`` array of ``columns`` from up to ``depth`` preceding rows, nearest first.

    ``slices`` is the number of range partitions and defaults to ``spark.sql.shuffle.partitions``.
    """
    partition_keys = [*keys, "_slice"]
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    row_struct = F.struct(*columns)
    local_previous = F.reverse(
        F.collect_list(row_struct).over(local_window.rowsBetween(-depth, -1))
    )
    df = _assign_range_partitions(df, keys, order_by, slices).withColumns(
        {
            "previous": local_previous,
            "_is_last": F.lead("_slice").over(local_window).isNull(),
        }
    )

    partition_tails = df.filter("_is_last").select(
        *partition_keys, F.concat(F.array(row_struct), "previous").alias("_tail")
    )
    carryover_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(-depth, -1)
    )
    carryover = F.flatten(F.reverse(F.collect_list("_tail").over(carryover_window)))
    carryover_df = partition_tails.select(
        *partition_keys, carryover.alias("_carried")
    ).filter(F.size("_carried") > 0)

    all_previous = F.coalesce(F.concat("previous", "_carried"), "previous")
    return (
        lookup_join(df, carryover_df, partition_keys)
        .withColumn("previous", F.slice(all_previous, 1, depth))
        .drop("_slice", "_is_last", "_carried")
    )


def collapse_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    slices: int | None = None,
) -> DataFrame:
    """Collapse consecutive rows with the same non-null value into one row (gaps and islands).

    The result has the keys, ``run_no`` (sequential from 1), ``value_column``, ``length``, and
    ``first`` and ``last``, which hold the ``order_by`` columns of the run's first and last rows.
    """
    partition_keys = [*keys, "_slice"]
    previous_value = F.lag(value_column).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    sort_key = F.struct(*order_by)
    local_runs = (
        _assign_range_partitions(
            df.select(*keys, *order_by, value_column), keys, order_by, slices
        )
        .withColumn("_starts", ~F.col(value_column).eqNullSafe(previous_value))
        .withColumn(
            "_piece",
            F.count_if("_starts").over(cumulative_window(partition_keys, order_by)),
        )
        .groupBy(*partition_keys, "_piece", value_column)
        .agg(
            F.count("*").alias("length"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
    )

    summaries = local_runs.groupBy(*partition_keys).agg(
        F.max("_piece").alias("_pieces"),
        F.min_by(value_column, "_piece").alias("_opens"),
        F.max_by(value_column, "_piece").alias("_closes"),
    )
    previous_last_value = F.lag("_closes").over(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    continues_run = F.col("_opens").eqNullSafe(previous_last_value).cast("int")
    cumulative_runs = F.sum("_new_runs").over(cumulative_window(keys, ["_slice"]))
    offsets = (
        summaries.withColumn("_new_runs", F.col("_pieces") - continues_run)
        .select(*partition_keys, (cumulative_runs - F.col("_pieces")).alias("_offset"))
        .filter(F.col("_offset") > 0)
    )

    run_no = F.col("_piece") + F.coalesce("_offset", F.lit(0))
    return (
        lookup_join(local_runs, offsets, partition_keys)
        .groupBy(*keys, run_no.alias("run_no"), value_column)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
