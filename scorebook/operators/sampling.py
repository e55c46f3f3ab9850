"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.totals import cumulative_window

_HASH_BITS = 64
_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    id_column: str,
    strata: Sequence[str],
    downsample_factor: int,
    seed: int,
) -> DataFrame:
    """Sample ``ceil(n / downsample_factor)`` of each stratum's ``n`` rows without replacement.

    The rows with the lowest seeded hash of their id are selected, so the sample does not depend on
    row order or task retries. Rows are bucketed by the leading bits of the hash. The bucket counts
    give the quota remaining for each bucket, so rows are only ever sorted within a bucket.
    """
    bucket_keys = [*strata, "_band"]
    id_hash = F.xxhash64(F.lit(seed), id_column)
    hashed = df.withColumns(
        {"_ticket": id_hash, "_band": F.shiftright(id_hash, _HASH_BITS - _BUCKET_BITS)}
    )

    sample_size = F.ceil(
        F.sum("_size").over(Window.partitionBy(*strata)) / downsample_factor
    )
    preceding_count = F.sum("_size").over(cumulative_window(strata, ["_band"])) - F.col(
        "_size"
    )
    bucket_quotas = (
        count_by(hashed, bucket_keys, "_size")
        .select(*bucket_keys, (sample_size - preceding_count).alias("_open"))
        .filter(F.col("_open") > 0)
    )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_ticket", id_column)
    )
    return (
        lookup_join(hashed, bucket_quotas, bucket_keys, "inner", match_nulls=True)
        .withColumn("_place", rank_in_bucket)
        .filter(F.col("_place") <= F.col("_open"))
        .select(*df.columns)
    )
