"""Bootstrap confidence intervals."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.entries import count_by


def bootstrap_ratio_interval(
    df: DataFrame,
    key: str,
    numerator: str,
    denominator: str,
    confidence: float,
    min_sample_size: int,
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the ``ratio`` of two sums per key, with bootstrap bounds ``low`` and ``high``.

    ``units`` is the key's row count; keys with fewer than ``min_sample_size`` rows are dropped.

    The bounds are percentiles over full-size resamples of the key's rows, drawn with replacement.
    Rows with equal values are interchangeable, so a resample is one multinomial draw over their
    histogram. The cost per key therefore depends on the number of distinct pairs of small
    integers, not on the row count. Results are deterministic for a given ``seed``.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def resample_sums(histogram: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        values, counts = histogram[:, :2], histogram[:, 2]
        sample_size = counts.sum()
        return (
            rng.multinomial(sample_size, counts / sample_size, num_resamples) @ values
        ).T

    @F.arrow_udf("array<double>")
    def compute_bounds(seeds: pa.Array, histograms: pa.Array) -> pa.Array:
        bins = np.column_stack(
            [field.to_numpy() for field in histograms.flatten().flatten()]
        )
        end_offsets = np.cumsum(histograms.value_lengths().to_numpy())
        seeded_histograms = zip(
            seeds.to_numpy().view(np.uint64), np.split(bins, end_offsets[:-1])
        )
        ratios = [
            np.divide(*resample_sums(histogram, np.random.default_rng(key_seed)))
            for key_seed, histogram in seeded_histograms
        ]
        return pa.array(
            np.quantile(ratios, quantiles, axis=1).T.tolist(), pa.list_(pa.float64())
        )

    frequency = F.col("_times")
    histograms = (
        count_by(df, [key, numerator, denominator], "_times")
        .groupBy(key)
        .agg(
            F.sum(frequency).alias("units"),
            (
                F.sum(F.col(numerator) * frequency)
                / F.sum(F.col(denominator) * frequency)
            ).alias("ratio"),
            F.sort_array(
                F.collect_list(F.struct(numerator, denominator, frequency))
            ).alias("_bins"),
        )
        .filter(F.col("units") >= min_sample_size)
    )
    interval = compute_bounds(F.xxhash64(F.lit(seed), key), "_bins")
    return histograms.select(
        key, "units", "ratio", interval[0].alias("low"), interval[1].alias("high")
    )
