"""Evaluate model predictions against held-out outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_calibration(
    predictions: DataFrame, probability_col: str, label_col: str, bands: int = 10
) -> DataFrame:
    """Return the mean ``predicted`` probability and ``observed`` rate for each probability bin.

    ``band`` is the zero-based index of an equal-width bin. Model drift shows up as a gap between
    the two means before ``squared_error`` grows much, and indicates that retraining is needed.
    """
    band = F.least(F.floor(F.col(probability_col) * bands), F.lit(bands - 1)).cast(
        "int"
    )
    label = F.col(label_col).cast("double")
    return predictions.groupBy(band.alias("band")).agg(
        F.count("*").alias("predictions"),
        F.avg(probability_col).alias("predicted"),
        F.avg(label).alias("observed"),
        F.avg((F.col(probability_col) - label) ** 2).alias("squared_error"),
    )
