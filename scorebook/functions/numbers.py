"""Arithmetic helpers that handle nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95_PERCENT = 1.96


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: Column | str) -> Column:
    """Widen an integer column to ``long`` and replace nulls with 0."""
    return F.coalesce(as_column(value), F.lit(0).cast("long"))


def total(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if the input is empty or all null."""
    return or_zero(F.sum(value))


def ratio(numerator: Column | str, denominator: Column | str, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator) * scale, denominator)


def years_since(year: Column | str, as_of_year: int | None = None) -> Column:
    """Return the years from ``year`` to ``as_of_year``, which defaults to the current year."""
    end_year = F.year(F.current_date()) if as_of_year is None else F.lit(as_of_year)
    return F.try_subtract(end_year, year)


def wilson_interval(
    successes: Column, trials: Column, z: float = Z_95_PERCENT
) -> tuple[Column, Column]:
    """Return the Wilson score interval for a proportion, with exact bounds at 0 and 1."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes / trials * (trials - successes) + z * z / 4)
    denominator = trials + z * z
    return (
        F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator),
        F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator),
    )
