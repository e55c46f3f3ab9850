"""Null-safe label and flag expressions: null inputs fall through to the default branch."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorebook.functions.numbers import as_column


def flag_when(*conditions: Column) -> Column:
    """True if any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def all_present(*columns: str) -> Column:
    """True if all columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def all_zero(*columns: str) -> Column:
    """True if all columns are 0. Filters and counts exclude rows where any of them is null."""
    return reduce(and_, (F.col(name) == 0 for name in columns))


def bucketize(
    value: Column | str, thresholds: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the highest threshold at or below ``value``, else ``default``."""
    bucket = F.lit(default)
    for lower_bound, label in sorted(thresholds):
        bucket = F.when(as_column(value) >= lower_bound, label).otherwise(bucket)
    return bucket


def label_equal(
    left: Column | str, right: Column | str, if_true: str, if_false: str
) -> Column:
    """Return ``if_true`` if both values are non-null and equal, else ``if_false``."""
    return F.when(as_column(left) == as_column(right), if_true).otherwise(if_false)


def label_contains(
    text: Column | str, substring: str, if_true: str, if_false: str
) -> Column:
    """Return ``if_true`` if ``text`` contains ``substring`` (case-sensitive), else ``if_false``."""
    return F.when(as_column(text).contains(substring), if_true).otherwise(if_false)
