"""Join helpers that let Spark split skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.rows import filter_not_null

# Maximum measured size of a table that a job may explicitly broadcast.
BROADCAST_BYTES = 64 * 2**20


def estimate_fixed_row_bytes(rows: DataFrame) -> int:
    """Estimate a flat row's size without string data: 8 bytes per column plus a null bitmap."""
    return 8 * (len(rows.columns) + 1)


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate estimating the uncompressed size of flat ``rows``, including strings."""
    string_bytes = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    return F.sum(sum(string_bytes, F.lit(estimate_fixed_row_bytes(rows))))


def broadcast_if_small(numeric_df: DataFrame, max_rows: float) -> DataFrame:
    """Add a broadcast hint if ``max_rows`` rows of ``numeric_df`` fit in ``BROADCAST_BYTES``.

    Spark cannot know the size of an iteration's next state in advance. Without the hint, it would
    shuffle the large side of the join before finding that the state is small enough to broadcast.
    """
    is_small = max_rows * estimate_fixed_row_bytes(numeric_df) <= BROADCAST_BYTES
    return F.broadcast(numeric_df) if is_small else numeric_df


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough, and otherwise shuffles both sides and splits
    the skewed partitions of ``rows`` across tasks. This skew join optimisation only applies if both
    sides come directly from a shuffle that nothing else depends on, which is not true of a table
    just aggregated on the join keys. Null-safe equality gives the join its own partitioning, so
    the split is always possible, at the cost of reshuffling the smaller side.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys match each other only
    if ``match_nulls`` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        table = filter_not_null(table, *keys)
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
