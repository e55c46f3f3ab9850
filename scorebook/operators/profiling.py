"""Data profiling: schema descriptions, null counts and checksums."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField


def _column_metadata_sql(position: int, field: StructField) -> str:
    name = field.name.replace("\\", "\\\\").replace("'", "\\'")
    return (
        f"'{name}' AS column_name, {position} AS position, "
        f"'{field.dataType.simpleString()}' AS data_type"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, data type and nullability."""
    columns = ", ".join(
        f"struct({_column_metadata_sql(position, field)}, {field.nullable} AS nullable)"
        for position, field in enumerate(df.schema, start=1)
    )
    return df.sparkSession.sql(f"SELECT inline(array({columns}))")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its null and placeholder counts, computed in a single pass.

    A placeholder is a string that represents a null: blank, or ``NULL`` (case-insensitive).
    """
    columns = []
    for position, field in enumerate(df.schema, start=1):
        name = _quote_identifier(field.name)
        placeholder_count = "0L"
        if isinstance(field.dataType, StringType):
            placeholder_count = f"count_if(lower(trim({name})) IN ('', 'null'))"
        columns.append(
            f"struct({_column_metadata_sql(position, field)}, count(*) AS row_count, "
            f"count(*) - count({name}) AS null_count, {placeholder_count} AS placeholder_count)"
        )
    return df.selectExpr(f"array({', '.join(columns)}) AS profile").selectExpr(
        "inline(profile)"
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """Return one row with the ``row_count`` and a ``checksum`` that is independent of row order.

    Each column's null flag is hashed along with its value, because ``xxhash64`` skips nulls.
    """
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}" for name in map(_quote_identifier, df.columns)
    )
    checksum = f"coalesce(sum(CAST(xxhash64({hash_inputs}) AS decimal(38, 0))), 0)"
    return df.selectExpr("count(*) AS row_count", f"{checksum} AS checksum")
