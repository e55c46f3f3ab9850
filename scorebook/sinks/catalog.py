"""Managed tables, external tables and temporary views."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.session import tuned
from scorebook.sinks import files
from scorebook.sinks.folders import COMPRESSION_OPTIONS


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _has_success_marker(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/_SUCCESS")


def _writer_options(provider: str) -> Mapping[str, str]:
    return COMPRESSION_OPTIONS if provider == "parquet" else {}


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` if it does not exist."""
    location = files.qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_literal(location)}"
    )


def ensure_managed_table(
    spark: SparkSession,
    table: str,
    provider: str = "parquet",
    schema: StructType | None = None,
) -> None:
    """Register a managed ``database.table`` if it is missing, reusing any existing data files.

    An in-memory catalog is lost when its session ends, and Spark only creates managed tables in an
    empty folder. The data is therefore stored at a separate fixed path, and the new table's
    location is set to it. If there is no data but ``schema`` is given, an empty table is created.
    """
    if spark.catalog.tableExists(table):
        return
    database, name = table.rsplit(".", 1)
    data_path = f"{spark.catalog.getDatabase(database).locationUri}/files/{name}"
    if _has_success_marker(spark, data_path):
        schema = spark.read.format(provider).load(data_path).schema
    if schema is not None:
        options = _writer_options(provider)
        spark.catalog.createTable(table, source=provider, schema=schema, **options)
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_sql_literal(data_path)}")


def ensure_external_table(
    spark: SparkSession, table: str, location: str, provider: str = "parquet"
) -> None:
    """Register an external table if it is missing and ``location`` has a ``_SUCCESS`` marker."""
    if not spark.catalog.tableExists(table) and _has_success_marker(spark, location):
        quoted_location = _quote_sql_literal(files.qualify_path(spark, location))
        spark.sql(f"CREATE TABLE {table} USING {provider} LOCATION {quoted_location}")


def overwrite_managed_table(
    df: DataFrame, table: str, provider: str = "parquet"
) -> DataFrame:
    """Overwrite a managed table with schema evolution, and return the table.

    New columns are added, and columns missing from ``df`` are filled with nulls. The table is
    registered before any data is written, so an interrupted run does not block a rerun.
    """
    spark = df.sparkSession
    schema = df.schema.toNullable()
    ensure_managed_table(spark, table, provider, schema)

    target_columns = {name.lower() for name in spark.table(table).columns}
    new_columns = StructType(
        [field for field in schema if field.name.lower() not in target_columns]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toDDL()})")

    source_columns = {name.lower() for name in df.columns}
    aligned_columns = [
        (
            field.name
            if field.name.lower() in source_columns
            else F.lit(None).cast(field.dataType)
        )
        for field in spark.table(table).schema
    ]
    with tuned(spark):
        df.select(*aligned_columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def _write_and_swap(df: DataFrame, location: str, provider: str) -> None:
    """Write ``df`` to ``location``, keeping any existing data until the write completes.

    The old data is then moved to ``location.previous``, which is also the next staging path.
    """
    spark = df.sparkSession
    write_path = (
        f"{location}.previous" if _has_success_marker(spark, location) else location
    )
    writer = df.write.format(provider).options(
        overwriteSchema=True, **_writer_options(provider)
    )
    with tuned(spark):
        writer.mode("overwrite").save(write_path)
    if write_path != location:
        temp_path = f"{location}.{uuid.uuid4().hex[:12]}"
        for src, dst in (
            (location, temp_path),
            (write_path, location),
            (temp_path, write_path),
        ):
            files.rename(spark, src, dst)


def publish_external(
    df: DataFrame,
    table: str,
    location: str,
    replace: bool = False,
    provider: str = "parquet",
) -> DataFrame:
    """Publish ``df`` as an external table at ``location`` if missing, then refresh and return it.

    An existing table keeps its data unless ``replace`` is set and the write succeeds. The table is
    registered only after the write completes. Complete but unregistered data files are reused.
    """
    spark = df.sparkSession
    location = files.qualify_path(spark, location)
    table_exists = spark.catalog.tableExists(table)
    if table_exists and spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")
    if replace or not table_exists:
        if replace or not _has_success_marker(spark, location):
            _write_and_swap(df, location, provider)
        if table_exists:
            spark.sql(f"DROP TABLE {table}")
        spark.sql(
            f"CREATE TABLE {table} USING {provider} LOCATION {_quote_sql_literal(location)}"
        )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> None:
    """Register each DataFrame as a temporary view named ``prefix + name``. No data is written."""
    for name, df in tables.items():
        df.createOrReplaceTempView(prefix + name)
