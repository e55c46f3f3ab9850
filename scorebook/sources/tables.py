"""Readers for Parquet tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.schemas import FEEDS, TABLES


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read Parquet files. Without ``schema``, infer it from one file or merge it across all."""
    reader = spark.read.option("mergeSchema", merge_schema)
    return (reader if schema is None else reader.schema(schema)).parquet(path)


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each table as a Parquet file or folder named ``NAME.parquet``."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.location}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its explicit schema."""
        return read_folder(self.spark, self.path(name), TABLES[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        reader = self.spark.readStream.schema(TABLES[name])
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a single-file path, but accepts a glob that matches one.
        return reader.parquet(f"{self.location}/{{{name}}}.parquet")

    def feeds(self) -> dict[str, DataFrame]:
        """Read the five cricket tables, keyed by feed name."""
        return {feed: self.table(feed) for feed in FEEDS}

    @property
    def balls(self) -> DataFrame:
        """The ``ball_by_ball`` table, with one row per delivery."""
        return self.table("ball_by_ball")

    @property
    def matches(self) -> DataFrame:
        """The ``match_info`` table, which may have multiple records per match."""
        return self.table("match_info")

    @property
    def players(self) -> DataFrame:
        """The ``player`` table, which may have multiple records per player."""
        return self.table("player")

    @property
    def sheets(self) -> DataFrame:
        """The ``player_match`` table, with one row per player per match."""
        return self.table("player_match")

    @property
    def teams(self) -> DataFrame:
        """The ``team`` table, which may have multiple records per team."""
        return self.table("team")
