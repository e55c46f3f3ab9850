"""Career totals, updated incrementally with one batch per season."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.numbers import total
from scorebook.operators.rows import filter_not_null
from scorebook.schemas import ID, INT, build_schema
from scorebook.sinks.folders import overwrite_folder
from scorebook.sinks.versioned import VersionedTable
from scorebook.workspace import new_temp_path

_TOTALS_SCHEMA = build_schema(
    striker=ID, balls=ID, runs=ID, seasons=ID, last_season=INT
)


def build_season_batches(deliveries: DataFrame) -> dict[int | None, DataFrame]:
    """Return each season's ``balls`` and ``runs`` per batter, ordered by season with nulls last.

    The deliveries are scanned once for all seasons, and each batch is staged in its own partition.
    """
    season_totals = (
        filter_not_null(deliveries, "striker")
        .groupBy("season", "striker")
        .agg(F.count("*").alias("balls"), total("runs_scored").alias("runs"))
    )
    staging_path = new_temp_path(deliveries.sparkSession, "season-loads")
    staged_df = overwrite_folder(season_totals, staging_path, partition_by=["season"])
    seasons = [season for (season,) in staged_df.select("season").distinct().collect()]
    return {
        season: staged_df.filter(F.col("season").eqNullSafe(season))
        for season in sorted(seasons, key=lambda year: (year is None, year))
    }


class BatterTotals:
    """Balls, runs and seasons per batter. The table tracks which seasons have been applied."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = VersionedTable(spark, location, _TOTALS_SCHEMA)

    def add_season(self, season: int | None, batch_df: DataFrame) -> bool:
        """Apply a batch from :func:`build_season_batches`, or return False if already applied.

        Reads only this batch and the stored totals, never an earlier season.
        """
        load_id = f"season={season}"
        if self.table.has_applied(load_id):
            return False
        increments = batch_df.select(
            "striker",
            "balls",
            "runs",
            F.col("season").isNotNull().cast("long").alias("seasons"),
            F.col("season").alias("last_season"),
        )
        totals = (
            self.table.read()
            .unionByName(increments)
            .groupBy("striker")
            .agg(
                *(total(name).alias(name) for name in ("balls", "runs", "seasons")),
                F.max("last_season").alias("last_season"),
            )
        )
        self.table.replace(totals, load_id)
        return True

    def catch_up(
        self, batches: Mapping[int | None, DataFrame], max_loads: int | None = None
    ) -> list[int | None]:
        """Apply up to ``max_loads`` pending batches in order and return the seasons added."""
        added_seasons = []
        for season, batch_df in batches.items():
            if len(added_seasons) == max_loads:
                break
            if self.add_season(season, batch_df):
                added_seasons.append(season)
        return added_seasons

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()
