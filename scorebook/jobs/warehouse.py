"""Warehouse layout and ingestion job.

Every feed is stored in three layers: ``transformed``, a Parquet directory; ``live``, a managed
table that every load overwrites; and ``external``, an external table that is created once and
then left unchanged for consumers outside the catalog.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.profiling import fingerprint
from scorebook.operators.rows import union_with_label
from scorebook.plans.transforms import transform_feed
from scorebook.schemas import FEEDS, table_name
from scorebook.session import run_concurrently
from scorebook.sinks import files
from scorebook.sinks.catalog import (
    ensure_database,
    ensure_external_table,
    ensure_managed_table,
    publish_external,
    overwrite_managed_table,
)
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.csv_files import read_csv_feeds
from scorebook.sources.tables import read_folder


@dataclass(frozen=True)
class Warehouse:
    """A warehouse defined by its root location, catalog database and table format."""

    location: str
    database: str = "cricket"
    provider: str = "parquet"

    def folder(self, layer: str, name: str) -> str:
        """Return the path of ``name`` in a layer."""
        return f"{self.location}/{layer}/{name}"

    def table(self, layer: str, feed: str) -> str:
        """Return the qualified table name of a feed in the ``live`` or ``external`` layer."""
        return f"{self.database}.{layer}_{table_name(feed)}"

    def prepare(self, spark: SparkSession) -> None:
        """Create the database if it does not exist."""
        ensure_database(spark, self.database, f"{self.location}/managed")

    def open(self, spark: SparkSession) -> None:
        """Register and refresh all published tables in the session without copying data."""
        if not files.exists(spark, self.location):
            raise FileNotFoundError(f"Nothing is published at {self.location}")
        self.prepare(spark)
        for feed in FEEDS:
            ensure_managed_table(spark, self.table("live", feed), self.provider)
            location = self.folder("external", table_name(feed))
            ensure_external_table(
                spark, self.table("external", feed), location, self.provider
            )
            for table in (self.table("live", feed), self.table("external", feed)):
                if spark.catalog.tableExists(table):
                    spark.catalog.refreshTable(table)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the published table ``name``, such as ``external_team``."""
        self.open(spark)
        return spark.table(f"{self.database}.{name}")

    def query(self, spark: SparkSession, statement: str) -> DataFrame:
        """Run SQL that refers to published tables by unqualified name, such as ``live_match``."""
        self.open(spark)
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(self.database)
        try:
            return spark.sql(statement)
        finally:
            spark.catalog.setCurrentDatabase(previous_database)

    def publish_live(self, feed: str, rows: DataFrame) -> DataFrame:
        """Overwrite the feed's managed table, accepting new columns, and return it."""
        return overwrite_managed_table(rows, self.table("live", feed), self.provider)

    def publish_external(
        self, feed: str, rows: DataFrame, replace: bool = False
    ) -> DataFrame:
        """Create the feed's external table if absent, or replace it on request, and return it."""
        table = self.table("external", feed)
        location = self.folder("external", table_name(feed))
        return publish_external(rows, table, location, replace, self.provider)


def load_feed(
    feed: str,
    rows: DataFrame,
    warehouse: Warehouse,
    as_of_year: int | None = None,
    replace_external: bool = False,
) -> dict[str, DataFrame]:
    """Transform a feed's typed rows and write them to all layers. Returns a DataFrame per layer.

    The CSV is parsed and transformed once, into ``transformed``; both tables are copied from there.
    """
    spark = rows.sparkSession
    warehouse.prepare(spark)
    transformed_df = overwrite_folder(
        transform_feed(feed, rows, as_of_year),
        warehouse.folder("transformed", table_name(feed)),
    )
    tables = run_concurrently(
        spark,
        {
            "live": lambda: warehouse.publish_live(feed, transformed_df),
            "external": lambda: warehouse.publish_external(
                feed, transformed_df, replace_external
            ),
        },
    )
    return {"transformed": transformed_df, **tables}


def _get_layer_sizes(layers: Mapping[str, DataFrame]) -> DataFrame:
    row_count = F.count("*").alias("row_count")
    sizes = {
        layer: df.select(row_count, F.lit(len(df.columns)).alias("column_count"))
        for layer, df in layers.items()
    }
    return union_with_label(sizes, "layer")


def load_feeds(
    feeds: Mapping[str, DataFrame],
    warehouse: Warehouse,
    as_of_year: int | None = None,
    replace_external: bool = False,
) -> DataFrame:
    """Load the feeds concurrently. Returns the row and column counts per feed and layer."""
    spark = next(iter(feeds.values())).sparkSession
    warehouse.prepare(spark)
    load_tasks = {
        feed: partial(load_feed, feed, df, warehouse, as_of_year, replace_external)
        for feed, df in feeds.items()
    }
    loaded = run_concurrently(spark, load_tasks)
    return union_with_label(
        {feed: _get_layer_sizes(layers) for feed, layers in loaded.items()}, "feed"
    )


def load_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse,
    header: bool = True,
    legacy_forms: bool = False,
    as_of_year: int | None = None,
    replace_external: bool = False,
) -> DataFrame:
    """Ingest the five CSV feeds in ``raw_dir`` into all three layers."""
    feeds = read_csv_feeds(spark, raw_dir, header, legacy_forms)
    return load_feeds(feeds, warehouse, as_of_year, replace_external)


def check_external_freshness(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Report in ``is_current`` whether each feed's external table matches the latest load.

    Loads do not update external tables by default, so these can silently go stale. The check
    compares the underlying files, which is what consumers outside the catalog read.
    """

    def compare_layers(name: str) -> DataFrame:
        reader = spark.read.format(warehouse.provider)
        layers = {
            "loaded": read_folder(spark, warehouse.folder("transformed", name)),
            "external": reader.load(warehouse.folder("external", name)),
        }
        fingerprints = union_with_label(
            {layer: fingerprint(df) for layer, df in layers.items()}, "layer"
        )
        row_counts = (
            F.sum(F.when(F.col("layer") == layer, F.col("row_count"))).alias(
                f"{layer}_rows"
            )
            for layer in layers
        )
        return fingerprints.agg(
            *row_counts, (F.min("checksum") == F.max("checksum")).alias("is_current")
        )

    return union_with_label(
        {feed: compare_layers(table_name(feed)) for feed in FEEDS}, "feed"
    )
