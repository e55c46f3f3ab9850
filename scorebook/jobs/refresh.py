"""Refresh job: merge a new export into the five history tables and rebuild the reports.

The history tables are stored under ``history`` in the warehouse, uncleaned and with all columns.
Each tracks the exports already applied, so the job is idempotent: a rerun, including one after an
interruption, only completes the remaining work.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.jobs.merges import KeyedHistory
from scorebook.jobs.reporting import publish_and_report
from scorebook.jobs.warehouse import Warehouse
from scorebook.operators.entries import get_latest_records
from scorebook.operators.rows import union_with_label, filter_not_null
from scorebook.schemas import FEEDS, table_name
from scorebook.session import run_concurrently
from scorebook.sinks.folders import COMPRESSION_OPTIONS, overwrite_folder
from scorebook.sources.csv_files import read_lines
from scorebook.sources.csv_lines import read_tolerant
from scorebook.workspace import delete_checkpoints, materialize

MERGE_KEYS = {
    **dict.fromkeys(FEEDS, "match_id"),
    "player": "player_id",
    "team": "team_id",
}

# Dimension feeds, where one row replaces all records for a key, mapped to the surrogate key that
# orders those records.
DIMENSION_SURROGATE_KEYS = {
    "match_info": "match_sk",
    "player": "player_sk",
    "team": "team_sk",
}


def get_feed_history(
    spark: SparkSession, warehouse: Warehouse, feed: str
) -> KeyedHistory:
    """Return the feed's history table."""
    location = warehouse.folder("history", table_name(feed))
    return KeyedHistory(spark, location, FEEDS[feed], MERGE_KEYS[feed])


def initialize_histories(tables: Mapping[str, DataFrame], warehouse: Warehouse) -> None:
    """Seed each history table from its typed source table, unless it already exists."""
    spark = tables["team"].sparkSession
    seed_tasks = {
        feed: partial(get_feed_history(spark, warehouse, feed).seed, tables[feed])
        for feed in FEEDS
    }
    run_concurrently(spark, seed_tasks)


def _build_dimension_updates(
    incoming_df: DataFrame, history: KeyedHistory, feed: str
) -> DataFrame:
    """Return the latest incoming record per key, filling nulls from the latest stored record."""
    key = history.key
    value_columns = [name for name in FEEDS[feed].names if name != key]
    new_df = get_latest_records(incoming_df, [key], ["line_id"], value_columns)
    old_df = get_latest_records(
        history.replaced_by(incoming_df),
        [key],
        [DIMENSION_SURROGATE_KEYS[feed]],
        value_columns,
    )
    merged_columns = (
        F.coalesce(f"new.{name}", f"old.{name}").alias(name) for name in value_columns
    )
    return (
        new_df.alias("new")
        .join(old_df.alias("old"), key, "left")
        .select(key, *merged_columns)
    )


def _merge_feed(
    lines: DataFrame, warehouse: Warehouse, feed: str, load: str
) -> DataFrame:
    history = get_feed_history(lines.sparkSession, warehouse, feed)
    if not history.table.has_applied(load):
        parsed_df = read_tolerant(lines, feed, keep=["line_id", "file_name", "line_no"])
        incoming_df = materialize(parsed_df, COMPRESSION_OPTIONS)
        null_key_df = incoming_df.filter(F.col(history.key).isNull())
        overwrite_folder(
            null_key_df, warehouse.folder("set_aside", f"{load}/{table_name(feed)}")
        )
        updates_df = filter_not_null(incoming_df, history.key)
        if feed in DIMENSION_SURROGATE_KEYS:
            updates_df = _build_dimension_updates(updates_df, history, feed)
        history.replace_keys(updates_df, load)
        delete_checkpoints(incoming_df)
    return history.read()


def _compute_control_totals(df: DataFrame) -> DataFrame:
    non_null_count_sql = " + ".join(f"count({name})" for name in df.columns)
    return df.selectExpr(
        "count(*) AS row_count", f"{non_null_count_sql} AS control_total"
    )


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse: Warehouse,
    load: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Merge the CSV export in ``raw_dir`` under the load ID ``load`` and rebuild the reports.

    Columns are mapped by header name. Incoming deliveries or team sheet rows replace all stored
    ones for their match; a match, player or team is replaced by its last line in file name order.
    Rows with a null key are quarantined under ``set_aside/LOAD``. Returns the ``row_count`` and
    ``control_total`` of each stored ``item``; a history's control total is its non-null cell count.
    """
    lines = read_lines(spark, raw_dir)
    merge_tasks = {
        feed: partial(_merge_feed, lines, warehouse, feed, load) for feed in FEEDS
    }
    merged = run_concurrently(spark, merge_tasks)
    report_totals = publish_and_report(spark, merged, warehouse, as_of_year)
    history_totals = union_with_label(
        {feed: _compute_control_totals(df) for feed, df in merged.items()}, "item"
    )
    return history_totals.union(report_totals)
