"""Data quality checks as named queries, each taking a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.transforms import filter_legal_deliveries
from scorebook.quality import (
    changes,
    deliveries,
    exports,
    identities,
    repairs,
    results,
    scorers,
    tables,
)
from scorebook.schemas import DELIVERY_KEY, FEEDS
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.csv_lines import read_export, read_tolerant
from scorebook.sources.tables import DataFolder, read_folder
from scorebook.workspace import new_temp_path


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against its feed schema."""
    return exports.check_headers(DataFolder(spark, data_dir).table("csv_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition CSV lines into accepted and quarantined, and return the quarantined lines."""
    output_path = new_temp_path(spark, "checked-lines")
    return exports.quarantine_lines(read_export(spark, data_dir), output_path).drop(
        "line_text"
    )


def csv_cell_loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CSV values per column that a strict load silently parses as null."""
    return exports.cell_loss_profile(read_export(spark, data_dir))


def table_schema_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored schema and per-column missing values of the five tables."""
    data = DataFolder(spark, data_dir)
    return tables.schema_null_profile(
        {name: read_folder(spark, data.path(name)) for name in FEEDS}
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each report join drops or duplicates."""
    return tables.key_integrity_audit(DataFolder(spark, data_dir).feeds())


def surrogate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that player ids on deliveries are consistent with their surrogate keys."""
    data = DataFolder(spark, data_dir)
    return tables.surrogate_key_audit(data.balls, data.players)


def duplicate_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of probable duplicate player ids."""
    return identities.duplicate_player_candidates(DataFolder(spark, data_dir).players)


def player_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every player id to a canonical person id shared with its probable duplicates."""
    return identities.player_identities(DataFolder(spark, data_dir).players)


def delivery_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries that violate a scoring rule, and return the violations."""
    balls = DataFolder(spark, data_dir).balls
    return deliveries.quarantine_violations(balls, new_temp_path(spark, "violations"))


def irregular_overs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overs with duplicate or missing balls, or the wrong number of legal deliveries."""
    return deliveries.irregular_overs(DataFolder(spark, data_dir).balls)


def result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded winner and margin with the result derived from deliveries."""
    data = DataFolder(spark, data_dir)
    return results.result_reconciliation(data.balls, data.matches)


def tie_break_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each recorded tie-break winner with the winner derived from deliveries."""
    data = DataFolder(spark, data_dir)
    return results.tie_break_reconciliation(data.balls, data.matches)


def deduplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated delivery history, and report where duplicates conflicted."""
    balls = DataFolder(spark, data_dir).balls
    deduplicated = deliveries.deduplicate_deliveries(
        balls, new_temp_path(spark, "deduplicated")
    )
    return deduplicated.select(
        *DELIVERY_KEY, "runs_scored", "extra_runs", "copies", "versions"
    )


def repaired_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, backfilling team names, flags and dates missing from legacy exports."""
    data = DataFolder(spark, data_dir)
    repaired = repairs.repair_deliveries(data.balls, data.matches, data.teams)
    return overwrite_folder(repaired, new_temp_path(spark, "repaired"))


def report_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs per batter that the standard season report drops or double-counts."""
    data = DataFolder(spark, data_dir)
    return tables.report_distortion(
        filter_legal_deliveries(data.balls), data.matches, data.sheets, data.players
    )


def register_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values that changed between versions of a match, player, team sheet or team record."""
    return changes.register_revisions(DataFolder(spark, data_dir).feeds())


def export_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the export would change each match in the delivery history."""
    incoming = read_tolerant(read_export(spark, data_dir), "ball_by_ball")
    return changes.export_change_preview(DataFolder(spark, data_dir).balls, incoming)


def team_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches whose team sheets are incomplete or omit someone who played."""
    data = DataFolder(spark, data_dir)
    return scorers.team_sheet_audit(data.sheets, data.balls)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicates, corrections and delays in each match's live feed."""
    return scorers.feed_health(DataFolder(spark, data_dir).table("ball_feed"))
