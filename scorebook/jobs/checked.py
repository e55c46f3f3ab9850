"""Validated CSV load: check each file's header and load its data by column name.

Writes ``headers`` under the output location, plus ``tables/FEED`` and ``quarantine/FEED`` for each
feed. Every run overwrites these outputs, so the load is idempotent.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.cells import LEGACY_NULL, split_cells
from scorebook.operators.entries import count_by
from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import union_with_label
from scorebook.quality.exports import check_headers
from scorebook.schemas import FEEDS, TEXT
from scorebook.session import run_concurrently
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.csv_files import read_lines
from scorebook.sources.csv_lines import (
    parse_cells_by_header,
    filter_header_lines,
    line_content,
    cast_to_feed_schema,
)
from scorebook.workspace import delete_checkpoints, materialize

LINEAGE_COLUMNS = ["file_name", "line_no"]


@dataclass(frozen=True)
class ValidatedLoad:
    """The outputs of a validated load.

    ``headers`` holds the header check results per file. Each of the ``tables`` has the
    ``LINEAGE_COLUMNS`` followed by its feed's columns. ``quarantine`` has the ``feed``, the lineage
    columns, the raw ``line_text``, the rejection ``reason`` and the first ``bad_column``.
    """

    headers: DataFrame
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def validate_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Parse data lines into typed rows, setting ``reason`` and ``line_text`` on rejected ones.

    The reason is ``short`` if a line has fewer cells than its header, or ``bad_cell`` if a
    non-empty cell in a non-string column matches no standard or legacy format. Extra cells are
    allowed.
    """
    typed_cols = [field.name for field in FEEDS[feed] if field.dataType != TEXT]
    has_value_sql = ", ".join(
        f"{name} NOT IN ('', '{LEGACY_NULL}')" for name in typed_cols
    )
    cast_failure_cases = (
        f"WHEN filled[{i}] AND {col} IS NULL THEN '{col}'"
        for i, col in enumerate(typed_cols)
    )
    cells = parse_cells_by_header(lines, feed, [*LINEAGE_COLUMNS, "line_text"])
    typed_df = cast_to_feed_schema(
        cells.withColumn("filled", F.expr(f"array({has_value_sql})")),
        feed,
        legacy_forms=True,
        keep=[*LINEAGE_COLUMNS, "line_text", "cell_count", "filled"],
    ).withColumn("bad_column", F.expr(f"CASE {' '.join(cast_failure_cases)} END"))

    width = F.size(split_cells(line_content())).alias("width")
    header_widths = materialize(
        filter_header_lines(lines, feed).select("file_name", width)
    )
    is_short = F.col("cell_count") < F.col("width")
    reason = F.when(is_short, "short").when(F.col("bad_column").isNotNull(), "bad_cell")
    return (
        lookup_join(typed_df, header_widths, "file_name")
        .withColumn("reason", reason)
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .drop("cell_count", "filled", "width")
    )


def _load_feed(
    lines: DataFrame, feed: str, location: str
) -> tuple[DataFrame, DataFrame]:
    validated = materialize(validate_lines(lines, feed))
    is_valid = F.col("reason").isNull()
    valid_df = validated.filter(is_valid).select(*LINEAGE_COLUMNS, *FEEDS[feed].names)
    invalid_df = validated.filter(~is_valid).select(
        *LINEAGE_COLUMNS, "line_text", "reason", "bad_column"
    )
    table = overwrite_folder(valid_df, f"{location}/tables/{feed}")
    quarantine = overwrite_folder(invalid_df, f"{location}/quarantine/{feed}")
    delete_checkpoints(validated)
    return table, quarantine


def validate_and_load(
    spark: SparkSession, raw_dir: str, location: str
) -> ValidatedLoad:
    """Validate and load the CSV files in ``raw_dir``, and return the written outputs."""
    lines = read_lines(spark, raw_dir)
    headers = overwrite_folder(check_headers(lines), f"{location}/headers")
    tasks = {feed: partial(_load_feed, lines, feed, location) for feed in FEEDS}
    tables, quarantined = zip(*run_concurrently(spark, tasks).values())
    return ValidatedLoad(
        headers,
        dict(zip(FEEDS, tables)),
        union_with_label(dict(zip(FEEDS, quarantined)), "feed"),
    )


def summarize_load(load: ValidatedLoad) -> DataFrame:
    """Return each file's header ``status`` and its loaded and quarantined line counts."""
    keys = ["feed", "file_name"]
    loaded = union_with_label(
        {feed: df.select("file_name") for feed, df in load.tables.items()}, "feed"
    )
    summary = load.headers.select(*keys, "status")
    for count_col, lines in (("loaded", loaded), ("quarantined", load.quarantine)):
        summary = summary.join(count_by(lines, keys, count_col), keys, "left")
    return summary.fillna(0).orderBy(*keys)
