"""Validation of raw CSV exports, before parsing turns malformed values into nulls."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from scorebook.functions.cells import (
    classify_cell_sql,
    build_valid_line_pattern,
    split_cells,
)
from scorebook.functions.numbers import or_zero
from scorebook.schemas import FEEDS, TEXT
from scorebook.sinks.folders import overwrite_folder
from scorebook.sources.csv_lines import (
    filter_data_lines,
    filter_header_lines,
    line_content,
    with_cells,
)

LINE_COLUMNS = ["line_id", "feed", "file_name", "line_no", "line_text"]

# Distinct data types across all feeds. Text comes first because it needs no validation.
_DATA_TYPES = list(
    dict.fromkeys([TEXT, *(f.dataType for schema in FEEDS.values() for f in schema)])
)


def _feed_column_array(to_literal: Callable[[StructField], str]) -> Column:
    """Build an array with one SQL literal for each column of the line's feed."""
    cases = (
        f"WHEN '{feed}' THEN array({', '.join(map(to_literal, FEEDS[feed]))})"
        for feed in FEEDS
    )
    return F.expr(f"CASE feed {' '.join(cases)} END")


def _column_names() -> Column:
    return _feed_column_array(lambda field: f"'{field.name}'")


def _column_type_indexes() -> Column:
    return _feed_column_array(lambda field: str(_DATA_TYPES.index(field.dataType)))


def _cell_status_sql(cell: str, type_index: str) -> str:
    """Build SQL that classifies a cell of any type, so all feeds are checked in a single scan."""
    checks = (
        f"WHEN {type_index} = {i} THEN {classify_cell_sql(cell, dtype)}"
        for i, dtype in enumerate(_DATA_TYPES)
        if i
    )
    return f"CASE WHEN {cell} = '' THEN 'empty' {' '.join(checks)} ELSE 'read' END"


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header against its feed schema, since a positional load would not.

    ``status`` is ``ok``, ``wider`` (extra trailing columns), ``reordered`` or ``different``.
    ``first_mismatch`` is the 1-based position of the first expected column that does not match.
    """
    actual = F.col("names")
    expected = F.col("expected")
    name_matches = F.transform(
        expected, lambda name, index: name.eqNullSafe(F.get(actual, index))
    )
    first_mismatch = F.nullif(F.array_position(name_matches, False), F.lit(0)).cast(
        "int"
    )
    status = (
        F.when(actual == expected, "ok")
        .when(F.col("first_mismatch").isNull(), "wider")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    return (
        filter_header_lines(lines, *FEEDS)
        .withColumns(
            {
                "names": F.split(F.lower(line_content()), ","),
                "expected": _column_names(),
            }
        )
        .withColumn("first_mismatch", first_mismatch)
        .select(
            "line_id",
            "feed",
            "file_name",
            F.size(actual).alias("header_cells"),
            "first_mismatch",
            status.alias("status"),
        )
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its rejection ``reason`` and first ``bad_column``, null if valid.

    The reason is ``short`` (too few cells) or ``bad_cell`` (neither a standard nor a legacy format).
    A whole-line regex accepts nearly all lines, and only the rest are split into cells.
    """
    is_valid = F.coalesce(
        *(
            F.when(
                F.col("feed") == feed,
                F.col("line_text").rlike(build_valid_line_pattern(schema)),
            )
            for feed, schema in FEEDS.items()
        )
    )
    cells_to_check = F.when(~is_valid, split_cells(line_content()))
    malformed_sql = f"zip_with(cells, kinds, (cell, kind) -> ({_cell_status_sql('cell', 'kind')}) = 'junk')"
    is_short = F.array_size("cells") < F.size("kinds")
    error_index = F.when(is_short, F.size("cells")).otherwise(
        F.array_position(F.expr(malformed_sql), True) - 1
    )
    validated = (
        filter_data_lines(lines, *FEEDS)
        .withColumns({"cells": cells_to_check, "kinds": _column_type_indexes()})
        .select(
            *LINE_COLUMNS,
            is_short.alias("is_short"),
            error_index.cast("int").alias("fault"),
        )
    )
    reason = F.when(F.col("is_short"), "short").when(F.col("fault") >= 0, "bad_cell")
    return validated.select(
        *LINE_COLUMNS,
        reason.alias("reason"),
        F.get(_column_names(), "fault").alias("bad_column"),
    )


def quarantine_lines(lines: DataFrame, output_path: str) -> DataFrame:
    """Write data lines partitioned by ``verdict`` (``accepted`` or ``quarantined``) and feed.

    A single write puts each line in exactly one partition. Returns the quarantined lines.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated = validate_lines(lines).withColumn("verdict", verdict)
    stored = overwrite_folder(validated, output_path, partition_by=["verdict", "feed"])
    return stored.filter(F.col("verdict") == "quarantined").drop("verdict")


def cell_loss_profile(lines: DataFrame) -> DataFrame:
    """Count empty cells and cells that a strict load parses as null, per feed and column.

    ``legacy_cells`` is the subset of ``lost_cells`` that a tolerant load can parse.
    """
    cell_status = F.col("fate")
    counts = (
        with_cells(filter_data_lines(lines, *FEEDS))
        .select(
            "feed", "cells", F.posexplode(_column_type_indexes()).alias("place", "kind")
        )
        .selectExpr("feed", "place", "kind", "coalesce(get(cells, place), '') AS cell")
        .selectExpr("feed", "place", f"{_cell_status_sql('cell', 'kind')} AS fate")
        .groupBy("feed", "place")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(cell_status == "empty").alias("empty_cells"),
            F.count_if(cell_status.isin("legacy", "junk")).alias("lost_cells"),
            F.count_if(cell_status == "legacy").alias("legacy_cells"),
        )
    )
    feed_columns = (
        lines.sparkSession.range(1)
        .select(F.explode(F.lit(list(FEEDS))).alias("feed"))
        .select("feed", F.posexplode(_column_names()).alias("place", "column_name"))
    )
    return feed_columns.join(counts, ["feed", "place"], "left").select(
        "feed",
        "column_name",
        *(or_zero(name).alias(name) for name in counts.columns[2:]),
    )
