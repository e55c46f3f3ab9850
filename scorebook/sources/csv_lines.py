"""Parse feeds from an export stored as one row per CSV line.

Lines are parsed independently, so one large file gets the same parallelism as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.functions.cells import (
    normalize_legacy_sql,
    split_cells,
    parse_cell_sql,
    strip_carriage_return,
)
from scorebook.operators.entries import get_latest_records
from scorebook.operators.joins import lookup_join
from scorebook.schemas import FEEDS, TEXT, build_schema
from scorebook.sources.tables import DataFolder
from scorebook.workspace import materialize

HEADER_LINE_NO = 1
# Quotes inside a quoted cell are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"escape": '"'}


def read_export(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    """Read the export's raw lines.

    Row groups mirror the source files, whose sizes are skewed, and parsing a line costs far more
    than shuffling it. Lines are therefore repartitioned evenly unless ``spread`` is false.
    """
    lines = DataFolder(spark, data_dir).table("csv_lines")
    return lines.repartition("line_id") if spread else lines


def text_schema(feed: str) -> StructType:
    """Return the feed's schema with every column as a string.

    Spark's built-in typed parsing accepts truncated dates such as ``2024-0``, and raises an
    exception for every malformed cell, which makes legacy files several times slower to read.
    """
    return build_schema(**dict.fromkeys(FEEDS[feed].names, TEXT))


def cast_to_feed_schema(
    df: DataFrame, feed: str, legacy_forms: bool, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to the feed's types, nulling malformed cells but keeping their rows."""
    schema = FEEDS[feed]
    if legacy_forms:
        normalized_sql = ", ".join(
            f"{normalize_legacy_sql(f.name, f.dataType)} AS {f.name}" for f in schema
        )
        df = df.selectExpr(*keep, f"inline(array(struct({normalized_sql})))")
    return df.selectExpr(
        *keep, *(f"{parse_cell_sql(f.name, f.dataType)} AS {f.name}" for f in schema)
    )


def line_content() -> Column:
    """Return ``line_text`` without its line ending."""
    return strip_carriage_return(F.col("line_text"))


def filter_header_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Return the header lines for the given feeds."""
    return lines.filter(
        F.col("feed").isin(*feeds) & (F.col("line_no") == HEADER_LINE_NO)
    )


def filter_data_lines(lines: DataFrame, *feeds: str) -> DataFrame:
    """Return the lines for the given feeds, excluding headers and blank lines."""
    is_blank = F.ltrim("line_text").isin("", "\r")
    is_header = F.col("line_no") == HEADER_LINE_NO
    return lines.filter(F.col("feed").isin(*feeds) & ~is_header & ~is_blank)


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns that downstream filters will not recompute."""
    return F.inline(F.array(struct_col))


def with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``, a variable-length array of each line's CSV values."""
    return lines.select(
        "*", _expand_struct_once(F.struct(split_cells(line_content()).alias("cells")))
    )


def read_strict(
    lines: DataFrame, feed: str, keep: Sequence[str] = (), legacy_forms: bool = False
) -> DataFrame:
    """Parse data lines into typed rows by position, accepting only standard formats by default.

    ``keep`` lists passthrough columns from ``lines``. Also supports streaming DataFrames.
    """
    parsed = F.from_csv(line_content(), text_schema(feed).simpleString(), CSV_OPTIONS)
    cells_df = filter_data_lines(lines, feed).select(*keep, _expand_struct_once(parsed))
    return cast_to_feed_schema(cells_df, feed, legacy_forms, keep)


def parse_cells_by_header(
    lines: DataFrame, feed: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse data lines into string columns mapped by header name, and add ``cell_count``.

    Columns missing from the header are null. Files without a header are mapped by position.
    Header layouts are materialized so Spark knows their size and can avoid shuffling the lines.
    """
    joined_df = lookup_join(
        filter_data_lines(lines, feed),
        materialize(_get_header_layouts(lines, feed)),
        "file_name",
    )
    ordered_cells = F.expr(
        "if(layout IS NULL, cells, transform(layout, place -> get(cells, place)))"
    )
    columns = (
        f"get(cells, {index}) AS {name}" for index, name in enumerate(FEEDS[feed].names)
    )
    return (
        with_cells(joined_df)
        .select(
            *keep, F.size("cells").alias("cell_count"), ordered_cells.alias("cells")
        )
        .selectExpr(*keep, "cell_count", *columns)
    )


def read_tolerant(lines: DataFrame, feed: str, keep: Sequence[str] = ()) -> DataFrame:
    """Parse typed rows using :func:`parse_cells_by_header`, also accepting legacy formats."""
    return cast_to_feed_schema(
        parse_cells_by_header(lines, feed, keep), feed, legacy_forms=True, keep=keep
    )


def _get_header_layouts(lines: DataFrame, feed: str) -> DataFrame:
    """Return column positions for each file whose earliest header differs from the schema.

    Positions are zero-based, with -1 for a missing column.
    """
    names = FEEDS[feed].names
    headers = filter_header_lines(lines, feed).withColumns(
        {
            "names": split_cells(F.lower(line_content())),
            "earliness": F.bitwise_not("line_id"),
        }
    )
    first_headers = get_latest_records(headers, ["file_name"], ["earliness"], ["names"])
    expected = F.split(F.lit(",".join(names)), ",")
    positions = F.transform(
        expected, lambda name: F.array_position("names", name).cast("int") - 1
    )
    mismatched_headers = first_headers.filter(
        F.slice("names", 1, len(names)) != expected
    )
    return mismatched_headers.select("file_name", positions.alias("layout"))
