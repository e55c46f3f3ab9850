"""Read and write feeds as CSV files.

Files are loaded into the same ``CSV_LINES`` schema as raw exports, so both share the same parsing
and validation logic. Large files are split across tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators.joins import lookup_join
from scorebook.operators.rows import union_with_label
from scorebook.operators.totals import cumulative_window
from scorebook.schemas import CSV_LINES, FEEDS, table_name
from scorebook.session import tuned
from scorebook.sinks import files
from scorebook.sinks.folders import COMPRESSION_OPTIONS
from scorebook.sources.csv_lines import HEADER_LINE_NO, filter_data_lines, read_strict
from scorebook.workspace import materialize

# Gzip files are not splittable and are read by a single task, so keep output files small.
LINES_PER_FILE = 20_000


def feed_path(raw_dir: str, feed: str) -> str:
    """Return a feed's path under ``raw_dir``, such as ``ball_by_ball.csv`` or ``match.csv``."""
    return f"{raw_dir}/{table_name(feed)}.csv"


def _feed_paths(spark: SparkSession, raw_dir: str) -> dict[str, str]:
    """Map feeds to their paths. Spark output uses ``feed=NAME`` folders and omits empty feeds."""
    names = files.list_names(spark, raw_dir)
    if "_SUCCESS" in names:
        return {
            feed: f"{raw_dir}/feed={feed}" for feed in FEEDS if f"feed={feed}" in names
        }
    return {feed: feed_path(raw_dir, feed) for feed in FEEDS}


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with their file name, relative to ``path``, and block start offset."""
    depth = len(files.qualify_path(spark, path).split("/"))
    path_parts = F.split("_metadata.file_path", "/")
    subdirs = F.slice(
        path_parts, depth + 1, F.greatest(F.size(path_parts) - depth - 1, F.lit(0))
    )
    encoded_path = F.concat_ws("/", subdirs, F.element_at(path_parts, -1))
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line_text"),
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` and ``line_id`` using cumulative line counts per file block."""
    block_key = ["feed", "file_name", "block"]
    indexed_df = materialize(
        lines.withColumn("serial", F.monotonically_increasing_id()), COMPRESSION_OPTIONS
    )
    counts_df = indexed_df.groupBy(*block_key).agg(
        F.max("serial").alias("last"), F.count("*").alias("lines")
    )
    offsets_df = counts_df.select(
        *block_key,
        (
            F.sum("lines").over(cumulative_window(block_key[:2], block_key[2:]))
            - F.col("last")
        ).alias("in_file"),
        (
            F.sum("lines").over(cumulative_window(block_key[:1], block_key[1:]))
            - F.col("last")
        ).alias("in_feed"),
    )
    feed_number = F.array_position(F.lit(list(FEEDS)), F.col("feed"))
    line_numbers = {
        "line_no": (F.col("serial") + F.col("in_file")).cast("int"),
        "line_id": (F.col("serial") + F.col("in_feed")) * len(FEEDS) + feed_number,
    }
    return lookup_join(indexed_df, materialize(offsets_df), block_key).withColumns(
        line_numbers
    )


def _read_lines(
    spark: SparkSession, paths: Mapping[str, str], header: bool
) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], CSV_LINES).limit(0)
    lines = union_with_label(
        {feed: _read_text_lines(spark, path) for feed, path in paths.items()}, "feed"
    )
    placeholders = {
        "line_no": F.lit(HEADER_LINE_NO + 1),
        "line_id": F.lit(0).cast("long"),
    }
    return (
        _add_line_numbers(lines) if header else lines.withColumns(placeholders)
    ).select(*CSV_LINES.names)


def read_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the files in ``raw_dir`` as one row per line, including blank lines.

    Within a feed, ``line_id`` is ordered by file name and then by ``line_no``.
    """
    return _read_lines(spark, _feed_paths(spark, raw_dir), header=True)


def read_csv(
    spark: SparkSession,
    path: str,
    feed: str,
    header: bool = True,
    legacy_forms: bool = False,
) -> DataFrame:
    """Read a CSV file or folder using the feed's schema.

    Cells are mapped by position regardless of the header, and extra cells are dropped. A missing,
    empty or malformed cell becomes null without affecting the rest of the row. ``legacy_forms``
    also accepts ``1``/``0`` booleans, month-first dates and the string ``NULL``.
    """
    return read_strict(
        _read_lines(spark, {feed: path}, header), feed, legacy_forms=legacy_forms
    )


def read_csv_feeds(
    spark: SparkSession, raw_dir: str, header: bool = True, legacy_forms: bool = False
) -> dict[str, DataFrame]:
    """Read all five feeds in ``raw_dir`` as in :func:`read_csv`, keyed by feed name."""
    lines = _read_lines(spark, _feed_paths(spark, raw_dir), header)
    return {feed: read_strict(lines, feed, legacy_forms=legacy_forms) for feed in FEEDS}


def unpack_export(lines: DataFrame, raw_dir: str) -> None:
    """Write the export to a new ``raw_dir`` as headerless gzip CSV files, in a single pass."""
    data_lines = filter_data_lines(lines, *FEEDS).select("feed", "line_text")
    writer = data_lines.write.partitionBy("feed").option(
        "maxRecordsPerFile", LINES_PER_FILE
    )
    with tuned(lines.sparkSession):
        writer.text(raw_dir, compression="gzip")
