"""Writers for Parquet folders."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import tuned
from scorebook.sinks.files import list_names
from scorebook.sources.tables import read_folder

# Matches Spark output names: markers, checksums, data files and partition folders.
_SPARK_OUTPUT = re.compile(r"_|\.spark-staging|\..*\.crc$|part-|\w+=")

# Writer options for large or long-lived Parquet output.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    unexpected = [
        name for name in list_names(spark, path) if not _SPARK_OUTPUT.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which no job wrote; not overwriting it"
        )


def write_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` as Parquet in parallel, without repartitioning.

    Overwrite mode drops all existing partitions. It fails if the folder contains anything other
    than Spark output, to guard against data loss from a mistyped path.
    """
    if mode == "overwrite":
        _check_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.mode(mode).options(
        partitionOverwriteMode="static", **(options or {})
    )
    with tuned(rows.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def overwrite_folder(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> DataFrame:
    """Overwrite the folder with ``rows`` and return a DataFrame that reads the written data.

    ``files`` repartitions the write into that many tasks, for consumers that need a small table in
    a single file.
    """
    if files is not None:
        rows = rows.repartition(files)
    write_folder(rows, path, partition_by, "overwrite", COMPRESSION_OPTIONS)
    written_df = read_folder(rows.sparkSession, path, rows.schema)
    return written_df.select(*rows.columns) if partition_by else written_df
