"""Partitioned Parquet tables with atomic merges, for clusters without a table format.

Overwriting partitions in place is not atomic, so an interrupted write loses rows. Instead, each
load writes to a new folder, then commits a small manifest of active folders and applied loads.
A run that fails before the commit leaves the table unchanged. Only one writer may run at a time.

Tables are merge-on-read: changes are appended, so write cost depends on the size of a load rather
than how many partitions it touches. Compaction merges the changes later.
"""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorebook.session import TUNING_DEFAULTS
from scorebook.sinks import files
from scorebook.sinks.folders import COMPRESSION_OPTIONS, write_folder

# A load is identified by a name or by a streaming micro-batch ID.
LoadId = str | int

ROWS_PER_BLOCK = 20_000_000
MAX_BLOCKS = 16_384
# Up to this many partitions, writing one file per task and partition is cheaper than a shuffle.
PARTITION_COUNT_THRESHOLD = 16
# Above that threshold, skipping the shuffle is still cheaper if files average this many rows.
ROWS_PER_FILE = 100_000
MAX_SEGMENTS = 24
# Retain superseded folders for this many versions so in-flight readers can finish.
KEPT_VERSIONS = 100
_PARTITION = "part"


def id_partition_sql(id_column: str, blocks: int = 1024, range_size: int = 1024) -> str:
    """Return SQL mapping each range of ``range_size`` IDs to one of ``blocks`` partitions.

    IDs are assigned sequentially, so a load of recent matches touches few partitions.
    """
    return f"pmod({id_column} DIV {range_size}, {blocks})"


def _needs_repartition(rows: DataFrame, partition_col: Column) -> bool:
    """Return whether writing ``rows`` as is would create small files or open too many per task."""
    file_rows = rows.groupBy(
        F.spark_partition_id().alias("task"), partition_col
    ).count()
    task_stats = file_rows.groupBy("task").agg(
        F.count("*").alias("files"), F.sum("count").alias("rows")
    )
    max_open_files = int(TUNING_DEFAULTS["spark.sql.maxConcurrentOutputFileWriters"])
    has_small_files = F.sum("rows") < F.sum("files") * ROWS_PER_FILE
    return bool(
        task_stats.agg(has_small_files | (F.max("files") > max_open_files)).first()[0]
    )


class _Segment(NamedTuple):
    partition: int
    folder: str
    load: LoadId | None
    compactions: int = 0


@dataclass
class _Version:
    partition_by: str
    number: int = 0
    named_loads: list[str] = field(default_factory=list)
    last_batch: int = -1
    pieces: list[_Segment] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.pieces = [_Segment(*seg) for seg in self.pieces]

    def partition(self) -> Column:
        return F.expr(f"coalesce({self.partition_by}, -1)")


class VersionedTable:
    """A versioned, merge-on-read Parquet table stored at ``location``.

    ``partition_by`` is a SQL expression that maps each row to a low-cardinality integer. It only
    applies to new tables; an existing table keeps its original partitioning.

    ``resolve`` merges stored rows and appended changes into the current rows. It must not move rows
    between partitions, and must give the same result even if some rows were already resolved.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str = "0",
        resolve: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        self.spark = spark
        self.location = location
        self.schema = schema
        self._partition_by = partition_by
        self._resolve = resolve
        # Maps each folder written by this instance to the last version that referenced it.
        self._own_folders: dict[str, int] = {}

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._current().number

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def has_applied(self, load: LoadId) -> bool:
        """Return whether ``load`` was committed, using the last batch ID as a high-water mark."""
        version = self._current()
        return (
            load <= version.last_batch
            if isinstance(load, int)
            else load in version.named_loads
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the partitions that ``rows`` map to."""
        partitions_df = rows.select(self._current().partition()).distinct()
        return {partition for (partition,) in partitions_df.collect()}

    def partitions_written_by(self, load: LoadId) -> set[int]:
        """Return the partitions with active segments written by ``load``."""
        return {seg.partition for seg in self._current().pieces if seg.load == load}

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``."""
        segments = self._current().pieces
        return self._read(
            [s for s in segments if partitions is None or s.partition in partitions]
        )

    def seed(self, rows: DataFrame, id_column: str, size: int) -> None:
        """Write a new table's initial load, choosing the ID partition count for ``size`` rows."""
        if not self.exists():
            blocks = min(
                max(math.ceil(size / ROWS_PER_BLOCK), PARTITION_COUNT_THRESHOLD),
                MAX_BLOCKS,
            )
            version = _Version(id_partition_sql(id_column, blocks))
            rebalance = blocks > PARTITION_COUNT_THRESHOLD and _needs_repartition(
                rows, version.partition()
            )
            self._write(version, rows, None, rebalance)

    def append(self, rows: DataFrame, load: LoadId) -> None:
        """Append ``rows`` in a new commit."""
        self._write(self._current(), rows, load, gather=True)

    def replace(
        self, rows: DataFrame, load: LoadId, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``."""
        version = self._current()
        if partitions is None:
            partitions = {seg.partition for seg in version.pieces}
        version.pieces = [
            seg for seg in version.pieces if seg.partition not in partitions
        ]
        self._write(
            version, rows, load, gather=len(partitions) > PARTITION_COUNT_THRESHOLD
        )

    def compact(self, most_pieces: int = MAX_SEGMENTS) -> None:
        """Merge a partition's segments when more than ``most_pieces`` share a compaction level.

        Tiered compaction merges small segments often and large ones rarely, so write amplification
        and segment count grow only logarithmically with the number of loads.
        """
        version = self._current()
        tiers = Counter((seg.compactions, seg.partition) for seg in version.pieces)
        if full_tiers := {
            tier for tier, count in tiers.items() if count > max(most_pieces, 1)
        }:
            level, _ = min(full_tiers)
            to_compact = {
                seg
                for seg in version.pieces
                if seg.compactions == level and (level, seg.partition) in full_tiers
            }
            version.pieces = [seg for seg in version.pieces if seg not in to_compact]
            self._write(
                version,
                self._read(to_compact),
                None,
                gather=True,
                compactions=level + 1,
            )
            self.compact(most_pieces)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete while no job uses the table."""
        data_dir = f"{self.location}/data"
        active = {seg.folder for seg in self._current().pieces}
        return [
            f"{data_dir}/{name}"
            for name in sorted(set(files.list_names(self.spark, data_dir)) - active)
        ]

    def _current(self) -> _Version:
        default_manifest = {"partition_by": self._partition_by}
        commits_dir = f"{self.location}/commits"
        return _Version(
            **files.read_latest_version(self.spark, commits_dir, default_manifest)
        )

    def _read(self, segments: Collection[_Segment]) -> DataFrame:
        paths = [
            f"{self.location}/data/{s.folder}/{_PARTITION}={s.partition}"
            for s in segments
        ]
        if not paths:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in self.schema
            )
            return self.spark.range(0).select(*nulls).limit(0)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return self._resolve(reader.parquet(*paths)).select(*self.schema.names)

    def _write(
        self,
        version: _Version,
        rows: DataFrame,
        load: LoadId | None,
        gather: bool,
        compactions: int = 0,
    ) -> None:
        """Write ``rows`` as new segments, add them to ``version`` and commit it.

        Each task writes one file per table partition in its input. To avoid many small files,
        ``gather`` first rebalances the rows by partition, splitting large partitions across tasks.
        """
        version.number += 1
        folder = f"{version.number:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.location}/data/{folder}"
        casts = (
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        )
        rows = rows.selectExpr(*casts).withColumn(_PARTITION, version.partition())
        if gather:
            rows = rows.hint("rebalance", _PARTITION)
        write_folder(rows, path, [_PARTITION], options=COMPRESSION_OPTIONS)

        entries = (name.partition("=") for name in files.list_names(self.spark, path))
        partitions = sorted(
            int(value) for key, _, value in entries if key == _PARTITION
        )
        version.pieces += [
            _Segment(partition, folder, load, compactions) for partition in partitions
        ]
        if isinstance(load, int):
            version.last_batch = load
        elif load is not None:
            version.named_loads.append(load)
        commits_dir = f"{self.location}/commits"
        files.create_version(self.spark, commits_dir, asdict(version), version.number)
        self._own_folders[folder] = version.number
        self._remove_superseded(version)

    def _remove_superseded(self, version: _Version) -> None:
        """Delete folders written by this instance that no retained version references."""
        active = {seg.folder for seg in version.pieces}
        for folder, last_used in list(self._own_folders.items()):
            if folder in active:
                self._own_folders[folder] = version.number
            elif version.number - last_used > KEPT_VERSIONS:
                files.delete_owned_folder(self.spark, f"{self.location}/data/{folder}")
                del self._own_folders[folder]
