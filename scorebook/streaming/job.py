"""Base classes for streaming jobs, handling storage location, checkpointing and triggers."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from scorebook.session import tuned
from scorebook.sinks.versioned import MAX_SEGMENTS, VersionedTable
from scorebook.workspace import delete_checkpoints, materialize

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@contextmanager
def _configure_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily use one state store partition per core, unless shuffle partitions are set."""
    is_unset = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables under ``location``.

    ``source`` is the name of the job's input table.
    """

    source = "ball_feed"

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and return the writer for its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if omitted."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = self.writer(stream).option(
            "checkpointLocation", f"{self.location}/checkpoint"
        )
        with tuned(self.spark), _configure_state_partitions(self.spark):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        with tuned(self.spark):
            self.start(stream).awaitTermination()
        return self.read()


class IncrementalStreamJob(StreamJob):
    """A job whose per-batch cost depends on the batch size rather than the accumulated history.

    State is kept in Spark's keyed state store with no watermark, so late data is never dropped.
    Each batch's changes are appended to ``result``, which merges them on read and compacts them
    once there are more than ``most_pieces`` segments. The table records the last applied batch
    ID, so replaying a batch after a restart is idempotent.
    """

    output_mode = "append"
    most_pieces = MAX_SEGMENTS

    def __init__(self, spark: SparkSession, location: str, schema: StructType) -> None:
        super().__init__(spark, location)
        self.result = VersionedTable(
            spark, f"{location}/result", schema, resolve=self.resolve
        )

    @abstractmethod
    def news(self, stream: DataFrame) -> DataFrame:
        """Apply the stateful transformation that emits each batch's new or updated rows."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Convert one batch of :meth:`news` output into the rows to append to the result."""
        return batch_df

    def resolve(self, changes: DataFrame) -> DataFrame:
        """Merge the changes from multiple batches into the current result rows."""
        return changes

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.news(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
        )

    def read(self) -> DataFrame:
        return self.result.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a batch is fully consumed, so materialize replays too.
        materialized_df = materialize(batch_df)
        if not self.result.has_applied(batch_id):
            self.result.append(self.changes(materialized_df, batch_id), batch_id)
        delete_checkpoints(materialized_df)
        self.result.compact(self.most_pieces)
