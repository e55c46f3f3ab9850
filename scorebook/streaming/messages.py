"""Deduplication and filtering helpers for messages on the scorers' feed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_within_arrow_batches(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by ``event_id`` within each Arrow batch, without a shuffle or state.

    Spark's streaming deduplication has no map-side combine, so a frequently resent message would
    otherwise cause skew by sending all its duplicates to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["event_id"], return_index=True)
            yield batch.take(first_indices)

    return messages.mapInArrow(deduplicate_batches, messages.schema)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream by ``event_id``, however late duplicates are. State holds only IDs."""
    return deduplicate_within_arrow_batches(messages).dropDuplicates(["event_id"])


def is_first_entry() -> Column:
    """Return a predicate for original (revision 0), non-voided messages with an event time."""
    return (F.col("revision") == 0) & ~F.col("voided") & F.col("event_time").isNotNull()
