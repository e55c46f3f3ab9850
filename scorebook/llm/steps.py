"""Checkpoint intermediate results of corpus operators without accumulating copies of the corpus."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scorebook.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_to_storage(
    df: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    The checkpoint survives executor loss, so the shuffle files are never read again.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, options)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
