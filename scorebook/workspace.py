"""Working space in the cluster's shared folder, ``spark.checkpoint.dir``.

Everything kept here outlives the loss of an executor. A job discards the steps that it has stored
and no longer needs. Its last ones stay, because the DataFrame that it returns reads them lazily.
"""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from scorebook.sinks.files import delete_owned_folder
from scorebook.sinks.folders import write_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame materialized by this process to its folder. Only these can be deleted.
_checkpoint_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="scorebook-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/scorebook/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, truncating their lineage.

    Parquet is preferred to ``checkpoint()`` because it gives the planner accurate size statistics
    for choosing join strategies, and allows column pruning in later steps.
    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = new_temp_path(spark, "step")
    write_folder(rows, folder, options=options)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _checkpoint_folders[materialized_df] = folder
    return materialized_df


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _checkpoint_folders.pop(df, None):
            delete_owned_folder(df.sparkSession, folder)


def materialize_and_measure(
    rows: DataFrame, measure: Column
) -> tuple[DataFrame, float]:
    """Materialize ``rows`` and compute the ``measure`` aggregate (0 if null) in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, measure.alias("value")))
    return materialized_df, observation.get["value"] or 0


def iterate(
    state: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    times: int,
    store_every: int,
) -> DataFrame:
    """Run ``times`` iterations of ``step_fn``, checkpointing every ``store_every`` and at the end.

    Iterations between two checkpoints run as one query, so a table that they all join is shuffled
    only once. ``step_fn`` should reference the state once, or the plan doubles with each iteration.
    """
    previous_checkpoints = []
    for iteration in range(1, times + 1):
        state = step_fn(state)
        if iteration % store_every == 0 or iteration == times:
            state = materialize(state)
            delete_checkpoints(*previous_checkpoints)
            previous_checkpoints = [state]
    return state
