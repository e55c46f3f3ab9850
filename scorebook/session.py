"""Spark session setup and tuning defaults for the jobs. User-set values take precedence."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Static configs, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These affect performance only and never change query results.
TUNING_DEFAULTS = {
    # Skip whole-stage codegen for wide delivery rows; the JVM takes many seconds to optimise it.
    "spark.sql.codegen.hugeMethodLimit": "3000",
    # Let identical stages of an iterative job reuse their compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
    # A megabyte of Parquet holds over 100,000 deliveries, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting the wide side if all build partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Writing a few partitions concurrently takes half as long as sorting wide rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    # Keep streaming state off-heap, and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Per externally created session: the count of active tuned steps and the config keys set for them.
_active_steps: Counter[SparkSession] = Counter()
_temporary_config_keys: dict[SparkSession, list[str]] = {}
_lock = Lock()


def _apply_tuning_defaults(spark: SparkSession) -> list[str]:
    unset_keys = [key for key in TUNING_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, TUNING_DEFAULTS[key])
    return unset_keys


def build_session(
    app_name: str = "scorebook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying tuning defaults to unset keys."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    _apply_tuning_defaults(spark)
    return spark


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Apply tuning defaults to an existing session for one step, then restore its config.

    Steps in different threads may overlap. The defaults stay in effect until the last step exits,
    because a write must execute with the same config it was planned with.
    """
    with _lock:
        if not _active_steps[spark]:
            _temporary_config_keys[spark] = _apply_tuning_defaults(spark)
        _active_steps[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_steps[spark] -= 1
            if not _active_steps[spark]:
                del _active_steps[spark]
                for key in _temporary_config_keys.pop(spark):
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run a few independent steps concurrently so their Spark jobs share the cluster.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with tuned(spark), ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
