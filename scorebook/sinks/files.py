"""File operations and versioned metadata files for any Hadoop-compatible file system."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``, as the catalog resolves relative paths differently."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    (fs, source), (_, target) = _resolve(spark, path), _resolve(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller created in this run. Never pass a user-supplied path."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/{version:010d}.json"


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return the latest version number in ``folder``, or 0 if there is none.

    Version numbers are contiguous, so an exponential search needs only a few existence checks.
    """
    latest, step = 0, 1
    while step:
        if exists(spark, _version_path(folder, latest + step)):
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest


def read_latest_version(spark: SparkSession, folder: str, default: Any = None) -> Any:
    """Read the latest version's JSON content. If there is none, return ``default`` if given."""
    version = get_latest_version(spark, folder)
    if not version:
        if default is None:
            raise FileNotFoundError(f"Nothing is stored in {folder}")
        return default
    fs, hadoop_path = _resolve(spark, _version_path(folder, version))
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_version(
    spark: SparkSession, folder: str, content: Any, version: int | None = None
) -> None:
    """Atomically write ``content`` as JSON under ``version``, defaulting to the next version.

    An existing version is never overwritten.
    """
    path = _version_path(folder, version or get_latest_version(spark, folder) + 1)
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
