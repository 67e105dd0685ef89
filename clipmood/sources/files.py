"""File utilities and atomic writes for any Hadoop file system.

Nothing here overwrites, renames or deletes, so it is as safe on an object store as on HDFS.
"""

import json
import posixpath
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern, in ascending order."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def find_committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the attempt that ``write_once`` committed in the folder, if any."""
    markers = glob(spark, f"{folder}/attempt-*/{FINISHED_MARKER}")
    return posixpath.dirname(markers[0]) if markers else None


def write_once(spark: SparkSession, folder: str, write: Callable[[str], Any]) -> str:
    """Call ``write(path)`` unless an attempt is already committed, and return the committed path.

    Each attempt writes to its own subfolder and is committed by a marker file written after the
    data. Partial output from an interrupted attempt is never read.
    """
    attempt_path = find_committed_attempt(spark, folder)
    if attempt_path is None:
        attempt_path = f"{folder}/attempt-{uuid.uuid4().hex[:12]}"
        write(attempt_path)
        write_text(spark, f"{attempt_path}/{FINISHED_MARKER}", "")
    return attempt_path
