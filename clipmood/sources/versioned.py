"""Parquet tables with numbered, atomically committed versions.

Each version is a folder: ``<number>-added`` holds a delta of new rows and ``<number>-whole`` a full
snapshot. Files are immutable, so a failure at any point leaves the previous state readable.
Folders older than the latest snapshot are no longer read and may be expired.
"""

import posixpath
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clipmood.operators.joins import prefilter_by_keys
from clipmood.sources import files

_ADDED, _WHOLE = "added", "whole"


class VersionedTable:
    """A single-writer table whose rows are tagged with the ``version`` that wrote them.

    ``resolve`` merges rows from multiple versions on read, e.g. by keeping the latest per key;
    without it, the table is append-only. The cost of a write depends only on the new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._resolve = resolve
        self._reader = (
            spark.read.schema(f"{schema}, version bigint") if schema else spark.read
        )

    def latest_version(self, before: int | None = None) -> int | None:
        return next((version for version, _ in self._live_versions(before)), None)

    def has_version(self, version: int) -> bool:
        return (
            files.find_committed_attempt(self._spark, self._path(version, _ADDED))
            is not None
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state prior to version ``before``.

        ``among`` is a materialized DataFrame of keys. Other keys are filtered out at scan time.
        """
        df = self._reader.parquet(*[path for _, path in self._live_versions(before)])
        df = df if among is None else prefilter_by_keys(df, among)
        return self._resolve(df) if self._resolve else df

    def read_version(self, version: int) -> DataFrame:
        """Read the rows added by a single committed version."""
        attempt_path = files.find_committed_attempt(
            self._spark, self._path(version, _ADDED)
        )
        return self._reader.parquet(attempt_path)

    def add(self, df: DataFrame, version: int | None = None) -> int:
        """Append rows as the given or next version. No-op if that version is already committed."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        versioned_df = df.withColumn("version", lit(version).cast("bigint"))
        files.write_once(
            self._spark, self._path(version, _ADDED), versioned_df.write.parquet
        )
        return version

    def compact(self) -> None:
        """Compact all versions except the latest into a snapshot to keep reads cheap.

        Safe to run concurrently with the writer, which only ever retries its latest version.
        """
        latest = self.latest_version()
        if (snapshot_version := self.latest_version(before=latest)) is not None:
            write = self.read(before=latest).write.parquet
            files.write_once(self._spark, self._path(snapshot_version, _WHOLE), write)

    def _path(self, version: int, kind: str) -> str:
        return f"{self._folder}/{version:010d}-{kind}"

    def _live_versions(self, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Yield committed ``(version, path)`` pairs, newest first, ending at the latest snapshot."""
        for folder in reversed(
            files.glob(self._spark, f"{self._folder}/*-{{{_ADDED},{_WHOLE}}}")
        ):
            version, kind = posixpath.basename(folder).split("-")
            if before is not None and int(version) >= before:
                continue
            if path := files.find_committed_attempt(self._spark, folder):
                yield int(version), path
                if kind == _WHOLE:
                    return
