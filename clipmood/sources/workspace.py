"""Manage the intermediate tables for one run of a multi-step job."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from clipmood.sources import files
from clipmood.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """Temporary Parquet tables in the shared folder that survive executor loss and truncate lineage.

    A materialized step no longer needs its shuffle files, so Spark is set to clean them up
    immediately. Peak disk usage is then that of the largest step, not the sum of all steps. When
    used as a context manager, it deletes its tables on exit, even after an error.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*(stored_df for stored_df, _ in self._tables))

    def store(self, df: DataFrame) -> DataFrame:
        folder = new_scratch_path(self._spark, self._purpose)
        with setting(self._spark, _SHUFFLE_CLEANUP, "true"):
            df.write.parquet(folder)
        stored_df = self._spark.read.schema(df.schema).parquet(folder)
        self._tables.append((stored_df, folder))
        return stored_df

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given tables, ignoring any not returned by this workspace's ``store``."""
        for stored_df, folder in self._tables:
            if any(stored_df is table for table in tables):
                fs, hadoop_path = files.get_fs_and_path(self._spark, folder)
                fs.delete(hadoop_path, True)

    def finish(self, df: DataFrame) -> DataFrame:
        """Materialize the final result and delete all intermediate tables."""
        intermediate_dfs = [stored_df for stored_df, _ in self._tables]
        result_df = self.store(df)
        self.release(*intermediate_dfs)
        return result_df


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
