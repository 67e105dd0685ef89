"""Generate descriptions for a video list in resumable batches (waves).

Batches are planned from file names only. Video bytes are read once, by the describing task.
"""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from clipmood.operators.describing import (
    DESCRIPTION_SCHEMA,
    Describing,
    VideoSource,
    describe_files,
    select_files,
    with_part_files,
)
from clipmood.operators.joins import salted_join
from clipmood.operators.ranking import first_per_group
from clipmood.operators.running import with_running_totals
from clipmood.sources.csv import write_csv
from clipmood.sources.scratch import checkpoint, new_scratch_path, store
from clipmood.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_MIN_FILES_PER_BATCH = 10_000
_FILES_PER_CORE = 100
_RESULT_COLUMNS = ("status", "summary", "object_text", "error")


def describe_listed_files(
    list_df: DataFrame, video_source: VideoSource, config: Describing, output: str
) -> DataFrame:
    """Describe each listed file once and write the list with ``DescriptionStore.write_list``."""
    spark = list_df.sparkSession
    result_store = DescriptionStore(spark, new_scratch_path(spark, "descriptions"))
    result_store.describe_new(list_df, video_source, config)
    return result_store.write_list(list_df, output)


class DescriptionStore:
    """Persists the latest result per file. ``n_listed`` is as of the run that described it."""

    def __init__(self, spark: SparkSession, path: str):
        def get_latest_results(df: DataFrame) -> DataFrame:
            return first_per_group(df, ["file_name"], [desc("version")])

        schema = f"{DESCRIPTION_SCHEMA}, n_listed bigint"
        self._table = VersionedTable(spark, path, schema, get_latest_results)

    def results(self) -> DataFrame:
        return self._table.read().drop("version")

    def write_list(self, list_df: DataFrame, output: str) -> DataFrame:
        """Write the list as CSV, adding ``status``, ``summary``, ``object_text`` and ``error``."""
        results_df = self.results().select("file_name", *_RESULT_COLUMNS)
        joined_df = salted_join(
            list_df.drop(*_RESULT_COLUMNS), results_df, "file_name", "left"
        )
        enriched_df = joined_df.fillna({"status": "missing"})
        write_csv(enriched_df, output)
        return enriched_df

    def write_problems(self, output: str) -> None:
        """List files without a description in the CSV directories ``missing`` and ``failed``."""
        for status in ("missing", "failed"):
            status_df = self.results().filter(col("status") == status)
            write_csv(
                status_df.select("file_name", "n_listed", "error"), f"{output}/{status}"
            )

    def describe_new(
        self,
        list_df: DataFrame,
        video_source: VideoSource,
        config: Describing,
        files_per_wave: int | None = None,
        max_waves: int | None = None,
        retry: bool = False,
    ) -> int:
        """Describe the listed files that have no result yet, and return the number of batches run.

        Each batch is committed on completion, so an interruption loses at most one. The default
        batch size is large enough to keep all cores busy. ``max_waves`` limits the number of
        batches, for example to stay within a budget. With ``retry``, failed and missing files are
        reprocessed; successfully described files never are.
        """
        n_cores = list_df.sparkSession.sparkContext.defaultParallelism
        files_per_wave = files_per_wave or max(
            _MIN_FILES_PER_BATCH, _FILES_PER_CORE * n_cores
        )
        processed_df = (
            self.results().filter("status = 'ok'") if retry else self.results()
        )
        counts_df = list_df.dropna(subset=["file_name"]).groupBy("file_name").count()
        pending_df = checkpoint(
            counts_df.toDF("file_name", "n_listed").join(
                processed_df, "file_name", "anti"
            )
        )
        n_batches = math.ceil(pending_df.count() / files_per_wave)
        n_batches_to_run = n_batches if max_waves is None else min(n_batches, max_waves)
        if n_batches > 1:
            pending_df = _assign_batches(
                with_part_files(pending_df, video_source), files_per_wave
            )

        config = config.kept_loaded(list_df.sparkSession)
        video_dir = video_source if isinstance(video_source, str) else None
        for batch_id in range(n_batches_to_run):
            batch_df = (
                pending_df.filter(col("wave") == batch_id)
                if n_batches > 1
                else pending_df
            )
            # Checkpoint before the join so downstream retries never rerun the expensive describer.
            results_df = checkpoint(
                describe_files(select_files(batch_df, video_source), config, video_dir)
            )
            joined_df = batch_df.select("file_name", "n_listed").join(
                results_df, "file_name", "left"
            )
            self._table.add(joined_df.fillna({"status": "missing"}))
            log.info("stored wave %d of %d", batch_id + 1, n_batches)
        return n_batches_to_run


def _assign_batches(files_df: DataFrame, files_per_wave: int) -> DataFrame:
    """Assign batch IDs in the video table's part-file order, so each batch reads few part files."""
    numbered_df = with_running_totals(
        files_df.withColumn("n", lit(1)), [], ["part", "file_name"], ["n"]
    )
    batch_id = expr(f"(running_n - 1) div {files_per_wave}").alias("wave")
    return store(numbered_df.select(*files_df.columns, batch_id))
