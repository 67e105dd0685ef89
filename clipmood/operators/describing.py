"""Run an expensive describer once per video file, recording per-file errors instead of raising."""

import functools
import os
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.resource import (
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, lit, octet_length

from clipmood.describers import Describer
from clipmood.sources.tables import repartition_if_needed

MAX_BROADCAST_NAME_BYTES = 256 * 2**20

DESCRIPTION_SCHEMA = (
    "file_name string, n_bytes bigint, status string, summary string, object_text string, "
    "error string"
)
_ARROW_SCHEMA = pa.schema(
    (name, pa.int64() if name == "n_bytes" else pa.string())
    for name in ("file_name", "n_bytes", "status", "summary", "object_text", "error")
)

# A table of ``file_name, content``, or the folder that holds the files.
VideoSource = DataFrame | str


class Describing(NamedTuple):
    """Configuration for loading a describer and allocating its resources.

    ``load`` is called inside tasks, so a large model is built on executors and never serialised.
    At most ``max_concurrent`` calls run at once, each in a task with ``cpus_per_task`` cores.
    With ``by_path``, files from a folder are passed to the describer as paths instead of bytes.
    """

    load: Callable[[], Describer]
    max_concurrent: int | None = None
    cpus_per_task: int = 1
    by_path: bool = False

    @classmethod
    def using(cls, describer: Describer, **options) -> "Describing":
        """Create a configuration for a describer that needs no loading."""
        return cls(lambda: describer, **options)

    def kept_loaded(self, spark: SparkSession) -> "Describing":
        """Return a copy that caches the describer for the lifetime of each worker process."""
        load = self.load
        worker_cache = spark.sparkContext.broadcast({})

        def load_once() -> Describer:
            if "describer" not in worker_cache.value:
                worker_cache.value["describer"] = load()
            return worker_cache.value["describer"]

        return self._replace(load=load_once)


def _source_file_column(videos: VideoSource) -> Column | None:
    """Return each row's source file path, or None if ``videos`` is not a plain file scan."""
    if isinstance(videos, str) or not videos.inputFiles():
        return None
    try:
        return videos.metadataColumn("_metadata").file_path
    except AnalysisException:
        return None


def with_part_files(file_names: DataFrame, videos: VideoSource) -> DataFrame:
    """Add ``part``, the video table's part file containing each ``file_name`` (null if unknown)."""
    if (part_file := _source_file_column(videos)) is None:
        return file_names.withColumn("part", lit(None).cast("string"))
    return file_names.join(
        videos.select("file_name", part_file.alias("part")), "file_name", "left"
    )


def select_files(file_names: DataFrame, videos: VideoSource) -> DataFrame:
    """Build the ``describe_files`` input for a materialised batch of distinct ``file_name`` values.

    The names are size-checked and broadcast to avoid shuffling video content. If they include the
    ``part`` column from ``with_part_files``, all other part files are pruned from the scan.
    """
    if isinstance(videos, str):
        return file_names
    broadcast_bytes = (
        file_names.agg(F.sum(octet_length("file_name") + 16)).first()[0] or 0
    )
    if broadcast_bytes > MAX_BROADCAST_NAME_BYTES:
        raise ValueError(
            f"the names of a wave take {broadcast_bytes} bytes; put fewer files into a wave"
        )
    if (
        "part" in file_names.columns
        and (part_file := _source_file_column(videos)) is not None
    ):
        videos = videos.filter(
            part_file.isin(file_names.agg(collect_set("part")).first()[0])
        )
    return videos.select("file_name", "content").join(
        broadcast(file_names), "file_name", "semi"
    )


def describe_files(
    files: DataFrame, config: Describing, folder: str | None = None
) -> DataFrame:
    """Describe each row's ``content``, or its ``file_name`` in the folder if one is given.

    ``status`` is 'ok', 'missing' (not in the folder) or 'failed' (the reason is in ``error``).
    """
    sc = files.sparkSession.sparkContext
    n_tasks, profile = config.max_concurrent, None
    if config.cpus_per_task > 1 and sc.master.startswith("local"):
        # Local mode has no resource profiles, so limit the task count to leave each enough cores.
        slots = max(1, sc.defaultParallelism // config.cpus_per_task)
        n_tasks = min(n_tasks or slots, slots)
    elif config.cpus_per_task > 1:
        profile = build_task_profile(config.cpus_per_task)
    if folder is not None:
        # Repartition explicitly: file names are tiny, so their size does not reflect the workload.
        n_tasks = n_tasks or 4 * sc.defaultParallelism
        partitioned = files.select("file_name").repartition(n_tasks, "file_name")
        folder = folder if urlparse(folder).scheme else os.path.abspath(folder)
    else:
        # Content is shuffled only if it has too few splits for the cores, and then it is small.
        partitioned = repartition_if_needed(
            files.select("file_name", "content"), n_tasks
        )
        partitioned = partitioned.coalesce(n_tasks) if n_tasks else partitioned

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = functools.cache(config.load)
        read_video = (
            _read_row_content
            if folder is None
            else _make_folder_reader(folder, config.by_path)
        )
        for batch in batches:
            results = [
                _describe_row(row, read_video, load()) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _ARROW_SCHEMA)

    return partitioned.mapInArrow(describe_batches, DESCRIPTION_SCHEMA, profile=profile)


def build_task_profile(cpus: int) -> ResourceProfile:
    """Build a stage-level profile with ``cpus`` cores per task, leaving other stages unaffected."""
    return ResourceProfileBuilder().require(TaskResourceRequests().cpus(cpus)).build


def _read_row_content(row: dict) -> tuple[bytes, int]:
    if row["content"] is None:
        raise ValueError("the file has no content")
    return row["content"], len(row["content"])


def _make_folder_reader(
    folder: str, by_path: bool
) -> Callable[[dict], tuple[bytes | str, int] | None]:
    file_system, base_path = fs.FileSystem.from_uri(folder)

    def read_video(row: dict) -> tuple[bytes | str, int] | None:
        name = row["file_name"]
        info = file_system.get_file_info(f"{base_path}/{name}")
        if ".." in name.split("/") or not info.is_file:
            return None
        if by_path:
            return f"{folder}/{name}", info.size
        with file_system.open_input_file(info.path) as stream:
            return stream.read(), info.size

    return read_video


def _describe_row(row: dict, read_video: Callable, describer: Describer) -> dict:
    result = {"file_name": row["file_name"], "status": "missing"}
    try:
        if video_and_size := read_video(row):
            video, result["n_bytes"] = video_and_size
            summary, object_text = describer(video)
            if not (isinstance(summary, str) and isinstance(object_text, str)):
                raise TypeError("a describer must return two texts")
            result |= {"status": "ok", "summary": summary, "object_text": object_text}
    except Exception as error:
        result |= {"status": "failed", "error": f"{type(error).__name__}: {error}"}
    return result
