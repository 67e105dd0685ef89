"""Queries that generate descriptions for video files or find files that still need one."""

import math
import pkgutil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from clipmood.describers import STUB_DESCRIBER, load_stand_in
from clipmood.inputs import Inputs, Tables
from clipmood.jobs.describe import DescriptionStore, describe_listed_files
from clipmood.operators.describing import Describing
from clipmood.plans.backlog import find_pending_files
from clipmood.sources.scratch import new_scratch_path

MODEL_SETTING = "spark.clipmood.videoModel"
MODEL_CPUS_SETTING = "spark.clipmood.videoModelCpus"

_RESULT_COLUMNS = ("status", "summary", "object_text")


def _describe_video_list(
    spark: SparkSession, tables: Tables, config: Describing
) -> DataFrame:
    inputs = Inputs(spark, tables)
    output = new_scratch_path(spark, "described")
    video_list = inputs.table("video_list")
    video_files = inputs.table("video_files")
    enriched = describe_listed_files(video_list, video_files, config, output)
    return enriched.select("video_id", "web_video_url", "file_name", *_RESULT_COLUMNS)


def describe_videos(spark: SparkSession, tables: Tables) -> DataFrame:
    """Enrich each row of the video list with the stub describer's summary and object text."""
    return _describe_video_list(spark, tables, Describing(load_stand_in))


# The ``descriptions`` CTE reproduces the stub describer's output for each file.
WITH_DESCRIPTIONS = """
WITH clips AS (
    SELECT file_name, count(*) // 64 AS n_frames, avg(('0x' || level)::INT) AS brightness
    FROM (
        SELECT file_name, unnest(regexp_extract_all(substr(hex(content), 9), '..')) AS level
        FROM video_files WHERE starts_with(hex(content), hex('CLIP'))
    )
    GROUP BY file_name HAVING count(*) % 64 = 0
),
descriptions AS (
    SELECT file_name, octet_length(content) AS n_bytes,
           if(n_frames IS NULL, 'failed', 'ok') AS status,
           'In the video, ' || n_frames || ' frames pass' AS summary,
           CASE WHEN brightness >= 128 THEN 'The video is bright'
                WHEN brightness < 128 THEN 'The video is dark' END AS object_text
    FROM video_files LEFT JOIN clips USING (file_name)
)"""

DESCRIBE_VIDEOS_SQL = f"""{WITH_DESCRIPTIONS}
SELECT video_id, web_video_url, file_name, coalesce(status, 'missing') AS status, summary,
       object_text
FROM video_list LEFT JOIN descriptions USING (file_name)"""


def describe_videos_with_model(spark: SparkSession, tables: Tables) -> DataFrame:
    """Describe the listed videos with a large model, using a few tasks with many cores each.

    ``spark.clipmood.videoModel`` specifies the model loader as ``module:function``, and
    ``spark.clipmood.videoModelCpus`` sets the cores per task. No model is bundled with this
    package: if none is configured, the stub is used and reported in the ``describer`` column.
    """
    loader_name = spark.conf.get(MODEL_SETTING, STUB_DESCRIBER)
    default_cpus = math.ceil(int(spark.conf.get("spark.executor.cores", "4")) / 2)
    cpus = int(spark.conf.get(MODEL_CPUS_SETTING, str(default_cpus)))
    config = Describing(pkgutil.resolve_name(loader_name), cpus_per_task=cpus)
    return _describe_video_list(spark, tables, config).withColumn(
        "describer", lit(loader_name)
    )


def describe_videos_resume(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run the description job partway, resume it to completion and return the stored results."""
    inputs = Inputs(spark, tables)
    output = new_scratch_path(spark, "descriptions")
    video_list = inputs.table("video_list")
    video_files = inputs.table("video_files")
    n_files = video_list.agg(count_distinct("file_name")).first()[0]
    job_args = (
        video_list,
        video_files,
        Describing(load_stand_in),
        max(1, math.ceil(0.6 * n_files)),
    )
    DescriptionStore(spark, f"{output}/store").describe_new(*job_args, max_waves=1)

    store = DescriptionStore(spark, f"{output}/store")
    store.describe_new(*job_args)
    store.write_problems(output)
    return store.results().select("file_name", *_RESULT_COLUMNS, "n_listed")


DESCRIBE_VIDEOS_RESUME_SQL = f"""
SELECT file_name, status, summary, object_text, count(*) AS n_listed
FROM ({DESCRIBE_VIDEOS_SQL}) WHERE file_name IS NOT NULL GROUP BY ALL"""


def pending_videos(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return files that still need a description: new files and those whose attempts all failed."""
    inputs = Inputs(spark, tables)
    return find_pending_files(
        *map(inputs.table, ("video_list", "described_videos", "video_files"))
    )


PENDING_VIDEOS_SQL = """
SELECT file_name, if(count(result_id) = 0, 'new', 'retry') AS reason,
       count(result_id) AS n_attempts, max(octet_length(content)) AS n_bytes
FROM (SELECT file_name FROM video_list UNION SELECT file_name FROM described_videos)
LEFT JOIN described_videos USING (file_name) LEFT JOIN video_files USING (file_name)
WHERE file_name IS NOT NULL
GROUP BY file_name HAVING count(summary || object_text) = 0"""
