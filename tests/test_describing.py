import itertools
import time
import uuid
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from clipmood.describers import describe_raw_clip
from clipmood.jobs.describe import DescriptionStore, describe_listed_files
from clipmood.operators.describing import (
    Describing,
    describe_files,
    select_files,
    with_part_files,
)
from clipmood.queries import descriptions
from clipmood.sources.tables import read_table
from tests.comparing import assert_matches_sql
from tests.made_up import CLIPS, ROWS

EXPECTED = {
    "bright.clip": ("ok", "In the video, 2 frames pass", "The video is bright"),
    "dark é.clip": ("ok", "In the video, 1 frames pass", "The video is dark"),
    **dict.fromkeys(["BRIGHT.clip", "gone.clip", None], ("missing", None, None)),
    **{
        f"{name}.clip": ("failed", None, None)
        for name in ("no-frames", "cut-short", "not-a-clip", "empty", "null")
    },
}
LISTED_FILE_COUNTS = Counter(row["file_name"] for row in ROWS["video_list"])
N_WITH_CONTENT = sum(CLIPS.get(name) is not None for name in LISTED_FILE_COUNTS)


def _count_results(df) -> Counter:
    return Counter(
        map(tuple, df.select("file_name", "status", "summary", "object_text").collect())
    )


def _make_recording_stub(
    calls_dir: Path, delay_seconds: float = 0, **options
) -> Describing:
    """Create a stub describer that writes one file per call with its start and end times."""
    calls_dir.mkdir(exist_ok=True)

    def describe(content: bytes) -> tuple[str, str]:
        start = time.time()
        time.sleep(delay_seconds)
        (calls_dir / uuid.uuid4().hex).write_text(f"{start} {time.time()}")
        return describe_raw_clip(content)

    return Describing.using(describe, **options)


def test_returns_result_per_row_with_one_call_per_file(inputs, tmp_path):
    listed_df = inputs.table("video_list")
    output_path = str(tmp_path / "out")
    config = _make_recording_stub(tmp_path / "calls")
    result_df = describe_listed_files(
        listed_df, inputs.table("video_files"), config, output_path
    )
    written_df = read_table(inputs.spark, output_path)

    expected = {
        (name, *EXPECTED[name]): count for name, count in LISTED_FILE_COUNTS.items()
    }
    assert _count_results(result_df) == _count_results(written_df) == expected
    assert set(listed_df.columns) < set(written_df.columns)
    assert len(list(tmp_path.glob("calls/*"))) == N_WITH_CONTENT


@pytest.mark.parametrize("by_path", [False, True])
def test_reads_videos_from_directory(spark, tmp_path, by_path):
    video_dir = tmp_path / "my videos"
    existing_names = ["dark é.clip", "cut-short.clip"]
    video_dir.mkdir()
    for name in existing_names:
        (video_dir / name).write_bytes(CLIPS[name])
    (tmp_path / "outside.clip").write_bytes(CLIPS["bright.clip"])
    names = [*existing_names, "gone.clip", None, "../outside.clip"]

    def describe(video):
        return describe_raw_clip(Path(video).read_bytes() if by_path else video)

    listed_df = spark.createDataFrame([(name,) for name in names], "file_name string")
    config = Describing.using(describe, by_path=by_path)
    actual = _count_results(
        describe_listed_files(listed_df, str(video_dir), config, str(tmp_path / "out"))
    )
    assert actual == {(name, *EXPECTED.get(name, EXPECTED[None])): 1 for name in names}


def test_respects_concurrency_limit(spark, tmp_path):
    files_df = spark.range(24).selectExpr("string(id) AS file_name", "X'00' AS content")
    assert (
        len(
            describe_files(
                files_df, _make_recording_stub(tmp_path, 0.05, max_concurrent=2)
            ).collect()
        )
        == 24
    )
    spans = [
        map(float, call_file.read_text().split()) for call_file in tmp_path.iterdir()
    ]
    events = sorted(
        event for span in spans for event in zip(span, (1, -1), strict=True)
    )
    assert max(itertools.accumulate(delta for _, delta in events)) <= 2


def test_retries_failed_task(inputs):
    def load():
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")
        return describe_raw_clip

    result_df = describe_files(inputs.table("video_files"), Describing(load))
    assert Counter(row.status for row in result_df.collect()) == {"ok": 3, "failed": 5}


def test_invalid_describer_output_fails_file_without_failing_job(inputs):
    result_df = describe_files(
        inputs.table("video_files"), Describing.using(lambda _: ("text", 7))
    )
    assert {row.status for row in result_df.collect()} == {"failed"}


def test_interrupted_run_resumes_without_reprocessing_files(inputs, tmp_path):
    args = (
        inputs.table("video_list"),
        inputs.table("video_files"),
        _make_recording_stub(tmp_path / "calls"),
    )

    def open_store() -> DescriptionStore:
        return DescriptionStore(inputs.spark, str(tmp_path / "store"))

    assert open_store().describe_new(*args, files_per_wave=3, max_waves=1) == 1
    assert open_store().results().count() == 3
    assert open_store().describe_new(*args, files_per_wave=3) == 2
    assert open_store().describe_new(*args, files_per_wave=3) == 0

    assert _count_results(open_store().results()) == {
        (n, *EXPECTED[n]): 1 for n in LISTED_FILE_COUNTS if n is not None
    }
    assert len(list(tmp_path.glob("calls/*"))) == N_WITH_CONTENT
    open_store().write_problems(str(tmp_path))
    for status in ("missing", "failed"):
        names = set(
            read_table(inputs.spark, f"{tmp_path}/{status}").toPandas().file_name
        )
        assert names == {
            name for name in LISTED_FILE_COUNTS if name and EXPECTED[name][0] == status
        }


def test_batch_size_matches_files_per_wave(spark, tmp_path):
    files_df = spark.range(3000).selectExpr(
        "string(id) AS file_name", "X'00' AS content"
    )
    store = DescriptionStore(spark, str(tmp_path / "store"))
    config = _make_recording_stub(tmp_path / "calls")
    store.describe_new(
        files_df.drop("content"), files_df, config, files_per_wave=2, max_waves=1
    )
    assert store.results().count() == len(list(tmp_path.glob("calls/*"))) == 2


def test_retry_flag_reprocesses_only_failed_and_missing_files(inputs, tmp_path):
    listed_df = inputs.table("video_list")
    files_df = inputs.table("video_files")
    store = DescriptionStore(inputs.spark, f"{tmp_path}/store")
    config = _make_recording_stub(tmp_path / "calls")
    downloaded_df = files_df.where("file_name != 'bright.clip'")
    store.describe_new(listed_df, downloaded_df, Describing.using(describe_raw_clip))
    assert store.describe_new(listed_df, files_df, config) == 0
    store.describe_new(listed_df, files_df, config, retry=True)
    assert _count_results(store.results()) == {
        (n, *EXPECTED[n]): 1 for n in LISTED_FILE_COUNTS if n is not None
    }
    assert len(list(tmp_path.glob("calls/*"))) == N_WITH_CONTENT - 1


def test_large_table_avoids_shuffle_and_single_partition_uses_all_cores(
    spark, tmp_path
):
    n_cores = spark.sparkContext.defaultParallelism
    ids_df = spark.range(0, 40 * n_cores, numPartitions=4 * n_cores)
    ids_df.selectExpr("string(id) AS file_name", "X'00' AS content").write.parquet(
        f"{tmp_path}/all"
    )
    videos_df = spark.read.parquet(f"{tmp_path}/all")
    partition_id_config = Describing.using(
        lambda _: (str(TaskContext.get().partitionId()), "")
    )

    limited_config = partition_id_config._replace(max_concurrent=2)
    described_df = describe_files(
        select_files(videos_df.drop("content"), videos_df), limited_config
    )
    assert (
        "partitioning"
        not in described_df._jdf.queryExecution().executedPlan().toString().lower()
    )
    first_part_df = with_part_files(
        videos_df.drop("content").where("int(file_name) < 10"), videos_df
    )
    assert select_files(first_part_df, videos_df).rdd.getNumPartitions() == 1
    single_partition_results = describe_files(
        videos_df.coalesce(1), partition_id_config
    ).collect()
    assert len({row.summary for row in single_partition_results}) == n_cores


def test_descriptions_from_multi_cpu_tasks_match_sql(spark, made_up_dir):
    result_df = descriptions.describe_videos_with_model(spark, made_up_dir)
    assert_matches_sql(
        result_df.drop("describer"), descriptions.DESCRIBE_VIDEOS_SQL, made_up_dir
    )


def test_requests_task_cpus_via_stage_resource_profile_on_cluster(inputs, monkeypatch):
    files_df = inputs.table("video_files")
    monkeypatch.setattr(inputs.spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda *_, profile: profile)
    profile = describe_files(
        files_df, Describing.using(describe_raw_clip, cpus_per_task=14)
    )
    assert profile.taskResources["cpus"].amount == 14 and not profile.executorResources
