"""Test that streaming results match batch results across micro-batches, restarts and a crash."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    count,
    explode,
    expr,
    isnull,
    sequence,
    to_date,
    trunc,
    when,
)

from clipmood.describers import load_stand_in
from clipmood.inputs import Inputs
from clipmood.operators.describing import Describing
from clipmood.plans import summaries
from clipmood.plans.corpus import SOURCES
from clipmood.plans.evaluation import with_outcome
from clipmood.plans.reviews import score_usable_reviews
from clipmood.plans.videos import current_rows
from clipmood.sources import files
from clipmood.sources.schemas import COUNTERS
from clipmood.sources.tables import read_file_stream
from clipmood.streaming import videos
from clipmood.streaming.catalog import RESULT_READERS, start_stream
from clipmood.streaming.runner import Run
from tests import made_up
from tests.comparing import assert_same_table


def _review_accuracy(inputs: Inputs) -> DataFrame:
    scored_df = score_usable_reviews(
        inputs.table("reviews"), *inputs.cleaner_and_scorer()
    )
    week_start = trunc(to_date("posted_at"), "week")
    window_starts = explode(
        sequence(week_start - 21, week_start, expr("INTERVAL 7 DAYS"))
    )
    by_window = (
        with_outcome(scored_df).withColumn("start", window_starts).groupBy("start")
    )
    return by_window.agg(count("*"), avg("is_right"), avg("loss"))


def _similarities(inputs: Inputs) -> DataFrame:
    input_dfs = inputs.table("human_summaries"), inputs.table("described_videos")
    pairs_df = summaries.join_summaries(*input_dfs, inputs.cleaner()).dropna(
        subset=["result_id"]
    )
    similarity_df = summaries.with_similarity(pairs_df, inputs.word_vectors())
    return similarity_df.select("summary_id", "result_id", "similarity")


def _scores(inputs: Inputs) -> DataFrame:
    join_keys = ["result_id", "video_id"]
    df = (
        inputs.table("described_videos")
        .select(join_keys)
        .join(inputs.scored_videos(), join_keys, "left")
    )
    status = when(isnull("sentiment"), "rejected").otherwise("scored")
    return df.select(*join_keys, status, "sentiment", array_max("probabilities"))


def _daily_totals(inputs: Inputs) -> DataFrame:
    dated_df = inputs.scored_videos().dropna(subset=["scraped_at"])
    by_day_and_sentiment = dated_df.groupBy(to_date("scraped_at"), "sentiment")
    return by_day_and_sentiment.agg(count("*"), F.sum("play_count"))


def _current_sentiment_totals(inputs: Inputs) -> DataFrame:
    by_sentiment = current_rows(inputs.scored_videos()).groupBy("sentiment")
    return by_sentiment.agg(count("*"), F.sum("play_count"), F.sum("digg_count"))


def _words(inputs: Inputs) -> DataFrame:
    by_word = (
        inputs.clean_videos()
        .withColumn("word", explode("object_words"))
        .groupBy("word")
    )
    return by_word.agg(count("*"), F.min("scraped_at"), F.max("scraped_at"))


# Stream name -> (source tables, equivalent batch query).
STREAMS = {
    "corpus": (SOURCES, Inputs.corpus),
    "review-accuracy": (["reviews"], _review_accuracy),
    "summary-similarity": (["human_summaries", "described_videos"], _similarities),
    "scores": (["described_videos"], _scores),
    "daily-sentiment": (["described_videos"], _daily_totals),
    "current-totals": (["described_videos"], _current_sentiment_totals),
    "object-words": (["described_videos"], _words),
}


def _assert_stream_recovers(
    name: str, inputs: Inputs, restart_inputs: Inputs, folder: Path, monkeypatch
) -> None:
    """Assert that a stream matches its batch query after a crash and restart.

    The stream crashes in ``inputs.spark`` and resumes in ``restart_inputs.spark``.
    """
    tables, batch_query = STREAMS[name]
    landing = Inputs(
        inputs.spark, inputs.folder, **{t: str(folder / t) for t in tables}
    )
    runner = Run(str(folder / "output"), partitions=2)

    def write_input_shard(shard_id: int) -> None:
        for table in tables:
            (folder / table).mkdir(exist_ok=True)
            rows = made_up.table(table, made_up.ROWS[table][shard_id::3])
            pq.write_table(rows, folder / table / f"{shard_id}.parquet")

    def crash_after_second_batch_write(spark, path, write, write_once=files.write_once):
        write_once(spark, path, write)
        if "1-" in Path(path).name:
            raise InterruptedError("a crash made up for the test")

    write_input_shard(2)
    write_input_shard(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(files, "write_once", crash_after_second_batch_write)
        start_stream(name, landing, runner, files_per_batch=1).awaitTermination()
    write_input_shard(1)
    start_stream(
        name, Inputs(restart_inputs.spark, landing), runner, files_per_batch=1
    ).awaitTermination()

    result_df = RESULT_READERS[name](inputs.spark, runner.output)
    assert_same_table(
        result_df.toArrow(), batch_query(inputs).toDF(*result_df.columns).toArrow()
    )


@pytest.mark.parametrize("name", RESULT_READERS)
def test_stream_recovers_without_data_loss_or_duplicates(
    name, inputs, tmp_path, monkeypatch
):
    _assert_stream_recovers(name, inputs, inputs, tmp_path, monkeypatch)
    assert inputs.spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    ("name", "direction"), [("object-words", 1), ("daily-sentiment", -1)]
)
def test_stream_recovers_when_lookup_tables_cross_broadcast_threshold(
    inputs, joining_inputs, tmp_path, monkeypatch, name, direction
):
    _assert_stream_recovers(
        name, *(inputs, joining_inputs)[::direction], tmp_path, monkeypatch
    )


def test_summaries_are_cleaned_and_stored_once(inputs, tmp_path, new_scratch_files):
    tables = STREAMS["summary-similarity"][0]
    for table in tables:
        pq.write_to_dataset(made_up.table(table), tmp_path / table)
    landing = Inputs(
        inputs.spark, inputs, **{table: str(tmp_path / table) for table in tables}
    )
    start_stream("summary-similarity", landing, Run(str(tmp_path))).awaitTermination()
    stored = pq.read_table(list(tmp_path.glob("summaries/*/*/*.parquet")))
    assert stored.num_rows == sum(len(made_up.ROWS[table]) for table in tables)
    assert stored.column_names == [
        "is_human",
        "row_id",
        "web_video_url",
        "clean",
        "version",
    ]
    assert not new_scratch_files()


def test_description_stream_processes_each_new_download_once(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    runner = Run(str(tmp_path / "output"))
    downloads_dir.mkdir()
    for names in (["bright.clip", "cut-short.clip"], ["dark é.clip"], []):
        for name in names:
            (downloads_dir / name).write_bytes(made_up.CLIPS[name])
        stream_df = read_file_stream(spark, str(downloads_dir), files_per_batch=1)
        videos.start_description_stream(
            stream_df, Describing(load_stand_in), runner
        ).awaitTermination()
    assert sorted(
        row[:3] for row in videos.descriptions(spark, runner.output).collect()
    ) == [
        ("bright.clip", 132, "ok"),
        ("cut-short.clip", 74, "failed"),
        ("dark é.clip", 68, "ok"),
    ]


def test_start_stream_rejects_unknown_name(inputs, tmp_path):
    with pytest.raises(ValueError, match="unknown stream"):
        start_stream("everything", inputs, Run(str(tmp_path)))


def test_rejected_rows_keep_all_columns_and_list_missing_fields(inputs, tmp_path):
    row = made_up.ROWS["described_videos"][0] | dict.fromkeys(COUNTERS, 1)
    row |= {
        "play_count": None,
        "summary": "In the video, no",
        "object_text": "dog cat day",
    }
    pq.write_to_dataset(made_up.table("described_videos", [row]), tmp_path / "landing")
    landing = Inputs(
        inputs.spark, inputs.folder, described_videos=str(tmp_path / "landing")
    )
    start_stream("scores", landing, Run(str(tmp_path))).awaitTermination()
    [rejected] = (
        videos.rejected_rows_table(inputs.spark, str(tmp_path))
        .read()
        .drop("version")
        .collect()
    )
    assert rejected.asDict() == row | {"lacking": ["play_count", "clean"]}
