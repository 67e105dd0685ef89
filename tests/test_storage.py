"""Test atomic writes and the incrementally updated tables built on them."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from clipmood.jobs.corpus import IncrementalCorpus, write_vector_dataset
from clipmood.jobs.score import LatestScoreStore
from clipmood.plans.corpus import SOURCES, to_text_label_pairs
from clipmood.plans.videos import current_rows
from clipmood.sources import files, scratch
from clipmood.sources.schemas import CURRENT_SCORES
from clipmood.sources.tables import repartition_if_needed, write_table
from clipmood.sources.versioned import VersionedTable
from clipmood.sources.workspace import Workspace
from tests import by_hand


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    def fail_mid_write(path: str) -> None:
        files.write_text(spark, f"{path}/data", "half")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        files.write_once(spark, str(tmp_path), fail_mid_write)
    assert files.find_committed_attempt(spark, str(tmp_path)) is None
    files.write_once(
        spark, str(tmp_path), lambda path: files.write_text(spark, f"{path}/a", "all")
    )
    committed_path = files.write_once(spark, str(tmp_path), fail_mid_write)
    assert spark.read.text(committed_path).collect() == [("all",)]


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    table.add(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.add(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stopped')) AS id")
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 0)]

    for _ in range(2):
        table.add(spark.range(5, 6), version=1)
    assert sorted(table.read().collect()) == [(0, 0), (1, 0), (5, 1)]
    assert table.read(before=1).count() == 2


def test_batch_does_not_rewrite_or_shuffle_existing_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = VersionedTable(session, str(tmp_path), "id bigint", resolve=lambda df: df)
    for version in range(18):
        table.add(session.range(version, version + 1, numPartitions=1))
    assert not list(tmp_path.glob("*-whole"))

    matched_df = table.read(among=session.range(3, 5))
    assert sorted(matched_df.collect()) == [(3, 3), (4, 4)]
    assert (
        "SortMergeJoin"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    VersionedTable(session, str(tmp_path)).compact()
    assert table.read().count() == 18 and table.read_version(17).count() == 1


def test_incremental_corpus_keeps_first_occurrence_of_each_pair(
    inputs, cleaner, tmp_path
):
    corpus = IncrementalCorpus(inputs.spark, str(tmp_path))
    expected = {}
    for batch_id, source in enumerate([*SOURCES, SOURCES[0]]):
        n_before = len(expected)
        for row in by_hand.corpus([source]):
            expected.setdefault(
                (row["clean_text"], row["category"], row["clean"]), batch_id
            )
        n_inserted = corpus.merge(
            to_text_label_pairs(source, inputs.table(source)), cleaner, batch_id
        )
        assert n_inserted == len(expected) - n_before
    assert sorted(corpus.read().collect()) == sorted(
        (*row, n) for row, n in expected.items()
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 2, 1, 0)])
def test_latest_scores_are_unaffected_by_batch_order_replays_and_compaction(
    inputs, tmp_path, order
):
    scored_df = scratch.checkpoint(inputs.scored_videos().select(*CURRENT_SCORES))
    store = LatestScoreStore(inputs.spark, str(tmp_path))
    for batch_id in order:
        store.upsert(scored_df.filter(col("result_id") % 3 == batch_id))
        store.compact()
    assert len({Path(path).parent for path in store.read().inputFiles()}) == 2
    assert sorted(store.read().drop("version").collect()) == sorted(
        current_rows(scored_df).collect()
    )


def test_committed_vector_dataset_is_not_overwritten(
    inputs, cleaner, scorer, tmp_path, caplog
):
    corpus_df = inputs.corpus(cleaner)
    n_rows = len(by_hand.corpus())
    write_vector_dataset(corpus_df, scorer.vectors, str(tmp_path))
    [report_path] = tmp_path.glob("*/_null_counts.json")
    counts = json.loads(report_path.read_text())["vector_dataset"]
    assert (counts["n_rows"], set(counts["n_missing"].values())) == (n_rows, {0})

    with caplog.at_level(logging.WARNING):
        rerun_df = write_vector_dataset(
            corpus_df.limit(1), scorer.vectors, str(tmp_path)
        )
    assert rerun_df.count() == n_rows
    assert "left as it is" in caplog.text


def test_scratch_tables_are_written_to_configured_shared_folder(spark):
    stored_df = scratch.store(spark.range(4).withColumn("half", col("id") % 2), "half")
    assert stored_df.filter("half = 1").count() == 2
    assert all(
        Path(scratch.get_shared_folder(spark)).name in path
        for path in stored_df.inputFiles()
    )


def test_corpus_merge_cleans_up_scratch_files(
    inputs, cleaner, tmp_path, new_scratch_files
):
    batch_df = to_text_label_pairs(SOURCES[0], inputs.table(SOURCES[0]))
    assert (
        IncrementalCorpus(inputs.spark, str(tmp_path)).merge(batch_df, cleaner, 0) > 0
    )
    assert not new_scratch_files()


def test_workspace_context_manager_cleans_up_on_error(spark, new_scratch_files):
    with pytest.raises(InterruptedError), Workspace(spark, "test") as workspace:
        workspace.store(spark.range(3))
        assert new_scratch_files()
        raise InterruptedError
    assert not new_scratch_files()


def test_workspace_deletes_only_its_own_tables(spark, tmp_path):
    external_df = write_table(spark.range(3), str(tmp_path / "given"))
    workspace = Workspace(spark, "test")
    intermediate_df = workspace.store(external_df)
    intermediate_files = intermediate_df.inputFiles()
    workspace.release(external_df)
    assert workspace.finish(intermediate_df).count() == external_df.count() == 3
    assert not any(files.exists(spark, path) for path in intermediate_files)


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=cores)
    assert repartition_if_needed(partitioned_df) is partitioned_df
    assert (
        repartition_if_needed(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=yarn_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=yarn_context, conf={}))
