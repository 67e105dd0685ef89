import itertools
import json
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import avg, col, desc, explode, lit, split
from clipmood.inputs import Inputs
from clipmood.jobs import end_to_end, train
from clipmood.jobs.evaluate import evaluate_dataset
from clipmood.plans.corpus import SOURCES
from clipmood.sources.tables import write_partitioned_by_split
from tests import by_hand

CORPUS = by_hand.corpus()
TEST_ROWS = [row for row in CORPUS if row["is_test"]]
TRAINING_ROWS = [row for row in CORPUS if not row["is_test"]]
# About half of the synthetic rows are positive, and a few have unusable text or random labels.
GOOD_ACCURACY = 0.85


def _majority_class_share(rows: list[dict]):
    return pytest.approx(
        max(Counter(row["category"] for row in rows).values()) / len(rows)
    )


def _text_label_pairs(rows) -> list[tuple]:
    return sorted((row["clean_text"], row["category"]) for row in rows)


def test_write_partitioned_by_split_avoids_sort(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "if(id % 2 = 0, 'train', 'test') AS side")
    stored_df = write_partitioned_by_split(df, str(tmp_path / "sides"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "InsertIntoHadoopFsRelation" in plan and "Sort" not in plan
    assert sorted(stored_df.collect()) == df.collect()


@pytest.mark.parametrize(
    "learners", [train.SHARDED, train.SPARK_ML], ids=["sharded", "spark-ml"]
)
def test_reloaded_models_reproduce_accuracy(spark, inputs, cleaner, tmp_path, learners):
    # Negating the categories makes negative the majority class, so it is indexed as label 0.
    corpus_df = inputs.corpus(cleaner).select(
        "clean", (-col("category")).alias("category")
    )
    corpus_df = corpus_df.union(spark.sql("VALUES (NULL, 1), ('good good good', NULL)"))
    options = {"layer_sets": [(100, 10, 3)], "max_passes": 40, "learners": learners}
    [result] = train.train_models(corpus_df, str(tmp_path), **options).collect()
    assert result.accuracy > GOOD_ACCURACY

    networks = Inputs(spark, str(tmp_path)).networks()
    dataset_path = str(tmp_path / "vector_dataset.parquet")
    [report] = evaluate_dataset(
        spark, dataset_path, networks, str(tmp_path / "reports")
    ).collect()
    assert networks[0].categories == (-1, 1, 0)
    assert report.n_test == result.n_test
    assert 1 - report.hamming_loss == pytest.approx(result.accuracy)
    assert (
        tmp_path / f"saved_networks.parquet/{result.model_name}_ac_{result.accuracy}"
    ).is_dir()
    accuracies = json.loads((tmp_path / "accuracies.json").read_text())
    assert accuracies == {result.model_name: result.accuracy}
    null_counts = json.loads((tmp_path / "_null_counts.json").read_text())
    assert null_counts["corpus"]["n_missing"] == {"clean": 1, "category": 1}


def test_weights_are_independent_of_parallelism_and_partitioning(
    inputs, tmp_path, monkeypatch
):
    corpus_df = (
        inputs.corpus().select("clean", "category", explode(lit([0] * 5))).drop("col")
    )
    weights = []
    for cores in (1, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        output_dir = str(tmp_path / str(cores))
        repartitioned_df = corpus_df.repartition(cores)
        train.train_models(
            repartitioned_df, output_dir, layer_sets=[(100, 5, 3)], max_passes=6
        )
        weights.append(Inputs(inputs.spark, output_dir).networks()[0].weights)
    assert np.array_equal(*weights)


def test_evaluation_requires_cleaner_when_split_column_is_missing(
    spark, inputs, cleaner, scorer, tmp_path
):
    path = str(tmp_path / "vectors")
    scorer.vectors.embed(inputs.corpus(cleaner), features="clean").drop(
        "clean"
    ).write.parquet(path)
    with pytest.raises(ValueError, match="lacks side"):
        evaluate_dataset(spark, path, scorer.networks, str(tmp_path))
    reports = evaluate_dataset(
        spark, path, scorer.networks, str(tmp_path), cleaner
    ).collect()
    assert {report.n_test for report in reports} == {len(TEST_ROWS)}


def test_pipeline_resumes_from_last_completed_stage(inputs, tmp_path, monkeypatch):
    def fail_mid_training(corpus, path):
        corpus.write.parquet(f"{path}/word_vectors.parquet")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_models", fail_mid_training)
        end_to_end.run(inputs, str(tmp_path))
    for _ in range(2):
        assert end_to_end.run(inputs, str(tmp_path)).count() == len(by_hand.videos())

    attempts = Counter(path.parent.name for path in tmp_path.glob("*/attempt-*"))
    assert attempts.pop("models") == 2
    assert attempts == dict.fromkeys(
        ["corpus", "evaluation", "clean_videos", "predictions"], 1
    )
    assert len(list(tmp_path.glob("evaluation/*/mlp_layers*.json"))) == 3


def test_model_quality_on_sample_tables(spark, data_root, tmp_path):
    corpus_df = Inputs(spark, str(data_root / "sf0.01")).corpus()
    for row in train.train_models(corpus_df, str(tmp_path)).collect():
        assert row.accuracy > row.majority_share + 0.1

    tokens_df = corpus_df.select("category", explode(split("clean", " ")).alias("word"))
    vectors_df = spark.read.parquet(str(tmp_path / "word_vectors.parquet"))
    words_df = vectors_df.join(
        tokens_df.groupBy("word").agg(avg("category").alias("leaning")), "word"
    )
    top_words = words_df.sort(desc("n_occurrences"), "word").limit(300).toPandas()
    unit_vectors = np.stack(
        [by_hand.l2_normalize(np.array(values)) for values in top_words.embedding]
    )
    nearest_indices = (unit_vectors @ unit_vectors.T - np.eye(300)).argmax(axis=1)
    assert (
        np.corrcoef(top_words.leaning, top_words.leaning[nearest_indices])[0, 1] > 0.7
    )
