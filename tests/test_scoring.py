import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from clipmood.functions.labels import SENTIMENTS, category_to_class
from clipmood.functions.scores import log_loss, predicted_class
from clipmood.operators import lookup
from clipmood.operators.embedding import WordVectors
from clipmood.operators.network import Network
from clipmood.operators.scoring import Scorer
from clipmood.plans.evaluation import (
    run_mcnemar_test,
    build_classification_report,
    tally,
)
from clipmood.sources import models
from clipmood.training.spark_ml import to_network
from tests import by_hand

TEXTS = [
    "good dog good",
    "good unknown bad",
    "none is known",
    None,
    " ".join(["bad day"] * 5000),
]


def _create_text_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id int, clean string")


def test_embedding_is_mean_over_all_tokens(either_inputs):
    embedded_df = either_inputs.word_vectors().embed(
        _create_text_df(either_inputs.spark, TEXTS * 9), v="clean"
    )
    rows = embedded_df.collect()
    assert len(rows) == len(TEXTS) * 9
    for row in rows:
        assert row.v == (
            row.clean and pytest.approx(by_hand.vector(row.clean), abs=1e-12)
        )


def test_similarity_is_zero_for_zero_vector_and_null_for_null_text(either_inputs):
    pairs_df = _create_text_df(either_inputs.spark, TEXTS[:4]).withColumn(
        "other", lit("dog good good")
    )
    similarity_df = either_inputs.word_vectors().with_similarity(
        pairs_df, "clean", "other"
    )
    cosine = by_hand.l2_normalize(by_hand.vector(TEXTS[0])) @ by_hand.l2_normalize(
        by_hand.vector(TEXTS[1])
    )
    actual = [row.similarity for row in similarity_df.sort("id").collect()]
    assert actual == [pytest.approx(1), pytest.approx(cosine), 0, None]


def test_every_network_scores_every_text(spark, scorer):
    rows = scorer.score_with_each(_create_text_df(spark, TEXTS).dropna()).collect()
    assert len(rows) == 4 * len(by_hand.NETWORKS)
    for row in rows:
        assert row.probabilities == pytest.approx(
            by_hand.probabilities(row.clean, row.model_name)
        )


def test_scores_and_metrics_match_spark_ml(inputs, cleaner, scorer):
    corpus_df = inputs.corpus(cleaner).withColumn(
        "label", category_to_class("category") * 1.0
    )
    train_df = scorer.vectors.embed(corpus_df, features="clean")
    train_df = train_df.withColumn("features", array_to_vector(col("features")))
    model = MultilayerPerceptronClassifier(
        layers=[100, 5, 4, 3], maxIter=15, seed=1
    ).fit(train_df)
    networks = [to_network(model)]

    scored_df = Scorer(scorer.vectors, networks).score_with_each(corpus_df)
    report = build_classification_report(tally(scored_df, networks)).first()

    def get_spark_ml_metric(metric: str, label: int = 0):
        evaluator = MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=label
        )
        return pytest.approx(evaluator.evaluate(model.transform(train_df)), rel=1e-9)

    assert report.log_loss == get_spark_ml_metric("logLoss")
    assert report.hamming_loss == get_spark_ml_metric("hammingLoss")
    assert report.precision_positive == get_spark_ml_metric("precisionByLabel", 0)
    assert report.recall_negative == get_spark_ml_metric("recallByLabel", 1)
    assert report.f1_normal == get_spark_ml_metric("fMeasureByLabel", 2)


def test_metrics_are_zero_for_never_predicted_class(spark):
    network = Network("stubborn", (1, 3), np.zeros(6))
    rows = [("stubborn", category, [0.5, 0.25, 0.25]) for category in (1, 1, -1, 0)]
    schema = "model_name string, category int, probabilities array<double>"
    report = build_classification_report(
        tally(spark.createDataFrame(rows, schema), [network])
    ).first()
    assert report.confusion == [2, 0, 0, 1, 0, 0, 1, 0, 0]
    assert [report[f"precision_{name}"] for name in SENTIMENTS] == [0.5, 0, 0]
    assert [report[f"f1_{name}"] for name in SENTIMENTS] == [2 / 3, 0, 0]


def test_ties_resolve_to_lowest_class_and_log_loss_is_finite(spark):
    df = spark.createDataFrame([([0.0, 0.5, 0.5],)], "probabilities array<double>")
    assert df.select(predicted_class(), log_loss(lit(0))).first() == (1, -np.log(1e-15))


def test_save_and_load_preserve_output_order(spark, scorer, tmp_path):
    network = scorer.networks[0]
    features = np.random.default_rng(0).normal(size=(300, 100))
    models.save_network(
        spark, network.with_output_order([0, 1]), str(tmp_path / "model")
    )
    [loaded] = models.load_networks(spark, str(tmp_path))
    assert loaded.categories == (0, 1, -1)
    assert loaded.probabilities(features) == pytest.approx(
        network.probabilities(features)
    )


def test_networks_with_identical_layers_load_by_saved_name(inputs, scorer, tmp_path):
    spark = inputs.spark
    model_dir = str(tmp_path / "my models")
    network = scorer.networks[0]
    names = []
    for _ in range(2):
        names.append(models.make_unique_saved_name(spark, model_dir, network, 0.85))
        models.save_network(spark, network, f"{model_dir}/{names[-1]}")
        assert [
            net.name for net in models.load_networks(spark, model_dir, names[0])
        ] == names[:1]
    assert names == [f"{network.name}_ac_0.85", f"{network.name}_ac_0.85_v2"]
    assert [
        net.name for net in models.load_networks(spark, model_dir, models.regular)
    ] == names
    with pytest.raises(ValueError, match="same name"):
        models.load_networks(spark, model_dir, network.name)
    with pytest.raises(ValueError, match="unknown model"):
        inputs.networks("MLP_LAYERS100_200_3")


def test_lookup_table_over_broadcast_limit_is_not_collected(inputs, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 10_000)
    monkeypatch.delattr(type(inputs.table("word_vectors")), "toArrow")
    lookup.WordTable(inputs.table("word_vectors"), col)


def test_broadcasts_only_frequent_words_of_large_vocabulary(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = SparkContext.broadcast

    def record_broadcast(context, value):
        broadcast_sizes.append(value["table"].nbytes if isinstance(value, dict) else 0)
        return original_broadcast(context, value)

    monkeypatch.setattr(SparkContext, "broadcast", record_broadcast)
    vectors_df = spark.range(100_000).selectExpr(
        "'w' || id AS word",
        "if(id < 100, 50, 1) AS n_occurrences",
        "array_repeat(float(id), 100) AS embedding",
    )
    vectors = WordVectors(vectors_df)
    texts = ["w1 w3", "w2 w99998", "w4 unknown", None, "w1 w3"]
    assert 0 < sum(broadcast_sizes) < 100_000
    rows = vectors.embed(_create_text_df(spark, texts), v="clean").sort("id").collect()
    assert [row.v for row in rows] == [
        mean and [mean] * 100 for mean in (2, 50_000, 2, None, 2)
    ]
    pairs_df = _create_text_df(spark, texts).withColumn(
        "other", expr("if(id = 0, 'w500', 'w5')")
    )
    similarity_rows = (
        vectors.with_similarity(pairs_df, "clean", "other").sort("id").collect()
    )
    assert [row.similarity for row in similarity_rows] == [1, 1, 1, None, 1]


def test_lookup_limits_bytes_per_batch(inputs):
    def get_batch_bytes(entries, texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    word_table = lookup.WordTable(inputs.table("word_vectors"), array)
    texts_df = inputs.spark.range(4000, numPartitions=1)
    texts_df = texts_df.withColumn("clean", expr("repeat('good ', 1000) || id"))
    sizes_df = word_table.apply(
        texts_df, get_batch_bytes, "bigint", {"n_bytes": ["clean"]}
    )
    assert sizes_df.agg(F.max("n_bytes")).first()[0] <= 2**20
    rows = (
        inputs.word_vectors()
        .with_unknown_tokens(texts_df, "clean")
        .drop("clean")
        .collect()
    )
    assert rows == [(n, [str(n)]) for n in range(4000)]


def test_join_lookup_is_correct_across_multiple_blocks(joining_inputs, monkeypatch):
    monkeypatch.setattr(lookup, "BLOCK_BYTES", 100)
    texts_df = _create_text_df(joining_inputs.spark, TEXTS[:3] * 7).repartition(2)
    rows = (
        joining_inputs.word_vectors()
        .with_unknown_tokens(texts_df, "clean")
        .sort("id")
        .collect()
    )
    assert [row.unknown_tokens for row in rows] == [
        [],
        ["unknown"],
        ["none", "is", "known"],
    ] * 7


def test_mcnemar_result_is_empty_for_single_network(spark, scorer):
    single_scorer = Scorer(scorer.vectors, scorer.networks[:1])
    scored_df = single_scorer.score_side_by_side(
        _create_text_df(spark, TEXTS[:2]).withColumn("category", lit(1))
    )
    assert run_mcnemar_test(scored_df, single_scorer.networks).isEmpty()
