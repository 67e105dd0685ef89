"""Training jobs.

They write ``word_vectors.parquet`` and ``saved_networks.parquet`` in the format that scoring reads,
so an output folder can be opened with ``Inputs``.
"""

import functools
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.ml.feature import StringIndexerModel, Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipmood.functions.labels import CATEGORIES, class_to_category
from clipmood.functions.scores import per_class_columns, predicted_class
from clipmood.jobs.corpus import write_label_index, vector_dataset
from clipmood.operators.embedding import PrecomputedVectors, WordVectors
from clipmood.operators.network import Network
from clipmood.operators.profile import NullReport
from clipmood.operators.scoring import Scorer, score_features
from clipmood.plans.corpus import materialize_split, with_row_key
from clipmood.plans.evaluation import build_holdout_metrics, tally
from clipmood.sources import files
from clipmood.sources.models import load_networks, save_network, make_unique_saved_name
from clipmood.sources.scratch import checkpoint, store
from clipmood.sources.tables import write_partitioned_by_split, write_table
from clipmood.threads import run_concurrently
from clipmood.training import spark_ml
from clipmood.training.networks import MAX_PASSES, STANDARD_LAYERS, fit_networks
from clipmood.training.word_vectors import SkipGram, train_word_vectors


class TrainingBackend(NamedTuple):
    """The pair of functions used to train word vectors and networks."""

    word_vectors: Callable[[DataFrame, SkipGram], DataFrame]
    networks: Callable[..., list[Network]]


SHARDED = TrainingBackend(train_word_vectors, fit_networks)
SPARK_ML = TrainingBackend(spark_ml.train_word_vectors, spark_ml.fit_networks)


def train_and_save_word_vectors(
    corpus: DataFrame, output: str, settings: SkipGram = SkipGram()
) -> DataFrame:
    """Train and save a vector for every word in the corpus."""
    texts = store(with_row_key(corpus).drop("category"))
    return write_table(
        train_word_vectors(texts, settings), f"{output}/word_vectors.parquet"
    )


def train_models(
    corpus: DataFrame,
    output: str,
    settings: SkipGram = SkipGram(),
    layer_sets: Sequence[Sequence[int]] = STANDARD_LAYERS,
    max_passes: int = MAX_PASSES,
    learners: TrainingBackend = SHARDED,
) -> DataFrame:
    """Train word vectors and networks on ``clean, category`` and return the test accuracies.

    Saves the word vectors, the label index, the vector dataset, each network (named by its layers
    and accuracy), the accuracies as JSON, and the null counts between stages. Rows with a null
    text or an unknown category are counted and dropped. Each text is embedded once, and the stored
    vector dataset is reused for both training and evaluation.
    """
    spark = corpus.sparkSession
    null_report = NullReport()
    is_valid = col("clean").isNotNull() & col("category").isin(*CATEGORIES)
    valid_df = store(with_row_key(null_report.watch("corpus", corpus).filter(is_valid)))

    def train_vectors() -> WordVectors:
        vectors_df = learners.word_vectors(
            valid_df.select("clean", "row_key"), settings
        )
        saved_vectors = write_table(vectors_df, f"{output}/word_vectors.parquet")
        return WordVectors(saved_vectors, settings.vector_size)

    vectors, labels = run_concurrently(
        spark, train_vectors, lambda: write_label_index(valid_df, output)
    )
    dataset = null_report.watch(
        "vector_dataset", vector_dataset(valid_df, labels, vectors)
    )
    dataset = write_partitioned_by_split(dataset, f"{output}/vector_dataset.parquet")
    # Label indices also depend on the test rows, so exclude them from training to avoid leakage.
    train_df = dataset.filter("side = 'train'").select(
        "features", "category", "row_key"
    )

    def train_networks() -> list[Network]:
        precomputed = PrecomputedVectors(vectors.size)
        return learners.networks(
            train_df, precomputed, layer_sets, max_passes, settings.seed
        )

    fitted, n_train, label_rows = run_concurrently(
        spark,
        train_networks,
        train_df.count,
        labels.select("label", "category").collect,
    )
    category_order = [category for _, category in sorted(label_rows)]
    networks = [network.with_output_order(category_order) for network in fitted]
    test_df = dataset.filter("side = 'test'").select("features", "category")
    eval_stats = tally(score_features(test_df, networks), networks)
    metric_cols = [
        lit(n_train).cast("bigint").alias("n_train"),
        *build_holdout_metrics(),
    ]
    metrics = checkpoint(eval_stats.select("model_name", "layers", *metric_cols))
    _save_with_accuracy(networks, metrics, output)
    null_report.save(spark, output)
    return metrics


def train_and_predict(
    corpus: DataFrame,
    vectors: WordVectors,
    output: str,
    layers: Sequence[int] = STANDARD_LAYERS[0],
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Fit and save a network on the given word vectors, then reload it and score the test split."""
    spark = corpus.sparkSession
    path = f"{output}/saved_networks.parquet"
    train_df, test_df = materialize_split(corpus)
    [network] = fit_networks(train_df, vectors, [layers], max_passes)
    save_network(spark, network, path)
    scorer = Scorer(vectors, load_networks(spark, path))
    predicted = class_to_category(predicted_class()).alias("predicted_category")
    return scorer.score(test_df, network.name).select(
        *corpus.columns, predicted, *per_class_columns()
    )


def import_spark_ml_models(
    spark: SparkSession,
    word2vec_path: str,
    classifier_glob: str,
    indexer_path: str,
    output: str,
) -> None:
    """Import saved Spark ML models: Word2Vec, a label indexer, and classifiers matching a glob."""
    vectors_df = spark_ml.to_word_vectors(Word2VecModel.load(word2vec_path))
    vectors_df.write.parquet(f"{output}/word_vectors.parquet")
    categories = [
        int(float(label))
        for label in StringIndexerModel.load(indexer_path).labelsArray[0]
    ]
    for path in files.glob(spark, classifier_glob):
        model = MultilayerPerceptronClassificationModel.load(path)
        target_path = f"{output}/saved_networks.parquet/{posixpath.basename(path)}"
        save_network(spark, spark_ml.to_network(model, categories), target_path)


def _save_with_accuracy(
    networks: Sequence[Network], metrics: DataFrame, output: str
) -> None:
    spark = metrics.sparkSession
    model_dir = f"{output}/saved_networks.parquet"
    accuracies = dict(metrics.select("model_name", "accuracy").collect())

    def save(network: Network) -> None:
        name = make_unique_saved_name(
            spark, model_dir, network, accuracies[network.name]
        )
        save_network(spark, network, f"{model_dir}/{name}")

    run_concurrently(spark, *[functools.partial(save, network) for network in networks])
    files.write_json(spark, f"{output}/accuracies.json", accuracies)
