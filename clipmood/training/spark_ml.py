"""Train with Spark ML's built-in estimators and convert models saved by Spark ML.

The results have the same format as those of the sharded trainers, so either can be scored and
evaluated. ``Word2Vec`` is suitable when the vocabulary fits in the memory of a single process.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clipmood.functions.labels import CATEGORIES, CLASSES, category_to_class
from clipmood.functions.text import tokens
from clipmood.operators.embedding import Embedder
from clipmood.operators.network import Network, build_network_name
from clipmood.sources.scratch import checkpoint
from clipmood.training.networks import MAX_PASSES, SEED
from clipmood.training.word_vectors import SkipGram


def train_word_vectors(
    texts: DataFrame, settings: SkipGram = SkipGram(), partitions: int | None = None
) -> DataFrame:
    """Train ``Word2Vec`` on the ``clean`` column and return ``word, embedding`` rows."""
    estimator = Word2Vec(
        vectorSize=settings.vector_size,
        windowSize=settings.window_size,
        minCount=settings.min_count,
        seed=settings.seed,
        numPartitions=partitions or texts.sparkSession.sparkContext.defaultParallelism,
        inputCol="tokens",
    )
    return to_word_vectors(estimator.fit(texts.select(tokens("clean").alias("tokens"))))


def fit_networks(
    texts: DataFrame,
    vectors: Embedder,
    layer_sets: Sequence[Sequence[int]],
    max_passes: int = MAX_PASSES,
    seed: int = SEED,
) -> list[Network]:
    """Fit one network per layer configuration, with at most ``max_passes`` L-BFGS iterations."""
    train_df = _checkpoint_training_data(texts, vectors)
    estimator = MultilayerPerceptronClassifier(maxIter=max_passes, seed=seed)
    return [
        to_network(estimator.setLayers(list(layers)).fit(train_df))
        for layers in layer_sets
    ]


def fit_linear(texts: DataFrame, vectors: Embedder, penalty: float) -> Network:
    """Fit an L2-regularised logistic regression and return it as a network with no hidden layers.

    Minimises log loss plus ``penalty`` times the sum of squared weights. Biases are not penalised.
    Empty input yields a model that assigns equal probability to all classes.
    """
    train_df = _checkpoint_training_data(texts, vectors)
    layers = (vectors.size, len(CLASSES))
    if train_df.isEmpty():
        return Network("linear", layers, np.zeros((vectors.size + 1) * len(CLASSES)))
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2 * penalty,
        standardization=False,
        maxIter=1000,
        tol=1e-12,
    )
    model = estimator.fit(train_df)
    weights = np.append(
        model.coefficientMatrix.toArray().T, model.interceptVector.toArray()
    )
    return Network("linear", layers, weights)


def to_network(
    model: MultilayerPerceptronClassificationModel,
    categories: Sequence[int] = CATEGORIES,
) -> Network:
    """Convert a fitted classifier to a ``Network``, mapping labels 0, 1 and 2 to ``categories``."""
    layers = tuple(model.getLayers())
    return Network(
        build_network_name(layers), layers, model.weights.toArray(), tuple(categories)
    )


def to_word_vectors(model: Word2VecModel) -> DataFrame:
    """Convert a fitted ``Word2VecModel`` to a DataFrame of ``word, embedding``."""
    embedding = vector_to_array(col("vector"), "float32").alias("embedding")
    return model.getVectors().select("word", embedding)


def _checkpoint_training_data(texts: DataFrame, vectors: Embedder) -> DataFrame:
    # The label metadata preserves all three output classes even if a class has no rows.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
    return checkpoint(
        vectors.embed(texts, features="clean").select(
            array_to_vector(col("features")).alias("features"),
            category_to_class("category")
            .cast("double")
            .alias("label", metadata=label_metadata),
        )
    )
