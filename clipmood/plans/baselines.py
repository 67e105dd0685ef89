"""Baseline classifiers to compare the networks against.

Each is fitted on the training split of a corpus and returns the scored test split.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, log

from clipmood.functions.labels import CATEGORIES, CLASSES, class_to_category
from clipmood.functions.scores import per_class_columns, predicted_class
from clipmood.functions.text import token_count, tokens
from clipmood.operators.embedding import WordVectors
from clipmood.operators.scoring import Scorer
from clipmood.plans.corpus import PAIR_COLUMNS, materialize_split
from clipmood.sources.scratch import checkpoint
from clipmood.threads import run_concurrently
from clipmood.training.spark_ml import fit_linear


def softmax_regression(
    corpus: DataFrame, vectors: WordVectors, l2_penalty: float = 5e-4
) -> DataFrame:
    """Fit an L2-regularised linear classifier on the text embeddings and score the test split."""
    train_df, test_df = materialize_split(corpus)
    network = fit_linear(train_df, vectors, l2_penalty)
    return (
        Scorer(vectors, [network])
        .score(test_df, network.name)
        .select(*PAIR_COLUMNS, *per_class_columns())
    )


def naive_bayes(corpus: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes on word counts with Laplace smoothing and score the test split.

    The model stores three log-likelihoods per word as ``WordVectors``. Unseen words are ignored.
    """
    train_df, test_df = materialize_split(corpus)
    class_counts = array(*[count_if(col("category") == c) for c in CATEGORIES]).alias(
        "n"
    )
    words = train_df.select("category", explode(tokens("clean")).alias("word"))
    word_counts, (n_texts,) = run_concurrently(
        corpus.sparkSession,
        lambda: checkpoint(words.groupBy("word").agg(class_counts)),
        train_df.agg(class_counts).first,
    )
    token_totals = [F.sum(col("n")[class_index]) for class_index in CLASSES]
    vocab_size, *n_tokens = word_counts.agg(count("*"), *token_totals).first()
    log_likelihoods = [
        log((col("n")[c] + 1) / (lit(n_tokens[c]) + vocab_size)) for c in CLASSES
    ]
    model = WordVectors(word_counts.withColumn("embedding", array(*log_likelihoods)))

    def joint_log_likelihood(class_index: int) -> Column:
        log_prior = (
            math.log(n_texts[class_index] / sum(n_texts))
            if n_texts[class_index]
            else None
        )
        return col("mean_likelihood")[class_index] * col("length") + log_prior

    scored = (
        model.embed(test_df, mean_likelihood="clean")
        .withColumn("length", token_count("clean"))
        .withColumn("scores", array(*map(joint_log_likelihood, CLASSES)))
    )
    predicted_category = class_to_category(predicted_class("scores")).alias(
        "predicted_category"
    )
    return scored.select(
        *PAIR_COLUMNS, predicted_category, *per_class_columns("scores", "score")
    )
