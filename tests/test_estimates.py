"""Test sketch and bootstrap estimates against exact counts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, translate

from clipmood.plans.corpus import SOURCES
from clipmood.plans.vocabulary import estimate_vocabulary_size, find_frequent_words
from clipmood.queries import engagement, evaluation, vocabulary
from tests import by_hand


def _assert_frequency_estimates(rows: list, counts: Counter) -> None:
    total = counts.total()
    estimates = {row.word: row.estimate for row in rows}
    assert {row.n_tokens for row in rows} == {total}
    assert {word for word, n in counts.items() if n >= 0.002 * total} <= set(estimates)
    for word, estimate in estimates.items():
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_approx_engagement_quantiles(spark, made_up_dir):
    videos = by_hand.videos()
    rows = engagement.approx_engagement_quantiles(spark, made_up_dir).collect()
    assert len(rows) == len({video["sentiment"] for video in videos}) * 4 * 5
    for row in rows:
        values = np.array(
            [v[row.counter] for v in videos if v["sentiment"] == row.sentiment]
        )
        rank = row.percent_point / 100 * len(values)
        assert row.n_rows == len(values)
        assert row.estimate in values
        assert (
            np.sum(values < row.estimate) - 1
            <= rank
            <= np.sum(values <= row.estimate) + 1
        )


def test_approx_vocabulary_size(spark, made_up_dir):
    tokens = {
        s: [t for text, _ in by_hand.pairs(s) for t in by_hand.tokens(text)]
        for s in SOURCES
    }
    tokens["all"] = [token for source in SOURCES for token in tokens[source]]
    rows = vocabulary.approx_vocabulary_size(spark, made_up_dir).collect()
    assert {row.source: row[1:] for row in rows} == {
        source: (len(source_tokens), pytest.approx(len(set(source_tokens)), rel=0.05))
        for source, source_tokens in tokens.items()
    }


def test_vocabulary_estimate_handles_high_cardinality_and_empty_source(spark, cleaner):
    word = translate(col("id").cast("string"), "0123456789", "jkmopqvxyz")
    texts_df = spark.range(300_000).select(
        word.alias("clean_text"), lit("reviews").alias("source")
    )
    sizes = {
        row.source: row[1:]
        for row in estimate_vocabulary_size(texts_df, cleaner).collect()
    }
    assert (
        sizes["reviews"] == sizes["all"] == (300_000, pytest.approx(300_000, rel=0.05))
    )
    assert sizes["short_posts"] == (0, 0)


def test_approx_frequent_words(spark, made_up_dir):
    rows = vocabulary.approx_frequent_words(spark, made_up_dir).collect()
    for category in (1, -1, 0):
        texts = [
            row["clean"] for row in by_hand.corpus() if row["category"] == category
        ]
        category_rows = [row for row in rows if row.category == category]
        _assert_frequency_estimates(category_rows, Counter(" ".join(texts).split()))


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark):
    word_ids = np.random.default_rng(5).zipf(1.1, (3000, 100))
    texts = [(1, " ".join(map(str, row))) for row in word_ids]
    rows = find_frequent_words(
        spark.createDataFrame(texts, "category int, clean string")
    ).collect()
    _assert_frequency_estimates(rows, Counter(map(str, word_ids.ravel())))


def test_accuracy_intervals_match_row_level_bootstrap(spark, made_up_dir):
    test_rows = [row for row in by_hand.corpus() if row["is_test"]]
    labels = np.array([row["truth"] for row in test_rows])
    bootstrap_indices = np.random.default_rng(0).integers(
        0, len(labels), (5000, len(labels))
    )

    def accuracy(y_true, y_pred):
        return np.mean(y_true == y_pred, axis=-1)

    def macro_f1(y_true, y_pred):
        masks = [(y_true == label, y_pred == label) for label in range(3)]
        return np.mean(
            [2 * (a & b).sum(-1) / (a.sum(-1) + b.sum(-1)) for a, b in masks], axis=0
        )

    rows = evaluation.accuracy_intervals(spark, made_up_dir).collect()
    assert dict(row[:2] for row in rows) == dict.fromkeys(by_hand.NETWORKS, len(labels))
    for row in rows:
        scores = [
            by_hand.probabilities(example["clean"], row.model_name)
            for example in test_rows
        ]
        predictions = np.argmax(scores, axis=1)
        for metric, (value, *bounds) in ((accuracy, row[2:5]), (macro_f1, row[5:8])):
            draws = metric(labels[bootstrap_indices], predictions[bootstrap_indices])
            assert value == pytest.approx(metric(labels, predictions))
            assert bounds == pytest.approx(
                np.quantile(draws, [0.025, 0.975]), abs=draws.std() / 2
            )
