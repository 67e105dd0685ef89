"""The abusive texts here, and the insults with the stem "grxz", are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clipmood.llm.label_model import fit_label_model
from clipmood.llm.toxicity import fit_toxicity
from tests.llm.corpora import create_corpus_df, collect_in_order, generate_text


def corpus() -> list[tuple[int, str]]:
    insults = {0: "you stupid idiot", 1: "grxz{0} grxz{0}a"}
    return [
        (n, f"{generate_text(n, 40)} {insults.get(n % 13, '').format(n)}.")
        for n in range(650)
    ]


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    y_true = rng.random(40_000) < 0.2
    tpr = np.array([0.8, 0.6, 0.5, 0.7, 0.4])
    fpr = np.array([0.02, 0.01, 0.03, 0.02, 0.1])
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack(
        [votes, votes[:, 4] & (rng.random(len(y_true)) < 0.9)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        patterns, counts, np.full(len(patterns), np.nan), np.ones(6, bool)
    )
    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        y_true @ votes / votes.sum(axis=0), abs=0.04
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.8 > 0.1 > abs(model.correlations[0, 1])
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.95


def test_learns_unknown_insults_from_labels_and_scores_edge_cases(spark):
    rows = corpus()
    labels = [(n, int(n % 13 < 2)) for n in range(200)] + [
        (None, 1),
        (5, None),
        (0, 0),
        (9999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = fit_toxicity(create_corpus_df(spark, rows), labels_df)
    long_text = generate_text(1, 60_000)
    edge_cases = [
        (None, None),
        (1, ""),
        (1, long_text),
        *[(1, f"{long_text} GRXZY! grxzu, Idiot")] * 2,
    ]
    docs = create_corpus_df(spark, rows + edge_cases).withColumn(
        "score", lit("replaced")
    )
    scored_rows = collect_in_order(model.score(docs))
    assert [row.predicted for row in scored_rows] == [n % 13 < 2 for n, _ in rows] + [
        0,
        0,
        0,
        1,
        1,
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    clean_rows = collect_in_order(model.keep_clean(docs))
    assert [row.row for row in clean_rows] == [
        row.row for row in scored_rows if not row.predicted
    ]
    assert clean_rows[0].score == "replaced"


def test_learns_from_weak_supervision_only(spark):
    docs = create_corpus_df(spark, corpus())
    scored_rows = collect_in_order(fit_toxicity(docs).score(docs))
    assert [row.predicted for row in scored_rows] == [
        row.doc_id % 13 == 0 for row in scored_rows
    ]


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = fit_toxicity(create_corpus_df(spark, []))
    assert model.score(create_corpus_df(spark, [])).collect() == []
    assert model.score(create_corpus_df(spark, [(1, "idiot")])).first().predicted == 0
