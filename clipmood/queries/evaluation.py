"""Queries that evaluate the saved networks on the labelled corpus."""

from pyspark.sql import DataFrame, SparkSession

from clipmood.functions.labels import SENTIMENTS, is_training
from clipmood.inputs import Inputs, Tables
from clipmood.jobs.evaluate import record_best_network, write_reports
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.scoring import Scorer
from clipmood.plans import evaluation
from clipmood.queries.shared_sql import (
    ACCURACY_AND_LOSS,
    ALL_SCORES_CTES,
    DEFAULT_SCORES_CTES,
    WITH_CORPUS,
)
from clipmood.sources.models import NetworkSelector, regular
from clipmood.sources.scratch import new_scratch_path


def _load_corpus_and_scorer(
    spark: SparkSession, tables: Tables, selector: NetworkSelector = None
) -> tuple[DataFrame, Scorer]:
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer(selector)
    return inputs.corpus(cleaner), scorer


def evaluate_saved_networks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write each regular network's confusion matrix, losses and per-class metrics on the test set."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables, regular)
    scored = scorer.score_with_each(corpus.filter(~is_training()))
    return write_reports(scored, scorer.networks, new_scratch_path(spark, "reports"))


_PER_CLASS_CTE = """
per_class AS (
    SELECT model_name, number, count(*) FILTER (truth = number) AS n_true,
           count(*) FILTER (prediction = number) AS n_predicted,
           count(*) FILTER (truth = number AND prediction = number) AS n_right,
           coalesce(n_right / nullif(n_predicted, 0), 0) AS precision,
           coalesce(n_right / nullif(n_true, 0), 0) AS recall,
           coalesce(2 * n_right / nullif(n_true + n_predicted, 0), 0) AS f1,
           [count(*) FILTER (truth = number AND prediction = 0),
            count(*) FILTER (truth = number AND prediction = 1),
            count(*) FILTER (truth = number AND prediction = 2)] AS cells
    FROM outcomes, classes GROUP BY model_name, number
)"""

_CLASS_METRICS = ", ".join(
    f"max({metric}) FILTER (number = {class_index}) AS {metric}_{class_name}"
    for class_index, class_name in enumerate(SENTIMENTS)
    for metric in ("precision", "recall", "f1")
)

EVALUATE_SAVED_NETWORKS_SQL = f"""{WITH_CORPUS},{ALL_SCORES_CTES},
outcomes AS (
    FROM corpus JOIN scores USING (clean)
    WHERE side = 'test' AND starts_with(model_name, 'mlp_layers')
),{_PER_CLASS_CTE},
overall AS (SELECT model_name, count(*) AS n_test, {ACCURACY_AND_LOSS} FROM outcomes GROUP BY 1),
measures AS (
    SELECT model_name, flatten(list(cells ORDER BY number)) AS confusion, {_CLASS_METRICS}
    FROM per_class GROUP BY model_name
)
SELECT model_name, layers, n_test, confusion, 1 - accuracy AS hamming_loss, log_loss,
       measures.* EXCLUDE (model_name, confusion)
FROM saved_networks JOIN overall USING (model_name) JOIN measures USING (model_name)"""


def confusion_matrices(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each network's confusion matrix on the full corpus, one row per cell for a heat map."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    confusion_counts = evaluation.tally(scorer.score_with_each(corpus), scorer.networks)
    return evaluation.explode_confusion_matrix(confusion_counts)


_WITH_OUTCOMES = f"{WITH_CORPUS},{ALL_SCORES_CTES}, outcomes AS (FROM corpus JOIN scores USING (clean))"

CONFUSION_MATRICES_SQL = f"""{_WITH_OUTCOMES},{_PER_CLASS_CTE}
SELECT model_name, actual.class_name AS true_class, guess.class_name AS predicted_class,
       cells[guess.number + 1] AS n_rows, n_rows / nullif(n_true, 0) AS share_of_true
FROM per_class JOIN classes actual USING (number), classes guess"""


def compare_networks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank all networks by accuracy on the full corpus and record the best for the scoring job."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    output_path = new_scratch_path(spark, "comparison")
    return record_best_network(
        scorer.score_with_each(corpus), scorer.networks, output_path
    )


COMPARE_NETWORKS_SQL = f"""{_WITH_OUTCOMES},{_PER_CLASS_CTE}
SELECT model_name, any_value(len(weights)) AS n_weights, sum(n_right) / sum(n_true) AS accuracy,
       avg(f1) AS macro_f1, sum(f1 * n_true) / sum(n_true) AS weighted_f1,
       accuracy - max(n_true) / sum(n_true) AS gain,
       row_number() OVER (ORDER BY accuracy DESC, n_weights, model_name)::INT AS place
FROM per_class JOIN saved_networks USING (model_name) GROUP BY model_name"""


def accuracy_intervals(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute bootstrap confidence intervals for each network's test accuracy and macro F1."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    scored = scorer.score_with_each(corpus.filter(~is_training()))
    return evaluation.compute_bootstrap_intervals(
        evaluation.tally(scored, scorer.networks)
    )


def metrics_by_source_and_length(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the default network's accuracy and log loss by source and text length, with subtotals."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    return evaluation.evaluate_by_source_and_length(
        scorer.score(inputs.corpus_with_sources(cleaner))
    )


METRICS_BY_SOURCE_AND_LENGTH_SQL = f"""{WITH_CORPUS},{DEFAULT_SCORES_CTES}
SELECT coalesce(source, 'all') AS source, coalesce(band, 'all') AS length_band,
       count(*) AS n_rows, {ACCURACY_AND_LOSS}
FROM (
    SELECT *, CASE WHEN n_tokens < 10 THEN 'short' WHEN n_tokens < 50 THEN 'medium'
                   ELSE 'long' END AS band
    FROM by_source JOIN scores USING (clean)
)
GROUP BY CUBE (source, band)"""


def calibration_bins(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare each network's mean confidence with its accuracy in each calibration bin."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    return evaluation.compute_calibration_bins(scorer.score_with_each(corpus))


CALIBRATION_BINS_SQL = f"""{_WITH_OUTCOMES}
SELECT model_name, least(floor(10 * list_max(p)), 9)::INT AS bin, count(*) AS n_rows,
       avg(list_max(p)) AS mean_confidence, avg((prediction = truth)::INT) AS accuracy
FROM outcomes GROUP BY model_name, bin"""


def class_auc(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each network and class."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    return evaluation.area_under_curve(scorer.score_with_each(corpus), scorer.networks)


CLASS_AUC_SQL = f"""{_WITH_OUTCOMES},
ranked AS (
    SELECT model_name, classes.class_name, truth = number AS is_inside,
           (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mean_rank
    FROM outcomes, classes
    WINDOW by_probability AS (PARTITION BY model_name, number ORDER BY round(p[number + 1], 9))
)
SELECT model_name, class_name, count(*) FILTER (is_inside) AS n_inside,
       count(*) FILTER (NOT is_inside) AS n_outside,
       (avg(mean_rank) FILTER (is_inside) - (n_inside + 1) / 2) / nullif(n_outside, 0) AS auc
FROM ranked GROUP BY model_name, class_name"""


def class_threshold_curves(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute per-class precision-recall curves to tune a threshold for the low-recall normal class."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables, DEFAULT_NETWORK)
    return evaluation.compute_threshold_curves(scorer.score(corpus))


CLASS_THRESHOLD_CURVES_SQL = f"""{WITH_CORPUS},{DEFAULT_SCORES_CTES}
SELECT classes.class_name, step::INT AS threshold_percent,
       count(*) FILTER (p[number + 1] >= step / 100) AS n_flagged,
       count(*) FILTER (p[number + 1] >= step / 100 AND truth = number) AS n_right,
       coalesce(n_right / nullif(n_flagged, 0), 0) AS class_precision,
       coalesce(n_right / nullif(count(*) FILTER (truth = number), 0), 0) AS class_recall
FROM corpus JOIN scores USING (clean), classes, range(1, 100) steps(step)
GROUP BY classes.class_name, step"""


def network_disagreement(spark: SparkSession, tables: Tables) -> DataFrame:
    """Run McNemar's test on each pair of networks to check whether depth improves accuracy."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables)
    return evaluation.run_mcnemar_test(
        scorer.score_side_by_side(corpus), scorer.networks
    )


NETWORK_DISAGREEMENT_SQL = f"""{_WITH_OUTCOMES}
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.prediction <> b.prediction) AS n_differ,
       count(*) FILTER (a.prediction = truth AND b.prediction <> truth) AS only_a_right,
       count(*) FILTER (b.prediction = truth AND a.prediction <> truth) AS only_b_right,
       pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0) AS chi_square
FROM outcomes a JOIN scores b ON a.clean = b.clean AND a.model_name < b.model_name
GROUP BY model_a, model_b"""


def confident_errors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the default network's 20 most confident errors per (true, predicted) class pair."""
    corpus, scorer = _load_corpus_and_scorer(spark, tables, DEFAULT_NETWORK)
    return evaluation.find_confident_errors(scorer.score(corpus))


CONFIDENT_ERRORS_SQL = f"""{WITH_CORPUS},{DEFAULT_SCORES_CTES}
SELECT class_name AS true_class, sentiment AS predicted_class,
       row_number() OVER (
           PARTITION BY class_name, sentiment ORDER BY list_max(p) DESC, clean
       )::INT AS place,
       clean, list_max(p) AS confidence
FROM (SELECT DISTINCT clean, class_name FROM corpus) JOIN scores USING (clean)
WHERE class_name <> sentiment QUALIFY place <= 20"""
