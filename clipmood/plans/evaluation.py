"""Evaluate the networks' classification performance on labelled texts.

The input is a scored DataFrame with ``category`` and ``probabilities``, plus ``model_name`` when
networks are compared. Nearly every report reduces it to a few counts in one aggregation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    least,
    lit,
    percentile,
    posexplode,
    rint,
    row_number,
    transform,
    try_divide,
    when,
)

from clipmood.functions import metrics
from clipmood.functions.arrays import to_list_array, to_matrix
from clipmood.functions.labels import (
    CLASSES,
    SENTIMENTS,
    category_to_class,
    recode,
    class_to_sentiment,
)
from clipmood.functions.metrics import CELLS
from clipmood.functions.scores import confidence, log_loss, predicted_class
from clipmood.functions.text import token_count
from clipmood.operators.network import Network
from clipmood.operators.rank_sum import rank_sum_test
from clipmood.operators.ranking import top_n_per_group
from clipmood.operators.reshape import explode_rows, with_placeholder_rows


def with_outcome(scored: DataFrame) -> DataFrame:
    """Add the class indices ``truth`` and ``prediction``, ``is_right`` (0 or 1) and ``loss``."""
    class_cols = {
        "truth": category_to_class("category"),
        "prediction": predicted_class(),
    }
    is_correct = (col("truth") == col("prediction")).cast("int")
    return scored.withColumns(class_cols).withColumns(
        {"is_right": is_correct, "loss": log_loss(col("truth"))}
    )


def tally(scored: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Return ``layers``, ``n_weights``, ``confusion`` and ``log_loss`` for each network.

    Networks with no scored rows are included.
    """
    model_names = [network.name for network in networks]
    layers = recode(
        "model_name", model_names, [lit(list(network.layers)) for network in networks]
    )
    n_weights = recode(
        "model_name", model_names, [len(network.weights) for network in networks]
    )
    return (
        with_placeholder_rows(with_outcome(scored), model_name=model_names)
        .groupBy("model_name")
        .agg(
            metrics.confusion_counts("truth", "prediction"),
            coalesce(avg("loss"), lit(0.0)).alias("log_loss"),
        )
        .withColumns({"layers": layers, "n_weights": n_weights.cast("bigint")})
    )


def build_classification_report(model_stats: DataFrame) -> DataFrame:
    """Report each network's confusion matrix, losses and per-class precision, recall and F1."""
    per_class_metrics = [
        metric(class_index).alias(f"{metric.__name__}_{name}")
        for class_index, name in enumerate(SENTIMENTS)
        for metric in (metrics.precision, metrics.recall, metrics.f1)
    ]
    return model_stats.select(
        "model_name",
        "layers",
        metrics.n_in(CELLS).alias("n_test"),
        "confusion",
        metrics.hamming_loss().alias("hamming_loss"),
        "log_loss",
        *per_class_metrics,
    )


def build_holdout_metrics() -> list[Column]:
    """Derive ``n_test``, ``majority_share`` and ``accuracy`` from a ``confusion`` column."""
    return [
        metrics.n_in(CELLS).alias("n_test"),
        metrics.majority_share().alias("majority_share"),
        metrics.accuracy().alias("accuracy"),
    ]


def explode_confusion_matrix(model_stats: DataFrame) -> DataFrame:
    """Explode each network's confusion matrix into nine rows for plotting as a heat map."""
    return model_stats.select(
        "model_name",
        explode_rows(
            {
                "true_class": SENTIMENTS[actual],
                "predicted_class": SENTIMENTS[predicted],
                "n_rows": metrics.n_in([(actual, predicted)]),
                "share_of_true": try_divide(
                    metrics.n_in([(actual, predicted)]), metrics.n_true(actual)
                ),
            }
            for actual, predicted in CELLS
        ),
    )


def ranking(model_stats: DataFrame) -> DataFrame:
    """Rank the networks by descending accuracy, breaking ties by fewest weights."""
    model_metrics = model_stats.select(
        "model_name",
        "n_weights",
        metrics.accuracy().alias("accuracy"),
        metrics.macro_f1().alias("macro_f1"),
        metrics.weighted_f1().alias("weighted_f1"),
        (metrics.accuracy() - metrics.majority_share()).alias("gain"),
    )
    rank_window = Window.partitionBy(lit(0)).orderBy(
        desc("accuracy"), "n_weights", "model_name"
    )
    return model_metrics.withColumn("place", row_number().over(rank_window))


def compute_bootstrap_intervals(
    model_stats: DataFrame, n_resamples: int = 1000, seed: int = 777
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each network's accuracy and macro F1.

    Both metrics depend only on the confusion matrix, and a resampled matrix is a multinomial draw
    from the observed one, so the scored rows are read only once.
    """

    def resample(confusion_matrices: pa.Array) -> pa.Array:
        samples = [
            np.random.default_rng(seed).multinomial(
                counts.sum(), counts / max(counts.sum(), 1), n_resamples
            )
            for counts in to_matrix(confusion_matrices)
        ]
        return to_list_array(np.stack(samples))

    observed = model_stats.select(
        "model_name",
        metrics.n_in(CELLS).alias("n_test"),
        metrics.accuracy().alias("accuracy"),
        metrics.macro_f1().alias("macro_f1"),
        arrow_udf(resample, "array<array<bigint>>")
        .asNondeterministic()("confusion")
        .alias("draws"),
    )
    samples = observed.withColumn("confusion", explode("draws"))
    return samples.groupBy("model_name", "n_test").agg(
        first("accuracy").alias("accuracy"),
        percentile(metrics.accuracy(), 0.025).alias("accuracy_low"),
        percentile(metrics.accuracy(), 0.975).alias("accuracy_high"),
        first("macro_f1").alias("macro_f1"),
        percentile(metrics.macro_f1(), 0.025).alias("f1_low"),
        percentile(metrics.macro_f1(), 0.975).alias("f1_high"),
    )


def evaluate_by_source_and_length(scored: DataFrame) -> DataFrame:
    """Compute accuracy and log loss by source and length band, with subtotals labelled 'all'."""
    n_tokens = token_count("clean")
    length_band = (
        when(n_tokens < 10, "short").when(n_tokens < 50, "medium").otherwise("long")
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row into four.
    aggregated = (
        with_outcome(scored)
        .withColumn("length_band", length_band)
        .withColumn("source", explode("sources"))
        .groupBy("source", "length_band")
        .agg(
            F.count("*").alias("n"),
            F.sum("is_right").alias("right"),
            F.sum("loss").alias("loss"),
        )
    )
    totals = aggregated.cube("source", "length_band").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("right") / F.sum("n")).alias("accuracy"),
        (F.sum("loss") / F.sum("n")).alias("log_loss"),
    )
    return totals.fillna("all")


def compute_calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute each network's mean confidence and accuracy in equal-width confidence bins."""
    confidence_bin = least(floor(confidence() * n_bins), lit(n_bins - 1)).cast("int")
    return (
        with_outcome(scored)
        .groupBy("model_name", confidence_bin.alias("bin"))
        .agg(
            F.count("*").alias("n_rows"),
            avg(confidence()).alias("mean_confidence"),
            avg("is_right").alias("accuracy"),
        )
    )


def _explode_one_vs_rest(scored: DataFrame) -> DataFrame:
    """Explode by class, adding ``number``, ``probability`` and true-class flag ``is_inside``."""
    exploded = scored.select(
        "*", posexplode("probabilities").alias("number", "probability")
    )
    return exploded.withColumn(
        "is_inside", category_to_class("category") == col("number")
    )


def area_under_curve(scored: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC per network and class.

    Probabilities are rounded to nine decimals before ranking.
    """
    scaled_probability = floor(col("probability") * 1e9 + 0.5).cast("int")
    one_vs_rest = _explode_one_vs_rest(scored)
    test_results = rank_sum_test(
        one_vs_rest, ["model_name", "number"], scaled_probability, col("is_inside")
    )
    return (
        with_placeholder_rows(
            test_results,
            model_name=[network.name for network in networks],
            number=CLASSES,
        )
        .groupBy("model_name", class_to_sentiment("number").alias("class_name"))
        .agg(
            coalesce(F.max("n_inside"), lit(0)).alias("n_inside"),
            coalesce(F.max("n_outside"), lit(0)).alias("n_outside"),
            F.max("win_share").alias("auc"),
        )
    )


def compute_threshold_curves(scored: DataFrame) -> DataFrame:
    """Compute per-class precision and recall at probability thresholds of 1%, 2%, ... 99%."""
    # Find the highest threshold each row meets, allowing for floating-point multiplication error.
    nearest_percent = rint(col("probability") * 100)
    max_threshold = (
        nearest_percent - (col("probability") < nearest_percent / 100).cast("int")
    ).cast("int")
    binned = _explode_one_vs_rest(scored).select(
        "number", max_threshold.alias("percent"), "is_inside"
    )
    histogram = (
        with_placeholder_rows(binned, number=CLASSES, percent=range(1, 100))
        .groupBy("number", "percent")
        .agg(F.count("is_inside").alias("n"), count_if("is_inside").alias("n_inside"))
    )
    class_window = Window.partitionBy("number")
    cumulative_window = class_window.orderBy(desc("percent"))
    n_flagged = F.sum("n").over(cumulative_window)
    n_true_positives = F.sum("n_inside").over(cumulative_window)
    curves = histogram.select(
        class_to_sentiment("number").alias("class_name"),
        col("percent").alias("threshold_percent"),
        n_flagged.alias("n_flagged"),
        n_true_positives.alias("n_right"),
        metrics.ratio(n_true_positives, n_flagged).alias("class_precision"),
        metrics.ratio(n_true_positives, F.sum("n_inside").over(class_window)).alias(
            "class_recall"
        ),
    )
    return curves.filter(col("threshold_percent").between(1, 99))


def run_mcnemar_test(model_scores: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Run McNemar's test for each pair of networks, using their per-row ``scores``."""
    # Aggregate by true class and combination of predictions before expanding to network pairs.
    prediction_counts = model_scores.groupBy(
        category_to_class("category").alias("truth"),
        transform("scores", lambda scores: predicted_class(scores)).alias("answers"),
    ).agg(F.count("*").alias("n"))

    def count_where(condition: str) -> Column:
        return expr(f"coalesce(sum(n) FILTER (WHERE {condition}), 0)")

    model_names = lit([network.name for network in networks])
    model_pairs = (
        with_placeholder_rows(prediction_counts, n=[0])
        .select("*", posexplode(model_names).alias("at_a", "model_a"))
        .select("*", posexplode(model_names).alias("at_b", "model_b"))
        .filter(col("model_a") < col("model_b"))
        .withColumns({"a": get("answers", "at_a"), "b": get("answers", "at_b")})
        .groupBy("model_a", "model_b")
        .agg(
            count_where("a != b").alias("n_differ"),
            count_where("a = truth AND b != truth").alias("only_a_right"),
            count_where("b = truth AND a != truth").alias("only_b_right"),
        )
    )
    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return model_pairs.withColumn(
        "chi_square", try_divide(F.pow(only_a - only_b, 2), only_a + only_b)
    )


def find_confident_errors(scored: DataFrame, count: int = 20) -> DataFrame:
    """Return the most confidently misclassified distinct texts per (true, predicted) class pair."""
    misclassified = (
        with_outcome(scored)
        .filter(col("is_right") == 0)
        .groupBy(
            class_to_sentiment("truth").alias("true_class"),
            class_to_sentiment("prediction").alias("predicted_class"),
            "clean",
        )
        .agg(F.max(confidence()).alias("confidence"))
    )
    group_cols = ["true_class", "predicted_class"]
    top_errors = top_n_per_group(
        misclassified, group_cols, [desc("confidence"), "clean"], count
    )
    return top_errors.select(*group_cols, "place", "clean", "confidence")
