"""Analyse how engagement (plays, comments, likes and shares) relates to video sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    bround,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    rint,
    sqrt,
    try_divide,
    when,
)

from clipmood.functions.labels import class_to_sentiment
from clipmood.functions.scores import net_score
from clipmood.operators.rank_sum import rank_sum_test
from clipmood.operators.reshape import explode_rows
from clipmood.operators.running import describe, mean_rank, with_running_totals
from clipmood.sources.schemas import COUNTERS
from clipmood.sources.scratch import checkpoint

_POLAR_SENTIMENTS = ("positive", "negative")


def _unpivot_counters(videos: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the four engagement counters into ``counter`` and ``amount`` columns."""
    return videos.select(
        *id_cols,
        explode_rows({"counter": name, "amount": col(name)} for name in COUNTERS),
    )


def _fill_missing_counters(stats: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Ensure every counter has a row, even for empty input, filling null ``count_cols`` with 0."""
    one_row = stats.sparkSession.range(0, 1, numPartitions=1)
    counters = one_row.select(explode(lit(list(COUNTERS))).alias("counter"))
    return counters.join(broadcast(stats), "counter", "left").fillna(
        0, list(count_cols)
    )


def compute_stats_by_sentiment(predictions: DataFrame) -> DataFrame:
    """Compute exact counter statistics for positive and negative rows, rounded to two decimals."""
    with_sentiment = predictions.withColumn(
        "sentiment", class_to_sentiment("prediction")
    )
    amounts = _unpivot_counters(
        with_sentiment.filter(col("sentiment").isin(*_POLAR_SENTIMENTS)), "sentiment"
    )
    stat_cols = ("mean", "std", "min_value", "p25", "p50", "p75", "max_value")
    return describe(amounts, ["sentiment", "counter"], "amount").select(
        "sentiment",
        "counter",
        col("n_values").alias("n_rows"),
        *[bround(name, 2).alias(name) for name in stat_cols],
    )


def estimate_quantiles(
    scored: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate each counter's quantiles per sentiment, with rank error at most 1/accuracy."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = scored.groupBy("sentiment").agg(
        count("*").alias("n_rows"),
        *[
            percentile_approx(name, probabilities, accuracy).alias(name)
            for name in COUNTERS
        ],
    )
    estimates = inline(arrays_zip(lit(list(percentiles)), "amount"))
    return (
        _unpivot_counters(quantiles, "sentiment", "n_rows")
        .select("*", estimates.alias("percent_point", "estimate"))
        .select("sentiment", "counter", "percent_point", "n_rows", "estimate")
    )


def run_mann_whitney_test(videos: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of positive versus negative videos for each counter."""
    amounts = _unpivot_counters(
        videos.filter(col("sentiment").isin(*_POLAR_SENTIMENTS)), "sentiment"
    )
    results = rank_sum_test(
        amounts, ["counter"], col("amount"), col("sentiment") == "positive"
    )
    renamed = results.withColumnsRenamed(
        {"n_inside": "n_positive", "n_outside": "n_negative"}
    )
    return _fill_missing_counters(renamed, ["n_positive", "n_negative"])


def correlate_with_score(scored: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of each counter with the net score.

    Scores are rounded to six decimals. Rows are aggregated to counts of distinct (score, amount)
    pairs before ranks are joined, so frequent amounts or scores do not become hot join keys.
    """
    scaled_score = (F.round(net_score(), 6) * 1e6).alias("net")
    with_net_score = scored.withColumn("net", rint(scaled_score).cast("bigint"))
    pair_counts = checkpoint(
        _unpivot_counters(with_net_score, "net")
        .groupBy("counter", "net", "amount")
        .agg(count("*").alias("n"))
    )
    centred = checkpoint(_centre_values_and_ranks(pair_counts, ["net", "amount"]))
    for axis in ("net", "amount"):
        axis_values = centred.filter(col("axis") == axis).select(
            "counter",
            col("value").alias(axis),
            col("deviation").alias(f"{axis}_deviation"),
            col("rank").alias(f"{axis}_rank"),
        )
        pair_counts = pair_counts.join(axis_values, ["counter", axis])

    def weighted_correlation(suffix: str):
        x = col(f"net_{suffix}")
        y = col(f"amount_{suffix}")
        n = col("n")
        return try_divide(F.sum(n * x * y), sqrt(F.sum(n * x * x) * F.sum(n * y * y)))

    correlations = pair_counts.groupBy("counter").agg(
        F.sum("n").alias("n_rows"),
        weighted_correlation("deviation").alias("pearson"),
        weighted_correlation("rank").alias("spearman"),
    )
    return _fill_missing_counters(correlations, ["n_rows"])


def _centre_values_and_ranks(pair_counts: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Mean-centre each distinct value and its rank, per counter and axis."""
    value_counts = (
        pair_counts.select(
            "counter",
            "n",
            explode_rows({"axis": axis, "value": col(axis)} for axis in axes),
        )
        .groupBy("counter", "axis", "value")
        .agg(F.sum("n").alias("n"))
        .withColumn("mass", col("value").cast("double") * col("n"))
    )
    cumulative = with_running_totals(
        value_counts, ["counter", "axis"], ["value"], ["n", "mass"]
    )
    is_constant = col("n") == col("total_n")
    deviation = col("value") - col("total_mass") / col("total_n")
    return cumulative.select(
        "counter",
        "axis",
        "value",
        when(is_constant, 0.0).otherwise(deviation).alias("deviation"),
        (mean_rank() - (col("total_n") + 1) / 2).alias("rank"),
    )
