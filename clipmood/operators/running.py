"""Running totals, and exact quantiles and ranks derived from them, for groups of any size.

A plain window processes an entire group in one task, and Spark's exact ``percentile`` keeps all of
a group's values in one buffer. This module range-partitions large groups across tasks instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    first,
    floor,
    isnull,
    lit,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from clipmood.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and the group's ``total_<measure>``.

    Rows are range-partitioned into evenly sized slices, one per task. The group-level window runs
    only over slice subtotals and produces an offset row that seeds each slice's running total.
    Pre-aggregate the input so that ``order_by`` has no ties.
    """
    # Range boundaries are sampled, so slice IDs are only stable after checkpointing.
    partitioned = df.repartitionByRange(*keys, *order_by)
    sliced = checkpoint(partitioned.withColumn("_slice", spark_partition_id()))
    with_offsets = sliced.unionByName(
        _compute_slice_offsets(sliced, keys, measures), allowMissingColumns=True
    )

    window = Window.partitionBy("_slice", *keys).orderBy(
        asc_nulls_last("_opens"), *order_by
    )
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {f"running_{name}": F.sum(name).over(window) for name in measures}
    totals = {f"total_{name}": first(f"total_{name}").over(window) for name in measures}
    return (
        with_offsets.repartitionById(max(sliced.rdd.getNumPartitions(), 1), "_slice")
        .withColumns(running | totals)
        .filter(isnull("_opens"))
        .drop("_slice", "_opens")
    )


def _compute_slice_offsets(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the sums of preceding slices and the group totals for each group and slice."""
    window = Window.partitionBy(*(keys or [lit(0)])).orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals = df.groupBy("_slice", *keys).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    return subtotals.select(
        "_slice",
        *keys,
        lit(True).alias("_opens"),
        *[F.sum(name).over(preceding_frame).alias(name) for name in measures],
        *[F.sum(name).over(full_frame).alias(f"total_{name}") for name in measures],
    )


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value: str | Column, *aggregates: Column
) -> DataFrame:
    """Return ``n``, ``running_n`` and ``total_n`` for each group and distinct ``value``.

    Any extra ``aggregates`` are computed at the same grain. Values must not be null.
    """
    value_column = (col(value) if isinstance(value, str) else value).alias("value")
    counts = df.groupBy(*keys, value_column).agg(count("*").alias("n"), *aggregates)
    return with_running_totals(counts, keys, ["value"], ["n"])


def exact_quantile(probability: float) -> Column:
    """Build a linearly interpolated quantile aggregate over ``cumulative_counts`` output."""
    position = (col("total_n") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.min(when(col("running_n") > index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def mean_rank() -> Column:
    """Return each value's 1-based rank in ``cumulative_counts`` output, averaging ties."""
    return col("running_n") - (col("n") - 1) / 2


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute exact summary statistics of each group's non-null values in one pass over ``df``.

    Returns ``n_rows``, ``n_values``, ``mean``, the sample ``std``, ``min_value``, ``p25``, ``p50``,
    ``p75`` and ``max_value``.
    """
    counts = df.groupBy(*keys, col(value).cast("double").alias("value")).agg(
        count("*").alias("n_rows"), count(value).alias("n")
    )
    counts = counts.withColumn("mass", col("n") * col("value"))
    cumulative = with_running_totals(counts, keys, ["value"], ["n", "mass"])
    mean = try_divide("total_mass", "total_n")
    sum_of_squares = F.sum(col("n") * F.pow(col("value") - mean, 2))
    return cumulative.groupBy(*keys).agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        coalesce(F.sum("n"), lit(0)).alias("n_values"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(sum_of_squares, F.sum("n") - 1)).alias("std"),
        F.min("value").alias("min_value"),
        *[
            exact_quantile(percent / 100).alias(f"p{percent}")
            for percent in (25, 50, 75)
        ],
        F.max("value").alias("max_value"),
    )
