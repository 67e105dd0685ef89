"""Mann-Whitney rank-sum test of a subset against the remaining rows, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    sqrt,
    try_divide,
    when,
)

# Each window partition holds the distinct values of one slice, so at most 2**16 rows.
_SLICE_BITS = 16


def rank_sum_test(
    df: DataFrame, keys: Sequence[str], value: Column, in_subset: Column
) -> DataFrame:
    """Run a Mann-Whitney U test on the exact ranks of an integer value in each group.

    Returns ``n_inside``, ``n_outside``, ``win_share`` (ROC AUC: the fraction of pairs in which the
    subset row is greater, with ties counting half) and the tie-corrected ``z_score``. The last two
    are null where undefined.

    Counts are aggregated by value, then by slice of adjacent values, then by group, so no task
    has to sort an entire group.
    """
    counts = df.groupBy(*keys, value.alias("value")).agg(
        count_if(in_subset).alias("n_inside"), count_if(~in_subset).alias("n_outside")
    )
    n_pairs = col("n_inside").cast("double") * col("n_outside")
    n_rows = (col("n_inside") + col("n_outside")).cast("double")
    partials = counts.withColumns(
        {
            "slice": shiftright("value", _SLICE_BITS),
            "wins": n_pairs / 2,
            "ties": n_rows * n_rows * n_rows - n_rows,
            "n_values": lit(1),
        }
    )
    totals = _merge_rank_sums(
        _merge_rank_sums(partials, [*keys, "slice"], "value"), keys, "slice"
    )

    variance = n_pairs / 12 * (n_rows + 1 - try_divide("ties", n_rows * (n_rows - 1)))
    z_score = try_divide(col("wins") - n_pairs / 2, sqrt(variance))
    return totals.select(
        *keys,
        "n_inside",
        "n_outside",
        try_divide("wins", n_pairs).alias("win_share"),
        when(col("n_values") > 1, z_score).alias("z_score"),
    )


def _merge_rank_sums(
    partials: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge per-range U statistics, adding pairs whose non-subset row is in a lower range."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_outside_below = coalesce(F.sum("n_outside").over(window), lit(0.0))
    return (
        partials.withColumn("wins", col("wins") + col("n_inside") * n_outside_below)
        .groupBy(*keys)
        .agg(
            *[
                F.sum(c).alias(c)
                for c in ("n_inside", "n_outside", "wins", "ties", "n_values")
            ]
        )
    )
