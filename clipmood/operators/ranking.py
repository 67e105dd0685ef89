"""Top-N rows per group. Spark applies the limit within each task before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def is_in_top_n(df: DataFrame, column: str, n: int) -> Column:
    """Build a predicate matching at most the top ``n`` rows of a materialized table by ``column``.

    Ties that span the cutoff are all excluded. Only ``column`` is scanned to find the cutoff.
    """
    top_values = df.select(column).dropna().orderBy(desc(column)).limit(n + 1)
    n_rows, cutoff = top_values.agg(count("*"), F.min(column)).first()
    return isnotnull(column) & (col(column) > cutoff if n_rows > n else lit(True))


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1).drop("place")
