"""Reshaping helpers that give a report a fixed set of rows, including empty groups."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, inline, lit, struct


def explode_rows(rows: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator column with one row per mapping of names to expressions or literals."""
    structs = [
        struct(*[lit(cell).alias(name) for name, cell in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def with_placeholder_rows(df: DataFrame, **keys: Iterable[str | int]) -> DataFrame:
    """Add a null-filled row per key combination so that every group appears in aggregations."""
    placeholders = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for name, values in keys.items():
        placeholders = placeholders.withColumn(name, explode(lit(list(values))))
    return df.unionByName(placeholders, allowMissingColumns=True)
