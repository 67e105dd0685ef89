"""Helpers for joining per-document results back to source rows with arbitrary extra columns."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Ids may be null or duplicated, so the document key also includes a hash of the text.
KEY = ("doc_id", "text_hash")
KEY_FIELDS = "doc_id long, text_hash long"

_MIN_ROWS_PER_SALT = 64


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and ``text``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return docs.select(
        doc_id, xxhash64("text").alias("text_hash"), col("text").alias("text")
    )


def take_keys(batch: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(indices) for name in KEY}


def unused_column_name(df: DataFrame) -> str:
    existing = {name.lower() for name in df.columns}
    return next(
        name for n in range(len(existing) + 1) if (name := f"_work{n}") not in existing
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, derive: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``findings`` to ``docs`` and add the fields of ``derive(finding)`` as columns.

    ``finding`` is null for unmatched rows. ``findings`` must have at most one row per ``KEY``.
    """
    # Hash before the join so the text is not shuffled unless it is needed downstream.
    hashed = docs.withColumn(hash_col := unused_column_name(docs), xxhash64("text"))
    finding = col(finding_col := unused_column_name(hashed))
    condition = col("doc_id").eqNullSafe(finding.doc_id) & (
        col(hash_col) == finding.text_hash
    )
    joined = hashed.join(
        findings.select(F.struct("*").alias(finding_col)), condition, "left"
    )
    return with_struct_fields(joined, derive(finding)).drop(hash_col, finding_col)


def join_texts(findings: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each finding to its document text, producing one row per matching row in ``docs``."""
    texts = select_key_and_text(docs).toDF("own_id", "own_hash", "text")
    condition = col("doc_id").eqNullSafe(col("own_id")) & (
        col("text_hash") == col("own_hash")
    )
    return texts.join(findings, condition).drop("own_id", "own_hash")


def hot_key_threshold(df: DataFrame, total_size: int) -> int:
    """Return the size above which a key is hot: half the average shuffle partition size.

    At most two keys per shuffle partition can exceed it, so the hot keys are safe to broadcast.
    """
    return total_size // (
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def salted_join_totals(
    df: DataFrame, totals: DataFrame, key: str, n_rows: int
) -> DataFrame:
    """Join ``df`` to materialized per-key totals, salting hot keys to spread them across tasks.

    ``totals.n_rows`` is the row count per key, and the ``n_rows`` argument must be at least the sum
    of these counts. Keys above both ``hot_key_threshold`` and ``_MIN_ROWS_PER_SALT`` are salted.
    """
    threshold = max(hot_key_threshold(df, n_rows), _MIN_ROWS_PER_SALT)
    n_salts = ceil(col("n_rows") / threshold)
    hot_keys = totals.filter(col("n_rows") > threshold).select(
        key, n_salts.alias("_parts")
    )
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    hot_key_salt = pmod(xxhash64(*hashable_cols), "_parts")
    salt = when(col("_parts").isNull(), 0).otherwise(hot_key_salt)
    salted = df.join(broadcast(hot_keys), key, "left").withColumn("_part", salt)
    replicated = totals.withColumn("_part", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_part"]).drop("_part", "_parts")


def total(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0
