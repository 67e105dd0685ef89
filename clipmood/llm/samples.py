"""Deterministic, bounded-size sampling for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64


def sample_ids(df: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` non-null ids in hash order, with the max of each other column per id."""
    aggregates = [F.max(name).alias(name) for name in df.drop("doc_id").columns]
    candidates = df.filter(col("doc_id").isNotNull())
    candidates = (
        candidates.groupBy("doc_id").agg(*aggregates)
        if aggregates
        else candidates.distinct()
    )
    return candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def select_sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Return one document per sampled id, with the columns of both DataFrames."""
    joined = docs.join(broadcast(sample), "doc_id")
    min_row = F.min(struct(*joined.drop("doc_id").columns)).alias("row")
    return joined.groupBy("doc_id").agg(min_row).select("doc_id", "row.*")
