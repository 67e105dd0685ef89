"""Identify video files that still need a description."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, length, lit, when


def find_pending_files(
    listings: DataFrame, descriptions: DataFrame, video_files: DataFrame
) -> DataFrame:
    """Return files with no complete description, marked 'new' if never attempted, else 'retry'."""
    is_complete = col("summary").isNotNull() & col("object_text").isNotNull()
    file_refs = descriptions.select(
        "file_name", is_complete.alias("is_complete")
    ).union(listings.select("file_name", lit(None)))
    pending = (
        file_refs.dropna(subset=["file_name"])
        .groupBy("file_name")
        .agg(
            count("is_complete").alias("n_attempts"),
            count_if("is_complete").alias("n_done"),
        )
        .filter(col("n_done") == 0)
    )
    file_sizes = video_files.select(
        "file_name", length("content").cast("bigint").alias("n_bytes")
    )
    reason = when(col("n_attempts") == 0, "new").otherwise("retry").alias("reason")
    return pending.join(file_sizes, "file_name", "left").select(
        "file_name", reason, "n_attempts", "n_bytes"
    )
