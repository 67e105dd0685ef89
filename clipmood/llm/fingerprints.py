"""Bottom-k sketches: a text's fingerprint is the k smallest hashes of its word shingles.

A sketch is an ascending array of non-negative longs. It is a uniform sample of the shingles, and
sketches can be merged to get the sketch of a union. Estimates are exact for sets of fewer than k
shingles; for larger sets, the standard error is about ``1 / sqrt(k)`` or less. All functions must
be called with the same k that was used to build the sketches.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from clipmood.llm.arrays import expand_ranges
from clipmood.llm.batches import Columns, struct_udf, group_into_lists
from clipmood.llm.words import shingle_sets

DEFAULT_K = 128

_HASH_RANGE = float(1 << 63)


def sketch(text: Column | str, k: int = DEFAULT_K, shingle_words: int = 5) -> Column:
    """Compute a deterministic sketch of the full text, regardless of its length.

    ASCII letters are lowercased, and a text shorter than ``shingle_words`` words is one shingle. A
    null text, or one without words, produces an empty sketch.
    """
    return struct_udf(
        partial(_compute_sketches, k, shingle_words), "hashes array<long>"
    )(text).hashes


def with_fingerprints(
    docs: DataFrame, k: int = DEFAULT_K, shingle_words: int = 5
) -> DataFrame:
    """Add each row's ``sketch``, and ``n_shingles``, the estimated number of distinct shingles."""
    sketched = docs.withColumn("sketch", sketch("text", k, shingle_words))
    return sketched.withColumn("n_shingles", estimate_distinct_count(col("sketch"), k))


def merge(a: Column, b: Column, k: int = DEFAULT_K) -> Column:
    """Merge two sketches into the sketch of their union.

    Merging chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
    """
    return F.slice(sort_array(array_union(a, b)), 1, k)


def merge_sketches_by_key(
    sketches: DataFrame, key: str, k: int = DEFAULT_K
) -> DataFrame:
    """Return the merged ``sketch`` for each key value, including null.

    Each task keeps only k hashes per key before they are aggregated, so a key may have any number
    of sketches.
    """
    hashes = sketches.select(
        col(key).alias("key"), explode_outer("sketch").alias("hash")
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.distinct().withColumn("place", rank).filter(col("place") <= k)
    return (
        bottom_k.groupBy("key")
        .agg(sort_array(collect_list("hash")))
        .toDF(key, "sketch")
    )


def estimate_jaccard(a: Column, b: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the Jaccard similarity of two sets; 1.0 if both are empty."""
    union = merge(a, b, k)
    intersection_size = size(array_intersect(array_intersect(a, b), union))
    return coalesce(try_divide(intersection_size, size(union)), lit(1.0))


def estimate_containment(a: Column, b: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the fraction of the first set contained in the second; 1.0 if the first is empty.

    When the second sketch is full, only hashes up to its maximum are comparable. The result is null
    if the first sketch has none, which can happen when its set is over k times smaller.
    """
    n_comparable = size(F.filter(a, lambda h: (size(b) < k) | (h <= get(b, k - 1))))
    containment = try_divide(size(array_intersect(a, b)), n_comparable)
    return when(size(a) == 0, 1.0).otherwise(containment)


def estimate_distinct_count(hashes: Column, k: int = DEFAULT_K) -> Column:
    """Estimate the set's cardinality with the k-minimum-values (KMV) estimator."""
    estimate = (k - 1) * _HASH_RANGE / get(hashes, k - 1)
    return when(size(hashes) < k, size(hashes)).otherwise(estimate)


def to_hex(hashes: Column) -> Column:
    """Encode the sketch as a string of 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _compute_sketches(k: int, shingle_words: int, texts: pa.Array) -> Columns:
    shingles, offsets = shingle_sets(texts, shingle_words)
    bottom_k, doc_indices = expand_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    return {
        "hashes": group_into_lists(
            (shingles[bottom_k] >> 1).view(np.int64), doc_indices, len(texts)
        )
    }
