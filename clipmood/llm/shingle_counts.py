"""Order each text's shingles by ascending document frequency across the corpus.

There is about one shingle per word in the corpus, too many to store one per row. Texts are instead
hash-partitioned into chunks. Each chunk pre-aggregates its shingle counts and shuffles them as
packed arrays to buckets, with as many buckets as chunks. Each bucket sums the partial counts and
returns only the shingles that occur in multiple texts. A four-byte fingerprint identifies a shingle
within its bucket. A collision can overestimate a shingle's frequency, but does so consistently for
all texts and never makes a shared shingle appear unique.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
)

from clipmood.llm.arrays import (
    HashIndex,
    run_start_mask,
    lengths_to_offsets,
    pack,
    unpack,
)
from clipmood.llm.batches import Columns, map_groups, iter_slices
from clipmood.llm.rows import hot_key_threshold, select_key_and_text, total
from clipmood.llm.words import shingle_sets
from clipmood.sources.workspace import Workspace

_CHUNK_BYTES = 4 << 20
_ROW_BYTES = 64
_PROFILE_SCHEMA = """
    digest binary, doc_id long, copies long,
    n_shingles long, label long, prefix array<long>, shared binary
"""


def text_digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def build_shingle_profiles(
    docs: DataFrame, size: int, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id``, ``copies`` count and profile of each distinct text.

    ``shared`` holds the packed hashes of shingles that may occur in another text. ``prefix`` holds
    the rarest of these, enough that any two texts meeting the threshold have one in common (prefix
    filtering). ``label`` is the minimum hash at the frequency level of the last prefix shingle;
    near-duplicates tend to share it, and it is unaffected by boilerplate they happen to contain.
    All three are null if too few shingles are shared to meet the threshold.
    """
    chunks, n_chunks = _deduplicate_into_chunks(docs, workspace)
    schema = "chunk long, bucket long, cells binary, amounts binary"
    partial_counts = map_groups(
        "chunk", partial(_count_chunk, size, n_chunks), schema, chunks
    )
    frequencies = map_groups("bucket", _count_bucket, schema, partial_counts).filter(
        "length(cells) > 0"
    )
    profile_fn = partial(_profile_chunk, size, n_chunks, threshold)
    return map_groups("chunk", profile_fn, _PROFILE_SCHEMA, chunks, frequencies)


def _deduplicate_into_chunks(
    docs: DataFrame, workspace: Workspace
) -> tuple[DataFrame, int]:
    """Partition texts into chunks and deduplicate them, pre-aggregating only hot keys to avoid skew."""

    def merge_duplicates(df: DataFrame, key: str) -> DataFrame:
        aggregates = F.min("doc_id").alias("doc_id"), F.sum("copies").alias("copies")
        return df.groupBy(key, "text").agg(*aggregates)

    texts = select_key_and_text(
        docs.select("doc_id", "text").fillna({"text": ""})
    ).withColumn("copies", lit(1))
    key_size = F.sum(octet_length("text") + _ROW_BYTES).alias("n_bytes")
    key_sizes = workspace.store(texts.groupBy("text_hash").agg(key_size))
    n_bytes = total(key_sizes, "n_bytes")
    hot_keys = broadcast(
        key_sizes.filter(col("n_bytes") > hot_key_threshold(docs, n_bytes))
    )
    hot_rows, other_rows = (
        texts.join(hot_keys, "text_hash", how) for how in ("semi", "anti")
    )
    preaggregated = other_rows.unionByName(merge_duplicates(hot_rows, "text_hash"))

    n_chunks = max(
        n_bytes // _CHUNK_BYTES, 2 * docs.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = preaggregated.withColumn(
        "chunk", pmod("text_hash", lit(n_chunks))
    ).repartition("chunk")
    return (
        merge_duplicates(partitioned, "chunk").withColumn("digest", text_digest()),
        n_chunks,
    )


def _to_counter_keys(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the upper 32 bits and its fingerprint in the lower 32."""
    return ((shingles >> 32) * n_buckets >> 32 << 32) | (shingles & 0xFFFFFFFF)


def _count_chunk(size: int, n_buckets: int, chunk: pa.RecordBatch) -> Columns:
    texts = chunk["text"]
    key_arrays = [
        _to_counter_keys(shingle_sets(texts[rows], size)[0], n_buckets)
        for rows in iter_slices(texts)
    ]
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    starts = np.flatnonzero(run_start_mask(keys >> 32))
    offsets = np.append(starts, len(keys))
    return {
        "chunk": np.full(len(starts), chunk["chunk"][0].as_py()),
        "bucket": (keys[starts] >> 32).view(np.int64),
        "cells": pack(keys.astype(np.uint32), offsets),
        "amounts": pack(counts.astype(np.uint32), offsets),
    }


def _count_bucket(bucket: pa.RecordBatch) -> Columns:
    """Return each chunk's shared fingerprints and their frequency levels (log2 of the total count)."""
    fingerprints, offsets = unpack(bucket["cells"], np.uint32)
    _, inverse = np.unique(fingerprints, return_inverse=True)
    totals = np.bincount(inverse, unpack(bucket["amounts"], np.uint32)[0])[inverse]
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[offsets]
    return {
        "chunk": bucket["chunk"],
        "bucket": bucket["bucket"],
        "cells": pack(fingerprints[is_shared], offsets),
        "amounts": pack(np.log2(totals[is_shared]).astype(np.uint8), offsets),
    }


def _profile_chunk(
    size: int,
    n_buckets: int,
    threshold: Fraction,
    chunk: pa.RecordBatch,
    answers: pa.RecordBatch,
) -> Columns:
    fingerprints, offsets = unpack(answers["cells"], np.uint32)
    keys = (
        np.repeat(answers["bucket"].to_numpy(), np.diff(offsets)).view(np.uint64) << 32
        | fingerprints
    )
    order = np.argsort(keys)
    index = HashIndex(keys[order])
    shared_levels = unpack(answers["amounts"], np.uint8)[0][order]

    profiles = []
    for rows in iter_slices(chunk["text"]):
        shingles, offsets = shingle_sets(chunk["text"][rows], size)
        matched, positions = index.find(_to_counter_keys(shingles, n_buckets))
        levels = np.zeros(len(shingles), np.uint8)
        levels[matched] = shared_levels[positions]
        for doc_slice in map(slice, offsets[:-1], offsets[1:]):
            profiles.append(
                _build_profile(
                    shingles[doc_slice].view(np.int64), levels[doc_slice], threshold
                )
            )
    passthrough = {name: chunk[name] for name in chunk.schema.names}
    return passthrough | dict(
        zip(("n_shingles", "label", "prefix", "shared"), zip(*profiles))
    )


def _build_profile(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple:
    n_shingles = len(shingles)
    n_shared = np.count_nonzero(levels)
    min_overlap = max(math.ceil(threshold * n_shingles), 1)
    if n_shared < min_overlap:
        return n_shingles, None, None, None
    prefix = np.argsort(levels, kind="stable")[
        n_shingles - n_shared : n_shingles - min_overlap + 1
    ]
    label = shingles[np.argmax(levels == levels[prefix[-1]])]
    return n_shingles, label, shingles[prefix], shingles[levels > 0].tobytes()
