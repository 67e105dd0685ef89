"""Remove long duplicate byte substrings, using a suffix array built from a prefix-free parse.

Duplicates are adjacent in the suffix array. Only intervals that can contain a duplicate are built,
and suffixes are compared only up to the minimum match length:

1. Texts are parsed into blocks of suffixes. Suffixes that could be equal share a bucket. Within a
   task, blocks with the same phrase and trailing bytes are marked as duplicates, and only one
   representative is kept.
2. Spark counts the blocks per bucket. Blocks in singleton buckets match nothing else and are pruned.
3. The remaining blocks are highly repetitive. They are read from the texts and partitioned into
   fixed-size shards, where the suffix arrays of the dictionary and parse give the suffix order.
4. A suffix that differs from both neighbours is unique; all others are duplicates. A bucket too
   large for one shard is split, and its distinct suffixes are then aggregated by digest.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clipmood.llm.arrays import (
    run_start_mask,
    digest_ranges,
    merge_spans,
    lengths_to_offsets,
    substrings,
    to_padded_bytes,
)
from clipmood.llm.batches import (
    Columns,
    list_offsets,
    map_groups,
    map_slices,
    struct_udf,
)
from clipmood.llm.prefix_free import TRIGGER_BYTES, sort_suffixes, parse_into_blocks
from clipmood.llm.rows import (
    KEY,
    KEY_FIELDS,
    salted_join_totals,
    select_key_and_text,
    take_keys,
    total,
    unused_column_name,
    join_findings,
    join_texts,
)
from clipmood.sources.workspace import Workspace

_STATS_FIELDS = (
    "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>"
)
_BLOCKS_PER_SHARD = 4096


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    *,
    whole_characters: bool = True,
    shard_blocks: int = _BLOCKS_PER_SHARD,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those within one text; matches never cross documents.
    ``text`` is replaced by the remaining text. Adds ``n_bytes`` (before removal), ``n_removed`` and
    ``spans`` (the removed half-open byte ranges). With ``whole_characters``, spans are expanded to
    character boundaries. Otherwise removal is byte-exact and ``text`` is binary.

    Null, empty and short texts are unchanged; long texts are processed in full. Each row is a
    separate document even if its id is null or duplicated, so duplicate rows match each other.
    ``shard_blocks`` controls how many blocks are sorted at once and does not affect the result.
    """
    marks = _mark_repeats(docs, length, shard_blocks)
    removal_udf = _make_removal_udf(length, whole_characters)
    return join_findings(
        docs, marks, lambda finding: removal_udf("text", finding.marks)
    )


def strip_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Like ``remove_repeated_bytes``, but add no columns and drop rows left blank by the removal."""
    marks = _mark_repeats(docs, length, _BLOCKS_PER_SHARD)
    # Mark the UDF nondeterministic so Spark does not evaluate it again for the filter on its result.
    removal_udf = _make_removal_udf(length, whole_characters=True).asNondeterministic()
    temp_col = unused_column_name(docs)
    result = join_findings(
        docs.withColumn(temp_col, lit(None)),
        marks,
        lambda finding: struct(removal_udf("text", finding.marks).alias(temp_col)),
    )
    cleaned = col(temp_col)
    should_keep = (cleaned.n_removed == 0) | cleaned.text.rlike(r"\S")
    return result.filter(should_keep).withColumn("text", cleaned.text).drop(temp_col)


def _make_removal_udf(length: int, whole_characters: bool) -> Callable[..., Column]:
    text_type = "string" if whole_characters else "binary"
    return struct_udf(
        partial(_remove_marked_spans, length, whole_characters),
        f"text {text_type}, {_STATS_FIELDS}",
    )


def _mark_repeats(docs: DataFrame, length: int, shard_blocks: int) -> DataFrame:
    if length < TRIGGER_BYTES:
        raise ValueError(f"a repeat has at least {TRIGGER_BYTES} bytes")
    workspace = Workspace(docs.sparkSession, "suffixes")

    schema = f"{KEY_FIELDS}, start int, width int, trigger int, bucket long"
    parsed = workspace.store(
        map_slices(select_key_and_text(docs), partial(_extract_blocks, length), schema)
    )
    blocks = parsed.filter("bucket IS NOT NULL")
    known_duplicates = parsed.filter("bucket IS NULL")
    counts = blocks.groupBy("bucket").agg(count("*").alias("n_rows"))
    buckets = workspace.store(counts.filter("n_rows > 1"))
    n_shards = total(buckets, "n_rows") // shard_blocks + 1
    candidate_blocks = salted_join_totals(blocks, buckets, "bucket", parsed.count())
    candidate_blocks = candidate_blocks.unionByName(
        known_duplicates, allowMissingColumns=True
    )
    candidates = workspace.store(
        _group_blocks_by_document(candidate_blocks, n_shards, max(shard_blocks // 4, 1))
    )
    workspace.release(parsed, buckets)

    schema = f"{KEY_FIELDS}, start int, trigger int, shard long, is_split boolean, content binary"
    blocks = map_slices(
        join_texts(candidates, docs), partial(_read_blocks, length), schema
    )
    schema = f"{KEY_FIELDS}, start int, width int, digest binary, copies long"
    suffixes = workspace.store(
        map_groups("shard", partial(_sort_shard, length), schema, blocks)
    )
    return workspace.finish(_build_repeat_marks(candidates, suffixes))


def _extract_blocks(length: int, docs: pa.RecordBatch) -> Columns:
    """Return the distinct blocks, plus null-bucket rows for the suffix ranges of duplicate blocks."""
    data, offsets = to_padded_bytes(docs["text"])
    blocks = parse_into_blocks(data, offsets, length)
    _, buckets, sizes = np.unique(
        blocks.buckets, return_inverse=True, return_counts=True
    )
    singletons, candidates = (
        np.flatnonzero((sizes[buckets] > 1) == is_shared) for is_shared in (False, True)
    )
    digests = digest_ranges(
        data.tobytes(), blocks.starts[candidates], blocks.ends[candidates] + length - 1
    )
    codes = digests.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    distinct = np.sort(np.concatenate([singletons, candidates[first_indices]]))
    duplicates = candidates[counts[codes] > 1]
    run_starts, run_ends = merge_spans(
        blocks.starts[duplicates], blocks.ends[duplicates]
    )

    starts = np.concatenate([blocks.starts[distinct], run_starts])
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    nulls = pa.nulls(len(run_starts), pa.int64())
    return take_keys(docs, doc_indices) | {
        "start": starts - offsets[doc_indices],
        "width": np.concatenate([blocks.ends[distinct], run_ends]) - starts,
        "trigger": pa.concat_arrays(
            [pa.array((blocks.triggers - blocks.starts)[distinct]), nulls]
        ),
        "bucket": pa.concat_arrays([pa.array(blocks.buckets[distinct]), nulls]),
    }


def _group_blocks_by_document(
    blocks: DataFrame, n_shards: int, blocks_per_salt: int
) -> DataFrame:
    """Assign blocks to shards by bucket, salting large buckets, and collect them per document."""
    n_salts = ceil(col("n_rows") / blocks_per_salt)
    salt = pmod(xxhash64(*KEY, "start"), n_salts)
    shard = pmod(xxhash64("bucket", salt), lit(n_shards)).alias("shard")
    block = struct("start", "width", "trigger", shard, (n_salts > 1).alias("is_split"))
    return blocks.groupBy(*KEY).agg(collect_set(block).alias("blocks"))


def _read_blocks(length: int, docs: pa.RecordBatch) -> Columns:
    data, offsets = to_padded_bytes(docs["text"])
    blocks = pa.RecordBatch.from_struct_array(docs["blocks"].flatten())
    doc_indices = (
        docs["blocks"]
        .value_parent_indices()
        .filter(blocks["trigger"].is_valid())
        .to_numpy()
    )
    blocks = blocks.drop_null()
    starts = offsets[doc_indices] + blocks["start"].to_numpy()
    content = substrings(data, starts, starts + blocks["width"].to_numpy() + length - 1)
    passthrough = {name: blocks[name] for name in blocks.schema.names}
    return take_keys(docs, doc_indices) | passthrough | {"content": content}


def _sort_shard(length: int, blocks: pa.RecordBatch) -> Columns:
    """Return ranges of unique suffixes and, for split buckets, each distinct suffix with its digest."""
    codes = blocks["content"].dictionary_encode().indices.to_numpy()
    _, first_indices, block_counts = np.unique(
        codes, return_index=True, return_counts=True
    )
    blocks = blocks.take(first_indices)
    data, offsets = to_padded_bytes(blocks["content"])
    order = sort_suffixes(
        data, offsets, offsets[:-1] + blocks["trigger"].to_numpy(), length
    )

    distinct = np.flatnonzero(order.differs)
    positions = order.positions[distinct]
    counts = np.add.reduceat(block_counts[order.blocks], distinct)
    is_split = blocks["is_split"].to_numpy(zero_copy_only=False)[order.blocks[distinct]]
    unique = positions[~is_split & (counts == 1)]
    unresolved = positions[is_split]
    run_starts, run_ends = merge_spans(unique, unique + 1)

    starts = np.concatenate([run_starts, unresolved])
    block_indices = np.searchsorted(offsets, starts, side="right") - 1
    digests = digest_ranges(data.tobytes(), unresolved, unresolved + length)
    return take_keys(blocks, block_indices) | {
        "start": starts
        - offsets[block_indices]
        + blocks["start"].to_numpy()[block_indices],
        "width": np.concatenate([run_ends - run_starts, np.ones_like(unresolved)]),
        "digest": pa.concat_arrays([pa.nulls(len(run_starts), pa.binary()), digests]),
        "copies": np.concatenate([np.ones_like(run_starts), counts[is_split]]),
    }


def _build_repeat_marks(candidates: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Collect ``(start, width, sign)`` ranges per document: +1 for candidates, -1 for unique suffixes."""
    span_cols = [*KEY, "start", "width"]
    unique_across_shards = (
        suffixes.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.sum("copies").alias("copies"),
            *(F.min(name).alias(name) for name in span_cols),
        )
        .filter("copies = 1")
    )
    unique_spans = (
        suffixes.filter(col("digest").isNull())
        .select(span_cols)
        .union(unique_across_shards.select(span_cols))
    )
    candidate_spans = candidates.select(*KEY, inline("blocks")).select(span_cols)
    signed = candidate_spans.withColumn("sign", lit(1)).union(
        unique_spans.withColumn("sign", lit(-1))
    )
    mark = array("start", "width", "sign")
    return signed.groupBy(*KEY).agg(collect_list(mark).alias("marks"))


def _find_repeated_spans(
    marks: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, widths, signs = marks.astype(np.int64).T
    boundaries = np.concatenate([starts, starts + widths])
    order = np.argsort(boundaries)
    is_first = run_start_mask(boundaries[order])
    boundaries = boundaries[order][is_first]
    is_repeated = (
        lengths_to_offsets(np.concatenate([signs, -signs])[order])[:-1][is_first][1:]
        > 0
    )
    return merge_spans(
        boundaries[:-1][is_repeated], boundaries[1:][is_repeated] + length - 1
    )


def _expand_to_utf8_boundaries(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each span until neither end falls on a UTF-8 continuation byte."""
    data = np.frombuffer(text + b" ", np.uint8)
    for _ in range(3):
        starts = starts - ((data[starts] >> 6 == 0b10) & (starts > 0))
        ends = ends + (data[ends] >> 6 == 0b10)
    return merge_spans(starts, ends)


def _remove_marked_spans(
    length: int, whole_characters: bool, texts: pa.Array, marks: pa.Array
) -> Columns:
    flat_marks = marks.flatten().flatten().to_numpy().reshape(-1, 3)
    offsets = list_offsets(marks)
    output_texts = texts.cast(pa.binary()).to_pylist()
    n_bytes = [len(text or b"") for text in output_texts]
    spans = [[] for _ in output_texts]
    for row in np.flatnonzero(np.diff(offsets)):
        text = output_texts[row]
        starts, ends = _find_repeated_spans(
            flat_marks[offsets[row] : offsets[row + 1]], length
        )
        if whole_characters:
            starts, ends = _expand_to_utf8_boundaries(text, starts, ends)
        output_texts[row] = b"".join(
            text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
        )
        spans[row] = list(zip(starts.tolist(), ends.tolist()))
    return {
        "text": pa.array(output_texts, pa.binary()).view(
            pa.string() if whole_characters else pa.binary()
        ),
        "n_bytes": n_bytes,
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
    }
