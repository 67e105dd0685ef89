"""Remove passages that occur in an earlier document, using a compacted De Bruijn graph.

1. Each document is a walk whose edges are word k-mers, with k just over half the window size. As
   in a sparse De Bruijn graph, a walk keeps only each window's minimizer (the k-mer with the
   smallest hash). Equal windows have the same minimizer and consecutive edges overlap, so no
   duplicate is missed.
2. Aggregating the walks builds the graph: the edges shared by multiple documents, and whether each
   edge has a unique predecessor and successor. The end of a text counts as a branch.
3. Joining the graph to the walks compacts every nonbranching path into one span. A walk that enters
   such a path traverses all of it, so one join is enough regardless of path length.
4. The spans are read from their source offsets and compared by digests of their words. Only
   windows that cross a branch are compared individually.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    struct,
)

from clipmood.llm.arrays import (
    run_start_mask,
    digest_ranges,
    expand_ranges,
    hash_ngrams,
    merge_spans,
    lengths_to_offsets,
)
from clipmood.llm.batches import Columns, list_offsets, map_slices, struct_udf
from clipmood.llm.rows import (
    KEY,
    KEY_FIELDS,
    salted_join_totals,
    select_key_and_text,
    take_keys,
    join_findings,
    join_texts,
)
from clipmood.llm.words import WordSpans, split_words
from clipmood.sources.workspace import Workspace

_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. ``text`` is replaced by
    the remaining text, with its original spacing. Adds ``n_words`` (before removal), ``n_removed``
    and ``spans`` (the removed passages as half-open ranges of word positions).

    Null, empty and short texts are unchanged; long texts are processed in full. Rows with the same
    id are not deduplicated against each other, so duplicate rows get identical results. Rows with
    a null id keep their text and do not cause removals from other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    workspace = Workspace(docs.sparkSession, "passages")
    docs_with_id = docs.filter(col("doc_id").isNotNull())

    schema = f"{KEY_FIELDS}, step int, edge long, before long, after long"
    walks = workspace.store(
        map_slices(
            select_key_and_text(docs_with_id), partial(_extract_edges, window), schema
        )
    )
    graph = workspace.store(_find_shared_edges(walks))
    steps = salted_join_totals(
        walks.drop("before", "after"), graph, "edge", walks.count()
    )
    paths = workspace.store(_compact_paths(steps))
    workspace.release(walks, graph)

    schema = f"{KEY_FIELDS}, start int, end int, digest binary"
    paths_with_text = join_texts(paths, docs_with_id)
    spans = workspace.store(
        map_slices(paths_with_text, partial(_digest_spans, window), schema)
    )
    shared_digests = workspace.store(_shared(spans, "digest"))
    duplicates = salted_join_totals(
        spans, shared_digests, "digest", spans.count()
    ).filter("doc_id > first_id")
    ranges = collect_set(array("start", "end")).alias("cuts")
    removals = workspace.finish(duplicates.groupBy(*KEY).agg(ranges))

    removal_udf = struct_udf(_remove_spans, _RESULT_SCHEMA)
    return join_findings(
        docs, removals, lambda finding: removal_udf("text", finding.cuts)
    )


def _shared(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the keys that occur under multiple document ids, with their row count and minimum id."""
    totals = df.groupBy(key).agg(
        count("*").alias("n_rows"),
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        *extra_aggs,
    )
    return totals.filter("first_id < last_id").drop("last_id")


def _find_shared_edges(walks: DataFrame) -> DataFrame:
    nonbranching_flags = [
        (F.min(side) == F.max(side)).alias(f"one_{side}")
        for side in ("before", "after")
    ]
    return _shared(walks, "edge", *nonbranching_flags).drop("first_id")


def _compact_paths(steps: DataFrame) -> DataFrame:
    """Return the first and last steps of each document's maximal nonbranching paths."""
    sorted_steps = sort_array(collect_set(struct("step", "one_before", "one_after")))

    def is_path_end(index: Column) -> Column:
        current = get("steps", index)
        following = get("steps", index + 1)
        is_same_path = (
            (following.step == current.step + 1)
            & current.one_after
            & following.one_before
        )
        return ~coalesce(is_same_path, lit(False))

    return (
        steps.groupBy(*KEY)
        .agg(sorted_steps.alias("steps"))
        .select(
            *KEY,
            F.filter("steps", lambda _, index: is_path_end(index - 1)).step.alias(
                "firsts"
            ),
            F.filter("steps", lambda _, index: is_path_end(index)).step.alias("lasts"),
        )
    )


class _Walks(NamedTuple):
    """Walk steps for a slice of texts. Positions are word offsets from the start of the slice."""

    owners: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_windows: np.ndarray
    last_windows: np.ndarray


def _build_walks(words: WordSpans, window: int) -> _Walks:
    k = window // 2 + 1
    kmers = hash_ngrams(words.hashes(), k)
    windows, doc_indices = expand_ranges(
        words.offsets[:-1], np.maximum(words.counts() - window + 1, 0)
    )
    minimizers = _sliding_argmin(kmers, window - k + 1)[windows]
    is_first = run_start_mask(minimizers)
    starts = minimizers[is_first]
    last_windows = windows[np.roll(is_first, -1)]
    return _Walks(
        doc_indices[is_first],
        kmers[starts],
        starts,
        starts + k,
        windows[is_first],
        last_windows,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes by upper 32 bits, leftmost on ties."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        minima = np.minimum(minima[:-shift], minima[shift:])
        covered += shift
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_edges(window: int, docs: pa.RecordBatch) -> Columns:
    walks = _build_walks(split_words(docs["text"]), window)
    edges = walks.edges.view(np.int64)
    is_first = run_start_mask(walks.owners)

    def hash_neighbours(shift: int, is_boundary: np.ndarray) -> np.ndarray:
        distance = np.roll(walks.starts, shift) - walks.starts
        return np.where(is_boundary, 0, np.roll(edges, shift) + distance)

    return take_keys(docs, walks.owners) | {
        "step": np.arange(len(edges)) - np.searchsorted(walks.owners, walks.owners),
        "edge": edges,
        "before": hash_neighbours(1, is_first),
        "after": hash_neighbours(-1, np.roll(is_first, -1)),
    }


def _digest_spans(window: int, docs: pa.RecordBatch) -> Columns:
    """Compute digests for paths of at least ``window`` words and windows crossing a path boundary."""
    words = split_words(docs["text"])
    walks = _build_walks(words, window)
    doc_indices = docs["firsts"].value_parent_indices().to_numpy()
    walk_offsets = np.searchsorted(walks.owners, doc_indices)
    first, last = (
        walk_offsets + docs[name].flatten().to_numpy() for name in ("firsts", "lasts")
    )
    starts = walks.starts[first]
    ends = walks.ends[last]

    n_windows = walks.last_windows[last] - walks.first_windows[first] + 1
    windows, paths = expand_ranges(walks.first_windows[first], n_windows)
    crosses_boundary = (windows < starts[paths]) | (windows + window > ends[paths])
    has_full_window = ends - starts >= window
    doc_indices = np.concatenate(
        [doc_indices[has_full_window], doc_indices[paths[crosses_boundary]]]
    )
    starts = np.concatenate([starts[has_full_window], windows[crosses_boundary]])
    ends = np.concatenate([ends[has_full_window], windows[crosses_boundary] + window])

    normalized_text = b" ".join(words.data.tobytes().split())
    byte_offsets = lengths_to_offsets(words.lengths + 1)
    return take_keys(docs, doc_indices) | {
        "start": starts - words.offsets[doc_indices],
        "end": ends - words.offsets[doc_indices],
        "digest": digest_ranges(
            normalized_text, byte_offsets[starts], byte_offsets[ends] - 1
        ),
    }


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> Columns:
    words = split_words(texts)
    bounds = cuts.flatten().flatten().to_numpy().reshape(-1, 2)
    offsets = list_offsets(cuts)
    output_texts = texts.cast(pa.binary()).to_pylist()
    spans = [[] for _ in output_texts]
    for row in np.flatnonzero(np.diff(offsets)):
        starts, ends = merge_spans(*bounds[offsets[row] : offsets[row + 1]].T)
        text = output_texts[row]
        byte_offsets = words.starts[words.offsets[row] : words.offsets[row + 1]]
        byte_offsets = np.append(
            byte_offsets - byte_offsets[0] + len(text) - len(text.lstrip()), len(text)
        )
        remaining = b"".join(
            text[a:b]
            for a, b in zip(
                [0, *byte_offsets[ends]], [*byte_offsets[starts], len(text)]
            )
        )
        output_texts[row] = (
            remaining.rstrip() if byte_offsets[ends[-1]] == len(text) else remaining
        )
        spans[row] = list(zip(starts.tolist(), ends.tolist()))
    return {
        "text": pa.array(output_texts, pa.binary()).view(pa.string()),
        "n_words": words.counts(),
        "n_removed": [
            sum(end - start for start, end in doc_spans) for doc_spans in spans
        ],
        "spans": spans,
    }
