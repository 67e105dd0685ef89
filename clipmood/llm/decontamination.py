"""Detect test-set contamination with approximate string matching and a pigeonhole filter.

An item that allows k edits is split into k + 1 pieces. Any k edits leave at least one piece intact,
so a match can only occur around an exact hit on a piece. Myers' bit-parallel algorithm then computes
the exact edit distance there. Documents are scanned once per block of items and never shuffled.
"""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from clipmood.llm.arrays import (
    HashIndex,
    run_start_mask,
    expand_ranges,
    hash_ngrams,
    merge_spans,
)
from clipmood.llm.batches import Columns, struct_udf
from clipmood.llm.rows import total, unused_column_name
from clipmood.llm.words import split_normalized_words
from clipmood.sources.workspace import Workspace

_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: long, distance: int, item_words: int, end_word: long>>"
)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 8 << 20,
    output: str = "leaks",
) -> DataFrame:
    """Add a column listing the test ``items`` (``item_id``, ``text``) found in each document.

    Texts are compared as word sequences, ignoring case and punctuation. An item of n words matches
    if at most ``floor(error_rate * n)`` word insertions, deletions or substitutions turn it into a
    span of the document. Each leak has the ``item_id``, the minimum ``distance``, ``item_words``
    and ``end_word``, the exclusive end position of the first best match. The list is sorted.

    Items with fewer than ``min_words`` words, including null and empty ones, are too short to
    indicate a leak and never match. Items are deduplicated, and an id may be null. Null and empty
    documents get an empty list, and long ones are not truncated. Items are processed in blocks of
    about ``block_bytes``, which bounds memory without affecting the result.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "the error rate is from 0 to below 1, and an item needs a word"
        )
    items = (
        items.select(col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    n_blocks = total(items, octet_length("text") + 8) // block_bytes + 1
    workspace = Workspace(docs.sparkSession, "leaks")
    temp_col = unused_column_name(docs)

    def find_block_leaks(block: int) -> Column:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = _PieceIndex(block_items.toArrow(), error_rate, min_words)
        # Mark the UDF nondeterministic so Spark does not rerun it for each filter on its result.
        return (
            struct_udf(index.search, _LEAKS_SCHEMA).asNondeterministic()("text").leaks
        )

    result = docs.withColumn(temp_col, find_block_leaks(0))
    checkpoint = None
    for block in range(1, n_blocks):
        prev_checkpoint = checkpoint
        checkpoint = workspace.store(result)
        workspace.release(prev_checkpoint)
        result = checkpoint.withColumn(
            temp_col, concat(temp_col, find_block_leaks(block))
        )
    result = result.withColumn(output, sort_array(temp_col))
    return result if output == temp_col else result.drop(temp_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop documents that contain any test item, preserving the input schema."""
    leaks_col = unused_column_name(docs)
    annotated = find_leaks(docs, items, error_rate=error_rate, output=leaks_col)
    return annotated.filter(size(leaks_col) == 0).drop(leaks_col)


def find_best_match(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to a span of the text, and the span's end.

    Bit i of the vertical delta vectors ``v_pos`` and ``v_neg`` is set if the distance increases or
    decreases, respectively, from row i to row i + 1 in the current column of the edit distance
    matrix (Myers, 1999).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _PieceIndex:
    """Inverted index of the pieces in a block of items, keyed by piece length and hash."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = split_normalized_words(items["text"].combine_chunks())
        self._ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts()
        self._budgets = np.floor(self._sizes * error_rate + 1e-9).astype(np.int64)

        n_pieces = np.where(self._sizes >= min_words, self._budgets + 1, 0)
        piece_indices, item_indices = expand_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = piece_indices * self._sizes[item_indices] // n_pieces[item_indices]
        lengths = (piece_indices + 1) * self._sizes[item_indices] // n_pieces[
            item_indices
        ] - starts
        self._by_length = {}
        for length in np.unique(lengths).tolist():
            pieces = np.stack([item_indices, starts])[:, lengths == length]
            hashes = hash_ngrams(self._words, length)[
                self._offsets[pieces[0]] + pieces[1]
            ]
            order = np.argsort(hashes)
            keys, key_offsets, counts = np.unique(
                hashes[order], return_index=True, return_counts=True
            )
            self._by_length[length] = (
                HashIndex(keys),
                key_offsets,
                counts,
                pieces[:, order],
            )

    def search(self, texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        hashes = words.hashes()
        positions, item_indices, piece_offsets = self._hits(hashes)
        doc_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        starts = np.maximum(
            positions - piece_offsets - self._budgets[item_indices],
            words.offsets[doc_indices],
        )
        ends = (
            positions
            - piece_offsets
            + self._sizes[item_indices]
            + self._budgets[item_indices]
        )
        ends = np.minimum(ends, words.offsets[doc_indices + 1])

        leaks = [[] for _ in range(len(texts))]
        order = np.lexsort([item_indices, doc_indices])
        group_starts = np.flatnonzero(
            run_start_mask(doc_indices[order], item_indices[order])
        )
        for group_start, group_end in pairwise([*group_starts, len(order)]):
            hits = order[group_start:group_end]
            doc_idx = doc_indices[hits[0]]
            item_idx = item_indices[hits[0]]
            distance, end = self._verify(
                item_idx, hashes, *merge_spans(starts[hits], ends[hits])
            )
            if distance <= self._budgets[item_idx]:
                end_word = end - words.offsets[doc_idx]
                leaks[doc_idx].append(
                    (self._ids[item_idx], distance, self._sizes[item_idx], end_word)
                )
        return {"leaks": leaks}

    def _hits(self, hashes: np.ndarray) -> np.ndarray:
        """Return exact piece hits as three rows: word position, item index, offset in the item."""
        hits = [np.zeros((3, 0), np.int64)]
        for length, (index, key_offsets, counts, pieces) in self._by_length.items():
            positions, keys = index.find(hash_ngrams(hashes, length))
            piece_indices, hit_indices = expand_ranges(key_offsets[keys], counts[keys])
            hits.append(np.vstack([positions[hit_indices], pieces[:, piece_indices]]))
        return np.concatenate(hits, axis=1)

    def _verify(
        self, item_idx: int, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[int, int]:
        pattern = self._words[
            self._offsets[item_idx] : self._offsets[item_idx + 1]
        ].tolist()
        matches = [
            find_best_match(pattern, hashes[a:b].tolist()) for a, b in zip(starts, ends)
        ]
        return min(
            (distance, start + end) for start, (distance, end) in zip(starts, matches)
        )
