"""Prefix-free parsing and suffix sorting based on the parse.

A trigger is a window of ``TRIGGER_BYTES`` bytes whose rolling hash is divisible by a modulus. A
phrase extends from one trigger to the end of the next. No phrase suffix that contains the closing
trigger is a proper prefix of another. Text suffixes can therefore be sorted by their phrase suffix,
then by the parse suffix that follows (Boucher et al., "Prefix-free parsing for building big BWTs",
2019).
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from clipmood.llm.arrays import (
    HASH_MULTIPLIER,
    PADDING,
    sliding_uint64_view,
    expand_ranges,
    hash_ranges,
    substrings,
    to_padded_bytes,
)

TRIGGER_BYTES = 8

# Suffixes whose closing trigger lies beyond the comparison depth are reparsed with the next modulus.
_MODULI = (64, 16, 1)
_COMPARISON_BATCH_SIZE = 1 << 21


class SuffixBlocks(NamedTuple):
    """Ranges ``[starts, ends)`` of suffix start positions, each within a single phrase."""

    starts: np.ndarray
    ends: np.ndarray
    triggers: np.ndarray
    buckets: np.ndarray


def parse_into_blocks(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> SuffixBlocks:
    """Assign every suffix of at least ``depth`` bytes to exactly one block.

    Each phrase yields one block, or two if it is long, so that an anchor of about ``depth / 2``
    bytes lies within the first ``depth`` bytes of every suffix in the block. The anchor's hash is
    the block's bucket. Suffixes with the same first ``depth`` bytes have the same trigger, and
    therefore the same bucket.
    """
    hashes = _rolling_hashes(data)
    max_distance = depth - TRIGGER_BYTES
    width = max_distance // 2 + 1
    lows = offsets[:-1]
    highs = offsets[1:] - depth + 1
    block_arrays = [np.zeros((4, 0), np.int64)]
    for modulus in _MODULI:
        lows, highs = lows[lows < highs], highs[lows < highs]
        if not len(lows):
            break
        boundaries = np.concatenate(
            [[-1], np.flatnonzero(_is_divisible(hashes, modulus)), [2 * len(data)]]
        )
        first = np.searchsorted(boundaries, lows)
        last = np.searchsorted(boundaries, highs - 1)
        phrase_ids, range_ids = expand_ranges(first, last - first + 1)
        triggers = boundaries[phrase_ids]
        lows = np.maximum(lows[range_ids], boundaries[phrase_ids - 1] + 1)
        highs = np.minimum(highs[range_ids], triggers + 1)
        min_starts = np.maximum(lows, triggers - max_distance)
        for anchors in (triggers, triggers - width):
            starts = np.maximum(min_starts, anchors - width + 1)
            ends = np.minimum(highs, anchors + 1)
            block_arrays.append(
                np.stack([starts, ends, triggers, anchors])[:, starts < ends]
            )
        highs = np.minimum(highs, min_starts)
    starts, ends, triggers, anchors = np.concatenate(block_arrays, axis=1)
    buckets = hash_ranges(data, anchors, np.full(len(anchors), depth - width + 1)).view(
        np.int64
    )
    order = np.argsort(starts)
    return SuffixBlocks(starts[order], ends[order], triggers[order], buckets[order])


class SuffixOrder(NamedTuple):
    """Sorted suffix positions, their block indices, and whether each differs from its predecessor."""

    positions: np.ndarray
    blocks: np.ndarray
    differs: np.ndarray


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, triggers: np.ndarray, depth: int
) -> SuffixOrder:
    """Sort the suffixes of all blocks. Each block must include its ``depth - 1`` following bytes."""
    starts = offsets[:-1]
    phrases = substrings(data, starts, triggers + TRIGGER_BYTES).dictionary_encode()
    dictionary, entry_offsets = to_padded_bytes(phrases.dictionary)
    dictionary_ranks = suffix_ranks(dictionary[:-PADDING], entry_offsets)
    parse_ranks = _rank_parse_suffixes(data, offsets, triggers)

    positions, blocks = expand_ranges(starts, np.diff(offsets) - depth + 1)
    phrase_ranks = dictionary_ranks[
        positions + (entry_offsets[phrases.indices.to_numpy()] - starts)[blocks]
    ]
    order = np.argsort(phrase_ranks * (parse_ranks.max() + 1) + parse_ranks[blocks])
    positions = positions[order]
    blocks = blocks[order]
    phrase_ranks = phrase_ranks[order]

    differs = np.ones(len(order), bool)
    prefixes = np.lib.stride_tricks.sliding_window_view(data, depth)
    ties = np.flatnonzero(phrase_ranks[1:] == phrase_ranks[:-1]) + 1
    for batch in np.array_split(ties, len(ties) * depth // _COMPARISON_BATCH_SIZE + 1):
        differs[batch] = (
            prefixes[positions[batch]] != prefixes[positions[batch - 1]]
        ).any(axis=1)
    return SuffixOrder(positions, blocks, differs)


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 1-based inverse suffix array of multiple strings; equal suffixes share a rank.

    Uses prefix doubling, except that each pass packs as many ranks as fit into 63 bits.
    """
    lengths = np.diff(offsets)
    suffix_lengths = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
    ranks = symbols.astype(np.int64) + 1
    prefix_length = 1
    n_distinct = 0
    while True:
        bits = int(ranks.max()).bit_length()
        keys = ranks.copy()
        for shift in range(prefix_length, prefix_length * (63 // bits), prefix_length):
            keys <<= bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        distinct, ranks = np.unique(keys, return_inverse=True)
        ranks += 1
        prefix_length *= 63 // bits
        if prefix_length >= lengths.max() or len(distinct) == n_distinct:
            return ranks
        n_distinct = len(distinct)


def _rank_parse_suffixes(
    data: np.ndarray, offsets: np.ndarray, triggers: np.ndarray
) -> np.ndarray:
    """Return the rank of the parse suffix that starts at each block's trigger."""
    boundaries = np.flatnonzero(_is_divisible(_rolling_hashes(data)[:-1], _MODULI[0]))
    blocks = np.searchsorted(offsets, boundaries, side="right") - 1
    follows_trigger = (boundaries > triggers[blocks]) & (
        boundaries + TRIGGER_BYTES <= offsets[blocks + 1]
    )
    boundaries = np.sort(np.concatenate([triggers, boundaries[follows_trigger]]))
    parse_offsets = np.searchsorted(boundaries, offsets)
    ends = np.roll(boundaries, -1) + TRIGGER_BYTES
    ends[parse_offsets[1:] - 1] = offsets[1:]
    parse = pc.rank(substrings(data, boundaries, ends), tiebreaker="dense").to_numpy()
    return suffix_ranks(parse, parse_offsets)[parse_offsets[:-1]]


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Return a one-byte multiplicative hash of the uint64 window at each position."""
    return ((sliding_uint64_view(data) * HASH_MULTIPLIER) >> 56).astype(np.uint8)


def _is_divisible(hashes: np.ndarray, power_of_two: int) -> np.ndarray:
    return hashes & (power_of_two - 1) == 0
