"""NumPy range and 64-bit hashing utilities for processing a slice of rows within a task."""

import numpy as np
import pyarrow as pa
import xxhash

PADDING = 8
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The two multipliers of the SplitMix64 finaliser.
_MIX_CONSTANTS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 128


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions of all ranges, and the range index of each position."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids))
        + np.repeat(starts - lengths_to_offsets(counts)[:-1], counts),
        range_ids,
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def to_padded_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes followed by ``PADDING`` zeros, and the string offsets.

    Nulls are treated as empty strings.
    """
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    data = np.zeros(offsets[-1] - offsets[0] + PADDING, np.uint8)
    data[:-PADDING] = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of numbers into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_padded_bytes(packed)
    return data[:-PADDING].view(dtype), offsets // np.dtype(dtype).itemsize


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    content = data.tobytes()
    return pa.array(
        [content[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )


def digest_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return a 128-bit digest per byte range, making collisions negligible at any corpus size."""
    ranges = zip(starts.tolist(), ends.tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(content[a:b]) for a, b in ranges], pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View a padded byte buffer as overlapping little-endian uint64 values, one per byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_CONSTANTS[0]
    values ^= values >> 27
    values *= _MIX_CONSTANTS[1]
    values ^= values >> 31
    return values


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each range of a padded byte buffer. A hash depends only on the range's content."""
    blocks = sliding_uint64_view(data)
    first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix_hashes(first_blocks + lengths.astype(np.uint64) * HASH_MULTIPLIER)
    pending, offset = np.flatnonzero(lengths > 8), 8
    while len(pending) and offset < _MAX_VECTORISED_BYTES:
        remaining = lengths[pending] - offset
        next_blocks = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix_hashes(hashes[pending] ^ next_blocks)
        pending = pending[remaining > 8]
        offset = offset + 8
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, ngram_size):
        combined *= HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    return mix_hashes(combined)


class HashIndex:
    """Binary search index over sorted hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._shift = 64 - min(len(keys).bit_length() + 6, 24)
        self._present = np.zeros(1 << (64 - self._shift), bool)
        self._present[self._slots(keys)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * HASH_MULTIPLIER) >> self._shift).view(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching hashes and their indices in ``keys``."""
        positions = np.flatnonzero(self._present[self._slots(hashes)])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[positions]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[positions]
        return positions[is_match], key_indices[is_match]
