"""Vectorised tokenisation and word shingling of text batches, without a Python object per word."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipmood.llm.arrays import (
    PADDING,
    run_start_mask,
    expand_ranges,
    hash_ranges,
    hash_ngrams,
    lengths_to_offsets,
    to_padded_bytes,
)


class WordSpans(NamedTuple):
    """Byte ranges of words. Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def with_stems(
        self, stem_sizes: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions and hashes for whole words, then for stems (prefixes) of each byte size.

        Only words longer than a given size have a stem of that size. Stem hashes are bit-inverted
        to distinguish them from whole-word hashes.
        """
        yield np.arange(len(self.starts)), self.hashes()
        for size in stem_sizes:
            word_indices = np.flatnonzero(self.lengths > size)
            yield word_indices, ~hash_ranges(
                self.data, self.starts[word_indices], np.full(len(word_indices), size)
            )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, without normalisation."""
    data, offsets = _to_space_terminated_bytes(texts)
    return _mask_to_word_spans(
        data, offsets, (data != 0x20) & ~_in_range(data, 0x09, 0x0D)
    )


def split_normalized_words(texts: pa.Array) -> WordSpans:
    """Split texts on whitespace and punctuation into lowercase alphanumeric words."""
    data, offsets = _to_space_terminated_bytes(pc.utf8_lower(texts))
    word_mask = _in_range(data, *b"az") | _in_range(data, *b"09") | (data >= 0x80)
    # UTF-8 prefixes: C2 for Latin-1 symbols, E2 80 for general punctuation, E3 80 for CJK symbols.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(_in_range(data, 0xE2, 0xE3))
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    word_mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _mask_to_word_spans(data, offsets, word_mask)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``size`` words produces one shingle, and
    a text without words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes, n_words = words.hashes(), words.counts()
    n_shingles = np.where(n_words >= size, n_words - size + 1, np.sign(n_words))
    offsets = lengths_to_offsets(n_shingles)
    positions, text_indices = expand_ranges(words.offsets[:-1], n_shingles)
    shingles = hash_ngrams(np.pad(hashes, (0, size)), size)[positions]
    for i in np.flatnonzero(n_shingles).tolist():
        text_shingles = shingles[offsets[i] : offsets[i + 1]]
        if n_words[i] < size:
            text_shingles[:] = hash_ngrams(
                hashes[words.offsets[i] : words.offsets[i + 1]], n_words[i]
            )
        text_shingles.sort()
    distinct_mask = run_start_mask(shingles, text_indices)
    return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return data - np.uint8(low) <= high - low


def _to_space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.binary()).fill_null(b"")
    return to_padded_bytes(pc.binary_join_element_wise(texts, b"", b" "))


def _mask_to_word_spans(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> WordSpans:
    boundaries = np.flatnonzero(np.diff(word_mask[:-PADDING], prepend=False))
    starts = boundaries[0::2].copy()
    return WordSpans(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )
