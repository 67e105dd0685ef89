"""Embed cleaned texts by mean pooling their tokens' word vectors."""

import functools
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clipmood.functions.arrays import (
    replace_list_values,
    pack_vectors,
    to_list_array,
    to_matrix,
    unit_rows,
)
from clipmood.functions.text import tokens
from clipmood.operators.lookup import WordIndex, WordTable

VECTOR_SIZE = 100
_TOKEN_BATCH_SIZE = 4096


class WordVectors:
    """Embeds cleaned texts using a ``word, embedding`` lookup table.

    A text's vector is the mean of its token embeddings, in double precision. Out-of-vocabulary
    tokens count towards the mean as zero vectors. Null texts produce null.
    If the table has ``n_occurrences``, frequent words stay in memory regardless of table size.
    """

    def __init__(self, table: DataFrame, size_if_empty: int = VECTOR_SIZE):
        count_cols = [name for name in table.columns if name == "n_occurrences"]
        self._words = WordTable(
            table.select("word", *count_cols, "embedding"), tokens, *count_cols
        )
        first_entry = self._words.first_entry()
        self.size = len(first_entry["embedding"]) if first_entry else size_if_empty

    def embed(self, df: DataFrame, **texts: str) -> DataFrame:
        """Add a vector column for each ``new_name="cleaned column"``."""
        return self.derive(df, lambda vectors: vectors, "array<double>", texts)

    def embed_directions(self, df: DataFrame, **texts: str) -> DataFrame:
        """Like ``embed``, but L2-normalise the vectors. Zero vectors are left unchanged."""
        return self.derive(df, unit_rows, "array<double>", texts)

    def embed_packed(self, df: DataFrame, **texts: str) -> DataFrame:
        """Like ``embed`` for non-null texts, in the binary format of ``arrays.pack_vectors``."""
        size = self.size

        def kernel(entries: WordIndex, text: pa.Array) -> pa.Array:
            return pack_vectors(_compute_mean_vectors(entries, size, text))

        return self._words.apply(
            df,
            kernel,
            "binary",
            {name: [input_col] for name, input_col in texts.items()},
        )

    def with_similarity(
        self, df: DataFrame, left_col: str, right_col: str
    ) -> DataFrame:
        """Add ``similarity``, the cosine similarity of two text vectors (0 if either is zero)."""

        def cosine_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            norm_products = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
            return np.vecdot(a, b) / np.where(norm_products > 0, norm_products, 1)

        return self.derive(
            df, cosine_similarity, "double", {"similarity": (left_col, right_col)}
        )

    def with_unknown_tokens(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``unknown_tokens``, the out-of-vocabulary tokens including duplicates."""
        return self._words.apply(
            df, _find_unknown_tokens, "array<string>", {"unknown_tokens": [text_col]}
        )

    def leave_each_word_out(
        self, df: DataFrame, function: Callable[[np.ndarray], np.ndarray], **texts: str
    ) -> DataFrame:
        """Add a leave-one-out array with a ``word, result`` struct for each distinct word.

        ``result`` is ``function`` applied to the text's vector without that word. Each word's
        contribution is subtracted from the text's sum, so the cost is linear in text length.
        """
        kernel = functools.partial(_apply_leave_one_word_out, function, self.size)
        outputs = {name: [input_col] for name, input_col in texts.items()}
        data_type = "array<struct<word: string, result: array<double>>>"
        return self._words.apply(df, kernel, data_type, outputs)

    def derive(
        self,
        df: DataFrame,
        function: Callable[..., np.ndarray],
        data_type: str,
        outputs: Mapping[str, str | Sequence[str]],
    ) -> DataFrame:
        """Add columns by applying ``function`` to task-local matrices of text vectors."""
        size = self.size

        def kernel(entries: WordIndex, *texts: pa.Array) -> pa.Array:
            null_mask = np.any([text.is_null() for text in texts], axis=0)
            result = function(
                *(_compute_mean_vectors(entries, size, text) for text in texts)
            )
            return to_list_array(result, pa.array(null_mask))

        columns = {
            name: [inputs] if isinstance(inputs, str) else inputs
            for name, inputs in outputs.items()
        }
        return self._words.apply(df, kernel, data_type, columns)


class PrecomputedVectors(NamedTuple):
    """Replaces ``WordVectors`` in training when the rows already contain their vectors."""

    size: int

    def embed(self, df: DataFrame, **texts: str) -> DataFrame:
        return df

    def embed_packed(self, df: DataFrame, **texts: str) -> DataFrame:
        def pack_batch(vectors: pa.Array) -> pa.Array:
            return pack_vectors(to_matrix(vectors, self.size))

        return df.withColumns(
            {name: arrow_udf(pack_batch, "binary")(name) for name in texts}
        )


Embedder = WordVectors | PrecomputedVectors


def _look_up_tokens(
    entries: WordIndex, texts: pa.Array
) -> tuple[pa.ListArray, pa.Array]:
    token_lists = pc.split_pattern(texts, " ")
    return token_lists, entries.rows_of(token_lists.values)


def _find_unknown_tokens(entries: WordIndex, texts: pa.Array) -> pa.Array:
    token_lists, row_indices = _look_up_tokens(entries, texts)
    return replace_list_values(
        token_lists, pc.if_else(row_indices.is_null(), token_lists.values, None)
    )


def _compute_mean_vectors(entries: WordIndex, size: int, texts: pa.Array) -> np.ndarray:
    """Return one mean vector per text, computing duplicate texts in the batch only once."""
    encoded_texts = texts.dictionary_encode(null_encoding="encode")
    token_lists, row_indices = _look_up_tokens(entries, encoded_texts.dictionary)
    sums = _sum_rows(
        to_matrix(entries["embedding"], size),
        replace_list_values(token_lists, row_indices),
    )
    sums /= np.maximum(np.diff(token_lists.offsets), 1)[:, None]
    return sums[encoded_texts.indices.to_numpy()]


def _apply_leave_one_word_out(
    function: Callable, size: int, entries: WordIndex, texts: pa.Array
) -> pa.Array:
    token_lists, row_indices = _look_up_tokens(entries, texts)
    matrix = to_matrix(entries["embedding"], size)
    n_tokens = np.diff(token_lists.offsets)
    sums = _sum_rows(matrix, replace_list_values(token_lists, row_indices))
    text_indices = token_lists.value_parent_indices().to_numpy()
    pair_keys = (
        text_indices << 32 | token_lists.values.dictionary_encode().indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        pair_keys, return_index=True, return_counts=True
    )
    text_indices = text_indices[first_indices]
    row_indices = row_indices.fill_null(-1).to_numpy()[first_indices]

    results = []
    for batch in np.array_split(
        np.arange(len(first_indices)), len(first_indices) // _TOKEN_BATCH_SIZE + 1
    ):
        remaining_sums = sums[text_indices[batch]]
        in_vocab = batch[row_indices[batch] >= 0]
        remaining_sums[row_indices[batch] >= 0] -= (
            counts[in_vocab, None] * matrix[row_indices[in_vocab]]
        )
        n_remaining = (n_tokens[text_indices[batch]] - counts[batch])[:, None]
        results.append(
            function(
                np.where(
                    n_remaining > 0, remaining_sums / np.maximum(n_remaining, 1), 0
                )
            )
        )
    columns = [
        token_lists.values.take(first_indices),
        to_list_array(np.concatenate(results)),
    ]
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    word_results = pa.StructArray.from_arrays(columns, ["word", "result"])
    return pa.ListArray.from_arrays(offsets, word_results)


def _sum_rows(matrix: np.ndarray, index_lists: pa.ListArray) -> np.ndarray:
    """Sum the matrix rows selected by each list of indices, in double precision."""
    offsets = index_lists.offsets.to_numpy()
    row_indices = index_lists.values.to_numpy()
    lengths = np.diff(offsets)
    sums = np.zeros((len(index_lists), matrix.shape[1]))
    # Stack equal-length lists into a 2D index array and sum in cache-sized blocks.
    for length in np.unique(lengths[lengths > 0]):
        list_indices = np.flatnonzero(lengths == length)
        batch_size = max(1, _TOKEN_BATCH_SIZE // length)
        for batch in np.split(
            list_indices, range(batch_size, len(list_indices), batch_size)
        ):
            for start in range(0, length, _TOKEN_BATCH_SIZE):
                positions = np.arange(start, min(start + _TOKEN_BATCH_SIZE, length))
                index_block = row_indices[positions[:, None] + offsets[batch]]
                sums[batch] += matrix.take(index_block, axis=0).sum(
                    axis=0, dtype=np.float64
                )
    return sums
