"""Word lookups against a dictionary table of any size.

Spark's map lookup is a linear scan, and exploding texts for a join shuffles every token. Instead,
each lookup is a hash probe over an Arrow batch, and Spark co-locates the batch with its entries.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from clipmood.functions.arrays import replace_list_values
from clipmood.operators.ranking import is_in_top_n
from clipmood.sources.scratch import store

MAX_BROADCAST_WORDS_SETTING = "spark.clipmood.maxBroadcastWords"
MAX_BROADCAST_WORDS = 500_000
# Each Python worker holds its own copy, and an executor runs two or more workers per core.
MAX_BROADCAST_BYTES = 32 * 2**20
BLOCK_BYTES = 8 * 2**20
BLOCKS_PER_TASK = 16
# Input limit per kernel call, since a kernel needs about ten times its input size in memory.
SLICE_BYTES = 2**20
# Estimated per-row overhead on top of the text columns, including results.
_ROW_BYTES = 256

Kernel = Callable[..., pa.Array]


class WordIndex:
    """A task-local hash index of dictionary rows, keyed by word.

    For duplicate words, a null in the last column takes priority, so a stop word overrides a lemma.
    """

    def __init__(self, table: pa.Table):
        self._table = table
        nulls_last = np.argsort(table.columns[-1].is_null(), kind="stable")
        self._rows = dict(
            zip(table["word"].to_numpy()[nulls_last], nulls_last.tolist())
        )

    def __getitem__(self, column: str) -> pa.ChunkedArray:
        return self._table[column]

    def rows_of(self, words: pa.Array) -> pa.Array:
        """Return the row index of each word, or null if it is not found."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        indices = np.fromiter(
            map(self._rows.get, distinct, itertools.repeat(-1)), np.int32
        )
        return pa.array(indices, mask=indices < 0).take(encoded.indices)


class WordTable:
    """A materialized lookup table keyed by its ``word`` column.

    A table within the broadcast limits is broadcast, so lookups need no shuffle.
    A larger one stays distributed: texts are split into blocks, and each block is joined with only
    the entries it uses. Words are deduplicated per block, so common words cause no skew.
    Given a ``frequency_column``, the most frequent words are still broadcast, and only texts
    containing other words are joined.
    """

    def __init__(
        self,
        entries: DataFrame,
        tokenize: Callable[[str], Column],
        frequency_column: str | None = None,
    ):
        """``tokenize(text_column)`` must return every word that may be looked up for a text."""
        self._entries = entries.drop(frequency_column) if frequency_column else entries
        self._words_of = tokenize
        self._shared = None
        self._common = None
        spark = entries.sparkSession
        max_words = int(
            spark.conf.get(MAX_BROADCAST_WORDS_SETTING, str(MAX_BROADCAST_WORDS))
        )
        n_words, n_bytes = entries.agg(
            count("*"), F.sum(_estimate_row_bytes(self._entries))
        ).first()
        if n_words <= max_words and (n_bytes or 0) <= MAX_BROADCAST_BYTES:
            table = self._entries.toArrow().combine_chunks()
            self._shared = spark.sparkContext.broadcast({"table": table})
        elif frequency_column and n_words and max_words > 0:
            word_limit = min(max_words, MAX_BROADCAST_BYTES * n_words // n_bytes)
            top_entries = entries.filter(
                is_in_top_n(entries, frequency_column, word_limit)
            )
            common_table = WordTable(top_entries.drop(frequency_column), tokenize)
            self._common = common_table if common_table._shared else None

    def first_entry(self) -> dict | None:
        rows = (
            self._shared.value["table"]
            if self._shared
            else self._entries.limit(1).toArrow()
        )
        return next(iter(rows.slice(0, 1).to_pylist()), None)

    def apply(
        self,
        df: DataFrame,
        kernel: Kernel,
        data_type: str,
        outputs: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        """Add each output column by calling ``kernel(entries, *text_columns)`` on each batch."""
        if self._shared is None and df.isStreaming:
            raise ValueError("apply this dictionary inside foreachBatch")
        if self._common:
            return self._apply_in_parts(df, kernel, data_type, outputs)
        if self._shared is None:
            return self._apply_by_join(df, kernel, data_type, outputs)
        broadcast = self._shared

        def look_up(*texts):
            # Cache the index in the broadcast value, which workers reuse across batches and tasks.
            if "entries" not in broadcast.value:
                broadcast.value["entries"] = WordIndex(broadcast.value["table"])
            return _apply_in_slices(kernel, broadcast.value["entries"], texts)

        # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
        lookup_udf = arrow_udf(look_up, data_type).asNondeterministic()
        return df.withColumns(
            {name: lookup_udf(*texts) for name, texts in outputs.items()}
        )

    def _apply_in_parts(
        self,
        df: DataFrame,
        kernel: Kernel,
        data_type: str,
        outputs: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        words = flatten(
            array_compact(array(*map(self._words_of, _get_text_columns(outputs))))
        )
        flagged = self._common.apply(
            df.withColumn("_words", words),
            _has_unknown_words,
            "boolean",
            {"_is_rare": ["_words"]},
        )
        stored = store(flagged.drop("_words"))
        rare, common = (
            stored.filter(cond).drop("_is_rare")
            for cond in ("_is_rare", "NOT _is_rare")
        )
        return self._common.apply(common, kernel, data_type, outputs).unionByName(
            self._apply_by_join(rare, kernel, data_type, outputs)
        )

    def _apply_by_join(
        self,
        df: DataFrame,
        kernel: Kernel,
        data_type: str,
        outputs: Mapping[str, Sequence[str]],
    ) -> DataFrame:
        text_columns = _get_text_columns(outputs)
        blocks, n_tasks = _split_into_blocks(df, text_columns)
        block_words = functools.reduce(
            DataFrame.union,
            (
                blocks.select("_block", explode(self._words_of(text)))
                for text in text_columns
            ),
        )
        matched = (
            block_words.toDF("_wanted_by", "word")
            .distinct()
            .join(self._entries, "word")
        )

        def look_up(block: pa.Table, block_entries: pa.Table) -> pa.Table:
            entries = WordIndex(block_entries.combine_chunks())
            columns = dict(zip(block.column_names, block.columns, strict=True))
            for name, texts in outputs.items():
                text_arrays = [block[text].combine_chunks() for text in texts]
                columns[name] = _apply_in_slices(kernel, entries, text_arrays)
            return pa.table(columns)

        schema = blocks.withColumns(
            dict.fromkeys(outputs, lit(None).cast(data_type))
        ).schema
        cogrouped = (
            blocks.repartition(n_tasks, "_block")
            .groupBy("_block")
            .cogroup(matched.repartition(n_tasks, "_wanted_by").groupBy("_wanted_by"))
        )
        return cogrouped.applyInArrow(look_up, schema).drop("_block")


def _apply_in_slices(
    kernel: Kernel, entries: WordIndex, texts: Sequence[pa.Array]
) -> pa.Array:
    return pa.concat_arrays(
        [kernel(entries, *text_slice) for text_slice in _iter_slices(texts)]
    )


def _iter_slices(texts: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Bisect the batch until each slice fits in ``SLICE_BYTES``. A single row is never split."""
    n_rows = len(texts[0])
    if (
        n_rows <= 1
        or sum(text.nbytes for text in texts) + n_rows * _ROW_BYTES <= SLICE_BYTES
    ):
        # Copy the slice: kernels scan whole buffers, which a view would share with other slices.
        yield [pa.concat_arrays([text]) for text in texts]
    else:
        yield from _iter_slices([text[: n_rows // 2] for text in texts])
        yield from _iter_slices([text[n_rows // 2 :] for text in texts])


def _get_text_columns(outputs: Mapping[str, Sequence[str]]) -> list[str]:
    return sorted({text for texts in outputs.values() for text in texts})


def _has_unknown_words(entries: WordIndex, lists: pa.ListArray) -> pa.Array:
    matched = replace_list_values(lists, entries.rows_of(lists.values))
    return pc.less(matched.value_lengths(), lists.value_lengths())


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the Arrow size in bytes of a row of strings, numbers and arrays of either."""

    def estimate_bytes(name: str, dtype: str) -> Column:
        if dtype in ("string", "array<string>"):
            return octet_length(concat_ws(" ", name))
        if dtype.startswith("array"):
            return coalesce(array_size(name), lit(0)) * (4 if "float" in dtype else 8)
        return lit(0)

    return sum(
        estimate_bytes(name, dtype).cast("bigint") + 8 for name, dtype in df.dtypes
    )


def _split_into_blocks(df: DataFrame, texts: Sequence[str]) -> tuple[DataFrame, int]:
    """Materialize and hash rows into blocks of about ``BLOCK_BYTES``; also return a task count."""
    stored = store(df)
    n_bytes = (
        stored.agg(
            F.sum(_estimate_row_bytes(stored.select(*texts)) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_bytes // BLOCK_BYTES, 2 * n_cores)
    row_hash = xxhash64("_metadata.file_name", "_metadata.row_index")
    blocks = stored.withColumn("_block", pmod(row_hash, lit(n_blocks)))
    return blocks, max(n_blocks // BLOCKS_PER_TASK, 2 * n_cores)


def filter_words_by_vocabulary(
    df: DataFrame, words: str, vocabulary: DataFrame
) -> DataFrame:
    """Remove words that are not in ``vocabulary`` from an array column."""

    def filter_words(entries: WordIndex, lists: pa.ListArray) -> pa.ListArray:
        in_vocabulary = entries.rows_of(lists.values).is_valid()
        return replace_list_values(lists, pc.if_else(in_vocabulary, lists.values, None))

    table = WordTable(vocabulary.select("word"), col)
    return table.apply(df, filter_words, "array<string>", {words: [words]})


def with_word_counts(df: DataFrame, counts: DataFrame, **words: str) -> DataFrame:
    """Look up ``counts.n_rows`` for each ``new_name="word column"``, avoiding join skew."""

    def look_up_counts(entries: WordIndex, word_batch: pa.Array) -> pa.Array:
        return entries["n_rows"].take(entries.rows_of(word_batch)).combine_chunks()

    table = WordTable(counts.select("word", "n_rows"), array)
    return table.apply(
        df, look_up_counts, "bigint", {name: [word] for name, word in words.items()}
    )
