"""Running array code over Arrow batches in slices, so that a task's memory stays small."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipmood.llm.arrays import run_start_mask, lengths_to_offsets

SLICE_BYTES = 1 << 19

Columns = dict[str, pa.Array | np.ndarray | list]


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Ranges of whole rows with about ``SLICE_BYTES`` of text; a long text makes its slice long."""
    before = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(run_start_mask(before // SLICE_BYTES)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def struct_udf(compute: Callable[..., Columns], fields: str) -> Callable[..., Column]:
    """A struct column from a function of Arrow arrays, of which the first holds the texts."""
    struct, schema = _parse_schemas(fields)

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = [
            _to_record_batch(
                compute(*(column[rows] for column in columns)), schema
            ).to_struct_array()
            for rows in iter_slices(columns[0])
        ]
        return pa.chunked_array(parts, pa.struct(schema)).combine_chunks()

    return arrow_udf(in_slices, struct)


def map_slices(
    docs: DataFrame, compute: Callable[..., Columns], fields: str
) -> DataFrame:
    """The rows that a function makes of each slice of a table with a ``text`` column."""
    struct, schema = _parse_schemas(fields)

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                yield _to_record_batch(compute(batch[rows]), schema)

    return docs.mapInArrow(in_slices, struct)


def map_groups(
    key: str, compute: Callable[..., Columns], fields: str, *tables: DataFrame
) -> DataFrame:
    """The rows that a function makes of each key's rows in one table or two, a batch for each."""
    struct, schema = _parse_schemas(fields)

    def apply(*groups: pa.Table) -> pa.Table:
        batches = [
            pa.record_batch(
                [column.combine_chunks() for column in group.columns], group.schema
            )
            for group in groups
        ]
        return pa.Table.from_batches([_to_record_batch(compute(*batches), schema)])

    grouped, *other = (table.groupBy(key) for table in tables)
    if other:
        return grouped.cogroup(*other).applyInArrow(
            lambda left, right: apply(left, right), struct
        )
    return grouped.applyInArrow(lambda group: apply(group), struct)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Offsets into ``lists.flatten()``. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def group_into_lists(values: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """For each row the list of its values."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets, values[np.argsort(rows, kind="stable")])


def _parse_schemas(fields: str) -> tuple[StructType, pa.Schema]:
    struct = StructType.fromDDL(fields)
    return struct, to_arrow_schema(struct)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema)
