"""Vector operations and conversions for Spark arrays, Arrow lists and numpy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, arrow_udf, exists, expr, lit, zip_with


def vector_sum(vector_col: str, size: int) -> Column:
    """Sum vectors element-wise, with partial aggregation before the shuffle like any ``sum``."""
    return expr(
        "array({})".format(", ".join(f"sum({vector_col}[{i}])" for i in range(size)))
    )


def dot(left: str | Column, right: str | Column) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: str | Column, right: str | Column) -> Column:
    return _array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def is_nonzero(vector_col: str) -> Column:
    return exists(vector_col, lambda value: value != 0)


def l2_normalize(vector_col: str) -> Column:
    """Scale a non-null vector to unit length in double precision."""

    def scale(vectors: pa.Array) -> pa.Array:
        return to_list_array(unit_rows(to_matrix(vectors).astype(np.float64)))

    return arrow_udf(scale, "array<double>")(vector_col)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, size: int | None = None
) -> np.ndarray:
    """View non-null lists of equal length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    return (
        vectors.flatten().to_numpy().reshape(len(vectors), -1 if size is None else size)
    )


def to_list_array(values: np.ndarray, null_mask: pa.Array | None = None) -> pa.Array:
    """Convert to (nested) Arrow lists along the first axis, null where ``null_mask`` is true."""
    if values.ndim == 1:
        return pa.array(
            values, mask=None if null_mask is None else np.asarray(null_mask)
        )
    n_rows, width, *inner_shape = values.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    elements = to_list_array(values.reshape(n_rows * width, *inner_shape))
    return pa.ListArray.from_arrays(offsets, elements, mask=null_mask)


def replace_list_values(lists: pa.ListArray, values: pa.Array) -> pa.ListArray:
    """Replace each list element with the corresponding entry in ``values``, dropping nulls."""
    valid_offsets = np.concatenate([[0], np.cumsum(values.is_valid())]).astype(np.int32)
    return pa.ListArray.from_arrays(valid_offsets[lists.offsets], values.drop_null())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes, which Spark transfers as an opaque binary value."""
    values = np.ascontiguousarray(matrix, dtype=np.float32)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values[:1].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def unpack_vectors(packed: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """View the bytes produced by ``pack_vectors`` as a matrix with ``size`` columns."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.chunk(0) if packed.num_chunks == 1 else packed.combine_chunks()
    if not len(packed):
        return np.zeros((0, size), np.float32)
    _, offset_buffer, data = packed.buffers()
    offset_dtype = np.int64 if pa.types.is_large_binary(packed.type) else np.int32
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, packed.offset + len(packed) + 1
    )
    return np.frombuffer(
        data[offsets[packed.offset] : offsets[-1]], np.float32
    ).reshape(-1, size)
