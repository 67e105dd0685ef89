"""An inverted file (IVF) index over unit vectors, with two levels of k-means cells.

The number of coarse cells is the square root of the total cell count. The few coarse centroids are
sent to each task, so fitting them shuffles only partial sums. Each coarse cell is subdivided by the
task that searches it, so a query is never replicated for the many fine cells that it probes.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, min_by, pmod, xxhash64

from clipmood.functions.arrays import to_list_array, to_matrix, unit_rows, vector_sum

_LLOYD_STEPS = 2
_BATCH_SIZE = 256


class Cells(NamedTuple):
    """The id, centroid and vector count of each cell in one index level. No cell is empty."""

    ids: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def visits(
        self, queries: np.ndarray, margin: float, min_candidates: int
    ) -> np.ndarray:
        """Return a mask of cells to probe per query, covering at least ``min_candidates`` vectors.

        Besides its nearest cell, a query probes those whose boundary with that cell is within
        ``margin`` times the distance to the nearest centroid. A query deep inside a cell therefore
        probes few cells, and one near the boundaries probes many.
        """
        centroids = self.centres
        probe_mask = np.zeros((len(queries), len(self.ids)), bool)
        for batch, batch_mask in zip(
            _split_into_batches(queries), _split_into_batches(probe_mask), strict=True
        ):
            cosines = batch @ centroids.T
            nearest = cosines.argmax(axis=1)
            max_cosine = cosines.max(axis=1, keepdims=True)
            threshold = (
                margin
                * _cosine_to_euclidean(max_cosine)
                * _cosine_to_euclidean(centroids[nearest] @ centroids.T)
            )
            order = np.argsort(-cosines, axis=1)[:, :min_candidates]
            sizes = self.sizes[order]
            np.put_along_axis(
                batch_mask, order, sizes.cumsum(axis=1) - sizes < min_candidates, axis=1
            )
            batch_mask |= max_cosine - cosines <= threshold
        return probe_mask

    def visited_by(self, vector_col: str, margin: float, min_candidates: int) -> Column:
        """Return a column of the cell ids that ``visits`` selects for each query vector."""

        def find_probed_cells(queries: pa.Array) -> pa.Array:
            query_indices, cell_indices = np.nonzero(
                self.visits(to_matrix(queries), margin, min_candidates)
            )
            offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))
            return pa.ListArray.from_arrays(offsets, self.ids[cell_indices])

        return arrow_udf(find_probed_cells, "array<bigint>").asNondeterministic()(
            vector_col
        )

    def nearest_to(self, vector_col: str) -> Column:
        """Return a column with the id of each vector's nearest cell."""

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.ids[_find_nearest_centroids(to_matrix(vectors), self.centres)]
            )

        return arrow_udf(assign_cells, "bigint").asNondeterministic()(vector_col)


def fit_coarse_cells(
    vectors: DataFrame, key: str, n_vectors: int, cell_size: int
) -> Cells:
    """Fit coarse centroids on all rows of a materialised, non-empty ``key, vector`` DataFrame."""
    n_cells = math.ceil(math.sqrt(n_vectors / cell_size))
    root_id = lit(0).cast("bigint")
    cell_id = xxhash64(root_id, pmod(xxhash64(key, root_id), n_cells)).alias("cell")
    cells = _collect_cells(
        vectors.groupBy(cell_id).agg(min_by("vector", xxhash64(key)), count("*"))
    )
    for _ in range(_LLOYD_STEPS):
        cells = _update_centroids(vectors, cells)
    non_empty = _update_centroids(vectors, cells)
    return non_empty._replace(centres=cells.centres[np.isin(cells.ids, non_empty.ids)])


def fit_fine_cells(
    vectors: np.ndarray, random_keys: np.ndarray, cell_size: int
) -> tuple[Cells, list[np.ndarray]]:
    """Cluster one task's vectors, returning the cells and each cell's sorted row indices.

    Each row has two ``random_keys``. The first assigns it to a bucket, and the second selects each
    bucket's initial centroid.
    """
    order = np.argsort(random_keys[:, 1], kind="stable")
    buckets = random_keys[order, 0] % math.ceil(len(vectors) / cell_size)
    centroids = unit_rows(vectors[order[np.unique(buckets, return_index=True)[1]]])
    for _ in range(_LLOYD_STEPS):
        centroids = unit_rows(
            _sum_by_cell(vectors, _group_by_centroid(vectors, centroids)[1])
        )
    ids, members = _group_by_centroid(vectors, centroids)
    return Cells(ids, centroids[ids], np.array([*map(len, members)])), members


def _collect_cells(cells: DataFrame) -> Cells:
    table = cells.toDF("id", "centre", "size").toArrow().sort_by("id")
    centroids = unit_rows(to_matrix(table["centre"]))
    return Cells(table["id"].to_numpy(), centroids, table["size"].to_numpy())


def _update_centroids(df: DataFrame, cells: Cells) -> Cells:
    """Run one step of Lloyd's algorithm. Only centroid direction matters, so sums replace means."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            non_empty, members = _group_by_centroid(vectors, cells.centres)
            columns = [
                cells.ids[non_empty],
                to_list_array(_sum_by_cell(vectors, members)),
                [*map(len, members)],
            ]
            yield pa.record_batch(columns, names=["cell", "vector", "size"])

    partial_sums = df.select("vector").mapInArrow(
        compute_partial_sums, "cell long, vector array<double>, size long"
    )
    n_dims = cells.centres.shape[1]
    return _collect_cells(
        partial_sums.groupBy("cell").agg(vector_sum("vector", n_dims), F.sum("size"))
    )


def _group_by_centroid(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the centroid indices of non-empty cells and the row indices assigned to each."""
    nearest = _find_nearest_centroids(vectors, centroids)
    non_empty, sizes = np.unique(nearest, return_counts=True)
    return non_empty, np.split(np.argsort(nearest, kind="stable"), sizes.cumsum()[:-1])


def _sum_by_cell(vectors: np.ndarray, members: list[np.ndarray]) -> np.ndarray:
    return np.stack([vectors[rows].sum(axis=0, dtype=np.float64) for rows in members])


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [(batch @ centroids.T).argmax(axis=1) for batch in _split_into_batches(vectors)]
    )


def _split_into_batches(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_BATCH_SIZE, len(matrix), _BATCH_SIZE))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
