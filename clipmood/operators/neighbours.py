"""Nearest-neighbour search by cosine similarity between two tables of unit vectors.

Queries are ``query, vector`` and candidates are ``candidate, vector``. Both sides are partitioned
into tiles of bounded size. Each task multiplies one tile and emits only the top k matches per
query, so the cross join is never materialized and neither side is broadcast.
"""

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from clipmood.functions.arrays import to_matrix
from clipmood.operators.cells import Cells, fit_coarse_cells, fit_fine_cells
from clipmood.operators.ranking import top_n_per_group
from clipmood.sources.scratch import checkpoint
from clipmood.threads import run_concurrently

QUERIES_PER_TILE = 4096
CANDIDATES_PER_TILE = 8192
CANDIDATES_PER_CELL = 128
# An indexed search task keeps only its candidates in memory and streams the queries.
QUERIES_PER_INDEXED_TILE = 262_144
CANDIDATES_PER_INDEXED_TILE = 65_536
# Above this many fine cells, a fixed margin loses too much recall, so each task calibrates it.
MAX_UNMEASURED_CELLS = 32
RECALL_WITHIN_TILE = 0.98

_QUERIES_AT_ONCE = 128
_PROBES_PER_BATCH = 128
_MARGIN_STEP = 0.02
_SCORES_AT_ONCE = 2**18


def nearest(
    queries: DataFrame, candidates: DataFrame, count: int, margin: float = 0.22
) -> DataFrame:
    """Return each query's approximate top ``count`` as ``query, candidate, similarity, place``.

    A query probes only nearby index cells; see ``Cells.visits`` for ``margin``, which is widened
    within large cells to meet the recall target. Returned similarities are exact. Vectors are
    shuffled once, by coarse cell.
    """
    (queries, _), (candidates, n_candidates) = _materialize_tables(queries, candidates)
    schema = _build_match_schema(queries, candidates)
    if not n_candidates:
        return _rank_matches(queries.sparkSession.createDataFrame([], schema), count)
    cells = fit_coarse_cells(candidates, "candidate", n_candidates, CANDIDATES_PER_CELL)
    probes = queries.withColumn("cell", cells.visited_by("vector", margin, count))
    assigned = candidates.withColumn("cell", cells.nearest_to("vector"))
    tiles = _partition_by_tile(
        probes.withColumn("cell", explode("cell")), assigned, cells
    )
    matches = tiles.mapInArrow(
        lambda tile: _search_by_cells(tile, count, margin), schema
    )
    return _rank_matches(matches, count)


def exactly_nearest(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Run an exact version of ``nearest``, breaking ties by the smaller candidate key.

    This is a tiled brute-force search, suited to a fixed table such as a vocabulary.
    """
    (queries, n_queries), (candidates, n_candidates) = _materialize_tables(
        queries, candidates
    )
    one_cell = {
        "cell": lit(0),
        "n_queries": lit(max(n_queries, 1)),
        "n_candidates": lit(max(n_candidates, 1)),
    }
    return _search_tiles(
        queries.withColumns(one_cell), candidates.withColumns(one_cell), count
    )


def _materialize_tables(*tables: DataFrame) -> tuple[tuple[DataFrame, int], ...]:
    def checkpoint_and_count(table: DataFrame) -> tuple[DataFrame, int]:
        checkpointed = checkpoint(table)
        return checkpointed, checkpointed.count()

    actions = [functools.partial(checkpoint_and_count, table) for table in tables]
    return run_concurrently(tables[0].sparkSession, *actions)


def _build_match_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    key_fields = [queries.schema["query"], candidates.schema["candidate"]]
    return StructType(key_fields).add("similarity", "double")


def _rank_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(matches, ["query"], [desc("similarity"), "candidate"], count)


def _partition_by_tile(
    probes: DataFrame, candidates: DataFrame, cells: Cells
) -> DataFrame:
    """Repartition by tile, sorting candidates first. Oversized cells span a grid of tiles."""
    n_probes, grids, n_tiles = dict(probes.groupBy("cell").count().collect()), [], 0
    for cell, size in zip(cells.ids.tolist(), cells.sizes.tolist(), strict=True):
        n_rows = math.ceil(n_probes.get(cell, 1) / QUERIES_PER_INDEXED_TILE)
        n_columns = math.ceil(size / CANDIDATES_PER_INDEXED_TILE)
        grids.append(
            {"cell": cell, "first": n_tiles, "n_rows": n_rows, "n_columns": n_columns}
        )
        n_tiles += n_rows * n_columns
    grids = broadcast(probes.sparkSession.createDataFrame(pa.Table.from_pylist(grids)))

    def assign_tiles(
        df: DataFrame, key: str, hash_axis: str, copy_axis: str
    ) -> DataFrame:
        return (
            df.select(key, "vector", "cell", lit(key == "query").alias("is_query"))
            .join(grids, "cell")
            .withColumn(hash_axis, pmod(xxhash64(key), f"n_{hash_axis}s"))
            .withColumn(
                copy_axis, explode(sequence(lit(0), col(f"n_{copy_axis}s") - 1))
            )
            .withColumn("tile", expr("int(first + row * n_columns + column)"))
        )

    hashes = array(xxhash64("candidate", "cell"), xxhash64("candidate"))
    return (
        assign_tiles(candidates, "candidate", "column", "row")
        .withColumn("lots", hashes)
        .unionByName(
            assign_tiles(probes, "query", "row", "column"), allowMissingColumns=True
        )
        .select("tile", "is_query", "query", "candidate", "vector", "lots")
        .repartitionById(n_tiles, "tile")
        .sortWithinPartitions("is_query", "candidate", "query")
    )


def _search_by_cells(
    tile: Iterator[pa.RecordBatch], count: int, margin: float
) -> Iterator[pa.RecordBatch]:
    """Cluster a tile's candidates into fine cells and search them for each query batch."""
    buffered, first_queries = [], None
    for batch in tile:
        n_candidates = batch["is_query"].false_count
        buffered.append(batch.slice(0, n_candidates))
        if n_candidates < batch.num_rows:
            first_queries = batch.slice(n_candidates)
            break
    if first_queries is None or not buffered[0].num_rows:
        return
    candidate_keys = pa.concat_arrays([batch["candidate"] for batch in buffered])
    vectors = to_matrix(pa.chunked_array([batch["vector"] for batch in buffered]))
    hashes = to_matrix(pa.chunked_array([batch["lots"] for batch in buffered]))
    buffered.clear()
    cells, members = fit_fine_cells(vectors, hashes, CANDIDATES_PER_CELL)

    for batch in itertools.chain([first_queries], tile):
        queries = to_matrix(batch["vector"])
        probe_mask = _calibrate_cell_probes(
            queries, vectors, cells, members, margin, count
        )
        top_rows, similarities = _find_top_k_in_cells(
            queries, probe_mask, vectors, members, count
        )
        is_match = top_rows >= 0
        query_keys = batch["query"].take(np.nonzero(is_match)[0])
        columns = [
            query_keys,
            candidate_keys.take(top_rows[is_match]),
            similarities[is_match],
        ]
        yield pa.record_batch(columns, names=["query", "candidate", "similarity"])


def _calibrate_cell_probes(
    queries: np.ndarray,
    vectors: np.ndarray,
    cells: Cells,
    members: list[np.ndarray],
    margin: float,
    count: int,
) -> np.ndarray:
    """Return the probe mask for the smallest margin that meets the recall target on a sample.

    Ground truth comes from a brute-force search. If no margin is sufficient, all cells are probed.
    """
    if len(members) <= MAX_UNMEASURED_CELLS:
        return cells.visits(queries, margin, count)
    cell_by_row = np.empty(len(vectors), np.int64)
    cell_by_row[np.concatenate(members)] = np.arange(len(members)).repeat(cells.sizes)
    sample = queries[:: math.ceil(len(queries) / _PROBES_PER_BATCH)]
    batch_size = max(1, _SCORES_AT_ONCE // len(vectors))
    k = min(count, len(vectors))
    batches = np.split(sample, range(batch_size, len(sample), batch_size))
    true_neighbours = np.concatenate(
        [_select_top_k(batch @ vectors.T, k)[0] for batch in batches]
    )
    true_cells = cell_by_row[true_neighbours].reshape(len(sample), k)
    for trial_margin in np.arange(margin, 1, _MARGIN_STEP):
        is_hit = np.take_along_axis(
            cells.visits(sample, trial_margin, count), true_cells, axis=1
        )
        if is_hit.mean() >= RECALL_WITHIN_TILE:
            return cells.visits(queries, trial_margin, count)
    return np.ones((len(queries), len(members)), bool)


def _find_top_k_in_cells(
    queries: np.ndarray,
    probe_mask: np.ndarray,
    vectors: np.ndarray,
    members: list[np.ndarray],
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top-k row indices (padded with -1) and similarities in probed cells."""
    top_rows = np.full((len(queries), count), -1)
    top_scores = np.full((len(queries), count), -np.inf)
    for rows, is_probing in zip(members, probe_mask.T, strict=True):
        matrix = vectors[rows].T
        query_indices = np.flatnonzero(is_probing)
        batch_size = max(1, _SCORES_AT_ONCE // len(rows))
        for batch in np.split(
            query_indices, range(batch_size, len(query_indices), batch_size)
        ):
            scores = queries[batch] @ matrix
            can_improve = scores.max(axis=1) >= top_scores[batch, -1]
            if not can_improve.any():
                continue
            batch = batch[can_improve]
            columns, values = _select_top_k(scores[can_improve], min(count, len(rows)))
            merged_rows = np.hstack(
                [top_rows[batch], rows[columns].reshape(len(batch), -1)]
            )
            values = np.hstack([top_scores[batch], values.reshape(len(batch), -1)])
            order = np.lexsort((merged_rows, -values))[:, :count]
            top_rows[batch] = np.take_along_axis(merged_rows, order, axis=1)
            top_scores[batch] = np.take_along_axis(values, order, axis=1)
    return top_rows, top_scores


def _search_tiles(queries: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Search each ``cell`` using a grid of tiles sized by its query and candidate counts."""
    n_rows = ceil(col("n_queries") / QUERIES_PER_TILE)
    n_columns = ceil(col("n_candidates") / CANDIDATES_PER_TILE)
    tiled_queries = queries.select(
        "query",
        "vector",
        col("cell").alias("query_cell"),
        pmod(xxhash64("query"), n_rows).alias("row"),
        explode(sequence(lit(0), n_columns - 1)).alias("column"),
    )
    tiled_candidates = candidates.select(
        "candidate",
        col("vector").alias("candidate_vector"),
        "cell",
        explode(sequence(lit(0), n_rows - 1)).alias("row"),
        pmod(xxhash64("candidate"), n_columns).alias("column"),
    )
    schema = _build_match_schema(queries, candidates)
    matches = (
        tiled_queries.groupBy("query_cell", "row", "column")
        .cogroup(tiled_candidates.groupBy("cell", "row", "column"))
        .applyInArrow(
            lambda left, right: _find_top_k_in_tile(left, right, count), schema
        )
    )
    return _rank_matches(matches, count)


def _split_query_batches(matrix: np.ndarray) -> list[np.ndarray]:
    return np.split(matrix, range(_QUERIES_AT_ONCE, len(matrix), _QUERIES_AT_ONCE))


def _find_top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    candidates = candidates.sort_by("candidate")
    count = min(count, candidates.num_rows)
    columns = np.empty(0, np.int64)
    similarities = np.empty(0)
    if queries.num_rows and count:
        matrix = to_matrix(candidates["candidate_vector"]).T
        top_k = [
            _select_top_k(batch @ matrix, count)
            for batch in _split_query_batches(to_matrix(queries["vector"]))
        ]
        columns, similarities = map(np.concatenate, zip(*top_k, strict=True))
    return pa.table(
        {
            "query": queries["query"].take(np.arange(queries.num_rows).repeat(count)),
            "candidate": candidates["candidate"].take(columns),
            "similarity": similarities,
        }
    )


def _select_top_k(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's top ``count`` scores, lowest index on ties."""
    # Per-chunk maxima give a lower bound on the k-th score, leaving few values to sort.
    chunk_size = max(1, scores.shape[1] // (4 * count))
    maxima = np.maximum.reduceat(
        scores, np.arange(0, scores.shape[1], chunk_size), axis=1
    )
    lower_bound = np.sort(maxima, axis=1)[:, [-count]]
    rows, columns = np.divmod(np.flatnonzero(scores >= lower_bound), scores.shape[1])
    values = scores[rows, columns]
    row_offsets = np.searchsorted(rows, np.arange(len(scores)))
    selected = np.lexsort((-values, rows))[
        (row_offsets[:, None] + np.arange(count)).ravel()
    ]
    return columns[selected], values[selected]
