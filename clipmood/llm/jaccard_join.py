"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts and exclude shingles that occur in only one text from the search.
2. Partition similar texts into groups of bounded size. Each group stores the union of its members'
   shingles and a bit-packed incidence matrix of shingles by members.
3. Self-join the sparse shingle-group matrix on each text's rare shingles (prefix filtering) to find
   candidate pairs of a query group and a target group that may contain a match.
4. Use a query's overlap with the target's union as an upper bound on its overlap with any member.
   Exact overlaps are computed only for queries whose bound reaches the threshold.

Comparing two groups returns link counts and a spanning forest, never the individual pairs. Near
duplicates that provably all link with each other form a clique. Its link counts are derived from
its size and its groups are compared only with groups outside it, so its cost is linear in its size
rather than quadratic.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from clipmood.llm.arrays import unpack
from clipmood.llm.cliques import clique_links, with_cliques
from clipmood.llm.components import connected_components
from clipmood.llm.rows import (
    salted_join_totals,
    total,
    unused_column_name,
    with_struct_fields,
)
from clipmood.llm.shingle_counts import build_shingle_profiles, text_digest
from clipmood.sources.workspace import Workspace

# One node per distinct text. The minimum node of a component holds its smallest id.
_NODE = "struct<lacks_id: boolean, doc_id: long, serial: long>"
_GROUP_SHINGLES = 1 << 17
# Minimum weight of a text, in shingles. This bounds the number of members per group.
_LEAST_WEIGHT = 256
_COLUMNS_AT_ONCE = 4096


def link_similar(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    group_shingles: int = _GROUP_SHINGLES,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace and A to Z are lowercased; a text shorter than
    ``shingle_words`` is a single shingle. Shingles are compared by 64-bit hash. Adds ``n_shingles``,
    ``n_links`` (the number of other rows linked to this one) and ``component_id`` (the smallest id
    in the row's connected component, including its own).

    Texts that are null or have no words are never linked. Long texts are not truncated. Every row
    is included regardless of its id, so duplicate rows link with each other; ``component_id`` is
    null only if no row in the component has an id. ``group_shingles`` controls the group size and
    does not affect the result.
    """
    temp_name = unused_column_name(docs)
    classified = _assign_duplicate_classes(
        docs, threshold, shingle_words, group_shingles
    )
    component = when(col("n_shingles") > 0, col("first_id")).otherwise(col("doc_id"))
    link_stats = struct("n_shingles", component.alias("component_id"), "n_links").alias(
        temp_name
    )
    return with_struct_fields(
        classified.select("row.*", link_stats), col(temp_name)
    ).drop(temp_name)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per connected component of ``link_similar``, preserving the input columns.

    The row with the smallest id is kept, with null ids sorting last; on a tie, only one is kept.
    Rows without links are always kept.
    """
    classified = _assign_duplicate_classes(
        docs, threshold, shingle_words, _GROUP_SHINGLES
    )
    has_duplicates = (col("n_rows") > 1) & (col("n_shingles") > 0)
    root_rows = classified.filter("is_root")
    deduplicated = (
        root_rows.filter(has_duplicates & col("doc_id").eqNullSafe(col("first_id")))
        .groupBy("digest")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return (
        root_rows.filter(~has_duplicates)
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _assign_duplicate_classes(
    docs: DataFrame, threshold: float, shingle_words: int, group_shingles: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its id and its text's duplicate class."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    workspace = Workspace(docs.sparkSession, "jaccard")
    node = struct(isnull("doc_id"), "doc_id", monotonically_increasing_id()).cast(_NODE)
    profiles = build_shingle_profiles(docs, shingle_words, min_similarity, workspace)
    profiles = workspace.store(profiles.withColumn("node", node))

    weight = greatest("n_shingles", lit(_LEAST_WEIGHT))
    members = profiles.filter(col("label").isNotNull()).withColumn("weight", weight)
    members = with_cliques(members, min_similarity, group_shingles, workspace)
    groups = workspace.store(_build_groups(members, group_shingles, workspace))
    verified_links = _tiles(groups, min_similarity).mapInArrow(
        partial(_compare_group_pairs, min_similarity),
        f"node {_NODE}, partner {_NODE}, n_links long",
    )
    forest = workspace.store(verified_links.union(clique_links(members, workspace)))
    roots = connected_components(forest.select("node", "partner"), workspace)
    classes = workspace.finish(_build_duplicate_classes(profiles, forest, roots))

    rows = docs.select(
        struct("*").alias("row"), "doc_id", text_digest().alias("digest")
    )
    return salted_join_totals(rows, classes, "digest", total(classes, "n_rows"))


def _build_groups(
    members: DataFrame, group_shingles: int, workspace: Workspace
) -> DataFrame:
    """Return one row per group, splitting each clique or label's remaining texts by weight."""
    members = members.withColumn("label", struct("clique", coalesce("clique", "label")))
    n_groups = ceil(F.sum("weight") / group_shingles).alias("n_groups")
    label_counts = workspace.store(
        members.groupBy("label").agg(count("*").alias("n_rows"), n_groups)
    )
    group_id = xxhash64("label", pmod(xxhash64("digest"), "n_groups")).alias("group")
    grouped = (
        salted_join_totals(members, label_counts, "label", members.count())
        .groupBy(group_id, "clique")
        .agg(
            collect_list(struct("node", "copies", "n_shingles", "shared")).alias(
                "members"
            ),
            array_distinct(flatten(collect_list("prefix"))).alias("prefixes"),
            F.min("n_shingles").alias("smallest"),
            F.max("n_shingles").alias("largest"),
            F.sum("weight").alias("weight"),
        )
    )
    incidence_udf = arrow_udf(_build_incidence_matrices, "union binary, bits binary")
    return grouped.withColumns(
        {
            "incidence": incidence_udf("members.shared"),
            "members": transform("members", lambda member: member.dropFields("shared")),
        }
    )


def _build_incidence_matrices(groups: pa.Array) -> pa.Array:
    """Return each group's sorted shingle union and bit-packed shingle-by-member matrix."""
    unions, bits = [], []
    for members in groups:
        shingles, offsets = unpack(members.values, np.int64)
        union, indices = np.unique(shingles, return_inverse=True)
        incidence = np.zeros((len(union), len(members)), bool)
        incidence[indices, np.repeat(np.arange(len(members)), np.diff(offsets))] = True
        unions.append(union.tobytes())
        bits.append(np.packbits(incidence, axis=1).tobytes())
    columns = [pa.array(values, pa.binary()) for values in (unions, bits)]
    return pa.StructArray.from_arrays(columns, ["union", "bits"])


def _tiles(groups: DataFrame, least: Fraction) -> DataFrame:
    """Pair each group with itself and every higher-weight group that may contain a match.

    Groups are joined first to the cliques that share their shingles, and only then to those
    cliques' groups. This avoids generating pairs within a clique, which need no comparison.
    """
    rank = struct("weight", "group").alias("rank")
    shingle = explode("prefixes").alias("shingle")
    matrix = groups.select(shingle, "clique", rank, "smallest", "largest")
    shingle_cliques = matrix.select("shingle", col("clique").alias("holder")).distinct()
    queries = matrix.join(shingle_cliques, "shingle").filter(
        "(clique = holder) IS NOT TRUE"
    )
    join_condition = expr(
        "query.shingle = target.shingle AND query.holder <=> target.clique"
    )

    def passes_length_filter(left: str, right: str) -> Column:
        largest = col(f"{left}.largest")
        smallest = col(f"{right}.smallest")
        return largest * least.denominator >= smallest * least.numerator

    pairs = (
        queries.alias("query")
        .join(matrix.alias("target"), join_condition)
        .filter(col("query.rank") < col("target.rank"))
        .filter(
            passes_length_filter("query", "target")
            & passes_length_filter("target", "query")
        )
        .select("query.rank.group", "target.rank.group")
        .toDF("query_group", "target_group")
        .distinct()
        .union(groups.filter("clique IS NULL").select("group", "group"))
    )
    # Id pairs are small but costly to compare; sizing by bytes, Spark would put all in one task.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = pairs.repartition(n_partitions, "query_group", "target_group")
    for side in ("query", "target"):
        payload = struct("members", "incidence.union", "incidence.bits").alias(side)
        join_key = f"{side}_group"
        pairs = pairs.join(
            groups.select(col("group").alias(join_key), payload), join_key
        )
    return pairs.select(
        "query", "target", expr("query_group = target_group").alias("is_own")
    )


class _Group(NamedTuple):
    nodes: pa.Array
    copies: np.ndarray
    sizes: np.ndarray
    union: np.ndarray
    bits: np.ndarray

    def having(self, indices: np.ndarray) -> np.ndarray:
        """Return a 0/1 incidence matrix with a row per member and a column per union index."""
        return np.unpackbits(self.bits[indices], axis=1, count=len(self.sizes)).T


def _decode_group(row: pa.StructScalar) -> _Group:
    nodes, copies, sizes = row["members"].values.flatten()
    union = np.frombuffer(row["union"].as_py(), np.int64)
    bits = np.frombuffer(row["bits"].as_py(), np.uint8).reshape(len(union), -1)
    return _Group(nodes, copies.to_numpy(), sizes.to_numpy(), union, bits)


def _compare_group_pairs(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for query, target, is_self_pair in zip(*batch.columns):
            query = _decode_group(query)
            target = _decode_group(target)
            forests += _build_spanning_forest(
                query,
                target,
                _compute_link_matrix(query, target, least),
                is_self_pair.as_py(),
            )
        if forests:
            yield pa.concat_batches(forests)


def _compute_link_matrix(query: _Group, target: _Group, least: Fraction) -> np.ndarray:
    """Return a query-by-target mask of member pairs whose Jaccard similarity reaches ``least``."""
    _, query_indices, target_indices = np.intersect1d(
        query.union, target.union, True, return_indices=True
    )
    chunks = [
        slice(start, start + _COLUMNS_AT_ONCE)
        for start in range(0, len(query_indices), _COLUMNS_AT_ONCE)
    ]
    upper_bounds = sum(
        query.having(query_indices[chunk]).sum(axis=1, dtype=np.int64)
        for chunk in chunks
    )
    is_candidate = upper_bounds * least.denominator >= query.sizes * least.numerator

    overlaps = np.zeros((len(query.sizes), len(target.sizes)), np.int64)
    for chunk in chunks if is_candidate.any() else ():
        query_matrix = query.having(query_indices[chunk])[is_candidate].astype(
            np.float32
        )
        target_matrix = target.having(target_indices[chunk]).astype(np.float32)
        overlaps[is_candidate] += (query_matrix @ target_matrix.T).astype(np.int64)
    union_sizes = query.sizes[:, None] + target.sizes - overlaps
    return overlaps * least.denominator >= union_sizes * least.numerator


def _build_spanning_forest(
    query: _Group, target: _Group, links: np.ndarray, is_self_pair: bool
) -> list[pa.RecordBatch]:
    """Return each linked text's link count and component representative within this group pair."""
    if is_self_pair:
        np.fill_diagonal(links, True)
    sentinel = len(target.sizes)
    roots, prev_roots = np.arange(sentinel), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        query_roots = np.where(links, roots, sentinel).min(axis=1)
        roots = np.minimum(
            roots, np.where(links, query_roots[:, None], sentinel).min(axis=0)
        )
        roots = roots[roots]

    def build_edge_batch(
        group: _Group, partners: np.ndarray, n_links: np.ndarray
    ) -> pa.RecordBatch:
        linked = np.flatnonzero(n_links)
        columns = [
            group.nodes.take(linked),
            target.nodes.take(partners[linked]),
            n_links[linked],
        ]
        return pa.record_batch(columns, ["node", "partner", "n_links"])

    if is_self_pair:
        return [build_edge_batch(target, roots, query.copies @ links - target.copies)]
    return [
        build_edge_batch(query, query_roots, links @ target.copies),
        build_edge_batch(target, roots, query.copies @ links),
    ]


def _build_duplicate_classes(
    profiles: DataFrame, forest: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the component assignment and the row, shingle and link counts per distinct text."""
    links = (
        forest.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots, "node")
    )
    n_exact_duplicates = when(col("n_shingles") > 0, col("copies") - 1).otherwise(0)
    return profiles.join(links, "node", "left").select(
        "digest",
        "n_shingles",
        col("copies").alias("n_rows"),
        coalesce("root", "node").doc_id.alias("first_id"),
        (coalesce("root", "node") == col("node")).alias("is_root"),
        (coalesce("n_links", lit(0)) + n_exact_duplicates).alias("n_links"),
    )
