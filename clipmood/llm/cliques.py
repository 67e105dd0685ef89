"""Detect cliques of near-duplicate texts without pairwise comparisons.

Two texts that contain a and b of the p shingles in a reference set, the pivot, share at least
a + b - p shingles. So a text of n shingles that satisfies ``(1 + t) * (a - p / 2) >= t * n`` meets
the Jaccard threshold t with every other text that satisfies it. These texts form the pivot's clique.

The bound holds for any pivot. A poor pivot only leaves more texts to be compared pairwise.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from clipmood.llm.arrays import unpack
from clipmood.llm.batches import Columns, list_offsets, map_groups, struct_udf
from clipmood.llm.rows import salted_join_totals, total
from clipmood.sources.workspace import Workspace

# Below this many groups, pairwise comparison is faster than computing a pivot.
_MIN_CLIQUE_GROUPS = 3


def with_cliques(
    texts: DataFrame, threshold: Fraction, group_weight: int, workspace: Workspace
) -> DataFrame:
    """Add ``clique`` to materialized shingle profiles that have a ``weight`` column.

    ``clique`` is null for texts outside any clique. Each label whose texts fill several groups gets
    a pivot: the shingles that occur in a majority of the texts in one of those groups.
    """
    group_hash = xxhash64("digest")
    label_stats = workspace.store(
        texts.groupBy("label").agg(
            count("*").alias("n_rows"),
            ceil(F.sum("weight") / group_weight).alias("n_groups"),
            F.max("n_shingles").alias("largest"),
            F.min(group_hash).alias("first_lot"),
        )
    )
    hot_labels = label_stats.filter(least("n_rows", "n_groups") >= _MIN_CLIQUE_GROUPS)
    if hot_labels.isEmpty():
        return texts.withColumn("clique", lit(None).cast("long"))

    n_texts = total(label_stats, "n_rows")
    in_first_group = pmod(group_hash, "n_groups") == pmod("first_lot", "n_groups")
    sample = salted_join_totals(texts, hot_labels, "label", n_texts).filter(
        in_first_group
    )
    schema = "clique long, crowd long, pivot array<long>"
    pivots = map_groups(
        "label",
        _compute_majority_pivot,
        schema,
        sample.select("label", "n_rows", "shared"),
    )
    label_pivots = workspace.store(_assign_pivots(label_stats, workspace.store(pivots)))

    pivot = when(size("pivot") <= 2 * col("n_shingles"), col("pivot"))
    margin = struct_udf(_compute_pivot_margin, "surplus long")("shared", pivot).surplus
    min_scaled_margin = col("n_shingles") * 2 * threshold.numerator
    is_member = (
        margin * (threshold.numerator + threshold.denominator) >= min_scaled_margin
    )
    joined = salted_join_totals(texts, label_pivots, "label", n_texts)
    return workspace.store(
        joined.select(*texts.columns, when(is_member, joined.clique).alias("clique"))
    )


def clique_links(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each member's ``partner`` (its clique's minimum node) and in-clique ``n_links``."""
    members = texts.filter(col("clique").isNotNull()).select("clique", "node", "copies")
    clique_stats = workspace.store(
        members.groupBy("clique").agg(
            count("*").alias("n_rows"),
            F.min("node").alias("partner"),
            F.sum("copies").alias("n_documents"),
        )
    )
    joined = salted_join_totals(
        members, clique_stats, "clique", total(clique_stats, "n_rows")
    )
    n_links = (col("n_documents") - col("copies")).alias("n_links")
    return joined.filter("n_rows > 1").select("node", "partner", n_links)


def _assign_pivots(label_stats: DataFrame, pivots: DataFrame) -> DataFrame:
    """Assign each label the pivot that represents the most texts and contains it as a shingle.

    This recovers near-duplicates whose edits removed the shingle that labels the others. A text
    cannot join the clique of a pivot more than twice its size, so such pivots are not copied to it.
    """
    candidate = struct("crowd", "clique", size("pivot").alias("size")).alias("bid")
    candidates = pivots.select(candidate, explode("pivot").alias("label"))
    best_candidates = candidates.groupBy("label").agg(F.max("bid").alias("bid"))
    eligible = label_stats.join(best_candidates, "label").filter(
        "bid.size <= 2 * largest"
    )
    label_pivots = eligible.select("label", "bid.clique").join(
        pivots.drop("crowd"), "clique"
    )
    return label_stats.select("label", "n_rows").join(label_pivots, "label", "left")


def _compute_majority_pivot(texts: pa.RecordBatch) -> Columns:
    shingles, counts = np.unique(
        unpack(texts["shared"], np.int64)[0], return_counts=True
    )
    return {
        "clique": texts["label"][:1],
        "crowd": texts["n_rows"][:1],
        "pivot": [shingles[2 * counts > len(texts)]],
    }


def _compute_pivot_margin(shared: pa.Array, pivots: pa.Array) -> Columns:
    """Count the pivot shingles present in each text minus those missing; 0 without a pivot."""
    shingles, text_offsets = unpack(shared, np.int64)
    pivot_shingles = pivots.flatten().to_numpy()
    pivot_offsets = list_offsets(pivots)
    margins = -np.diff(pivot_offsets)
    for row in np.flatnonzero(margins):
        text_shingles = shingles[text_offsets[row] : text_offsets[row + 1]]
        pivot = pivot_shingles[pivot_offsets[row] : pivot_offsets[row + 1]]
        margins[row] += 2 * len(
            np.intersect1d(text_shingles, pivot, assume_unique=True)
        )
    return {"surplus": margins}
