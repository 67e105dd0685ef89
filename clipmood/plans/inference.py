"""Statistical inference on predictions, computed on the driver from a few Spark aggregates."""

import itertools
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    log1p,
)

from clipmood.functions.labels import CLASSES, SENTIMENTS, sentiment_counts
from clipmood.operators.reshape import explode_rows
from clipmood.sources.schemas import COUNTERS
from clipmood.threads import run_concurrently

_REGRESSION_TERMS = ("negative", "normal", "log_age")
# Terms are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_MIN_EIGENVALUE = 1e-10


def estimate_corrected_shares(model_stats: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each sentiment's observed share and its share corrected for misclassification.

    ``model_stats`` holds the ``confusion`` matrix of the network that scored the rows. Corrected
    shares are the class distribution whose expected predictions best fit the observed shares, by
    least squares. They are null if the matrix is singular. Both are null if ``scored`` is empty.
    """
    (confusion,), counts = run_concurrently(
        scored.sparkSession,
        model_stats.select("confusion").first,
        scored.agg(*sentiment_counts()).first,
    )
    matrix = np.array(confusion, object).reshape(len(CLASSES), -1)
    observed = corrected = [None] * len(CLASSES)
    if sum(counts):
        observed = np.array(counts, object) * Fraction(1, sum(counts))
        if matrix[0] @ np.cross(matrix[1], matrix[2]) != 0:
            rates = np.array([row * Fraction(1, sum(row)) for row in matrix])
            corrected = _solve_simplex_weights(rates, observed)
    rows = zip(
        SENTIMENTS,
        map(_long_literal, counts),
        map(_double_literal, observed),
        map(_double_literal, corrected),
    )
    return _table(
        scored, ("sentiment", "n_rows", "observed_share", "corrected_share"), rows
    )


def _solve_simplex_weights(vertices: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Project a coplanar point onto a triangle and return the exact barycentric coordinates."""
    a, b, c = vertices
    weights = np.array([np.cross(b, c), np.cross(c, a), np.cross(a, b)]) @ point
    if min(barycentric := weights / weights.sum()) >= 0:
        return barycentric
    edge_candidates = []
    for start, end in itertools.combinations(np.eye(len(vertices), dtype=object), 2):
        edge = (end - start) @ vertices
        t = min(max((point - start @ vertices) @ edge / (edge @ edge), 0), 1)
        edge_candidates.append(start + (end - start) * t)
    return min(
        edge_candidates, key=lambda candidate: sum((candidate @ vertices - point) ** 2)
    )


def fit_author_fixed_effects(videos: DataFrame) -> DataFrame:
    """Regress each ln(1 + counter) on sentiment and log age, using OLS with author fixed effects.

    Demeaning within each author eliminates the intercepts, so one aggregation by author yields all
    the cross-products. Videos with no author, a null or negative age, or a negative counter are
    excluded. Coefficients are null unless all three are identifiable. Standard errors are also
    null when there are no residual degrees of freedom.
    """
    age_days = (col("scraped_at") - col("created_at")).cast("decimal(20, 6)").cast(
        "double"
    ) / 86400
    valid_videos = videos.filter(
        isnotnull("author_id") & (age_days >= 0) & (least(*COUNTERS) >= 0)
    )
    variables = {
        name: (col("sentiment") == name).cast("double")
        for name in _REGRESSION_TERMS[:2]
    }
    variables |= {"log_age": log1p(age_days)} | {name: log1p(name) for name in COUNTERS}
    pairs = [(a, b) for a in _REGRESSION_TERMS for b in variables] + [
        (name, name) for name in COUNTERS
    ]
    cross_products = [covar_pop(*pair) * count("*") for pair in pairs]
    by_author = valid_videos.withColumns(variables).groupBy("author_id")
    by_author = by_author.agg(
        count("*").alias("n"), array(*cross_products).alias("products")
    )
    totals = [F.sum(col("products")[i]) for i in range(len(pairs))]
    n_videos, n_authors, *sums = (
        by_author.agg(F.sum("n"), count("*"), *totals).fillna(0).first()
    )

    within_sums = dict(zip(pairs, sums, strict=True))
    xtx_inv = _try_invert(
        np.array(
            [[within_sums[a, b] for b in _REGRESSION_TERMS] for a in _REGRESSION_TERMS]
        )
    )
    residual_dof = n_videos - n_authors - len(_REGRESSION_TERMS)
    rows = []
    for counter in COUNTERS:
        coefficients = std_errors = [None] * len(_REGRESSION_TERMS)
        if xtx_inv is not None:
            xty = np.array([within_sums[term, counter] for term in _REGRESSION_TERMS])
            coefficients = xtx_inv @ xty
            rss = max(within_sums[counter, counter] - coefficients @ xty, 0)
            std_errors = (
                np.sqrt(xtx_inv.diagonal() * rss / residual_dof)
                if residual_dof
                else std_errors
            )
        rows += [
            (
                counter,
                term,
                _long_literal(n_videos),
                _long_literal(n_authors),
                _double_literal(coefficient),
                _double_literal(std_error),
            )
            for term, coefficient, std_error in zip(
                _REGRESSION_TERMS, coefficients, std_errors, strict=True
            )
        ]
    columns = ("counter", "term", "n_videos", "n_authors", "coefficient", "std_error")
    return _table(videos, columns, rows)


def _try_invert(gram_matrix: np.ndarray) -> np.ndarray | None:
    if gram_matrix.diagonal().min() <= 0:
        return None
    scale = np.sqrt(np.outer(gram_matrix.diagonal(), gram_matrix.diagonal()))
    if np.linalg.eigvalsh(gram_matrix / scale)[0] < _MIN_EIGENVALUE:
        return None
    return np.linalg.inv(gram_matrix / scale) / scale


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _double_literal(value: float | Fraction | None) -> Column:
    return lit(None if value is None else float(value)).cast("double")


def _table(reference_df: DataFrame, columns: tuple[str, ...], rows) -> DataFrame:
    one_row = reference_df.sparkSession.range(0, 1, numPartitions=1)
    return one_row.select(
        explode_rows(dict(zip(columns, row, strict=True)) for row in rows)
    )
