"""Resample a corpus to target domain weights, using soft domain assignments.

A document with t tokens, domain posterior p and sampling rate r contributes ``r * t * p`` expected
tokens to the domains. Rates between 0 and a maximum are fitted by least squares so that the totals
match the targets. The solver is accelerated projected gradient descent, initialised at a rate of 1.

Each step needs one aggregation over all documents and yields one value per domain. A document's
rate is recomputed from its posterior and these values, so no table of rates is ever rewritten.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from clipmood.llm.batches import Columns, struct_udf
from clipmood.llm.domains import DomainModel
from clipmood.llm.rows import total, with_struct_fields
from clipmood.sources.workspace import Workspace

_MEMBERSHIP_SCHEMA = "n_tokens long, posterior array<double>"


@dataclass(frozen=True)
class DescentHistory:
    """Gradient descent steps so far, stored in ``pulls`` as per-domain sampling rate updates."""

    max_rate: float
    pulls: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), min(1.0, self.max_rate))
        for step, update in enumerate(self.pulls):
            unclipped = (
                _nesterov_lookahead(step, rates, prev_rates) + posteriors @ update
            )
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target (``wanted``) and ``expected`` token counts per domain."""

    model: DomainModel
    descent: DescentHistory
    wanted: dict[str, float]
    expected: dict[str, float]

    def with_rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``n_tokens``, ``posterior``, the most probable ``domain``, ``rate`` and ``n_copies``.

        The posterior follows the order of ``model.domains``; ties go to the first domain.
        ``n_copies`` is the rate stochastically rounded using a hash of seed, id and text, so it is
        identical across runs and for duplicate rows. Null and empty texts have no tokens and a
        rate of 0. Long texts are not truncated, and ids may be null.
        """
        schema = f"{_MEMBERSHIP_SCHEMA}, domain string, rate double, n_copies int"
        row_hash = xxhash64(lit(seed), "doc_id", "text")
        return with_struct_fields(
            docs, struct_udf(self._draw, schema)("text", row_hash)
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Repeat each row of ``with_rates`` ``n_copies`` times, indexed by a ``copy`` column."""
        copy_indices = F.slice(sequence(lit(0), "n_copies"), 1, col("n_copies"))
        return self.with_rates(docs, seed).withColumn("copy", explode(copy_indices))

    def _draw(self, texts: pa.Array, row_hashes: pa.Array) -> Columns:
        n_tokens, posteriors = self.model.read(texts)
        rates = np.where(n_tokens > 0, self.descent.rates(posteriors), 0)
        uniform = (row_hashes.to_numpy().view(np.uint64) >> 32) / (1 << 32)
        return _build_membership_columns(n_tokens, posteriors) | {
            "domain": np.array(self.model.domains, object)[posteriors.argmax(axis=1)],
            "rate": rates,
            "n_copies": np.floor(rates + uniform).astype(np.int32),
        }


def fit_mixture(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    *,
    n_tokens: int | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 60,
) -> Mixture:
    """Fit sampling rates for a budget of ``n_tokens``, which defaults to the corpus token count.

    A domain without a target keeps its current share. The others split the remainder in proportion
    to their targets; domains unknown to the model are ignored. Fitting stops when every domain's
    error is within ``tolerance`` times the budget, or when progress stalls. If the targets are
    infeasible under ``max_rate``, ``expected`` shows how close the fit came. For an empty corpus,
    all expected counts are zero.
    """
    if min(targets.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "targets must not be negative, and the greatest rate must be positive"
        )
    workspace = Workspace(docs.sparkSession, "mixing")
    membership_udf = struct_udf(
        lambda texts: _build_membership_columns(*model.read(texts)), _MEMBERSHIP_SCHEMA
    )
    memberships = workspace.store(
        docs.select(membership_udf("text").alias("own")).select("own.*")
    )
    budget = total(memberships, "n_tokens") if n_tokens is None else n_tokens

    descent = DescentHistory(max_rate)
    totals = prev_totals = _sum_expected_tokens(
        memberships, descent, len(model.domains)
    )
    available_tokens = totals / min(1.0, max_rate)
    target_tokens = budget * _resolve_target_shares(
        model.domains, available_tokens, targets
    )
    # Normalise errors by domain size so that a step size of 1 is stable.
    scale = np.maximum(np.maximum(available_tokens, target_tokens), 1)
    for step in range(max_steps):
        has_stalled = (
            step > 0 and np.abs(totals - prev_totals).max() <= tolerance * budget / 20
        )
        if has_stalled or np.abs(target_tokens - totals).max() <= tolerance * budget:
            break
        update = (
            target_tokens - _nesterov_lookahead(step, totals, prev_totals)
        ) / scale
        descent = replace(descent, pulls=(*descent.pulls, update))
        totals, prev_totals = (
            _sum_expected_tokens(memberships, descent, len(model.domains)),
            totals,
        )
    workspace.release(memberships)
    by_domain = (
        dict(zip(model.domains, tokens.tolist())) for tokens in (target_tokens, totals)
    )
    return Mixture(model, descent, *by_domain)


def _nesterov_lookahead(
    step: int, current: np.ndarray, previous: np.ndarray
) -> np.ndarray:
    """Return the Nesterov lookahead. It is linear, so it applies to both rates and their totals."""
    return current + step / (step + 3) * (current - previous)


def _build_membership_columns(n_tokens: np.ndarray, posteriors: np.ndarray) -> Columns:
    posterior_lists = pa.FixedSizeListArray.from_arrays(
        posteriors.ravel(), posteriors.shape[1]
    )
    return {"n_tokens": n_tokens, "posterior": posterior_lists}


def _resolve_target_shares(
    domains: list[str], available_tokens: np.ndarray, targets: Mapping[str, float]
) -> np.ndarray:
    shares = available_tokens / max(available_tokens.sum(), 1)
    has_target = np.array([domain in targets for domain in domains])
    weights = np.array(
        [targets[domain] for domain in domains if domain in targets], float
    )
    shares[has_target] = shares[has_target].sum() * weights / (weights.sum() or 1)
    return shares


def _sum_expected_tokens(
    memberships: DataFrame, descent: DescentHistory, n_domains: int
) -> np.ndarray:
    """Return the expected token count per domain, pre-aggregating within each partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_domains)
        for batch in batches:
            posteriors = batch["posterior"].flatten().to_numpy().reshape(-1, n_domains)
            sums += (
                descent.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"sums": [sums]})

    partial_sums = memberships.mapInArrow(sum_partition, "sums array<double>")
    sums = partial_sums.agg(
        *(F.sum(col("sums")[domain]) for domain in range(n_domains))
    ).first()
    return np.array([tokens or 0.0 for tokens in sums])
