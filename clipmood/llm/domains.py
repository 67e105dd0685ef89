"""A text classifier that predicts probabilities over a small set of domains."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clipmood.llm.batches import Columns, struct_udf
from clipmood.llm.logistic import (
    SPARSE_ENTRY_FIELDS,
    SparseFeatures,
    LinearModel,
    fit_logistic,
)
from clipmood.llm.samples import sample_ids, select_sampled_documents
from clipmood.llm.words import WordSpans, split_words

NO_DOMAIN = "unlabelled"

_WORD_HASH_BITS = 14
_N_BINS = 16
_N_FEATURES = (1 << _WORD_HASH_BITS) + 2 * _N_BINS
_BIN_FEATURE_VALUE = 0.3
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class DomainModel:
    domains: list[str]
    classifier: LinearModel

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's whitespace-delimited token count and domain posteriors."""
        words = split_words(pc.ascii_lower(texts))
        return words.counts(), self.classifier.probabilities(_extract_features(words))


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000
) -> DomainModel:
    """Train on at most ``sample_size`` documents listed in ``labels`` (``doc_id``, ``domain``).

    Label rows containing a null are ignored, and conflicts resolve to the alphabetically last
    domain. If no labelled documents remain, the model has the single domain ``NO_DOMAIN``.
    """
    labels = labels.select("doc_id", col("domain").cast("string")).dropna()
    sample = select_sampled_documents(
        docs.select("doc_id", "text"), sample_ids(labels, sample_size)
    )
    entries = struct_udf(_entries, SPARSE_ENTRY_FIELDS)("text").alias("entries")
    table = sample.select("doc_id", "domain", entries).toArrow().sort_by("doc_id")
    doc_domains = table["domain"].to_pylist()
    domains = sorted(set(doc_domains)) or [NO_DOMAIN]
    labels = np.eye(len(domains))[[domains.index(domain) for domain in doc_domains]]
    features = SparseFeatures.from_entries(table["entries"])
    return DomainModel(
        domains, fit_logistic(features, labels, _N_FEATURES, _L2_PENALTY, max_steps=30)
    )


def _extract_features(words: WordSpans) -> SparseFeatures:
    """Compute square-root hashed term frequencies, plus binned text length and type-token ratio."""
    n_words = np.maximum(words.counts(), 1)
    doc_indices = np.arange(len(words.offsets) - 1)
    flat_indices = words.owners() << _WORD_HASH_BITS | (
        words.hashes() >> (64 - _WORD_HASH_BITS)
    ).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices >> _WORD_HASH_BITS
    columns = flat_indices & ((1 << _WORD_HASH_BITS) - 1)
    length_bins = np.minimum(np.log2(n_words).astype(np.int64), _N_BINS - 1)
    diversity_bins = (
        np.bincount(rows, minlength=len(doc_indices)) * (_N_BINS - 1) // n_words
    )
    bin_columns = (1 << _WORD_HASH_BITS) + np.concatenate(
        [length_bins, _N_BINS + diversity_bins]
    )
    return SparseFeatures(
        np.concatenate([rows, doc_indices, doc_indices]),
        np.concatenate([columns, bin_columns]),
        np.concatenate(
            [
                np.sqrt(counts / n_words[rows]),
                np.full(len(bin_columns), _BIN_FEATURE_VALUE),
            ]
        ),
        len(doc_indices),
    )


def _entries(texts: pa.Array) -> Columns:
    return _extract_features(split_words(pc.ascii_lower(texts))).entries()
