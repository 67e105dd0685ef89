"""A toxicity classifier trained with weak supervision.

1. Lexicon and regex voters (labelling functions) vote on every document. More lexicons are learnt
   from labelled texts to cover languages and slang missing from the predefined word lists.
2. A label model estimates voter accuracies and correlations from the votes on the whole corpus,
   and converts each document's votes into a probability.
3. A linear classifier on words, stems and votes is trained on these soft labels. It also picks
   up terms that no voter covers. Scoring needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    expr,
    length,
    lit,
    when,
)

from clipmood.llm.arrays import run_start_mask, substrings
from clipmood.llm.batches import Columns, map_slices, struct_udf, group_into_lists
from clipmood.llm.label_model import LabelModel, fit_label_model
from clipmood.llm.logistic import (
    SPARSE_ENTRY_FIELDS,
    SparseFeatures,
    LinearModel,
    fit_logistic,
)
from clipmood.llm.rows import with_struct_fields
from clipmood.llm.samples import sample_ids, select_sampled_documents
from clipmood.llm.voters import (
    ENGLISH_VOTERS,
    STEM_WILDCARD,
    VoterEnsemble,
    LexiconVoter,
    TermMatcher,
    Voter,
)
from clipmood.llm.words import split_normalized_words
from clipmood.sources.workspace import Workspace

_STEM_BYTES = range(3, 11)
_VOCABULARY_SIZE = 2000
_L2_PENALTY = 0.3

# Minimum toxic text count and smoothed precision for predictive terms, then high-precision terms.
_TELLING_TEXTS, _TELLING_PRECISION = 3, 0.7
_SURE_TEXTS, _SURE_PRECISION = 10, 0.9
# Minimum hit count and fraction of a text's words for a term to be frequent in that text.
_OFTEN_HITS, _OFTEN_SHARE = 2, 0.003

# Fixed-point scale: probabilities are summed as integers so the result is order-independent.
_CERTAIN = 1000


@dataclass(frozen=True)
class ToxicityModel:
    jury: VoterEnsemble
    label_model: LabelModel
    vocabulary: TermMatcher
    classifier: LinearModel

    def verdict(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``)."""
        return struct_udf(self._verdicts, "score double, predicted int")(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` columns.

        Scores depend only on the full text, so identical texts get identical scores. Null text is
        treated as empty, and empty text scores the same as text with no matching features.
        """
        return with_struct_fields(docs, self.verdict())

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        return docs.filter(self.verdict().predicted == 0)

    def _verdicts(self, texts: pa.Array) -> Columns:
        scores = self.classifier.probabilities(
            _extract_features(self.jury, self.vocabulary, texts)
        )[:, 1]
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    sample_size: int = 6000,
) -> ToxicityModel:
    """Fit a toxicity model on documents and optional ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The label model uses vote counts from all documents. The lexicons and classifier are fitted to
    a sample of at most ``sample_size`` labelled documents and as many others. Labels with a null
    are ignored, and conflicting labels resolve to toxic. Without any training signal, the model
    predicts non-toxic for every text.
    """
    workspace = Workspace(docs.sparkSession, "toxicity")
    texts = docs.select("doc_id", "text")
    unlabelled = texts.select("doc_id", lit(None).cast("int").alias("toxic"))
    labelled = (unlabelled if labels is None else labels).select(
        "doc_id", col("toxic").cast("int")
    )
    labelled = labelled.filter("toxic IN (0, 1)").join(unlabelled, "doc_id", "semi")
    sampled_ids = sample_ids(labelled, sample_size).union(
        sample_ids(unlabelled, sample_size)
    )
    sampled_ids = workspace.store(sample_ids(sampled_ids, 2 * sample_size))
    sample = workspace.store(select_sampled_documents(texts, sampled_ids))

    jury = VoterEnsemble(
        [*voters, *_learn_lexicons(sample.filter(col("toxic").isNotNull()))]
    )
    label_model = _fit_label_model(
        jury, texts.join(broadcast(sampled_ids), "doc_id", "left")
    )
    posterior = struct_udf(partial(_posteriors, jury, label_model), "toxic double")(
        "text"
    ).toxic
    soft_labelled = sample.withColumn("toxic", coalesce("toxic", posterior))
    model = ToxicityModel(jury, label_model, *_fit_classifier(jury, soft_labelled))
    workspace.release(sampled_ids, sample)
    return model


def _fit_label_model(jury: VoterEnsemble, docs: DataFrame) -> LabelModel:
    def compute_vote_masks(texts: pa.Array) -> Columns:
        return {"ballot": jury.ballots(texts, split_normalized_words(texts))}

    vote_udf = struct_udf(compute_vote_masks, "ballot long")
    vote_counts = docs.select(vote_udf("text").ballot.alias("ballot"), "toxic").groupBy(
        "ballot", "toxic"
    )
    vote_counts = (
        vote_counts.count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("toxic", "ascending")])
    )
    return fit_label_model(
        jury.votes(vote_counts["ballot"].to_numpy()),
        vote_counts["count"].to_numpy(),
        vote_counts["toxic"].cast(pa.float64()).to_numpy(),
        np.array([voter.says_toxic for voter in jury.voters]),
    )


def _posteriors(
    jury: VoterEnsemble, label_model: LabelModel, texts: pa.Array
) -> Columns:
    return {
        "toxic": label_model.posterior(
            jury.votes(jury.ballots(texts, split_normalized_words(texts)))
        )
    }


def _extract_features(
    jury: VoterEnsemble, vocabulary: TermMatcher, texts: pa.Array
) -> SparseFeatures:
    """Build sparse features from log-scaled term counts and binary votes."""
    words = split_normalized_words(texts)
    text_indices, term_ids, counts = vocabulary.count(words)
    voted_text_indices, voter_indices = np.nonzero(
        jury.votes(jury.ballots(texts, words))
    )
    return SparseFeatures(
        np.concatenate([text_indices, voted_text_indices]),
        np.concatenate([term_ids, vocabulary.size + voter_indices]),
        np.concatenate([np.log1p(counts), np.ones(len(voter_indices))]),
        len(texts),
    )


def _fit_classifier(
    jury: VoterEnsemble, sample: DataFrame
) -> tuple[TermMatcher, LinearModel]:
    vocabulary = TermMatcher([row.term for row in _find_predictive_terms(sample)])
    # Add an empty non-toxic text so the intercept is defined even without other examples.
    empty_example = sample.sparkSession.range(1, numPartitions=1).selectExpr(
        "NULL", "''", "0D"
    )
    features_udf = struct_udf(
        lambda texts: _extract_features(jury, vocabulary, texts).entries(),
        SPARSE_ENTRY_FIELDS,
    )
    examples = sample.select("doc_id", "text", "toxic").union(empty_example)
    examples = examples.select("doc_id", "toxic", features_udf("text").alias("entries"))
    examples = examples.toArrow().sort_by("doc_id")
    x = SparseFeatures.from_entries(examples["entries"])
    y = examples["toxic"].to_numpy()
    n_features = vocabulary.size + len(jury.voters)
    return vocabulary, fit_logistic(
        x, np.column_stack([1 - y, y]), n_features, _L2_PENALTY
    )


def _find_predictive_terms(sample: DataFrame) -> list[Row]:
    """Return words and stems whose presence or frequent use predicts toxicity, best first."""
    schema = (
        "spelling binary, is_stem boolean, is_often boolean, n_texts long, toxic long"
    )
    counts = map_slices(
        sample.select("text", col("toxic").cast("double")), _count_terms, schema
    )
    suffix = when(col("is_stem"), lit(STEM_WILDCARD)).otherwise(lit(b""))
    n_texts = F.sum("n_texts")
    n_toxic = F.sum("toxic") / _CERTAIN
    return _drop_redundant_stems(
        counts.groupBy(concat("spelling", suffix).alias("term"), "is_often")
        .agg(
            n_toxic.alias("n_toxic"),
            (n_texts - n_toxic).alias("n_clean"),
            (n_toxic / (n_texts + 1)).alias("precision"),
        )
        .filter(
            (col("n_toxic") >= _TELLING_TEXTS)
            & (col("precision") >= _TELLING_PRECISION)
        )
        .orderBy(
            expr("n_clean - n_toxic"), desc(length("term")), desc("term"), "is_often"
        )
        .limit(_VOCABULARY_SIZE)
        .collect()
    )


def _drop_redundant_stems(term_stats: list[Row]) -> list[Row]:
    """Drop stems that match no more toxic texts than a longer term with the same prefix."""
    redundant = {
        (row.term[:size] + STEM_WILDCARD, row.is_often, row.n_toxic)
        for row in term_stats
        for size in range(len(row.term.removesuffix(STEM_WILDCARD)))
    }
    return [
        row
        for row in term_stats
        if (row.term, row.is_often, row.n_toxic) not in redundant
    ]


def _is_frequent(n_hits: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return n_hits >= np.maximum(_OFTEN_HITS, _OFTEN_SHARE * n_words)


def _count_terms(docs: pa.RecordBatch) -> Columns:
    words = split_normalized_words(docs["text"])
    hash_groups = list(words.with_stems(_STEM_BYTES))
    word_indices, hashes = map(np.concatenate, zip(*hash_groups))
    stem_bytes = np.repeat(
        [0, *_STEM_BYTES], [len(indices) for indices, _ in hash_groups]
    )
    order = np.argsort(hashes, kind="stable")
    text_indices = words.owners()[word_indices]
    run_starts = np.flatnonzero(run_start_mask(hashes[order], text_indices[order]))
    present = order[run_starts]
    frequent = present[
        _is_frequent(
            np.diff(run_starts, append=len(order)),
            words.counts()[text_indices[present]],
        )
    ]

    occurrences = np.concatenate([present, frequent])
    is_frequent = np.arange(len(occurrences)) >= len(present)
    group_starts = np.flatnonzero(run_start_mask(hashes[occurrences], is_frequent))
    scaled_labels = np.rint(docs["toxic"].to_numpy() * _CERTAIN).astype(np.int64)[
        text_indices[occurrences]
    ]
    first_words = word_indices[occurrences[group_starts]]
    stem_bytes = stem_bytes[occurrences[group_starts]]
    ends = words.starts[first_words] + np.where(
        stem_bytes, stem_bytes, words.lengths[first_words]
    )
    return {
        "spelling": substrings(words.data, words.starts[first_words], ends),
        "is_stem": stem_bytes > 0,
        "is_often": is_frequent[group_starts],
        "n_texts": np.diff(group_starts, append=len(occurrences)),
        "toxic": np.add.reduceat(scaled_labels, group_starts),
    }


def _learn_lexicons(labelled: DataFrame) -> list[LexiconVoter]:
    """Learn high-precision and set-cover lexicons, each for term presence and for frequent use."""
    term_stats = _find_predictive_terms(labelled)
    presence_stats, frequent_stats = (
        [row for row in term_stats if row.is_often == flag] for flag in (False, True)
    )
    presence_matcher, frequent_matcher = (
        TermMatcher([row.term for row in rows])
        for rows in (presence_stats, frequent_stats)
    )

    def match_terms(texts: pa.Array) -> Columns:
        words = split_normalized_words(texts)
        text_indices, term_ids, _ = presence_matcher.count(words)
        columns = {"once": group_into_lists(term_ids, text_indices, len(texts))}
        text_indices, term_ids, n_hits = frequent_matcher.count(words)
        is_frequent = _is_frequent(n_hits, words.counts()[text_indices])
        return columns | {
            "often": group_into_lists(
                term_ids[is_frequent], text_indices[is_frequent], len(texts)
            )
        }

    match_udf = struct_udf(match_terms, "once array<int>, often array<int>")
    toxic_texts = labelled.filter("toxic = 1").select("text").distinct()
    matches = (
        toxic_texts.select(match_udf("text").alias("found")).select("found.*").collect()
    )
    frequent_cover = _greedy_set_cover(frequent_stats, [row.often for row in matches])
    return [
        LexiconVoter(
            "learnt cover",
            _greedy_set_cover(presence_stats, [row.once for row in matches]),
        ),
        LexiconVoter("learnt sure terms", _select_high_precision_terms(presence_stats)),
        LexiconVoter(
            "learnt cover, often", frequent_cover, True, _OFTEN_HITS, _OFTEN_SHARE
        ),
        LexiconVoter(
            "learnt cover, very often",
            frequent_cover,
            True,
            _OFTEN_HITS + 1,
            2 * _OFTEN_SHARE,
        ),
        LexiconVoter(
            "learnt sure terms, often",
            _select_high_precision_terms(frequent_stats),
            True,
            _OFTEN_HITS,
            2 * _OFTEN_SHARE,
        ),
    ]


def _select_high_precision_terms(term_stats: list[Row]) -> tuple[bytes, ...]:
    return tuple(
        row.term
        for row in term_stats
        if row.n_toxic >= _SURE_TEXTS and row.precision >= _SURE_PRECISION
    )


def _greedy_set_cover(
    term_stats: list[Row], term_ids_by_text: list[list[int]]
) -> tuple[bytes, ...]:
    """Greedily select terms that each add several more true positives than false positives.

    This excludes terms that only co-occur with a more predictive term.
    """
    x = SparseFeatures.binary(term_ids_by_text)
    n_clean = np.array([row.n_clean for row in term_stats])
    cover, uncovered = [], np.ones(x.n_rows, bool)
    while True:
        gains = (
            np.bincount(x.columns[uncovered[x.rows]], minlength=len(term_stats))
            - n_clean
        )
        if not (gains >= _TELLING_TEXTS).any():
            return tuple(cover)
        cover.append(term_stats[gains.argmax()].term)
        uncovered[x.rows[x.columns == gains.argmax()]] = False
