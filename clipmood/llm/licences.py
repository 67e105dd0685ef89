"""Licence notice detection with a paragraph classifier, using only built-in Spark functions.

Logistic regression on a paragraph's unigrams and bigrams predicts a licence family or the class
``unknown``. Its probabilities are calibrated on held-out paragraphs. A prediction is confirmed only
if the paragraph also contains most of one of that family's templates.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from clipmood.llm.licence_notices import (
    HARD_NEGATIVES,
    NOTICES,
    UNKNOWN,
    generate_training_paragraphs,
)
from clipmood.llm.logistic import SparseFeatures, LinearModel, fit_logistic, log_softmax
from clipmood.llm.rows import KEY, select_key_and_text, join_findings

# A paragraph ends at a blank line or a line break after a sentence, but not at one mid-sentence.
_PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\r?\n))"

# N-grams made up only of these words and numbers are excluded from the features.
_STOP_WORDS = frozenset(
    "a and any are as be by in is it no of on one or that the this to with".split()
)
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier. Class 0 is ``unknown``; ``templates`` holds template features by class."""

    families: list[str]
    grams: list[str]
    classifier: LinearModel
    templates: list[list[list[int]]]

    def classify_paragraphs(
        self, docs: DataFrame, min_similarity: float = 0.6
    ) -> DataFrame:
        """Return one row per paragraph that contains a model feature; all others are unknown.

        Columns are the document key, ``paragraph`` (zero-based), ``family``, its ``probability``,
        ``similarity`` (the highest coverage of any of that family's templates) and ``is_confirmed``.
        """
        vocabulary = _table(docs.sparkSession, self.grams).toDF("feature", "gram")
        paragraphs = posexplode(split("text", _PARAGRAPH_BREAK)).alias(
            "paragraph", "text"
        )
        paragraph_features = (
            _explode_ngrams(select_key_and_text(docs).select(*KEY, paragraphs))
            .join(broadcast(vocabulary), "gram")
            .groupBy(*KEY, "paragraph")
            .agg(sort_array(collect_set("feature")).alias("features"))
        )
        weights = _nested_literal(
            self.classifier.weights.T.tolist(), "array<array<double>>"
        )
        logits = aggregate(
            "features",
            _nested_literal(self.classifier.biases.tolist(), "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )
        scored = paragraph_features.withColumn("logits", logits).withColumn(
            "top", array_max("logits")
        )
        predicted_class = (array_position("logits", col("top")) - 1).cast("int")
        sum_exp = aggregate(
            "logits", lit(0.0), lambda acc, x: acc + exp(x - col("top"))
        )
        template_coverage = transform(
            _nested_literal(self.templates, "array<array<array<int>>>")[
                predicted_class
            ],
            lambda template: size(array_intersect(template, "features"))
            / size(template),
        )
        return scored.select(
            *KEY,
            "paragraph",
            _nested_literal(self.families, "array<string>")[predicted_class].alias(
                "family"
            ),
            (1 / sum_exp).alias("probability"),
            coalesce(array_max(template_coverage), lit(0.0)).alias("similarity"),
        ).withColumn("is_confirmed", col("similarity") >= min_similarity)

    def scan(self, docs: DataFrame, min_similarity: float = 0.6) -> DataFrame:
        """Add licence columns to each document by aggregating its paragraph predictions.

        ``licence`` is the family of the most probable confirmed notice (ties go to the higher
        similarity, then the name that sorts last), with its ``probability`` and ``similarity``.
        ``families`` lists all confirmed families, and ``n_unconfirmed`` counts paragraphs whose
        predicted family no template confirmed. Without a confirmed notice, as in a null or empty
        text, the licence is ``unknown`` and both scores are null. Long texts are not truncated.
        Each result depends only on the row's own text, even if its id is null or duplicated.
        """
        predictions = self.classify_paragraphs(docs, min_similarity).filter(
            col("family") != UNKNOWN
        )
        confirmed = col("is_confirmed")
        findings = predictions.groupBy(*KEY).agg(
            F.max(when(confirmed, struct("probability", "similarity", "family"))).alias(
                "best"
            ),
            sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
            count_if(~confirmed).alias("n_unconfirmed"),
        )
        return join_findings(docs, findings, _build_licence_summary)


def fit_licence_model(
    spark: SparkSession,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    hard_negatives: Sequence[str] = HARD_NEGATIVES,
    per_family: int = 160,
) -> LicenceModel:
    """Train on ``per_family`` augmented notices per family, holding out a quarter for calibration.

    The features are the unigrams and bigrams of the notices, so the model's size, which bounds its
    broadcast, does not depend on any corpus.
    """
    families = [UNKNOWN, *notices]
    templates = [(family, text) for family, texts in notices.items() for text in texts]
    examples = templates + generate_training_paragraphs(
        notices, hard_negatives, per_family
    )
    texts = _table(spark, [text for _, text in examples]).toDF("example", "text")
    example_grams = [set() for _ in examples]
    for example, gram in _explode_ngrams(texts).dropna().collect():
        example_grams[example].add(gram)

    grams = sorted(
        filter(_is_informative, set().union(*example_grams[: len(templates)]))
    )
    gram_to_index = {gram: index for index, gram in enumerate(grams)}
    features = [
        sorted(gram_to_index[gram] for gram in gram_set if gram in gram_to_index)
        for gram_set in example_grams
    ]
    labels = np.eye(len(families))[[families.index(family) for family, _ in examples]]
    n_train = 3 * len(examples) // 4
    classifier = fit_logistic(
        SparseFeatures.binary(features[:n_train]),
        labels[:n_train],
        len(grams),
        _L2_PENALTY,
    )
    classifier = _calibrate(
        classifier, SparseFeatures.binary(features[n_train:]), labels[n_train:]
    )
    templates_by_family = [
        [
            indices
            for indices, (name, _) in zip(features, templates)
            if name == family and indices
        ]
        for family in families
    ]
    return LicenceModel(families, grams, classifier, templates_by_family)


def _calibrate(
    model: LinearModel, x: SparseFeatures, labels: np.ndarray
) -> LinearModel:
    """Calibrate the model by grid search over the temperature and the unknown class's bias shift."""
    logits = model.logits(x)
    is_unknown = np.arange(labels.shape[1]) == 0

    def log_likelihood(params: tuple[float, float]) -> float:
        return (labels * log_softmax(logits / params[0] + params[1] * is_unknown)).sum()

    temperature, shift = max(
        product(np.geomspace(0.4, 2.5, 13), np.linspace(-3, 3, 13)), key=log_likelihood
    )
    return LinearModel(
        model.weights / temperature, model.biases / temperature + shift * is_unknown
    )


def _is_informative(gram: str) -> bool:
    words = gram.split(" ")
    return all(words) and not all(
        word in _STOP_WORDS or word.isdigit() for word in words
    )


def _explode_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``gram`` column, with one row per lowercase unigram and bigram."""
    other_columns = paragraphs.drop("text").columns
    normalised = replace(lower("text"), lit("licence"), lit("license"))
    tokenised = paragraphs.select(
        *other_columns, split(normalised, r"[^\p{L}\p{N}]+").alias("words")
    )
    exploded = tokenised.select("*", posexplode("words").alias("place", "word"))
    bigram = concat("word", lit(" "), get("words", col("place") + 1))
    return exploded.select(*other_columns, explode(array("word", bigram)).alias("gram"))


def _build_licence_summary(found: Column) -> Column:
    return struct(
        coalesce(found.best.family, lit(UNKNOWN)).alias("licence"),
        found.best.probability.alias("probability"),
        found.best.similarity.alias("similarity"),
        coalesce(found.families, array()).alias("families"),
        coalesce(found.n_unconfirmed, lit(0)).alias("n_unconfirmed"),
    )


def _nested_literal(values: list, data_type: str) -> Column:
    """Build a nested literal as a single expression; ``lit`` would create one per element."""
    return from_json(lit(json.dumps(values)), data_type)


def _table(spark: SparkSession, texts: list[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        posexplode(_nested_literal(texts, "array<string>"))
    )
