"""Shuffle-free scoring of cleaned texts or precomputed vectors with saved networks."""

import functools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, concat, inline, lit

from clipmood.functions.arrays import to_list_array, to_matrix, unit_rows
from clipmood.functions.labels import CLASSES
from clipmood.operators.embedding import WordVectors
from clipmood.operators.network import DEFAULT_NETWORK, Network, batch_networks
from clipmood.sources.scratch import store

_SCORES_TYPE = "array<array<double>>"


class Scorer:
    """Scores texts using word vectors and the networks trained on them."""

    def __init__(self, vectors: WordVectors, networks: Sequence[Network]):
        self.vectors = vectors
        self.networks = list(networks)

    def score(
        self, df: DataFrame, model_name: str = DEFAULT_NETWORK, **texts: str
    ) -> DataFrame:
        """Add class probabilities for each ``new_name="cleaned column"``.

        Defaults to scoring ``clean`` into ``probabilities``.
        """
        network = find_network(self.networks, model_name)
        outputs = texts or {"probabilities": "clean"}
        return self.vectors.derive(df, network.probabilities, "array<double>", outputs)

    def embed_and_score(
        self,
        df: DataFrame,
        model_name: str = DEFAULT_NETWORK,
        text: str = "clean",
        as_direction: bool = False,
    ) -> DataFrame:
        """Add ``features`` (L2-normalized if ``as_direction``) and ``probabilities`` in one pass."""
        network = find_network(self.networks, model_name)
        n_classes = len(CLASSES)

        def predict_with_features(vectors: np.ndarray) -> np.ndarray:
            features = unit_rows(vectors) if as_direction else vectors
            return np.hstack([network.probabilities(vectors), features])

        columns = {
            "features": F.slice("features", n_classes + 1, self.vectors.size),
            "probabilities": F.slice("features", 1, n_classes),
        }
        return self.vectors.derive(
            df, predict_with_features, "array<double>", {"features": text}
        ).withColumns(columns)

    def score_side_by_side(self, df: DataFrame) -> DataFrame:
        """Add ``scores``: each network's class probabilities for ``clean``, in network order."""
        first_batch, *remaining_batches = batch_networks(self.networks)
        scored = self._score_group(df, first_batch, "scores")
        for batch in remaining_batches:
            scored = self._score_group(store(scored), batch, "_more")
            scored = scored.withColumn("scores", concat("scores", "_more")).drop(
                "_more"
            )
        return scored

    def score_with_each(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and network, with ``model_name`` and ``probabilities``.

        Networks are batched to fit in a task, with one pass over the input per batch.
        """
        return _score_in_batches(
            df, self.networks, functools.partial(self._score_group, name="scores")
        )

    def _score_group(
        self, df: DataFrame, batch: Sequence[Network], name: str
    ) -> DataFrame:
        predict = functools.partial(_predict_with_all, batch)
        return self.vectors.derive(df, predict, _SCORES_TYPE, {name: "clean"})


def score_features(df: DataFrame, networks: Sequence[Network]) -> DataFrame:
    """Score rows that already have non-null ``features``, as in ``Scorer.score_with_each``."""

    def score_batch(input_df: DataFrame, batch: Sequence[Network]) -> DataFrame:
        def predict(features: pa.Array) -> pa.Array:
            return to_list_array(
                _predict_with_all(batch, to_matrix(features).astype(np.float64))
            )

        scores = arrow_udf(predict, _SCORES_TYPE).asNondeterministic()("features")
        return input_df.withColumn("scores", scores).drop("features")

    return _score_in_batches(df, networks, score_batch)


def _score_in_batches(
    df: DataFrame, networks: Sequence[Network], score_batch: Callable
) -> DataFrame:
    batches = list(batch_networks(networks))
    input_df = store(df) if len(batches) > 1 else df
    scored_dfs = [
        _explode_scores(score_batch(input_df, batch), batch) for batch in batches
    ]
    return functools.reduce(DataFrame.union, scored_dfs)


def find_network(networks: Sequence[Network], model_name: str) -> Network:
    by_name = {network.name: network for network in networks}
    if model_name not in by_name:
        raise ValueError(
            f"unknown model {model_name!r}; the saved ones are {sorted(by_name)}"
        )
    return by_name[model_name]


def _predict_with_all(networks: Sequence[Network], features: np.ndarray) -> np.ndarray:
    return np.stack([network.probabilities(features) for network in networks], axis=1)


def _explode_scores(scored: DataFrame, networks: Sequence[Network]) -> DataFrame:
    names = lit([network.name for network in networks])
    model_scores = inline(arrays_zip(names, "scores")).alias(
        "model_name", "probabilities"
    )
    return scored.select("*", model_scores).drop("scores")
