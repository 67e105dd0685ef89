"""Jobs that train a challenger network, compare it with the saved ones, and promote the best."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from clipmood.functions.labels import recode
from clipmood.functions.scores import per_class_columns, predicted_class
from clipmood.operators.embedding import WordVectors
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.scoring import Scorer
from clipmood.plans.evaluation import build_holdout_metrics, tally
from clipmood.plans.videos import with_prediction
from clipmood.sources import files
from clipmood.sources.models import (
    NetworkMetadata,
    list_networks,
    load_networks,
    regular,
    save_network,
    make_unique_saved_name,
)
from clipmood.sources.scratch import checkpoint, store
from clipmood.training.networks import STANDARD_LAYERS, fit_networks

CANDIDATE_NAME = "new"


def register_networks(scorer: Scorer, test_df: DataFrame, model_dir: str) -> None:
    """Save each network to ``model_dir``, named by its layers and accuracy, without overwriting."""
    spark = test_df.sparkSession
    accuracies = _collect_accuracies(_evaluate_networks(scorer, test_df))
    for network in scorer.networks:
        name = make_unique_saved_name(
            spark, model_dir, network, accuracies[network.name]
        )
        save_network(spark, network, f"{model_dir}/{name}")


def retrain_and_promote(
    train_df: DataFrame,
    test_df: DataFrame,
    videos: DataFrame,
    vectors: WordVectors,
    model_dir: str,
    output: str,
    layers: Sequence[int] = STANDARD_LAYERS[0],
    incumbent: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Add a challenger to ``model_dir`` and promote the network with the best test accuracy.

    Writes ``accuracies.json``, ``best_network.json`` (for the scoring job) and the best network's
    ``predictions.parquet`` for the cleaned videos to ``output``. Returns one row per network, where
    ``n_changed`` counts the videos whose predicted sentiment differs from the incumbent's.
    """
    spark = train_df.sparkSession
    [incumbent_network] = load_networks(spark, model_dir, incumbent)
    [fitted] = fit_networks(train_df, vectors, [layers])
    accuracy = _collect_accuracies(
        _evaluate_networks(Scorer(vectors, [fitted]), test_df)
    )[fitted.name]
    # Use the unique saved name to distinguish it from earlier networks with the same layers.
    challenger = fitted._replace(
        name=make_unique_saved_name(spark, model_dir, fitted, accuracy)
    )
    save_network(spark, challenger, f"{model_dir}/{challenger.name}")

    origins = {
        meta.name: meta.model_name
        for meta in _use_saved_names(list_networks(spark, model_dir))
    }
    origins[challenger.name] = CANDIDATE_NAME
    networks = load_networks(spark, model_dir, _use_saved_names)
    names = [network.name for network in networks]
    metrics = _evaluate_networks(Scorer(vectors, networks), test_df)
    accuracies = _collect_accuracies(metrics)
    best_name = min(names, key=lambda name: (-accuracies[name], origins[name], name))
    files.write_json(spark, f"{output}/accuracies.json", accuracies)
    best_record = {"model_name": best_name, "accuracy": accuracies[best_name]}
    files.write_json(spark, f"{output}/best_network.json", best_record)

    scored = store(
        Scorer(vectors, [*networks, incumbent_network]).score_side_by_side(videos)
    )
    best_cols = {
        "probabilities": col("scores")[names.index(best_name)],
        "model_name": lit(best_name),
    }
    predictions = with_prediction(scored.withColumns(best_cols)).select(
        "*", *per_class_columns()
    )
    predictions.drop("scores", "probabilities").write.parquet(
        f"{output}/predictions.parquet"
    )

    *preds, incumbent_pred = (
        predicted_class(col("scores")[i]) for i in range(len(names) + 1)
    )
    n_changed = scored.agg(
        *[count_if(pred != incumbent_pred) for pred in preds]
    ).first()
    return metrics.select(
        recode("model_name", origins, origins.values()).alias("origin"),
        col("model_name").alias("saved_name"),
        "layers",
        "n_test",
        "accuracy",
        recode("model_name", names, n_changed).cast("bigint").alias("n_changed"),
        (col("model_name") == best_name).alias("promoted"),
    )


def _use_saved_names(listed: list[NetworkMetadata]) -> list[NetworkMetadata]:
    return [
        meta._replace(name=meta.saved_name or meta.name) for meta in regular(listed)
    ]


def _evaluate_networks(scorer: Scorer, test_df: DataFrame) -> DataFrame:
    eval_stats = tally(scorer.score_with_each(test_df), scorer.networks)
    return checkpoint(
        eval_stats.select("model_name", "layers", *build_holdout_metrics())
    )


def _collect_accuracies(metrics: DataFrame) -> dict[str, float]:
    return dict(metrics.select("model_name", "accuracy").collect())
