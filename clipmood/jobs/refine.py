"""Job that continues training a saved network, checkpointing weights and metrics every round."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from clipmood.operators.embedding import WordVectors
from clipmood.operators.network import Network
from clipmood.operators.scoring import Scorer
from clipmood.plans.corpus import with_row_key, with_train_test_split
from clipmood.plans.evaluation import with_outcome
from clipmood.sources import files
from clipmood.sources.models import (
    NETWORK_SCHEMA,
    network_to_df,
    collect_networks,
    save_network,
)
from clipmood.sources.schemas import to_ddl
from clipmood.sources.scratch import store
from clipmood.sources.versioned import VersionedTable
from clipmood.training.networks import SEED, Trainer

METRIC_TYPES = {
    "n_train": "bigint",
    "n_test": "bigint",
    "train_loss": "double",
    "test_loss": "double",
    "test_accuracy": "double",
}
_INITIAL_LEARNING_RATE = 0.02
_LR_DECAY_ON_IMPROVEMENT = 0.75
_LR_DECAY_ON_REGRESSION = 0.25


def continue_training(
    corpus: DataFrame,
    vectors: WordVectors,
    base_network: Network,
    output: str,
    n_rounds: int = 5,
    epochs_per_round: int = 10,
) -> DataFrame:
    """Continue training a network on the training split and return its metrics by ``round_no``.

    Round 0 is the unchanged network. New weights are kept only if they reduce the training loss.
    Rerunning with the same ``output`` resumes from the last checkpoint. The final network is saved
    there as ``<name>_continued_<n_rounds>``; the base network is not modified.
    """
    spark = corpus.sparkSession
    schema = f"{NETWORK_SCHEMA}, rate double, {to_ddl(METRIC_TYPES)}"
    history = VersionedTable(spark, f"{output}/history", schema)
    dataset = store(with_train_test_split(with_row_key(corpus)), partition_by="side")
    dataset = dataset.withColumn("is_training", col("side") == "train")

    def save_checkpoint(version: int) -> None:
        metric_cols = {
            name: lit(metrics[name]).cast(dtype) for name, dtype in METRIC_TYPES.items()
        }
        history.add(
            network_to_df(spark, network).withColumns({**metric_cols, "rate": lit(lr)}),
            version,
        )

    last_round = history.latest_version()
    if last_round is None:
        network, metrics, lr, last_round = (
            base_network,
            _compute_metrics(dataset, vectors, base_network),
            _INITIAL_LEARNING_RATE,
            0,
        )
        save_checkpoint(last_round)
    else:
        saved = history.read_version(last_round)
        [network], metrics = (
            collect_networks(saved),
            saved.select("rate", *METRIC_TYPES).first(),
        )
        lr = metrics.rate

    with Trainer(dataset.filter("is_training"), vectors) as trainer:
        for current_round in range(last_round + 1, n_rounds + 1):
            candidate = trainer.improve(
                network, lr, epochs_per_round, SEED + current_round
            )
            candidate_metrics = _compute_metrics(dataset, vectors, candidate)
            if candidate_metrics.train_loss < metrics.train_loss:
                network, metrics, lr = (
                    candidate,
                    candidate_metrics,
                    lr * _LR_DECAY_ON_IMPROVEMENT,
                )
            else:
                lr *= _LR_DECAY_ON_REGRESSION
            save_checkpoint(current_round)

    final = network._replace(name=f"{base_network.name}_continued_{n_rounds}")
    files.write_once(
        spark, f"{output}/{final.name}", lambda path: save_network(spark, final, path)
    )
    round_no = col("version").cast("int").alias("round_no")
    return history.read(before=n_rounds + 1).select(round_no, *METRIC_TYPES)


def _compute_metrics(dataset: DataFrame, vectors: WordVectors, network: Network) -> Row:
    outcomes = with_outcome(Scorer(vectors, [network]).score(dataset, network.name))
    return outcomes.selectExpr(
        "count_if(is_training) AS n_train",
        "count_if(NOT is_training) AS n_test",
        "coalesce(avg(loss) FILTER (WHERE is_training), 0) AS train_loss",
        "coalesce(avg(loss) FILTER (WHERE NOT is_training), 0) AS test_loss",
        "coalesce(avg(is_right) FILTER (WHERE NOT is_training), 0) AS test_accuracy",
    ).first()
