"""End-to-end pipeline from labelled sources to video sentiment, resumable between stages."""

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, size

from clipmood.functions.scores import per_class_columns
from clipmood.inputs import Inputs
from clipmood.jobs.evaluate import evaluate_dataset
from clipmood.jobs.train import train_models
from clipmood.plans.videos import with_prediction
from clipmood.sources import files
from clipmood.threads import run_concurrently

log = logging.getLogger(__name__)


def run(inputs: Inputs, output: str) -> DataFrame:
    """Build the corpus, train, evaluate, clean the videos, and score them with the best network.

    Each stage writes to its own subdirectory, which downstream stages read. Rerunning with the
    same output skips completed stages and restarts the others from scratch.
    """
    spark, cleaner = inputs.spark, inputs.cleaner()
    read_parquet = spark.read.parquet

    def run_stage(name: str, write_fn: Callable[[str], Any]) -> str:
        path = files.write_once(spark, f"{output}/{name}", write_fn)
        log.info("stage %s is finished at %s", name, path)
        return path

    def write_corpus(path: str) -> None:
        inputs.corpus(cleaner).write.parquet(path)

    def write_videos(path: str) -> None:
        inputs.clean_videos(cleaner).write.parquet(path)

    def train(path: str) -> None:
        results_df = train_models(read_parquet(run_stage("corpus", write_corpus)), path)
        results_df.write.parquet(f"{path}/results.parquet")

    models_dir, videos_dir = run_concurrently(
        spark,
        lambda: run_stage("models", train),
        lambda: run_stage("clean_videos", write_videos),
    )
    model_tables = Inputs(spark, models_dir)

    def evaluate(path: str) -> None:
        evaluate_dataset(
            spark, f"{models_dir}/vector_dataset.parquet", model_tables.networks(), path
        )

    def predict(path: str) -> None:
        results_df = read_parquet(f"{models_dir}/results.parquet")
        best_model = (
            results_df.orderBy(desc("accuracy"), size("layers")).first().model_name
        )
        cleaned_df = read_parquet(videos_dir).withColumn("model_name", lit(best_model))
        scored_df = with_prediction(
            model_tables.scorer(best_model).score(cleaned_df, best_model)
        )
        scored_df.select("*", *per_class_columns()).drop("probabilities").write.parquet(
            path
        )

    predictions_dir, _ = run_concurrently(
        spark,
        lambda: run_stage("predictions", predict),
        lambda: run_stage("evaluation", evaluate),
    )
    return read_parquet(predictions_dir)
