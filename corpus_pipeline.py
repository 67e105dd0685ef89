"""From raw documents to a training mix: clean, deduplicate, decontaminate and rebalance.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES is a directory containing documents.parquet, labels.parquet and benchmark.parquet. Each stage
reads the full output of the previous stage. All stages except the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from clipmood.llm.decontamination import drop_contaminated
from clipmood.llm.jaccard_join import drop_near_duplicates
from clipmood.llm.queries import language_mixture, read, training_labels
from clipmood.llm.suffix_dedup import strip_repeated_bytes
from clipmood.llm.toxicity import fit_toxicity
from clipmood.sources.tables import repartition_if_needed
from clipmood.sources.workspace import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    docs = repartition_if_needed(docs)
    return fit_toxicity(docs, training_labels(spark, sf_dir)).keep_clean(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per exact or near-duplicate cluster, plus any with no words."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, drop emptied documents and recompute ``n_chars``."""
    n_chars = coalesce(length("text").cast("long"), "n_chars")
    return strip_repeated_bytes(docs).withColumn("n_chars", n_chars)


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target domain mix, dropping empty ones."""
    return language_mixture(spark, docs, sf_dir).sample(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_strings", without_repeats),
    ("decontamination", without_leaks),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents, storing each result as Parquet in the shared folder."""
    workspace = Workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.tables).write.parquet(
        arguments.output
    )
