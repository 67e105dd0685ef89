"""Jobs that write the corpus as CSV for training, as vectors, or as an incremental table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, lit, posexplode_outer

from clipmood.functions.text import digest
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.profile import NullReport
from clipmood.plans.corpus import (
    PAIR_COLUMNS,
    build_corpus,
    clean_and_filter_texts,
    label_index,
    filter_labelled,
    with_train_test_split,
)
from clipmood.sources import files
from clipmood.sources.csv import write_csv
from clipmood.sources.schemas import VECTOR_DATASET, to_ddl
from clipmood.sources.scratch import store
from clipmood.sources.tables import write_table
from clipmood.sources.versioned import VersionedTable
from clipmood.sources.workspace import Workspace

log = logging.getLogger(__name__)


def write_corpus(pairs_df: DataFrame, cleaner: TextCleaner, output: str) -> DataFrame:
    """Write ``corpus`` and ``clean_corpus`` (no raw text) as CSV, along with the null counts."""
    null_report = NullReport()
    corpus_df = write_csv(
        null_report.watch("corpus", build_corpus(pairs_df, cleaner)), f"{output}/corpus"
    )
    write_csv(corpus_df.select("clean", "category"), f"{output}/clean_corpus")
    null_report.save(pairs_df.sparkSession, output)
    return corpus_df


def write_label_index(corpus_df: DataFrame, output: str) -> DataFrame:
    """Write ``label_index.parquet`` so downstream jobs can map labels back to classes."""
    return write_table(label_index(corpus_df), f"{output}/label_index.parquet")


def vector_dataset(
    corpus_df: DataFrame, labels_df: DataFrame, vectors: WordVectors
) -> DataFrame:
    """Add ``label``, ``side`` and ``features`` to the corpus and drop ``clean``."""
    label_lookup_df = broadcast(labels_df.select("category", "label"))
    labelled_df = with_train_test_split(corpus_df).join(label_lookup_df, "category")
    return vectors.embed(labelled_df, features="clean").drop("clean")


def write_vector_dataset(
    corpus_df: DataFrame, vectors: WordVectors, output: str
) -> DataFrame:
    """Write the vectors and labels as Parquet, unless a committed table already exists."""
    spark = corpus_df.sparkSession

    def write_dataset(path: str) -> None:
        df, null_report = store(corpus_df), NullReport()
        dataset_df = null_report.watch(
            "vector_dataset", vector_dataset(df, label_index(df), vectors)
        )
        write_table(dataset_df, path, partition_by="side")
        null_report.save(spark, path)

    if committed_path := files.find_committed_attempt(spark, output):
        log.warning(
            "a complete table exists at %s and is left as it is", committed_path
        )
    reader = spark.read.schema(f"clean_text string, {to_ddl(VECTOR_DATASET)}")
    return reader.parquet(files.write_once(spark, output, write_dataset))


def export_vectors(dataset_df: DataFrame, output: str) -> DataFrame:
    """Write features and labels as CSV, and return summary statistics of the written files."""
    exported_df = write_csv(dataset_df.select("features", "label"), output)
    # Unlike posexplode, posexplode_outer adds no array filter, which would reparse every vector.
    component = posexplode_outer("features").alias("dimension", "value")
    components_df = exported_df.select("label", component)
    return components_df.groupBy("label", "dimension").agg(
        count("*").alias("n_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg(F.abs("value")).alias("mean_abs"),
    )


class IncrementalCorpus:
    """An append-only corpus table that inserts only new text-label pairs."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "clean_text string, category int, clean string, first_batch int, digest binary"
        self._table = VersionedTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._table.read().select(*PAIR_COLUMNS, "clean", "first_batch")

    def merge(
        self, pairs_df: DataFrame, cleaner: TextCleaner, batch_number: int
    ) -> int:
        """Insert the batch's new, valid pairs and return the number of rows inserted.

        Only the join keys (digest and category) of existing rows are read, and only keys that
        occur in the batch are shuffled. Only new pairs are cleaned.
        """
        keys = ["digest", "category"]
        batch_df = filter_labelled(pairs_df).select(
            *PAIR_COLUMNS, digest("clean_text").alias("digest")
        )
        with Workspace(pairs_df.sparkSession, "merge") as workspace:
            batch_df = workspace.store(batch_df.dropDuplicates(keys))
            new_df = batch_df.join(
                self._table.read(among=batch_df.select(keys)).select(keys), keys, "anti"
            )
            version = self._table.add(
                clean_and_filter_texts(new_df, cleaner).withColumn(
                    "first_batch", lit(batch_number)
                )
            )
        n_inserted = self._table.read_version(version).count()
        log.info("batch %d inserted %d rows", batch_number, n_inserted)
        return n_inserted
