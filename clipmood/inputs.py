"""Path resolution and loading for input tables, saved models and common derived datasets."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.network import DEFAULT_NETWORK, Network
from clipmood.operators.scoring import Scorer
from clipmood.plans import corpus, videos
from clipmood.sources import files
from clipmood.sources.models import NetworkSelector, load_networks
from clipmood.sources.schemas import ROW_IDS, TABLES, to_ddl
from clipmood.sources.scratch import checkpoint
from clipmood.sources.tables import read_table, repartition_if_needed
from clipmood.threads import run_concurrently


class Inputs:
    """Loads the tables in ``schemas.TABLES`` from ``<folder>/<name>.parquet`` or explicit paths.

    For example, ``Inputs(spark, "s3a://lake/tables", reviews="s3a://drop/reviews.csv")``.
    If ``folder`` is another ``Inputs``, its base directory and path overrides are inherited.
    """

    def __init__(
        self, spark: SparkSession, folder: "Tables | None" = None, **paths: str
    ):
        self.spark = spark
        self.folder = folder.folder if isinstance(folder, Inputs) else folder
        self._paths = folder._paths | paths if isinstance(folder, Inputs) else paths

    def has(self, name: str) -> bool:
        """Return whether the table has an explicit path or exists in the base directory."""
        in_folder = self.folder is not None and files.exists(
            self.spark, self.path(name)
        )
        return name in self._paths or in_folder

    def path(self, name: str) -> str:
        if name not in self._paths and self.folder is None:
            raise ValueError(f"no path was given for the table {name}")
        return self._paths.get(name, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table. With an explicit path it may be CSV, and a missing row ID is generated."""
        if name not in self._paths:
            return self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.path(name))
        df = read_table(self.spark, self.path(name), TABLES[name])
        if name in ROW_IDS and ROW_IDS[name] not in df.columns:
            return checkpoint(
                df.withColumn(ROW_IDS[name], monotonically_increasing_id())
            )
        return df

    def texts(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if needed to parallelize text cleaning and scoring."""
        return repartition_if_needed(self.table(name))

    def cleaner(self) -> TextCleaner:
        """Build the cleaner, defaulting to Spark's English stop words and no lemmatization."""
        if self.has("stop_words"):
            stop_words_df = self.table("stop_words")
        else:
            default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
            stop_words_df = self.spark.createDataFrame(
                default_stop_words, "string"
            ).toDF("word")
        return TextCleaner(
            stop_words_df, self.table("lemmas") if self.has("lemmas") else None
        )

    def word_vectors(self) -> WordVectors:
        return WordVectors(self.table("word_vectors"))

    def networks(self, selector: NetworkSelector = None) -> list[Network]:
        return load_networks(self.spark, self.path("saved_networks"), selector)

    def scorer(self, selector: NetworkSelector = DEFAULT_NETWORK) -> Scorer:
        """Build a scorer from the word vectors and the selected networks; ``None`` selects all."""
        return Scorer(
            *run_concurrently(
                self.spark, self.word_vectors, lambda: self.networks(selector)
            )
        )

    def cleaner_and_vectors(self) -> tuple[TextCleaner, WordVectors]:
        return run_concurrently(self.spark, self.cleaner, self.word_vectors)

    def cleaner_and_scorer(
        self, selector: NetworkSelector = DEFAULT_NETWORK
    ) -> tuple[TextCleaner, Scorer]:
        return run_concurrently(self.spark, self.cleaner, lambda: self.scorer(selector))

    def pooled(self) -> DataFrame:
        """Return the union of the three labelled sources."""
        return corpus.union_sources(*map(self.table, corpus.SOURCES))

    def corpus(self, cleaner: TextCleaner | None = None) -> DataFrame:
        return corpus.build_corpus(self.pooled(), cleaner or self.cleaner())

    def corpus_with_sources(self, cleaner: TextCleaner | None = None) -> DataFrame:
        return corpus.corpus_with_sources(self.pooled(), cleaner or self.cleaner())

    def census(self) -> DataFrame:
        return corpus.census(self.pooled(), self.cleaner())

    def clean_videos(self, cleaner: TextCleaner | None = None) -> DataFrame:
        return videos.clean_videos(
            self.texts("described_videos"), cleaner or self.cleaner()
        )

    def scored_videos(self) -> DataFrame:
        """Return the cleaned videos, scored with the default network."""
        return videos.score_videos(
            self.texts("described_videos"), *self.cleaner_and_scorer()
        )


# Table source for a predefined query: a base directory, or an Inputs with path overrides.
Tables = str | Inputs
