"""Cleaning and scoring jobs, and the table of each video's latest score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clipmood.functions.scores import per_class_columns, predicted_sentiment
from clipmood.functions.text import tokens
from clipmood.jobs.describe import DescriptionStore
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.describing import Describing, VideoSource
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.profile import NullReport
from clipmood.operators.scoring import Scorer, find_network
from clipmood.plans.videos import (
    clean_videos,
    current_rows,
    score_every_row,
    with_prediction,
)
from clipmood.sources.csv import read_csv, write_csv
from clipmood.sources.schemas import CLEAN_VIDEOS, CURRENT_SCORES, TABLES, to_ddl
from clipmood.sources.tables import repartition_if_needed, write_table
from clipmood.sources.versioned import VersionedTable


def write_clean_videos(
    described: DataFrame, cleaner: TextCleaner, output: str
) -> DataFrame:
    """Clean the descriptions and write the usable ones as CSV for ``score_clean_videos``."""
    cleaned = clean_videos(described, cleaner)
    return write_csv(
        cleaned.select([c for c in CLEAN_VIDEOS if c in cleaned.columns]), output
    )


def score_clean_videos(
    cleaned: DataFrame, scorer: Scorer, output: str, model_name: str = DEFAULT_NETWORK
) -> DataFrame:
    """Write the input columns, tokens, vector, probabilities and prediction as CSV.

    Null counts before and after embedding are saved alongside ``predictions``.
    """
    null_report = NullReport()
    tokenized = null_report.watch(
        "before_vectors", cleaned.withColumn("tokens", tokens("clean"))
    )
    embedded = null_report.watch(
        "after_vectors", scorer.embed_and_score(tokenized, model_name)
    )
    scored = with_prediction(embedded).select(
        *embedded.drop("probabilities").columns,
        *per_class_columns(),
        "prediction",
        "sentiment",
    )
    predictions = write_csv(scored, f"{output}/predictions")
    null_report.save(cleaned.sparkSession, output)
    return predictions


def score_video_files(
    manifest: DataFrame,
    video_source: VideoSource,
    describing: Describing,
    cleaner: TextCleaner,
    scorer: Scorer,
    store_path: str,
    output: str,
    model_name: str = DEFAULT_NETWORK,
    retry: bool = False,
) -> DataFrame:
    """Describe, clean and score video files, returning one row per manifest row.

    Descriptions are persisted at ``store_path`` so later runs can resume; ``retry`` reprocesses
    failed and missing files. Each run needs its own ``output``. The enriched manifest is written
    there as the CSV folder ``described``, then read back to produce ``predictions.parquet``.
    """
    spark = manifest.sparkSession
    find_network(scorer.networks, model_name)
    description_store = DescriptionStore(spark, store_path)
    description_store.describe_new(manifest, video_source, describing, retry=retry)
    description_store.write_list(manifest, f"{output}/described")
    described = repartition_if_needed(
        read_csv(spark, f"{output}/described", TABLES["described_videos"])
    )
    scored = score_every_row(described, cleaner, scorer, model_name)
    return write_table(scored, f"{output}/predictions.parquet")


def score_texts(
    df: DataFrame,
    text_col: str,
    cleaner: TextCleaner,
    scorer: Scorer,
    model_name: str,
    output: str,
) -> DataFrame:
    """Score a raw text column and write the scores with the remaining columns as Parquet.

    Texts too short to clean get null scores. Fails fast on an unknown model or column.
    """
    if text_col not in df.columns:
        raise ValueError(f"no column {text_col!r} among {df.columns}")
    cleaned = cleaner.clean(df, _clean=text_col)
    scored = scorer.score(cleaned, model_name, probabilities="_clean").select(
        *[df[f"`{name}`"] for name in df.columns if name != text_col],
        lit(model_name).alias("model_name"),
        *per_class_columns(),
        predicted_sentiment().alias("sentiment"),
    )
    return write_table(scored, output)


class LatestScoreStore(VersionedTable):
    """The latest scored scrape per video, regardless of duplicate or out-of-order records."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, to_ddl(CURRENT_SCORES), current_rows)

    def upsert(self, scored: DataFrame, version: int | None = None) -> int:
        """Upsert a batch of scored rows. The cost scales with batch size, not table size."""
        return self.add(current_rows(scored.select(*CURRENT_SCORES)), version)
