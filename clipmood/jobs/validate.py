"""Jobs that validate machine summaries against human ones and report pre- and post-join counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.profile import NullReport
from clipmood.plans.summaries import (
    URL_COLUMN,
    sample_for_human_review,
    join_summaries,
    with_similarity,
)
from clipmood.sources.csv import write_csv
from clipmood.sources.tables import write_table
from clipmood.threads import run_concurrently


def write_similarities(
    human_summaries: DataFrame,
    described: DataFrame,
    cleaner: TextCleaner,
    vectors: WordVectors,
    output: str,
) -> DataFrame:
    """Write each pair's similarity, plus row and non-null counts before and after the join."""
    spark = human_summaries.sparkSession
    null_report = NullReport()

    def compare_summaries() -> DataFrame:
        pairs = with_similarity(
            join_summaries(human_summaries, described, cleaner), vectors
        )
        return write_table(
            null_report.watch("pairs", pairs), f"{output}/similarities.parquet"
        )

    similarities, *_ = run_concurrently(
        spark,
        compare_summaries,
        lambda: null_report.scan("human_summaries", human_summaries),
        lambda: null_report.scan(
            "machine_summaries", described.select(URL_COLUMN, "summary")
        ),
    )
    null_report.save(spark, output)
    return similarities


def write_annotation_sheet(
    latest_scores: DataFrame,
    human_summaries: DataFrame,
    cleaner: TextCleaner,
    output: str,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample videos for annotators to summarise; write the sample and a CSV ``sheet`` to fill in."""
    sample = sample_for_human_review(
        latest_scores, human_summaries, cleaner, size, seed
    )
    sample = write_table(sample, f"{output}/drawn.parquet")
    blank_summary = lit(None).cast("string").alias("summary_from_human")
    # Sort by URL so the row order does not reveal the predicted sentiments.
    write_csv(
        sample.select(URL_COLUMN, blank_summary).sort(URL_COLUMN), f"{output}/sheet"
    )
    return sample
