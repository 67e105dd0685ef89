"""Streaming jobs for labelled texts and summaries, each with a reader for its results."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, lit, struct
from pyspark.sql.streaming import StreamingQuery

from clipmood.functions.text import digest
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.joins import salted_join
from clipmood.operators.scoring import Scorer
from clipmood.plans import summaries
from clipmood.plans.corpus import PAIR_COLUMNS, clean_and_filter_texts, filter_labelled
from clipmood.plans.evaluation import with_outcome
from clipmood.plans.reviews import score_usable_reviews
from clipmood.plans.summaries import URL_COLUMN
from clipmood.sources.versioned import VersionedTable
from clipmood.sources.workspace import Workspace
from clipmood.streaming.runner import (
    LARGE_STATE_SETTINGS,
    Run,
    IncrementalAggregation,
    make_batch_writer,
)

_WINDOW_TOTALS = IncrementalAggregation(
    "window_start date, n_reviews bigint, n_right bigint, total_loss double",
    ["window_start"],
    {"n_reviews": F.sum, "n_right": F.sum, "total_loss": F.sum},
)


def _corpus_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "clean_text string, category int, clean string"
    return VersionedTable(spark, f"{output}/corpus", schema)


def grown_corpus(spark: SparkSession, output: str) -> DataFrame:
    return _corpus_table(spark, output).read().drop("version")


def start_corpus_stream(
    pairs_df: DataFrame, cleaner: TextCleaner, run: Run
) -> StreamingQuery:
    """Append each usable ``clean_text, category`` pair the first time that it arrives.

    A copy may come at any later time, so the state never expires; it holds digests, not texts.
    """
    labelled_df = filter_labelled(pairs_df).select(*PAIR_COLUMNS)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                PAIR_COLUMNS, use_threads=False
            ).aggregate([]).to_batches()

    # Streaming deduplication has no map-side combine, so without this step every duplicate of a
    # frequent text would be shuffled to the same task.
    prededuped_df = labelled_df.mapInArrow(
        deduplicate_arrow_batches, labelled_df.schema
    )
    deduped_df = prededuped_df.withColumn(
        "digest", digest("clean_text")
    ).dropDuplicates(["digest", "category"])
    write_batch = make_batch_writer(
        _corpus_table(pairs_df.sparkSession, run.output),
        lambda df: clean_and_filter_texts(df, cleaner),
    )
    return run.start(
        deduped_df.drop("digest"), write_batch, settings=LARGE_STATE_SETTINGS
    )


def review_accuracy(spark: SparkSession, output: str) -> DataFrame:
    return (
        _WINDOW_TOTALS.table(spark, output)
        .read()
        .selectExpr(
            "window_start",
            "n_reviews",
            "n_right / n_reviews AS accuracy",
            "total_loss / n_reviews AS log_loss",
        )
    )


def track_review_accuracy(
    reviews: DataFrame, cleaner: TextCleaner, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Track the default network's accuracy and loss over 28-day windows starting each Monday."""

    def compute_measures(batch_df: DataFrame) -> DataFrame:
        scored_df = score_usable_reviews(
            batch_df.dropna(subset=["posted_at"]), cleaner, scorer
        )
        # Windows align to 1970-01-01, a Thursday, so offset by 4 days to start on Monday.
        window = F.window("posted_at", "28 days", "7 days", startTime="4 days")
        return (
            with_outcome(scored_df)
            .select(window, "is_right", "loss")
            .selectExpr(
                "date(window.start) AS window_start",
                "1 AS n_reviews",
                "is_right AS n_right",
                "loss AS total_loss",
            )
        )

    return _WINDOW_TOTALS.keep_current(reviews, compute_measures, run)


def _similarity_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = "summary_id bigint, result_id bigint, similarity double"
    return VersionedTable(spark, f"{output}/similarities", schema)


def similarities(spark: SparkSession, output: str) -> DataFrame:
    return _similarity_table(spark, output).read().drop("version")


def start_similarity_stream(
    human_df: DataFrame,
    machine_df: DataFrame,
    cleaner: TextCleaner,
    vectors: WordVectors,
    run: Run,
) -> StreamingQuery:
    """Append the similarity of a human and a machine summary once both have arrived.

    Each summary is cleaned and stored once and never expires. Each batch is joined to the stored
    summaries by URL, and skewed URLs are salted across tasks in proportion to the number of pairs
    they produce.
    """
    spark = human_df.sparkSession
    schema = f"is_human boolean, row_id bigint, {URL_COLUMN} string, clean string"
    summary_table = VersionedTable(spark, f"{run.output}/summaries", schema)
    similarity_table = _similarity_table(spark, run.output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        summary_table.add(cleaner.clean(batch_df, clean="text").drop("text"), batch_id)
        with Workspace(spark, "summaries") as workspace:
            candidates_df = workspace.store(
                summary_table.read(
                    among=summary_table.read_version(batch_id).select(URL_COLUMN)
                )
            )
            similarity_df = summaries.with_similarity(
                _join_new_summaries(candidates_df, batch_id), vectors
            )
            similarity_table.add(
                similarity_df.select("summary_id", "result_id", "similarity"), batch_id
            )

    return run.start(summaries.union_summaries(human_df, machine_df), process_batch)


def _join_new_summaries(summaries_df: DataFrame, version: int) -> DataFrame:
    """Join by URL: new human rows to all machine rows, and older human rows to new ones only."""
    is_new = col("version") == version
    match_flags = array_distinct(array(lit(True), ~is_new))
    human_df = summaries_df.filter("is_human").withColumn("is_new", is_new)
    machine_df = summaries_df.filter("NOT is_human").withColumn(
        "is_new", explode(match_flags)
    )
    columns = struct(URL_COLUMN, "is_new"), "row_id", "clean"
    return salted_join(
        human_df.select(*columns).toDF("meeting", "summary_id", "human_clean"),
        machine_df.select(*columns).toDF("meeting", "result_id", "machine_clean"),
        "meeting",
    ).drop("meeting")
