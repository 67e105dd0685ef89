"""Streaming jobs for video files and their descriptions, each with a reader for its results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from clipmood.functions.scores import confidence, predicted_sentiment
from clipmood.jobs.score import LatestScoreStore
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.describing import DESCRIPTION_SCHEMA, Describing, describe_files
from clipmood.operators.scoring import Scorer
from clipmood.plans import videos
from clipmood.plans.objects import explode_object_words
from clipmood.sources.schemas import TABLES, to_ddl
from clipmood.sources.versioned import VersionedTable
from clipmood.streaming.runner import Run, IncrementalAggregation

_DAILY_TOTALS = IncrementalAggregation(
    "scrape_day date, sentiment string, n_rows bigint, total_plays bigint",
    ["scrape_day", "sentiment"],
    {"n_rows": F.sum, "total_plays": F.sum},
)
_WORD_TOTALS = IncrementalAggregation(
    "word string, n_rows bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    ["word"],
    {"n_rows": F.sum, "first_seen": F.min, "last_seen": F.max},
)
_CURRENT_TOTALS = IncrementalAggregation(
    "sentiment string, n_videos bigint, total_plays bigint, total_likes bigint",
    ["sentiment"],
    {"n_videos": F.sum, "total_plays": F.sum, "total_likes": F.sum},
)


def _description_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/descriptions", DESCRIPTION_SCHEMA)


def descriptions(spark: SparkSession, output: str) -> DataFrame:
    return _description_table(spark, output).read().drop("version")


def start_description_stream(
    video_files_df: DataFrame, config: Describing, run: Run
) -> StreamingQuery:
    """Describe each incoming ``file_name, content`` row, recording invalid files as 'failed'."""
    table = _description_table(video_files_df.sparkSession, run.output)
    config = config.kept_loaded(video_files_df.sparkSession)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(describe_files(batch_df, config), batch_id)

    return run.start(video_files_df, process_batch)


def predictions(spark: SparkSession, output: str) -> VersionedTable:
    schema = "result_id bigint, video_id bigint, sentiment string, confidence double"
    return VersionedTable(spark, f"{output}/predictions", schema)


def rejected_rows_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the table of unscorable input rows, with their missing fields listed in ``lacking``."""
    schema = f"{to_ddl(TABLES['described_videos'])}, lacking array<string>"
    return VersionedTable(spark, f"{output}/rejections", schema)


def outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return every processed row with a ``status`` of 'scored' or 'rejected'."""
    id_columns = ("result_id", "video_id")
    scored_df = predictions(spark, output).read()
    rejected_df = rejected_rows_table(spark, output).read()
    return scored_df.selectExpr(
        *id_columns, "'scored' AS status", "sentiment", "confidence"
    ).union(rejected_df.selectExpr(*id_columns, "'rejected'", "NULL", "NULL"))


def score_arrivals(
    described: DataFrame, cleaner: TextCleaner, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Score incoming descriptions, quarantining rows with an invalid text or counter."""
    spark = described.sparkSession
    prediction_table = predictions(spark, run.output)
    rejected_table = rejected_rows_table(spark, run.output)
    null_checks = [when(isnull(name), name) for name in videos.REQUIRED_SCORING_COLUMNS]
    outcome_columns = [
        array_compact(array(*null_checks)).alias("lacking"),
        predicted_sentiment().alias("sentiment"),
        confidence().alias("confidence"),
    ]
    prediction_columns = [
        "arrived.result_id",
        "arrived.video_id",
        "sentiment",
        "confidence",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = videos.clean_descriptions(
            batch_df.withColumn("arrived", struct("*")), cleaner
        )
        scored_df = (
            scorer.score(cleaned_df).select("arrived", *outcome_columns).persist()
        )
        try:
            prediction_table.add(
                scored_df.filter(size("lacking") == 0).select(prediction_columns),
                batch_id,
            )
            rejected_table.add(
                scored_df.filter(size("lacking") > 0).select("arrived.*", "lacking"),
                batch_id,
            )
        finally:
            scored_df.unpersist()

    return run.start(described, process_batch)


def daily_sentiment(spark: SparkSession, output: str) -> DataFrame:
    return _DAILY_TOTALS.table(spark, output).read().drop("version")


def track_daily_sentiment(
    described: DataFrame, cleaner: TextCleaner, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Track row and play counts by scrape date and sentiment. Late rows update their own date."""

    def compute_measures(batch_df: DataFrame) -> DataFrame:
        return videos.score_videos(
            batch_df.dropna(subset=["scraped_at"]), cleaner, scorer
        ).selectExpr(
            "date(scraped_at) AS scrape_day",
            "sentiment",
            "1 AS n_rows",
            "play_count AS total_plays",
        )

    return _DAILY_TOTALS.keep_current(described, compute_measures, run)


def object_words(spark: SparkSession, output: str) -> DataFrame:
    return _WORD_TOTALS.table(spark, output).read().drop("version")


def start_object_word_stream(
    described: DataFrame, cleaner: TextCleaner, run: Run
) -> StreamingQuery:
    """Track the row count and the first-seen and last-seen timestamps of each object word."""

    def compute_measures(batch_df: DataFrame) -> DataFrame:
        return explode_object_words(videos.clean_videos(batch_df, cleaner)).selectExpr(
            "word", "1 AS n_rows", "scraped_at AS first_seen", "scraped_at AS last_seen"
        )

    return _WORD_TOTALS.keep_current(described, compute_measures, run)


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    return (
        _CURRENT_TOTALS.table(spark, output)
        .read()
        .filter("n_videos > 0")
        .drop("version")
    )


def track_current_totals(
    described: DataFrame, cleaner: TextCleaner, scorer: Scorer, run: Run
) -> StreamingQuery:
    """Track totals per sentiment over each video's latest scrape.

    Each batch retracts its videos' previous rows from the totals and adds their latest rows.
    Videos outside the batch are not shuffled or rewritten.
    """
    spark = described.sparkSession
    score_store = LatestScoreStore(spark, f"{run.output}/videos")
    totals_table = _CURRENT_TOTALS.table(spark, run.output)

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            "sentiment",
            lit(sign).alias("n_videos"),
            (sign * col("play_count")).alias("total_plays"),
            (sign * col("digg_count")).alias("total_likes"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        score_store.upsert(videos.score_videos(batch_df, cleaner, scorer), batch_id)
        incoming_df = score_store.read_version(batch_id)
        previous_df = score_store.read(
            before=batch_id, among=incoming_df.select("video_id")
        )
        latest_df = videos.current_rows(previous_df.unionByName(incoming_df))
        totals_table.add(
            _CURRENT_TOTALS.aggregate(
                to_deltas(previous_df, -1).union(to_deltas(latest_df, 1))
            ),
            batch_id,
        )

    return run.start(described, process_batch)
