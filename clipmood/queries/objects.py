"""Queries on the objects detected in the videos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from clipmood.inputs import Inputs, Tables
from clipmood.jobs.topics import write_topics
from clipmood.plans import objects
from clipmood.plans.videos import score_videos
from clipmood.queries.shared_sql import (
    SENTIMENT_COUNTS,
    WITH_SCORED_VIDEOS,
    WITH_VIDEOS,
)
from clipmood.sources.scratch import new_scratch_path


def object_word_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the descriptions containing each object word, most frequent first."""
    counts = objects.count_rows_by_word(Inputs(spark, tables).clean_videos())
    return counts.orderBy(desc("n_rows"), "word")


_WORD_OCCURRENCES_CTE = (
    "sightings AS (SELECT result_id, unnest(object_words) AS word FROM videos)"
)

OBJECT_WORD_COUNTS_SQL = f"""{WITH_VIDEOS}, {_WORD_OCCURRENCES_CTE}
SELECT word, count(*) AS n_rows FROM sightings GROUP BY word ORDER BY n_rows DESC, word"""


def object_word_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute sentiment counts, median plays and negative-sentiment lift per object word."""
    return objects.aggregate_sentiment_by_word(Inputs(spark, tables).scored_videos())


OBJECT_WORD_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}, {_WORD_OCCURRENCES_CTE}
SELECT word, count(*) AS n_rows, {SENTIMENT_COUNTS}, median(play_count) AS median_plays,
       n_negative / n_rows / (SELECT nullif(avg((prediction = 1)::INT), 0) FROM scored)
           AS negative_lift
FROM sightings JOIN scored USING (result_id) GROUP BY word"""


def object_word_pairs(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of object words."""
    return objects.count_word_cooccurrences(Inputs(spark, tables).clean_videos())


OBJECT_WORD_PAIRS_SQL = f"""{WITH_VIDEOS}, {_WORD_OCCURRENCES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS n FROM sightings)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_rows,
       count(*) * (SELECT count(*) FROM videos) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.result_id = b.result_id AND a.word < b.word
GROUP BY a.word, b.word, a.n, b.n HAVING count(*) >= 3"""


def nearest_words(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the ten nearest neighbours of each object word, for inspecting the word vectors."""
    inputs = Inputs(spark, tables)
    return objects.find_nearest_words(
        inputs.clean_videos(), inputs.table("word_vectors")
    )


def video_topic_clusters(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cluster descriptions into 20 topics by object text, for per-topic sentiment analysis."""
    inputs = Inputs(spark, tables)
    output_path = new_scratch_path(spark, "topics")
    return write_topics(
        inputs.texts("described_videos"), *inputs.cleaner_and_scorer(), output_path
    )


def topic_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the sentiment distribution of 20 topics, each labelled by its top object words."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    scored = score_videos(inputs.texts("described_videos"), cleaner, scorer)
    object_texts = scored.select("object_clean", "object_words", "sentiment")
    return objects.build_topic_profiles(
        objects.cluster_topics(object_texts, scorer.vectors).members
    )
