"""Queries that clean and score video descriptions and report on their sentiment.

Reports on *current* videos deduplicate by video ID, keeping the latest scored scrape.
"""

from pyspark.sql import DataFrame, SparkSession

from clipmood.functions.labels import is_training
from clipmood.inputs import Inputs, Tables
from clipmood.jobs.score import score_clean_videos, write_clean_videos
from clipmood.plans import evaluation, inference, videos
from clipmood.queries.shared_sql import (
    ALL_SCORES_CTES,
    SENTIMENT_COUNTS,
    WITH_SCORED_VIDEOS,
    WITH_VIDEOS,
)
from clipmood.sources.models import regular
from clipmood.sources.schemas import CLEAN_VIDEOS
from clipmood.sources.scratch import new_scratch_path


def clean_video_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Strip boilerplate from complete descriptions, clean them and write them as scoring input."""
    inputs = Inputs(spark, tables)
    output_path = new_scratch_path(spark, "clean-videos")
    return write_clean_videos(
        inputs.texts("described_videos"), inputs.cleaner(), output_path
    )


CLEAN_VIDEO_TEXTS_SQL = f"""{WITH_VIDEOS}
SELECT result_id, video_id, play_count, comment_count, digg_count, share_count, summary,
       object_text, clean, object_clean, object_words
FROM videos"""


def video_rejection_reasons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count descriptions rejected before scoring by reason, and how many each fix would recover."""
    inputs = Inputs(spark, tables)
    return videos.count_rejection_reasons(
        inputs.table("described_videos"), inputs.cleaner()
    )


VIDEO_REJECTION_REASONS_SQL = f"""{WITH_VIDEOS},
checked AS (
    SELECT [play_count IS NULL, comment_count IS NULL, digg_count IS NULL, share_count IS NULL,
            summary IS NULL, object_text IS NULL, summary IS NOT NULL AND s.clean IS NULL,
            object_text IS NOT NULL AND o.clean IS NULL] AS defects
    FROM shortened LEFT JOIN cleaned s ON s.raw = summary LEFT JOIN cleaned o ON o.raw = object_text
)
SELECT reason, count(*) FILTER (applies) AS n_rows,
       count(*) FILTER (applies AND list_sum(defects::INT[]) = 1) AS n_only,
       n_rows / count(*) AS share
FROM (
    SELECT defects, unnest(defects) AS applies,
           unnest(['no_play_count', 'no_comment_count', 'no_digg_count', 'no_share_count',
                   'no_summary', 'no_object_text', 'short_summary', 'short_object_text']) AS reason
    FROM checked
)
GROUP BY reason"""


def score_videos(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every cleaned description with the default network and write the scores."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    cleaned = inputs.clean_videos(cleaner).select(*CLEAN_VIDEOS)
    return score_clean_videos(
        cleaned, scorer, new_scratch_path(spark, "video-scores")
    ).select(
        "result_id",
        "video_id",
        "p_positive",
        "p_negative",
        "p_normal",
        "prediction",
        "sentiment",
    )


SCORE_VIDEOS_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT result_id, video_id, p[1] AS p_positive, p[2] AS p_negative, p[3] AS p_normal, prediction,
       sentiment
FROM scored"""


def video_sentiment_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the count and share of scored video rows per sentiment."""
    return videos.compute_sentiment_shares(Inputs(spark, tables).scored_videos())


VIDEO_SENTIMENT_COUNTS_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT sentiment, prediction, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM scored GROUP BY sentiment, prediction"""


def top_videos_by_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 20 most played current videos per sentiment, with their raw summaries."""
    inputs = Inputs(spark, tables)
    current_videos = videos.current_rows(inputs.scored_videos())
    return videos.get_most_played(current_videos, inputs.table("described_videos"))


TOP_VIDEOS_BY_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT sentiment,
       row_number() OVER (PARTITION BY sentiment ORDER BY play_count DESC, video_id)::INT AS place,
       video_id, web_video_url, play_count, stored_summary AS summary
FROM latest QUALIFY place <= 20"""


def hashtag_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate the sentiment counts and reach of current videos by hashtag."""
    return videos.aggregate_by_hashtag(
        videos.current_rows(Inputs(spark, tables).scored_videos())
    )


HASHTAG_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT tag, count(*) AS n_videos, {SENTIMENT_COUNTS}, count(DISTINCT author_id) AS n_authors,
       sum(play_count)::BIGINT AS total_plays
FROM (
    SELECT DISTINCT video_id, author_id, sentiment, play_count,
           lower(unnest(regexp_extract_all(caption, '#([A-Za-z0-9_]+)', 1))) AS tag
    FROM latest
)
GROUP BY tag"""


def author_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate the sentiment and engagement of current videos by author."""
    return videos.aggregate_by_author(
        videos.current_rows(Inputs(spark, tables).scored_videos())
    )


AUTHOR_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT author_id, count(*) AS n_videos,
       first(sentiment ORDER BY n_alike DESC, prediction) AS main_sentiment,
       avg(p[1] - p[2]) AS mean_net, sum(play_count)::BIGINT AS total_plays,
       sum(comment_count + digg_count + share_count) / nullif(total_plays, 0) AS response_rate
FROM (SELECT *, count(*) OVER (PARTITION BY author_id, sentiment) AS n_alike FROM latest)
WHERE author_id IS NOT NULL GROUP BY author_id"""


def weekly_sentiment_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute week-over-week sentiment shares of current videos by upload week."""
    return videos.aggregate_by_week(
        videos.current_rows(Inputs(spark, tables).scored_videos())
    )


WEEKLY_SENTIMENT_TREND_SQL = f"""{WITH_SCORED_VIDEOS},
weeks AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, class_name,
           count(*) FILTER (sentiment = class_name) AS n_videos, n_videos / count(*) AS share
    FROM latest, classes WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT now.week_start, now.class_name AS sentiment, now.n_videos, now.share,
       earlier.share AS previous_share
FROM weeks now LEFT JOIN weeks earlier
    ON earlier.week_start = now.week_start - 7 AND earlier.class_name = now.class_name"""


def rescrape_sentiment_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cross-tabulate the first and latest sentiment of rescraped videos to measure stability."""
    return videos.count_rescrape_changes(Inputs(spark, tables).scored_videos())


RESCRAPE_SENTIMENT_CHANGES_SQL = f"""{WITH_SCORED_VIDEOS},
earliest AS (
    SELECT video_id, first(prediction ORDER BY scraped_at NULLS FIRST, result_id) AS at_first
    FROM scored GROUP BY video_id HAVING count(*) > 1
)
SELECT a.class_name AS first_sentiment, b.class_name AS latest_sentiment,
       count(video_id) AS n_videos
FROM classes a CROSS JOIN classes b
LEFT JOIN (FROM earliest JOIN latest USING (video_id))
    ON at_first = a.number AND prediction = b.number
GROUP BY 1, 2"""


def ensemble_video_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score each description with an ensemble of all regular networks and report their agreement."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer(regular)
    return videos.compute_ensemble_scores(inputs.clean_videos(cleaner), scorer)


ENSEMBLE_VIDEO_SCORES_SQL = f"""{WITH_VIDEOS},{ALL_SCORES_CTES}
SELECT result_id, m[1] AS p_positive, m[2] AS p_negative, m[3] AS p_normal, class_name AS sentiment,
       len(list_filter(answers, lambda answer: answer = number))::INT AS n_agree,
       list_unique(answers) = 1 AS unanimous
FROM (
    SELECT result_id, [avg(p[1]), avg(p[2]), avg(p[3])] AS m, list(prediction) AS answers
    FROM videos JOIN scores USING (clean)
    WHERE starts_with(model_name, 'mlp_layers') GROUP BY result_id
)
JOIN classes ON number = list_position(m, list_max(m)) - 1"""


def summary_versus_object_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cross-tabulate the sentiment predicted from each video's summary and from its object text."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    return videos.compare_summary_and_object_sentiment(
        inputs.clean_videos(cleaner), scorer
    )


SUMMARY_VERSUS_OBJECT_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT a.class_name AS summary_sentiment, b.class_name AS object_sentiment,
       count(*) FILTER (s.prediction = a.number AND o.prediction = b.number) AS n_rows
FROM scored s JOIN scores o ON o.clean = s.object_clean, classes a, classes b GROUP BY 1, 2"""


def explain_video_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the three most influential words per video and the sentiment with each word removed."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    scored = videos.score_videos(inputs.texts("described_videos"), cleaner, scorer)
    return videos.find_influential_words(scored, scorer)


def corrected_sentiment_shares(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate video sentiment shares, corrected using the network's test-set confusion matrix."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer()
    test_scores = scorer.score_with_each(inputs.corpus(cleaner).filter(~is_training()))
    video_scores = videos.score_videos(
        inputs.texts("described_videos"), cleaner, scorer
    )
    return inference.estimate_corrected_shares(
        evaluation.tally(test_scores, scorer.networks), video_scores
    )
