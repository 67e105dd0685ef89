"""Queries that apply a saved network to the reviews."""

from pyspark.sql import DataFrame, SparkSession

from clipmood.inputs import Inputs, Tables
from clipmood.jobs.score import score_texts
from clipmood.plans import reviews
from clipmood.queries.shared_sql import (
    ALL_SCORES_CTES,
    DEFAULT_SCORES_CTES,
    SENTIMENT_COUNTS,
    WITH_REVIEWS,
)
from clipmood.sources.models import deepest
from clipmood.sources.scratch import new_scratch_path


def _load_and_score_reviews(inputs: Inputs) -> DataFrame:
    return reviews.score_usable_reviews(
        inputs.texts("reviews"), *inputs.cleaner_and_scorer()
    )


def score_reviews(spark: SparkSession, tables: Tables) -> DataFrame:
    """Score every review with the deepest network and write the scores."""
    inputs = Inputs(spark, tables)
    cleaner, scorer = inputs.cleaner_and_scorer(deepest)
    [network] = scorer.networks
    texts = inputs.texts("reviews").select("review_id", "text")
    return score_texts(
        texts, "text", cleaner, scorer, network.name, new_scratch_path(spark, "scores")
    )


SCORE_REVIEWS_SQL = f"""{WITH_REVIEWS},{ALL_SCORES_CTES},
deepest AS (SELECT model_name FROM saved_networks ORDER BY len(layers) DESC, model_name LIMIT 1)
SELECT review_id, model_name, p[1] AS p_positive, p[2] AS p_negative, p[3] AS p_normal, sentiment
FROM (FROM labelled_reviews, deepest) LEFT JOIN scores USING (model_name, clean)"""


def sentiment_by_stars(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate predicted sentiment by star rating to validate the rating-to-class mapping."""
    return reviews.aggregate_by_stars(_load_and_score_reviews(Inputs(spark, tables)))


SENTIMENT_BY_STARS_SQL = f"""{WITH_REVIEWS},{DEFAULT_SCORES_CTES}
SELECT if(isnan(stars), NULL, stars) AS stars, count(*) AS n_reviews, {SENTIMENT_COUNTS},
       avg(p[1] - p[2]) AS mean_net
FROM labelled_reviews JOIN scores USING (clean) GROUP BY 1"""


def business_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Aggregate predicted sentiment and its agreement with star ratings by business."""
    inputs = Inputs(spark, tables)
    return reviews.aggregate_by_business(
        inputs.table("reviews"), _load_and_score_reviews(inputs)
    )


BUSINESS_SENTIMENT_SQL = f"""{WITH_REVIEWS},{DEFAULT_SCORES_CTES}
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       count(p) AS n_scored, count(*) FILTER (sentiment = 'negative') AS n_negative,
       median(p[1]) AS median_p_positive, avg((prediction = truth)::INT) AS agreement
FROM labelled_reviews LEFT JOIN scores USING (clean) GROUP BY business_id"""


def business_sentiment_trend(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each business's 30-day moving average of predicted sentiment as of each review."""
    return reviews.compute_moving_average(
        _load_and_score_reviews(Inputs(spark, tables))
    )


BUSINESS_SENTIMENT_TREND_SQL = f"""{WITH_REVIEWS},{DEFAULT_SCORES_CTES}
SELECT review_id, business_id, posted_at, count(*) OVER recent AS n_window,
       avg(p[1]) OVER recent AS mean_p_positive
FROM labelled_reviews JOIN scores USING (clean) WHERE posted_at IS NOT NULL
WINDOW recent AS (PARTITION BY business_id ORDER BY posted_at RANGE INTERVAL 720 HOURS PRECEDING)"""
