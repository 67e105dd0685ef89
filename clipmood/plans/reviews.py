"""Analyse predicted review sentiment by star rating, business and time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnan,
    lit,
    when,
)

from clipmood.functions.labels import (
    stars_to_category,
    sentiment_counts,
    category_to_sentiment,
)
from clipmood.functions.scores import net_score, predicted_sentiment
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.reshape import explode_rows
from clipmood.operators.running import (
    cumulative_counts,
    exact_quantile,
    with_running_totals,
)
from clipmood.operators.scoring import Scorer


def score_usable_reviews(
    reviews: DataFrame, cleaner: TextCleaner, scorer: Scorer
) -> DataFrame:
    """Score reviews with usable text, adding ``category``, ``probabilities`` and ``sentiment``."""
    usable_reviews = cleaner.clean(reviews, clean="text").filter(
        col("clean").isNotNull()
    )
    return scorer.score(usable_reviews).withColumns(
        {"category": stars_to_category("stars"), "sentiment": predicted_sentiment()}
    )


def aggregate_by_stars(scored: DataFrame) -> DataFrame:
    """Aggregate predicted sentiment by star rating, grouping unrated reviews under null stars."""
    return scored.groupBy(when(~isnan("stars"), col("stars")).alias("stars")).agg(
        count("*").alias("n_reviews"),
        *sentiment_counts(),
        avg(net_score()).alias("mean_net"),
    )


def aggregate_by_business(reviews: DataFrame, scored: DataFrame) -> DataFrame:
    """Return review and user counts for every business, with statistics for its scored reviews."""
    totals = reviews.groupBy("business_id").agg(
        count("*").alias("n_reviews"), count_distinct("user_id").alias("n_users")
    )
    distribution = cumulative_counts(
        scored,
        ["business_id"],
        col("probabilities")[0],
        count_if(col("sentiment") == "negative").alias("n_negative"),
        count_if(col("sentiment") == category_to_sentiment("category")).alias(
            "n_fitting"
        ),
    )
    sentiment_stats = distribution.groupBy("business_id").agg(
        F.sum("n").alias("n_scored"),
        F.sum("n_negative").alias("n_negative"),
        exact_quantile(0.5).alias("median_p_positive"),
        (F.sum("n_fitting") / F.sum("n")).alias("agreement"),
    )
    return totals.join(sentiment_stats, "business_id", "left").fillna(
        0, ["n_scored", "n_negative"]
    )


def compute_moving_average(scored: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the trailing mean of ``p_positive`` per business at each timestamped review.

    Both window bounds are inclusive. Each review emits an add event when posted and an expiry event
    just over ``window_days`` later, so a running sum of events gives the window totals at any time.
    This needs only one sort, regardless of the number of reviews per business or window.
    """
    timestamped = scored.filter(col("posted_at").isNotNull())
    # Use fixed-point decimals so that each expiry event exactly cancels its add event.
    timestamped = timestamped.withColumn(
        "p", col("probabilities")[0].cast("decimal(18, 17)")
    )
    posted_at = col("posted_at")
    p_positive = col("p")
    null_review_id = lit(None)
    expires_at = posted_at + expr(f"INTERVAL {window_days * 24} HOURS 1 MICROSECOND")
    events = explode_rows(
        [
            {"moment": posted_at, "reader": null_review_id, "n": 1, "mass": p_positive},
            {
                "moment": expires_at,
                "reader": null_review_id,
                "n": -1,
                "mass": -p_positive,
            },
            {
                "moment": posted_at,
                "reader": col("review_id"),
                "n": 0,
                "mass": lit(None),
            },
        ]
    )
    timeline = (
        timestamped.select("business_id", events)
        .groupBy("business_id", "moment", "reader")
        .agg(F.sum("n").alias("n"), F.sum("mass").alias("mass"))
    )
    updates_first_order = ["moment", asc_nulls_first("reader")]
    totals = with_running_totals(
        timeline, ["business_id"], updates_first_order, ["n", "mass"]
    )
    return totals.filter(col("reader").isNotNull()).select(
        col("reader").alias("review_id"),
        "business_id",
        col("moment").alias("posted_at"),
        col("running_n").alias("n_window"),
        (col("running_mass").cast("double") / col("running_n")).alias(
            "mean_p_positive"
        ),
    )
