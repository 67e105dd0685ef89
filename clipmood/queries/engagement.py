"""Queries that relate engagement (plays, comments, likes and shares) to video sentiment."""

from pyspark.sql import DataFrame, SparkSession

from clipmood.inputs import Inputs, Tables
from clipmood.plans import engagement, inference
from clipmood.plans.videos import current_rows
from clipmood.queries.shared_sql import WITH_SCORED_VIDEOS


def engagement_by_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute exact descriptive statistics of each counter for positive and negative videos."""
    return engagement.compute_stats_by_sentiment(Inputs(spark, tables).scored_videos())


ENGAGEMENT_BY_SENTIMENT_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT sentiment, counter, count(*) AS n_rows, round_even(avg(amount), 2) AS mean,
       round_even(stddev_samp(amount), 2) AS std, min(amount)::DOUBLE AS min_value,
       quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50,
       quantile_cont(amount, 0.75) AS p75, max(amount)::DOUBLE AS max_value
FROM amounts WHERE sentiment <> 'normal' GROUP BY sentiment, counter"""


def approx_engagement_quantiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate quartiles and upper percentiles of each counter per sentiment, without sorting."""
    return engagement.estimate_quantiles(Inputs(spark, tables).scored_videos())


def sentiment_engagement_correlation(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the correlation between each counter and the net sentiment score."""
    return engagement.correlate_with_score(Inputs(spark, tables).scored_videos())


SENTIMENT_ENGAGEMENT_CORRELATION_SQL = f"""{WITH_SCORED_VIDEOS}
SELECT counter, count(*) AS n_rows, nullif(corr(net, amount), 'nan') AS pearson,
       nullif(corr(net_rank, amount_rank), 'nan') AS spearman
FROM (
    SELECT *, rank() OVER by_net + count(*) OVER by_net AS net_rank,
           rank() OVER by_amount + count(*) OVER by_amount AS amount_rank
    FROM (SELECT counter, amount, round(p[1] - p[2], 6) AS net FROM amounts)
    WINDOW by_net AS (PARTITION BY counter ORDER BY net),
           by_amount AS (PARTITION BY counter ORDER BY amount)
)
GROUP BY counter"""


def engagement_gap_test(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare engagement of positive and negative videos with a rank-based Mann-Whitney U test."""
    return engagement.run_mann_whitney_test(
        current_rows(Inputs(spark, tables).scored_videos())
    )


ENGAGEMENT_GAP_TEST_SQL = f"""{WITH_SCORED_VIDEOS},
polar AS (FROM amounts SEMI JOIN latest USING (result_id) WHERE sentiment <> 'normal'),
duels AS (
    SELECT counter, count(DISTINCT a.result_id) AS p, count(DISTINCT b.result_id) AS q,
           sum((sign(a.amount - b.amount) + 1) / 2) AS u
    FROM polar a JOIN polar b USING (counter)
    WHERE a.sentiment = 'positive' AND b.sentiment = 'negative' GROUP BY counter
),
ties AS (
    SELECT counter, sum(size) AS n, sum(pow(size, 3) - size) AS t
    FROM (SELECT counter, count(*) AS size FROM polar GROUP BY counter, amount) GROUP BY counter
)
SELECT counter, p AS n_positive, q AS n_negative, u / (p * q) AS win_share,
       (u - p * q / 2) / nullif(sqrt(p * q / 12 * (n + 1 - t / (n * (n - 1)))), 0) AS z_score
FROM duels JOIN ties USING (counter)"""


def sentiment_effect_within_authors(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the effect of sentiment on each counter, controlling for author and video age."""
    return inference.fit_author_fixed_effects(
        current_rows(Inputs(spark, tables).scored_videos())
    )
