"""Queries that validate machine-generated summaries against human summaries."""

from pyspark.sql import DataFrame, SparkSession

from clipmood.inputs import Inputs, Tables
from clipmood.jobs.validate import write_similarities, write_annotation_sheet
from clipmood.plans import summaries, videos
from clipmood.queries.shared_sql import (
    COSINE_SIMILARITY,
    DEFAULT_SCORES_CTES,
    SIMILARITIES_CTE,
    VECTOR_CTES,
    WITH_PAIRS,
    WITH_SCORED_VIDEOS,
)
from clipmood.sources.scratch import new_scratch_path


def _load_summary_tables(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.table("human_summaries"), inputs.table("described_videos")


def _load_repartitioned_summaries(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.texts("human_summaries"), inputs.texts("described_videos")


def summary_similarity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the cosine similarity of mean word vectors for each video's human/machine summary pairs."""
    inputs = Inputs(spark, tables)
    output_path = new_scratch_path(spark, "similarities")
    return write_similarities(
        *_load_summary_tables(inputs), *inputs.cleaner_and_vectors(), output_path
    )


SUMMARY_SIMILARITY_SQL = (
    f"{WITH_PAIRS},{VECTOR_CTES},{SIMILARITIES_CTE} FROM similarities"
)


def summary_similarity_stats(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return one row of descriptive statistics for human/machine summary similarity."""
    inputs = Inputs(spark, tables)
    cleaner, vectors = inputs.cleaner_and_vectors()
    pairs = summaries.join_summaries(*_load_summary_tables(inputs), cleaner)
    return summaries.compute_similarity_stats(summaries.with_similarity(pairs, vectors))


SUMMARY_SIMILARITY_STATS_SQL = f"""
SELECT count(*) AS n_pairs, count(similarity) AS n_scored, avg(similarity) AS mean,
       stddev_samp(similarity) AS std, min(similarity) AS min_value,
       quantile_cont(similarity, 0.25) AS p25, quantile_cont(similarity, 0.5) AS p50,
       quantile_cont(similarity, 0.75) AS p75, max(similarity) AS max_value
FROM ({SUMMARY_SIMILARITY_SQL})"""


def unmatched_summary_addresses(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find human summary URLs with no matching video and suggest a match by normalized URL."""
    return summaries.find_unmatched_urls(*_load_summary_tables(Inputs(spark, tables)))


_NORMALIZED_URL = (
    "lower(trim(split_part(split_part(web_video_url, '?', 1), '#', 1), ' '))"
)

UNMATCHED_SUMMARY_ADDRESSES_SQL = f"""
SELECT web_video_url, count(DISTINCT summary_id) AS n_summaries, min(known) AS likely_url
FROM (
    FROM human_summaries h ANTI JOIN described_videos d
        ON h.web_video_url IS NOT DISTINCT FROM d.web_video_url
)
LEFT JOIN (SELECT web_video_url AS known, {_NORMALIZED_URL} AS page FROM described_videos) ON page = {_NORMALIZED_URL}
GROUP BY web_video_url"""


def summary_word_overlap(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute word-level precision and recall of machine summaries against human summaries."""
    inputs = Inputs(spark, tables)
    return summaries.compute_word_overlap(
        *_load_summary_tables(inputs), inputs.cleaner()
    )


SUMMARY_WORD_OVERLAP_SQL = f"""{WITH_PAIRS}
SELECT summary_id, result_id, len(list_intersect(h, m)) AS n_shared,
       len(list_intersect(h, m)) / len(h) AS word_recall,
       len(list_intersect(h, m)) / len(m) AS word_precision,
       list_sort(list_filter(h, lambda word: NOT list_contains(m, word))) AS missed_words
FROM (
    SELECT *, list_distinct(string_split(human_clean, ' ')) AS h,
           list_distinct(string_split(machine_clean, ' ')) AS m
    FROM pairs WHERE human_clean IS NOT NULL AND machine_clean IS NOT NULL
)"""


def human_machine_sentiment(spark: SparkSession, tables: Tables) -> DataFrame:
    """Cross-tabulate the sentiment predicted from human and machine summaries of the same video."""
    inputs = Inputs(spark, tables)
    return summaries.compute_sentiment_agreement(
        *_load_repartitioned_summaries(inputs), *inputs.cleaner_and_scorer()
    )


HUMAN_MACHINE_SENTIMENT_SQL = f"""{WITH_PAIRS},{DEFAULT_SCORES_CTES},{SIMILARITIES_CTE}
SELECT a.class_name AS human_sentiment, b.class_name AS machine_sentiment,
       count(*) FILTER (h.prediction = a.number AND m.prediction = b.number) AS n_pairs,
       avg(similarity) FILTER (h.prediction = a.number AND m.prediction = b.number)
           AS mean_similarity
FROM similarities JOIN scores h ON h.clean = human_clean JOIN scores m ON m.clean = machine_clean,
     classes a, classes b
GROUP BY 1, 2"""


def summary_similarity_baseline(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each human summary's mean similarity to its own video and, as a baseline, to all others."""
    inputs = Inputs(spark, tables)
    return summaries.compute_similarity_baseline(
        *_load_summary_tables(inputs), *inputs.cleaner_and_vectors()
    )


SUMMARY_SIMILARITY_BASELINE_SQL = f"""{WITH_PAIRS},{VECTOR_CTES}
SELECT summary_id, count(*) FILTER (is_own) AS n_own, count(*) FILTER (NOT is_own) AS n_other,
       avg(similarity) FILTER (is_own) AS own_mean,
       avg(similarity) FILTER (NOT is_own) AS other_mean
FROM (
    SELECT summary_id, h.web_video_url IS NOT DISTINCT FROM m.web_video_url AS is_own,
           {COSINE_SIMILARITY} AS similarity
    FROM (FROM humans JOIN vectors USING (clean)) h, (FROM machines JOIN vectors USING (clean)) m
)
GROUP BY summary_id"""


def summary_retrieval(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each human summary's five nearest machine summaries to check if its video is retrieved."""
    inputs = Inputs(spark, tables)
    return summaries.retrieve_similar_summaries(
        *_load_repartitioned_summaries(inputs), *inputs.cleaner_and_vectors()
    )


def videos_for_human_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write a reproducible stratified sample of 100 videos per sentiment for annotators to summarise."""
    inputs = Inputs(spark, tables)
    output_path = new_scratch_path(spark, "checking")
    cleaner, scorer = inputs.cleaner_and_scorer()
    scored = videos.score_videos(inputs.texts("described_videos"), cleaner, scorer)
    current_videos = videos.current_rows(scored)
    human_summaries = inputs.table("human_summaries")
    return write_annotation_sheet(
        current_videos, human_summaries, cleaner, output_path, size=100, seed=777
    )


VIDEOS_FOR_HUMAN_CHECK_SQL = f"""
SELECT video_id, web_video_url, sentiment,
       row_number() OVER (PARTITION BY sentiment ORDER BY md5('777:' || video_id), video_id)::INT
           AS place,
       greatest(count(*) OVER (PARTITION BY sentiment) / 100, 1) AS weight
FROM ({WITH_SCORED_VIDEOS} FROM latest WHERE web_video_url IS NOT NULL)
ANTI JOIN ({WITH_PAIRS} FROM humans WHERE clean IS NOT NULL) USING (web_video_url)
QUALIFY place <= 100"""
