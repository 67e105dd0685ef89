"""Queries on the corpus vocabulary and its coverage of the video texts."""

from pyspark.sql import DataFrame, SparkSession

from clipmood.inputs import Inputs, Tables
from clipmood.plans import vocabulary
from clipmood.queries.shared_sql import WITH_CORPUS, WITH_VIDEOS


def corpus_vocabulary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank corpus words by frequency, with cumulative coverage for sizing the word vector model."""
    return vocabulary.rank_vocabulary(Inputs(spark, tables).corpus())


CORPUS_VOCABULARY_SQL = f"""{WITH_CORPUS}
SELECT token AS word, count(*) AS n_occurrences, count(DISTINCT (raw, category)) AS n_rows,
       row_number() OVER commonest_first AS place,
       sum(count(*)) OVER commonest_first / sum(count(*)) OVER () AS coverage
FROM corpus JOIN tokens ON raw = clean_text
GROUP BY token WINDOW commonest_first AS (ORDER BY count(*) DESC, token)"""


def telling_words_by_class(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 50 most distinctive words per class, ranked by smoothed one-vs-rest log ratio."""
    return vocabulary.find_distinctive_words(Inputs(spark, tables).corpus())


TELLING_WORDS_BY_CLASS_SQL = f"""{WITH_CORPUS},
sizes AS (SELECT category, count(*) AS a, sum(count(*)) OVER () - a AS b FROM corpus GROUP BY 1),
counts AS (
    SELECT category, word, count(*) AS n_inside,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS n_outside
    FROM (SELECT category, unnest(list_distinct(string_split(clean, ' '))) AS word FROM corpus)
    GROUP BY category, word
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY (n_inside + 1) / (n_outside + 1) DESC, word
       )::INT AS place,
       word, n_inside, n_outside,
       ln((n_inside + 1) / (a + 2)) - ln((n_outside + 1) / (b + 2)) AS log_ratio
FROM counts JOIN sizes USING (category) WHERE n_inside >= 5 QUALIFY place <= 50"""


def vector_coverage(spark: SparkSession, tables: Tables) -> DataFrame:
    """Measure word vector coverage of corpus and video texts; out-of-vocabulary words dilute scores."""
    inputs = Inputs(spark, tables)
    cleaner, vectors = inputs.cleaner_and_vectors()
    return vocabulary.compute_vector_coverage(
        inputs.corpus(cleaner), inputs.clean_videos(cleaner), vectors
    )


_ALL_TOKENS = f"""
WITH all_texts AS (
    SELECT row_number() OVER () AS text_id, * FROM (
        ({WITH_CORPUS} SELECT 'corpus' AS text_set, clean FROM corpus)
        UNION ALL ({WITH_VIDEOS}
            SELECT unnest(['video_summary', 'video_object']), unnest([clean, object_clean])
            FROM videos)
    )
),
all_tokens AS (SELECT text_set, text_id, unnest(string_split(clean, ' ')) AS word FROM all_texts)"""

VECTOR_COVERAGE_SQL = f"""{_ALL_TOKENS}
SELECT text_set, count(DISTINCT text_id) AS n_texts, count(*) AS n_tokens,
       count(*) FILTER (NOT is_known) AS n_unknown_tokens,
       count(DISTINCT word) FILTER (NOT is_known) AS n_unknown_words,
       n_texts - count(DISTINCT text_id) FILTER (is_known) AS n_blind_texts,
       n_unknown_tokens / n_tokens AS unknown_share
FROM (SELECT *, word IN (SELECT word FROM word_vectors) AS is_known FROM all_tokens)
GROUP BY text_set"""


def video_vocabulary_shift(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare word frequencies in video summaries and the corpus to find words rare in training."""
    inputs = Inputs(spark, tables)
    cleaner = inputs.cleaner()
    return vocabulary.compute_vocabulary_shift(
        inputs.clean_videos(cleaner), inputs.corpus(cleaner)
    )


VIDEO_VOCABULARY_SHIFT_SQL = f"""{_ALL_TOKENS}
SELECT word, count(*) FILTER (text_set = 'video_summary') AS n_video,
       count(*) FILTER (text_set = 'corpus') AS n_corpus,
       (n_video / sum(n_video) OVER ()) / (nullif(n_corpus, 0) / sum(n_corpus) OVER ())
           AS rate_ratio
FROM all_tokens GROUP BY word QUALIFY n_video > 0"""


def approx_vocabulary_size(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the vocabulary size of each raw source, for sizing the word vector model."""
    inputs = Inputs(spark, tables)
    return vocabulary.estimate_vocabulary_size(inputs.pooled(), inputs.cleaner())


def approx_frequent_words(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each class's approximate frequent words in bounded memory, as stop word candidates."""
    return vocabulary.find_frequent_words(Inputs(spark, tables).corpus())
