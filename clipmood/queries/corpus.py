"""Queries that validate the raw inputs and build the labelled corpus."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clipmood.inputs import Inputs, Tables
from clipmood.jobs import corpus as corpus_jobs
from clipmood.jobs.ingest import ingest_post_lines
from clipmood.operators import profile
from clipmood.plans import corpus
from clipmood.queries.shared_sql import VECTOR_CTES, WITH_CORPUS, WITH_REVIEWS
from clipmood.sources.schemas import TABLES
from clipmood.sources.scratch import checkpoint, new_scratch_path

RAW_TABLES = (*corpus.SOURCES, "video_list", "described_videos", "human_summaries")


def null_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count missing values per raw input column, as a data quality check before the jobs run."""
    inputs = Inputs(spark, tables)
    profiles = (
        profile.profile_nulls(inputs.table(name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in RAW_TABLES
    )
    return functools.reduce(DataFrame.union, profiles)


def _build_null_profile_sql(table: str) -> str:
    null_conditions = [
        f"coalesce(isnan({name}), true)" if data_type == "double" else f"{name} IS NULL"
        for name, data_type in TABLES[table].items()
    ]
    counts = ", ".join(
        f"count(*) FILTER ({condition})" for condition in null_conditions
    )
    return f"""
SELECT '{table}' AS table_name, unnest({list(TABLES[table])}) AS column_name, count(*) AS n_rows,
       unnest([{counts}]) AS n_missing,
       count(*) FILTER (NOT ({" OR ".join(null_conditions)})) AS n_complete
FROM {table}"""


NULL_PROFILE_SQL = "\nUNION ALL".join(map(_build_null_profile_sql, RAW_TABLES))


def ingest_post_csv(spark: SparkSession, tables: Tables) -> DataFrame:
    """Ingest the raw CSV lines and return both valid and quarantined rows with their status."""
    lines = Inputs(spark, tables).table("post_csv_lines")
    ingested = ingest_post_lines(lines, new_scratch_path(spark, "posts"))
    all_lines = ingested.valid.withColumn("status", lit("ok")).unionByName(
        ingested.quarantine.withColumnRenamed("reason", "status"),
        allowMissingColumns=True,
    )
    return all_lines.select("line_id", "file_name", "status", "clean_text", "category")


INGEST_POST_CSV_SQL = """
WITH form(pattern) AS (VALUES ('^(?:"((?:[^"]|"")*)"|([^",]*)),(?:"((?:[^"]|"")*)"|([^",]*))$')),
parsed AS (
    SELECT line_id, file_name,
           replace(regexp_replace(raw_line, pattern, '\\1\\2'), '""', '"') AS first_field,
           regexp_replace(raw_line, pattern, '\\3\\4') AS second_field,
           CASE WHEN NOT regexp_full_match(raw_line, pattern) THEN 'malformed'
                WHEN first_field = '' OR second_field = '' THEN 'missing'
                WHEN second_field NOT IN ('-1', '0', '1', '-1.0', '0.0', '1.0') THEN 'bad_category'
                ELSE 'ok' END AS status
    FROM post_csv_lines, form WHERE raw_line <> 'clean_text,category'
)
SELECT line_id, file_name, status, if(status = 'ok', first_field, NULL) AS clean_text,
       if(status = 'ok', second_field, NULL)::DOUBLE::INT AS category
FROM parsed"""


def clean_review_texts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each review's label and cleaned text, keyed by ``review_id`` for traceability."""
    inputs = Inputs(spark, tables)
    cleaned = corpus.clean_reviews(inputs.texts("reviews"), inputs.cleaner())
    return cleaned.select("review_id", "category", "rated", "n_tokens", "clean")


CLEAN_REVIEW_TEXTS_SQL = f"""{WITH_REVIEWS}
SELECT review_id, category, coalesce(NOT isnan(stars), false) AS rated, n_tokens, clean
FROM labelled_reviews"""


def build_corpus(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the three labelled sources as one cleaned, deduplicated training corpus."""
    inputs = Inputs(spark, tables)
    return corpus_jobs.write_corpus(
        inputs.pooled(), inputs.cleaner(), new_scratch_path(spark, "corpus")
    )


BUILD_CORPUS_SQL = f"""{WITH_CORPUS}
SELECT clean_text, category, clean FROM corpus"""


def label_index(spark: SparkSession, tables: Tables) -> DataFrame:
    """Index the classes by descending frequency and save the mapping for decoding predictions."""
    corpus_rows = Inputs(spark, tables).census().filter("is_kept")
    return corpus_jobs.write_label_index(corpus_rows, new_scratch_path(spark, "labels"))


_LABELS_CTE = """
labels AS (
    SELECT category, (row_number() OVER (ORDER BY count(*) DESC, category) - 1)::INT AS label,
           class_name, count(*) AS n_rows
    FROM corpus GROUP BY category, class_name
)"""

LABEL_INDEX_SQL = f"{WITH_CORPUS},{_LABELS_CTE} FROM labels"


def split_corpus(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the deterministic 70/30 train/test split that each job computes independently."""
    return corpus.with_train_test_split(Inputs(spark, tables).corpus()).drop("clean")


SPLIT_CORPUS_SQL = f"""{WITH_CORPUS}
SELECT clean_text, category, side FROM corpus"""


def corpus_funnel(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the rows remaining per source after each stage of the corpus build."""
    return corpus.compute_funnel(Inputs(spark, tables).census())


CORPUS_FUNNEL_SQL = f"""{WITH_CORPUS}
SELECT coalesce(source, 'all') AS source, count(*) AS n_raw,
       count(*) FILTER (is_labelled) AS n_labelled,
       count(DISTINCT (clean_text, category)) FILTER (is_labelled) AS n_distinct,
       count(DISTINCT (clean_text, category)) FILTER (is_labelled AND clean IS NOT NULL) AS n_kept
FROM (SELECT *, clean_text IS NOT NULL AND category IN (-1, 0, 1) AS is_labelled FROM pooled)
LEFT JOIN cleaned ON raw = clean_text
GROUP BY ROLLUP (source)"""


def class_balance_by_source(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the class distribution and text length statistics for each source."""
    return corpus.compute_class_balance(Inputs(spark, tables).census())


CLASS_BALANCE_BY_SOURCE_SQL = f"""{WITH_CORPUS}
SELECT source, category, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share, avg(n_tokens) AS mean_tokens,
       median(n_tokens) AS median_tokens, max(n_tokens) AS max_tokens
FROM by_source GROUP BY source, category"""


def build_vector_dataset(spark: SparkSession, tables: Tables) -> DataFrame:
    """Write the table of text embeddings and labels used for training and evaluation."""
    inputs = Inputs(spark, tables)
    cleaner, vectors = inputs.cleaner_and_vectors()
    output = new_scratch_path(spark, "vector-dataset")
    return corpus_jobs.write_vector_dataset(
        inputs.corpus(cleaner), vectors, output
    ).drop("side")


BUILD_VECTOR_DATASET_SQL = f"""{WITH_CORPUS},{_LABELS_CTE},{VECTOR_CTES}
SELECT clean_text, category, label, vector AS features
FROM corpus JOIN labels USING (category) JOIN vectors USING (clean)"""


def export_vectors_csv(spark: SparkSession, tables: Tables) -> DataFrame:
    """Export vectors and labels to CSV and return validation statistics per label and dimension."""
    inputs = Inputs(spark, tables)
    cleaner, vectors = inputs.cleaner_and_vectors()
    corpus_rows = checkpoint(inputs.corpus(cleaner).drop("clean_text"))
    dataset = corpus_jobs.vector_dataset(
        corpus_rows, corpus.label_index(corpus_rows), vectors
    )
    return corpus_jobs.export_vectors(dataset, new_scratch_path(spark, "vector-export"))


EXPORT_VECTORS_CSV_SQL = f"""
SELECT label, dimension, count(*) AS n_rows, min(component) AS min_value,
       max(component) AS max_value, avg(abs(component)) AS mean_abs
FROM (
    SELECT label, unnest(features) AS component,
           (generate_subscripts(features, 1) - 1)::INT AS dimension
    FROM ({BUILD_VECTOR_DATASET_SQL})
)
GROUP BY label, dimension"""
