"""Predefined corpus queries over a folder of tables, with DuckDB SQL equivalents where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from clipmood.llm.decontamination import find_leaks
from clipmood.llm.domains import fit_domain_model
from clipmood.llm.html_extraction import extract_main_text
from clipmood.llm.jaccard_join import link_similar
from clipmood.llm.licences import fit_licence_model
from clipmood.llm.mixing import Mixture, fit_mixture
from clipmood.llm.substring_dedup import remove_repeated_passages
from clipmood.llm.suffix_dedup import remove_repeated_bytes
from clipmood.llm.toxicity import fit_toxicity
from clipmood.sources.tables import repartition_if_needed

LOW_QUALITY = "low quality"

# Target token proportions: high-quality text by language, plus a small amount of low-quality text.
DOMAIN_TARGETS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.13, LOW_QUALITY: 0.03}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(
        read(spark, folder, "documents").select("doc_id", "text")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed per document for 50-word passages found in an earlier document."""
    normalized_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    checksum = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(documents(spark, folder))
    return deduplicated.select("doc_id", "n_words", "n_removed", checksum)


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER run) AS content
    FROM placed
    WINDOW run AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER run = 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.75 on five-word shingles."""
    linked = link_similar(documents(spark, folder))
    return linked.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed per document for 200-byte substrings that occur more than once."""
    deduplicated = remove_repeated_bytes(
        documents(spark, folder), whole_characters=False
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2(coalesce("text", lit(b"")), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(repartition_if_needed(read(spark, folder, "pages")))
    return pages.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document and leaked benchmark item, allowing 20% of words to differ."""
    matches = find_leaks(documents(spark, folder), read(spark, folder, "benchmark"))
    return matches.select("doc_id", inline("leaks"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's declared licence using only built-in DataFrame functions."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return fit_licence_model(spark).scan(docs).drop("text")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out for evaluation; false for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = documents(spark, folder)
    scored = fit_toxicity(docs, training_labels(spark, folder)).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def language_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> Mixture:
    """Fit sampling rates for ``DOMAIN_TARGETS``, using a domain model trained on ``folder``."""
    train_docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    quality = (
        read(spark, folder, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    labels = (
        train_docs.drop("text")
        .distinct()
        .join(quality, "doc_id")
        .withColumn("domain", domain)
    )
    return fit_mixture(docs, fit_domain_model(train_docs, labels), DOMAIN_TARGETS)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document sampling rates that meet ``DOMAIN_TARGETS`` at the same corpus size."""
    docs = documents(spark, folder)
    return language_mixture(spark, docs, folder).with_rates(docs).drop("text")
