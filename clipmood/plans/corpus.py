"""Build the labelled corpus (union, deduplicate, clean) and compute its summary statistics."""

import functools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    median,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from clipmood.functions.labels import (
    CATEGORIES,
    CLASSES,
    class_to_category,
    stars_to_category,
    is_rated,
    is_training,
    category_to_sentiment,
)
from clipmood.functions.text import digest, token_count
from clipmood.operators.cleaning import MIN_TOKENS, TextCleaner
from clipmood.operators.reshape import explode_rows
from clipmood.sources.scratch import store

SOURCES = ("short_posts", "forum_comments", "reviews")
PAIR_COLUMNS = ("clean_text", "category")

_DUPLICATE_BATCH_SIZE = 2**16


def union_sources(
    posts: DataFrame, comments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Union the three sources as ``clean_text`` (still raw), ``category`` and ``source``."""
    sources = zip(SOURCES, (posts, comments, reviews), strict=True)
    tagged_dfs = (
        to_text_label_pairs(name, df).withColumn("source", lit(name))
        for name, df in sources
    )
    return functools.reduce(DataFrame.unionByName, tagged_dfs)


def to_text_label_pairs(source: str, df: DataFrame) -> DataFrame:
    """One source's rows as ``clean_text, category``. Reviews get their category from the stars."""
    text_col, category = {
        "short_posts": ("clean_text", col("category")),
        "forum_comments": ("clean_comment", col("category")),
        "reviews": ("text", stars_to_category("stars")),
    }[source]
    return df.select(col(text_col).alias("clean_text"), category.alias("category"))


def filter_labelled(pairs: DataFrame) -> DataFrame:
    """Keep rows with non-null text and one of the three valid categories."""
    return pairs.filter(
        col("clean_text").isNotNull() & col("category").isin(*CATEGORIES)
    )


def clean_and_filter_texts(pairs: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Add ``clean`` and keep the rows that have enough tokens."""
    return cleaner.clean(pairs, clean="clean_text").filter(col("clean").isNotNull())


def build_corpus(pairs: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Each usable ``clean_text, category`` pair once, with ``clean``.

    Repeats go first: copies collapse within each task, and only distinct texts are cleaned.
    """
    return clean_and_filter_texts(
        filter_labelled(pairs).select(*PAIR_COLUMNS).distinct(), cleaner
    )


def corpus_with_sources(source_pairs: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Build the corpus with a ``sources`` array listing every source that contains the pair."""
    source_names = [when(bool_or(col("source") == name), name) for name in SOURCES]
    pairs = (
        filter_labelled(source_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(array_compact(array(*source_names)).alias("sources"))
    )
    return clean_and_filter_texts(pairs, cleaner)


def clean_reviews(reviews: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Add ``category``, ``rated``, ``n_tokens`` and ``clean`` (null if too short) to each row."""
    cleaned = cleaner.clean(reviews, min_tokens=0, clean="text")
    with_token_counts = cleaned.withColumn("n_tokens", token_count("clean"))
    return with_token_counts.withColumns(
        {
            "category": stars_to_category("stars"),
            "rated": is_rated("stars"),
            "clean": when(col("n_tokens") >= MIN_TOKENS, col("clean")),
        }
    )


def label_index(corpus: DataFrame) -> DataFrame:
    """Index the categories from 0 by descending frequency, breaking ties by ascending category."""
    counts = corpus.groupBy("category").agg(count("*").alias("n_rows"))
    frequency_window = Window.partitionBy(lit(0)).orderBy(desc("n_rows"), "category")
    return counts.select(
        "category",
        (row_number().over(frequency_window) - 1).alias("label"),
        category_to_sentiment("category").alias("class_name"),
        "n_rows",
    )


def with_train_test_split(corpus: DataFrame) -> DataFrame:
    """Add a ``side`` column that assigns each row to the 'train' or 'test' split."""
    return corpus.withColumn("side", when(is_training(), "train").otherwise("test"))


def with_row_key(corpus: DataFrame) -> DataFrame:
    """Return ``clean``, ``category`` and a ``row_key`` that spreads duplicate texts across shards.

    Keys are derived from the text and do not depend on labels or partitioning. If there is no raw
    text column to distinguish duplicates, their keys are salted with a sequential index.
    """
    if "clean_text" in corpus.columns:
        return corpus.select(
            "clean", "category", xxhash64("clean_text").alias("row_key")
        )
    category = col("category")
    duplicate_index = col("row_key")
    end_offsets = [count_if(category.isin(*CATEGORIES[: i + 1])) for i in CLASSES]
    text_counts = corpus.groupBy("clean").agg(
        array(*end_offsets).alias("ends"), count("*").alias("n")
    )
    batch_starts = sequence(lit(0), col("n") - 1, lit(_DUPLICATE_BATCH_SIZE))
    batch_end = least(col("first") + _DUPLICATE_BATCH_SIZE, "n") - 1
    return (
        text_counts.withColumn("first", explode(batch_starts))
        .repartition("clean", "first")
        .withColumn("row_key", explode(sequence("first", batch_end)))
        .withColumn(
            "category",
            class_to_category(
                size(F.filter("ends", lambda end: end <= duplicate_index))
            ),
        )
        .select(
            "clean", "category", xxhash64("clean", duplicate_index).alias("row_key")
        )
    )


def materialize_split(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test splits, materialized to avoid recomputing them on each read."""
    split_df = store(with_train_test_split(corpus), partition_by="side")
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side")


def census(source_pairs: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Return one row per distinct pair, for reports that need corpus counts but not the text.

    The result has ``category``, ``n_tokens``, ``is_labelled``, ``is_kept`` and an occurrence count
    named after each source. Tokens are counted map-side, so hashes are shuffled instead of texts.
    """
    labelled_text = when(col("category").isin(*CATEGORIES), col("clean_text"))
    cleaned = cleaner.clean(
        source_pairs.withColumn("text", labelled_text), clean="text"
    )
    pair_counts = cleaned.groupBy(
        digest("text").alias("digest"),
        "category",
        token_count("clean").alias("n_tokens"),
    ).agg(*[count_if(col("source") == name).alias(name) for name in SOURCES])
    flags = {
        "is_labelled": isnotnull("digest"),
        "is_kept": col("n_tokens") >= MIN_TOKENS,
    }
    return pair_counts.withColumns(flags).drop("digest")


def compute_funnel(pair_counts: DataFrame) -> DataFrame:
    """Count the rows left after each stage, per source and for 'all', from ``census`` output."""
    is_labelled = col("is_labelled")
    is_kept = col("is_kept")

    def build_stage_counts(source: str) -> dict:
        occurrences = sum(map(col, SOURCES)) if source == "all" else col(source)
        return {
            "source": source,
            "n_raw": coalesce(F.sum(occurrences), lit(0)),
            "n_labelled": coalesce(F.sum(when(is_labelled, occurrences)), lit(0)),
            "n_distinct": count_if(is_labelled & (occurrences > 0)),
            "n_kept": count_if(is_kept & (occurrences > 0)),
        }

    return pair_counts.agg(explode_rows(map(build_stage_counts, (*SOURCES, "all"))))


def compute_class_balance(pair_counts: DataFrame) -> DataFrame:
    """Compute class shares and text length statistics per source from ``census`` output."""
    source_counts = pair_counts.filter("is_kept").unpivot(
        ["category", "n_tokens"], SOURCES, "source", "copies"
    )
    # The exact median stores one count per distinct length, regardless of the number of texts.
    class_stats = (
        source_counts.filter(col("copies") > 0)
        .groupBy("source", "category")
        .agg(
            count("*").alias("n_rows"),
            avg("n_tokens").alias("mean_tokens"),
            median("n_tokens").alias("median_tokens"),
            F.max("n_tokens").alias("max_tokens"),
        )
    )
    share = (col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))).alias(
        "share"
    )
    return class_stats.select(
        "source",
        "category",
        "n_rows",
        share,
        "mean_tokens",
        "median_tokens",
        "max_tokens",
    )
