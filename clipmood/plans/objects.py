"""Analyse the videos' object words: frequency, co-occurrence, nearest neighbours and topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
)

from clipmood.functions.arrays import is_nonzero, l2_normalize
from clipmood.functions.labels import SENTIMENTS, sentiment_counts
from clipmood.operators.clustering import ClusteringResult, k_means
from clipmood.operators.embedding import WordVectors
from clipmood.operators.lookup import filter_words_by_vocabulary, with_word_counts
from clipmood.operators.neighbours import exactly_nearest
from clipmood.operators.ranking import top_n_per_group
from clipmood.operators.running import cumulative_counts, exact_quantile
from clipmood.sources.scratch import checkpoint

_LEADING_WORDS_PER_STRIPE = 64


def explode_object_words(videos: DataFrame) -> DataFrame:
    return videos.withColumn("word", explode_outer("object_words")).dropna(
        subset=["word"]
    )


def count_rows_by_word(videos: DataFrame) -> DataFrame:
    """Count the rows that contain each word."""
    return explode_object_words(videos).groupBy("word").agg(count("*").alias("n_rows"))


def aggregate_sentiment_by_word(scored: DataFrame) -> DataFrame:
    """Compute each word's sentiment counts, exact median plays and negative lift over all rows."""
    videos = checkpoint(scored.select("object_words", "sentiment", "play_count"))
    negative_share = videos.agg(
        avg((col("sentiment") == "negative").cast("int"))
    ).scalar()
    play_distribution = cumulative_counts(
        explode_object_words(videos), ["word"], "play_count", *sentiment_counts()
    )
    word_stats = play_distribution.groupBy("word").agg(
        F.sum("n").alias("n_rows"),
        *[F.sum(f"n_{name}").alias(f"n_{name}") for name in SENTIMENTS],
        exact_quantile(0.5).alias("median_plays"),
    )
    lift = try_divide(col("n_negative") / col("n_rows"), negative_share)
    return word_stats.withColumn("negative_lift", lift)


def count_word_cooccurrences(videos: DataFrame, min_support: int = 3) -> DataFrame:
    """Return the word pairs that co-occur in at least ``min_support`` rows, with their lift.

    Words below the minimum support are pruned first. Each row's sorted words are then split into
    stripes: a block of leading words plus all subsequent words. Identical stripes are aggregated
    into one weighted stripe, the stripes of a long text are spread across tasks, and each task
    pre-aggregates its co-occurrence counts before the shuffle.
    """
    word_lists = checkpoint(videos.select("object_words"))
    frequent_words = checkpoint(
        count_rows_by_word(word_lists).filter(col("n_rows") >= min_support)
    )
    pruned = filter_words_by_vocabulary(
        word_lists.toDF("words"), "words", frequent_words
    )
    stripe_starts = sequence(lit(1), size("words") - 1, lit(_LEADING_WORDS_PER_STRIPE))
    stripes = (
        pruned.filter(size("words") > 1)
        .withColumn("start", explode(stripe_starts))
        .groupBy(F.slice("words", "start", size("words")).alias("stripe"))
        .agg(count("*").alias("n"))
    )
    leading_word = posexplode(F.slice("stripe", 1, _LEADING_WORDS_PER_STRIPE)).alias(
        "at", "word_a"
    )
    following_word = explode(F.slice("stripe", col("at") + 2, size("stripe"))).alias(
        "word_b"
    )
    pairs = (
        stripes.select("stripe", "n", leading_word)
        .select("word_a", following_word, "n")
        .groupBy("word_a", "word_b")
        .agg(F.sum("n").alias("n_rows"))
        .filter(col("n_rows") >= min_support)
    )
    pairs = with_word_counts(pairs, frequent_words, n_a="word_a", n_b="word_b")
    lift = col("n_rows") / col("n_a") * word_lists.agg(count("*")).scalar() / col("n_b")
    return pairs.select("word_a", "word_b", "n_rows", lift.alias("lift"))


def find_nearest_words(
    videos: DataFrame, word_vectors: DataFrame, n_neighbours: int = 10
) -> DataFrame:
    """Find each object word's exact nearest neighbours by cosine similarity.

    Zero vectors and self-matches are excluded.
    """
    candidates = word_vectors.filter(is_nonzero("embedding"))
    unit_vector = l2_normalize("embedding").alias("vector")
    queries = candidates.join(count_rows_by_word(videos), "word", "semi")
    matches = exactly_nearest(
        queries.select(col("word").alias("query"), unit_vector),
        candidates.select(col("word").alias("candidate"), unit_vector),
        n_neighbours + 1,
    )
    non_self_matches = matches.filter(col("query") != col("candidate"))
    neighbours = top_n_per_group(non_self_matches, ["query"], ["place"], n_neighbours)
    return neighbours.select(
        col("query").alias("word"),
        "place",
        col("candidate").alias("neighbour"),
        "similarity",
    )


def cluster_topics(
    videos: DataFrame, vectors: WordVectors, n_clusters: int = 20
) -> ClusteringResult:
    """Run k-means on the normalized ``object_clean`` embeddings, excluding zero vectors."""
    embedded = vectors.embed_directions(videos, point="object_clean").drop(
        "object_clean"
    )
    return k_means(embedded.filter(is_nonzero("point")), "point", n_clusters)


def build_topic_profiles(assignments: DataFrame, n_words: int = 10) -> DataFrame:
    """Return each cluster's sentiment counts and its ``n_words`` most frequent object words."""
    videos = checkpoint(assignments.select("cluster_id", "sentiment", "object_words"))
    word_counts = explode_object_words(videos).groupBy("cluster_id", "word").count()
    top_words = top_n_per_group(
        word_counts, ["cluster_id"], [desc("count"), "word"], n_words
    )
    words_by_rank = sort_array(collect_list(struct("place", "word")))["word"]
    topic_labels = top_words.groupBy("cluster_id").agg(words_by_rank.alias("top_words"))
    cluster_stats = videos.groupBy("cluster_id").agg(
        count("*").alias("n_rows"), *sentiment_counts()
    )
    return cluster_stats.join(topic_labels, "cluster_id", "left")
