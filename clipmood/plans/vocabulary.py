"""Word statistics for the corpus and the video texts.

All counts use map-side partial aggregation, so a frequent word shuffles only one row per task.
The vocabulary grows with the data and is never broadcast or sorted in a single partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    log,
    posexplode,
    size,
    try_divide,
    when,
    xxhash64,
)

from clipmood.functions.labels import CATEGORIES, SENTIMENTS
from clipmood.functions.text import distinct_tokens, token_count, tokens
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.ranking import top_n_per_group
from clipmood.operators.reshape import explode_rows
from clipmood.operators.running import with_running_totals
from clipmood.plans.corpus import SOURCES
from clipmood.sources.scratch import checkpoint

# 2**14 registers give a standard error of 0.8% in 8 KB.
_SKETCH_REGISTER_BITS = 14


def rank_vocabulary(corpus: DataFrame) -> DataFrame:
    """Rank words by occurrence count, with document frequency and cumulative coverage."""
    tokenized = corpus.select(tokens("clean").alias("tokens"))
    # Emit two arrays per text: all tokens for occurrences, distinct tokens for document frequency.
    token_arrays = array("tokens", array_distinct("tokens"))
    counts = (
        tokenized.select(posexplode(token_arrays).alias("is_distinct", "tokens"))
        .select("is_distinct", explode("tokens").alias("word"))
        .groupBy("word")
        .agg(
            F.sum(1 - col("is_distinct")).alias("n_occurrences"),
            F.sum("is_distinct").alias("n_rows"),
            lit(1).alias("n_words"),
        )
    )
    order = [desc("n_occurrences"), "word"]
    return with_running_totals(counts, [], order, ["n_words", "n_occurrences"]).select(
        "word",
        "n_occurrences",
        "n_rows",
        col("running_n_words").alias("place"),
        (col("running_n_occurrences") / col("total_n_occurrences")).alias("coverage"),
    )


def find_distinctive_words(
    corpus: DataFrame, count: int = 50, min_rows: int = 5
) -> DataFrame:
    """Return each category's top words by smoothed one-vs-rest document frequency ratio."""
    # Append an empty-string sentinel to every text so that its counts give the class sizes.
    words = corpus.select(
        "category", explode(array_append(distinct_tokens("clean"), "")).alias("word")
    )
    classes = list(zip(CATEGORIES, SENTIMENTS, strict=True))
    counts = words.groupBy("word").agg(
        F.count("*").alias("n"),
        *[
            count_if(col("category") == category).alias(name)
            for category, name in classes
        ],
    )
    category_counts = checkpoint(counts.filter(col("n") >= min_rows)).select(
        "word",
        explode_rows(
            {
                "category": category,
                "n_inside": col(name),
                "n_outside": col("n") - col(name),
            }
            for category, name in classes
        ),
    )
    n_inside = col("n_inside")
    n_outside = col("n_outside")
    class_odds = category_counts.filter(col("word") == "").select(
        "category", ((n_inside + 2) / (n_outside + 2)).alias("class_odds")
    )
    odds = (n_inside + 1) / (n_outside + 1)
    eligible = category_counts.filter((col("word") != "") & (n_inside >= min_rows))
    top_words = top_n_per_group(eligible, ["category"], [odds.desc(), "word"], count)
    log_ratio = log(odds / col("class_odds")).alias("log_ratio")
    return top_words.join(broadcast(class_odds), "category").select(
        "category", "place", "word", "n_inside", "n_outside", log_ratio
    )


def compute_vector_coverage(
    corpus: DataFrame, videos: DataFrame, vectors: WordVectors
) -> DataFrame:
    """Compute out-of-vocabulary statistics for the corpus, video summaries and object texts."""
    video_texts = {"video_summary": col("clean"), "video_object": col("object_clean")}
    texts = corpus.select(lit("corpus").alias("text_set"), "clean").union(
        videos.select(
            explode_rows(
                {"name": name, "text": text} for name, text in video_texts.items()
            )
        )
    )
    annotated = vectors.with_unknown_tokens(texts, "clean").withColumn(
        "length", token_count("clean")
    )
    # Group text-level metrics under a null sentinel word so one aggregation covers texts and words.
    word_stats = (
        annotated.withColumn("is_blind", size("unknown_tokens") == col("length"))
        .withColumn("word", explode(array_append("unknown_tokens", None)))
        .groupBy("text_set", "word")
        .agg(
            F.count("*").alias("n"),
            F.sum("length").alias("length"),
            count_if("is_blind").alias("n_blind"),
        )
    )

    def build_metrics(name: str) -> dict:
        is_text_row = (col("text_set") == name) & col("word").isNull()
        is_word_row = (col("text_set") == name) & col("word").isNotNull()

        def sum_if(condition, column):
            return coalesce(F.sum(when(condition, col(column))), lit(0))

        return {
            "text_set": name,
            "n_texts": sum_if(is_text_row, "n"),
            "n_tokens": sum_if(is_text_row, "length"),
            "n_unknown_tokens": sum_if(is_word_row, "n"),
            "n_unknown_words": count_if(is_word_row),
            "n_blind_texts": sum_if(is_text_row, "n_blind"),
        }

    coverage = word_stats.agg(
        explode_rows(map(build_metrics, ("corpus", *video_texts)))
    )
    return coverage.withColumn(
        "unknown_share", try_divide("n_unknown_tokens", "n_tokens")
    )


def compute_vocabulary_shift(videos: DataFrame, corpus: DataFrame) -> DataFrame:
    """Compute the video-to-corpus relative frequency ratio for each word in the video texts."""
    texts = videos.select("clean", lit(True).alias("is_video")).union(
        corpus.select("clean", lit(False))
    )
    counts = checkpoint(
        texts.select("is_video", explode(tokens("clean")).alias("word"))
        .groupBy("word")
        .agg(
            count_if("is_video").alias("n_video"),
            count_if(~col("is_video")).alias("n_corpus"),
        )
    )
    size_ratio = counts.agg(try_divide(F.sum("n_corpus"), F.sum("n_video"))).scalar()
    rate_ratio = try_divide("n_video", "n_corpus") * size_ratio
    return counts.filter(col("n_video") > 0).withColumn("rate_ratio", rate_ratio)


def estimate_vocabulary_size(
    source_texts: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Compute exact token counts and HyperLogLog distinct estimates, per source and for 'all'."""
    cleaned = cleaner.clean(source_texts, min_tokens=1, clean="clean_text")
    sketches = (
        cleaned.select("source", explode(tokens("clean")).alias("word"))
        .groupBy("source")
        .agg(
            F.count("*").alias("n_tokens"),
            hll_sketch_agg(xxhash64("word"), _SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )

    def build_metrics(name: str) -> dict:
        in_source = (
            col("source").isin(*SOURCES) if name == "all" else col("source") == name
        )
        return {
            "source": name,
            "n_tokens": coalesce(F.sum(when(in_source, col("n_tokens"))), lit(0)),
            "n_words": hll_sketch_estimate(
                hll_union_agg(when(in_source, col("sketch")))
            ),
        }

    return sketches.agg(explode_rows(map(build_metrics, (*SOURCES, "all"))))


def find_frequent_words(corpus: DataFrame, share: float = 0.002) -> DataFrame:
    """Find each category's most frequent words using a fixed-size frequent-items sketch.

    Words accounting for at least ``share`` of the category's tokens are always returned, and words
    below half that threshold never are.
    """
    # The sketch's error is below 3.5 * n_tokens / max_tracked, well within a quarter of the share.
    top_k = round(2 / share)
    max_tracked = round(20 / share)
    sketches = (
        corpus.select("category", explode(tokens("clean")).alias("word"))
        .groupBy("category")
        .agg(
            F.count("*").alias("n_tokens"),
            expr(f"approx_top_k(word, {top_k}, {max_tracked})").alias("top"),
        )
    )
    estimates = sketches.select(
        "category", inline("top").alias("word", "estimate"), "n_tokens"
    )
    return estimates.filter(col("estimate") >= 0.75 * share * col("n_tokens"))
