"""Evaluate machine-generated video summaries against human-written ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    concat,
    every,
    expr,
    grouping,
    least,
    lit,
    lower,
    md5,
    regexp_extract,
    sort_array,
    struct,
    trim,
    try_divide,
)

from clipmood.functions.arrays import dot, is_nonzero, vector_sum
from clipmood.functions.labels import SENTIMENTS
from clipmood.functions.metrics import CELLS
from clipmood.functions.scores import predicted_class
from clipmood.functions.text import distinct_tokens, remove_phrase
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.operators.joins import hint_shuffle_join, salted_join
from clipmood.operators.neighbours import nearest
from clipmood.operators.ranking import top_n_per_group
from clipmood.operators.reshape import explode_rows
from clipmood.operators.running import describe
from clipmood.operators.scoring import Scorer
from clipmood.plans.videos import SUMMARY_BOILERPLATE
from clipmood.sources.scratch import checkpoint

# Boilerplate phrase at the start of human summaries.
HUMAN_BOILERPLATE = "The video shows"

URL_COLUMN = "web_video_url"
_TEXT_COLUMNS = ["human_clean", "machine_clean"]


def _strip_human_boilerplate() -> Column:
    return remove_phrase("summary_from_human", HUMAN_BOILERPLATE).alias("human_clean")


def _strip_machine_boilerplate() -> Column:
    return remove_phrase("summary", SUMMARY_BOILERPLATE).alias("machine_clean")


def clean_human_summaries(
    human_summaries: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Return ``summary_id``, the URL and ``human_clean`` for each human summary."""
    texts = human_summaries.select("summary_id", URL_COLUMN, _strip_human_boilerplate())
    return cleaner.clean(texts, human_clean="human_clean")


def clean_machine_summaries(descriptions: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Return ``result_id``, the URL and ``machine_clean`` for each video description."""
    texts = descriptions.select("result_id", URL_COLUMN, _strip_machine_boilerplate())
    return cleaner.clean(texts, machine_clean="machine_clean")


def union_summaries(human_summaries: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Union all summaries as ``is_human``, ``row_id``, URL and ``text``, removing boilerplate."""
    human = human_summaries.select(
        lit(True), "summary_id", URL_COLUMN, _strip_human_boilerplate()
    )
    machine = descriptions.select(
        lit(False), "result_id", URL_COLUMN, _strip_machine_boilerplate()
    )
    return human.union(machine).toDF("is_human", "row_id", URL_COLUMN, "text")


def join_summaries(
    human_summaries: DataFrame, descriptions: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Left join human summaries to machine summaries on URL.

    The join is null-safe. Texts are cleaned before the join to avoid repeating the work per pair.
    """
    sides = clean_human_summaries(human_summaries, cleaner), clean_machine_summaries(
        descriptions, cleaner
    )
    return salted_join(*sides, URL_COLUMN, "left").select(
        "summary_id", "result_id", *_TEXT_COLUMNS
    )


def find_unmatched_urls(
    human_summaries: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Find human summary URLs with no matching description and suggest a likely match.

    ``likely_url`` is the lexicographically first description URL that matches when case,
    surrounding spaces and any query string or fragment are ignored. It is null if there is none.
    """
    urls = human_summaries.select(URL_COLUMN, lit(True).alias("is_human")).union(
        descriptions.select(URL_COLUMN, lit(False))
    )
    normalized_url = lower(trim(regexp_extract(URL_COLUMN, "^[^?#]*", 0)))
    url_stats = checkpoint(
        urls.groupBy(URL_COLUMN)
        .agg(F.count("*").alias("n_summaries"), every("is_human").alias("is_unmatched"))
        .withColumn("page", normalized_url)
    )
    described_urls = url_stats.filter("NOT is_unmatched")
    suggestions = described_urls.groupBy("page").agg(
        F.min(URL_COLUMN).alias("likely_url")
    )
    unmatched = url_stats.filter("is_unmatched").join(suggestions, "page", "left")
    return unmatched.select(URL_COLUMN, "n_summaries", "likely_url")


def with_similarity(pairs: DataFrame, vectors: WordVectors) -> DataFrame:
    return vectors.with_similarity(pairs, *_TEXT_COLUMNS)


def compute_similarity_stats(similarities: DataFrame) -> DataFrame:
    """Return one row of exact descriptive statistics for ``similarity``."""
    statistics = describe(similarities, [], "similarity")
    return statistics.withColumnsRenamed({"n_rows": "n_pairs", "n_values": "n_scored"})


def compute_word_overlap(
    human_summaries: DataFrame, descriptions: DataFrame, cleaner: TextCleaner
) -> DataFrame:
    """Compute word-level recall and precision for summary pairs where both texts are valid."""

    def to_word_sets(texts: DataFrame, side: str) -> DataFrame:
        text_column = f"{side}_clean"
        return texts.withColumn(side, distinct_tokens(text_column)).drop(text_column)

    human = to_word_sets(clean_human_summaries(human_summaries, cleaner), "human")
    machine = to_word_sets(clean_machine_summaries(descriptions, cleaner), "machine")
    # Drop invalid texts after the join so that measuring join key skew only reads the URL column.
    pairs = salted_join(
        human.withColumn("human", sort_array("human")), machine, URL_COLUMN
    )
    pairs = pairs.dropna(subset=["human", "machine"])
    n_shared = (F.size("human") - F.size("missed_words")).cast("bigint")
    return pairs.withColumn("missed_words", array_except("human", "machine")).select(
        "summary_id",
        "result_id",
        n_shared.alias("n_shared"),
        (n_shared / F.size("human")).alias("word_recall"),
        (n_shared / F.size("machine")).alias("word_precision"),
        "missed_words",
    )


def compute_sentiment_agreement(
    human_summaries: DataFrame,
    descriptions: DataFrame,
    cleaner: TextCleaner,
    scorer: Scorer,
) -> DataFrame:
    """Compute the count and mean similarity of valid pairs by human and machine sentiment.

    Pairs are never materialized. The sum of pairwise cosine similarities between two groups equals
    the dot product of their summed unit vectors, so each side is pre-aggregated by URL and
    sentiment.
    """

    def aggregate_by_url_and_sentiment(texts: DataFrame, column: str) -> DataFrame:
        scored = scorer.embed_and_score(
            texts.dropna(subset=[column]), text=column, as_direction=True
        )
        by_sentiment = scored.withColumnRenamed("features", "direction").groupBy(
            URL_COLUMN, predicted_class().alias("prediction")
        )
        return by_sentiment.agg(*_count_and_sum_vectors(scorer.vectors))

    human = aggregate_by_url_and_sentiment(
        clean_human_summaries(human_summaries, cleaner), "human_clean"
    )
    machine = aggregate_by_url_and_sentiment(
        clean_machine_summaries(descriptions, cleaner), "machine_clean"
    )
    same_video = human[URL_COLUMN].eqNullSafe(machine[URL_COLUMN])
    joined = human.join(hint_shuffle_join(machine), same_video).select(
        human["prediction"].alias("human"),
        machine["prediction"].alias("machine"),
        (human["n"] * machine["n"]).alias("n"),
        dot(human["directions"], machine["directions"]).alias("cosines"),
    )

    def build_cell(human_class: int, machine_class: int) -> dict:
        filter_clause = (
            f"FILTER (WHERE human = {human_class} AND machine = {machine_class})"
        )
        return {
            "human_sentiment": SENTIMENTS[human_class],
            "machine_sentiment": SENTIMENTS[machine_class],
            "n_pairs": expr(f"coalesce(sum(n) {filter_clause}, 0)"),
            "mean_similarity": expr(
                f"sum(cosines) {filter_clause} / sum(n) {filter_clause}"
            ),
        }

    return joined.agg(explode_rows(build_cell(*class_pair) for class_pair in CELLS))


def _count_and_sum_vectors(vectors: WordVectors) -> list[Column]:
    return [
        F.count("*").alias("n"),
        vector_sum("direction", vectors.size).alias("directions"),
    ]


def compute_similarity_baseline(
    human_summaries: DataFrame,
    descriptions: DataFrame,
    cleaner: TextCleaner,
    vectors: WordVectors,
) -> DataFrame:
    """Compute each human summary's mean similarity to machine summaries of its own and other videos.

    The sum of cosine similarities to a group equals one dot product with the group's summed unit
    vectors, so per-URL sums and a grand total avoid a cross join.
    """
    candidates = clean_machine_summaries(descriptions, cleaner).dropna(
        subset=["machine_clean"]
    )
    vector_sums = checkpoint(
        vectors.embed_directions(candidates, direction="machine_clean")
        .rollup(URL_COLUMN)
        .agg(
            (grouping(URL_COLUMN) == 1).alias("is_overall"),
            *_count_and_sum_vectors(vectors),
        )
    )
    grand_total = vector_sums.filter("is_overall").select("n", "directions").collect()
    n_total, total_vector = grand_total[0] if grand_total else (0, [0.0] * vectors.size)

    url_sums = hint_shuffle_join(vector_sums.filter("NOT is_overall"))
    joined = salted_join(
        clean_human_summaries(human_summaries, cleaner), url_sums, URL_COLUMN, "left"
    )
    embedded = vectors.embed_directions(
        joined.dropna(subset=["human_clean"]), direction="human_clean"
    )
    totals = embedded.select(
        "summary_id",
        coalesce("n", lit(0)).alias("n_own"),
        coalesce(dot("direction", "directions"), lit(0.0)).alias("own_sum"),
        dot("direction", lit(total_vector)).alias("all_sum"),
    )
    n_other = n_total - col("n_own")
    return totals.select(
        "summary_id",
        "n_own",
        n_other.alias("n_other"),
        try_divide("own_sum", "n_own").alias("own_mean"),
        try_divide(col("all_sum") - col("own_sum"), n_other).alias("other_mean"),
    )


def retrieve_similar_summaries(
    human_summaries: DataFrame,
    descriptions: DataFrame,
    cleaner: TextCleaner,
    vectors: WordVectors,
    count: int = 5,
) -> DataFrame:
    """Return each human summary's nearest machine summaries, flagging same-video matches."""

    def embed_texts(
        texts: DataFrame, role: str, id_column: str, text_column: str
    ) -> DataFrame:
        embedded = vectors.embed_directions(texts, vector=text_column).filter(
            is_nonzero("vector")
        )
        return embedded.select(struct(id_column, URL_COLUMN).alias(role), "vector")

    # Duplicate texts have identical similarity, so at most ``count`` of each are needed.
    valid = clean_machine_summaries(descriptions, cleaner).dropna(
        subset=["machine_clean"]
    )
    candidates = top_n_per_group(valid, ["machine_clean"], ["result_id"], count)
    matches = nearest(
        embed_texts(
            clean_human_summaries(human_summaries, cleaner),
            "query",
            "summary_id",
            "human_clean",
        ),
        embed_texts(candidates, "candidate", "result_id", "machine_clean"),
        count,
    )
    same_video = col(f"query.{URL_COLUMN}").eqNullSafe(col(f"candidate.{URL_COLUMN}"))
    return matches.select(
        "query.summary_id",
        "place",
        "candidate.result_id",
        "similarity",
        same_video.alias("same_video"),
    )


def sample_for_human_review(
    latest_videos: DataFrame,
    human_summaries: DataFrame,
    cleaner: TextCleaner,
    size: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``size`` videos per sentiment from those without a valid human summary.

    Videos are selected in ascending order of the MD5 hash of ``seed:video_id``, so the sample is
    reproducible anywhere and increasing ``size`` only adds videos. ``weight`` is the sampling
    weight: the number of eligible videos that each sampled video represents.
    """
    reviewed_urls = (
        clean_human_summaries(human_summaries, cleaner)
        .dropna(subset=["human_clean"])
        .select(URL_COLUMN)
        .distinct()
    )
    videos_with_url = latest_videos.select("video_id", URL_COLUMN, "sentiment").dropna(
        subset=[URL_COLUMN]
    )
    candidates = checkpoint(videos_with_url.join(reviewed_urls, URL_COLUMN, "anti"))
    sample_hash = md5(concat(lit(f"{seed}:"), col("video_id").cast("string")))
    sampled = top_n_per_group(
        candidates, ["sentiment"], [sample_hash, "video_id"], size
    )
    weight = (F.count("*") / least(F.count("*"), lit(size))).alias("weight")
    sentiment_weights = broadcast(candidates.groupBy("sentiment").agg(weight))
    weighted = sampled.join(sentiment_weights, "sentiment")
    return weighted.select("video_id", URL_COLUMN, "sentiment", "place", "weight")
