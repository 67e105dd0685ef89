"""Clean and score machine-generated video descriptions and aggregate their sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    unix_date,
    when,
    zip_with,
)

from clipmood.functions import metrics
from clipmood.functions.labels import (
    CLASSES,
    SENTIMENTS,
    sentiment_counts,
    class_to_sentiment,
)
from clipmood.functions.scores import (
    confidence,
    net_score,
    per_class_columns,
    predicted_class,
    predicted_sentiment,
)
from clipmood.functions.text import extract_hashtags, remove_phrase, tokens
from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.ranking import first_per_group, top_n_per_group
from clipmood.operators.reshape import explode_rows
from clipmood.operators.scoring import Scorer, find_network
from clipmood.sources.schemas import COUNTERS

# Boilerplate phrases at the start of the video-to-text model's two outputs.
SUMMARY_BOILERPLATE = "In the video,"
OBJECT_BOILERPLATE = "The video"

# Domain stop words: the model uses them for nearly every video, regardless of its content.
FILLER_WORDS = (
    "video appear show hold possibly engage wear scene black suggest likely casual content close "
    "talk setting provide person"
).split()

REQUIRED_SCORING_COLUMNS = (*COUNTERS, "clean", "object_clean")


def clean_descriptions(descriptions: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Strip boilerplate from both texts and add ``clean`` and ``object_clean``, keeping all rows."""
    stripped = descriptions.withColumns(
        {
            "summary": remove_phrase("summary", SUMMARY_BOILERPLATE),
            "object_text": remove_phrase("object_text", OBJECT_BOILERPLATE),
        }
    )
    return cleaner.clean(stripped, clean="summary", object_clean="object_text")


def clean_videos(descriptions: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Keep rows with two valid texts and all four counters; add sorted, unique ``object_words``."""
    # Unlike ``dropna``, these predicates are pushed down to the scan.
    with_counters = descriptions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in COUNTERS)
    )
    valid = clean_descriptions(with_counters, cleaner).dropna(
        subset=["clean", "object_clean"]
    )
    object_words = sort_array(array_except(tokens("object_clean"), lit(FILLER_WORDS)))
    return valid.withColumn("object_words", object_words)


def count_rejection_reasons(descriptions: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Count the rows excluded from scoring for each rejection reason.

    ``n_only`` counts the rows rejected for that reason alone, which fixing it would recover.
    """
    reasons = {
        f"no_{name}": isnull(name) for name in (*COUNTERS, "summary", "object_text")
    }
    reasons["short_summary"] = isnotnull("summary") & isnull("clean")
    reasons["short_object_text"] = isnotnull("object_text") & isnull("object_clean")
    n_reasons = sum(col(name).cast("int") for name in reasons)
    flagged = clean_descriptions(descriptions, cleaner).withColumns(reasons)
    return flagged.withColumn("is_single", n_reasons == 1).agg(
        explode_rows(
            {
                "reason": name,
                "n_rows": count_if(name),
                "n_only": count_if(col(name) & col("is_single")),
                "share": try_divide(count_if(name), F.count("*")),
            }
            for name in reasons
        )
    )


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``sentiment`` from ``probabilities``."""
    predicted = scored.withColumn("prediction", predicted_class())
    return predicted.withColumn("sentiment", class_to_sentiment("prediction"))


def score_videos(
    descriptions: DataFrame,
    cleaner: TextCleaner,
    scorer: Scorer,
    model_name: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Apply ``clean_videos`` and add ``probabilities``, ``prediction`` and ``sentiment``."""
    return with_prediction(
        scorer.score(clean_videos(descriptions, cleaner), model_name)
    )


def score_every_row(
    descriptions: DataFrame,
    cleaner: TextCleaner,
    scorer: Scorer,
    model_name: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Add probabilities and ``sentiment`` to the original rows, with nulls for invalid rows."""
    cleaned = clean_descriptions(
        descriptions.withColumn("_given", struct("*")), cleaner
    )
    is_valid = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_SCORING_COLUMNS)
    )
    masked = cleaned.withColumn("clean", when(is_valid, col("clean")))
    scored = scorer.score(masked, model_name)
    return scored.select(
        "_given.*", *per_class_columns(), predicted_sentiment().alias("sentiment")
    )


def current_rows(scored: DataFrame) -> DataFrame:
    """Return the latest scrape for each video.

    Null timestamps are treated as oldest, and ties are broken by the highest ``result_id``.
    """
    newest_first = [desc_nulls_last("scraped_at"), desc("result_id")]
    return first_per_group(scored, ["video_id"], newest_first)


def compute_sentiment_shares(predictions: DataFrame) -> DataFrame:
    """Compute the row count and share per ``prediction``, ignoring invalid class indices."""
    valid = predictions.filter(col("prediction").isin(*CLASSES))
    counts = valid.groupBy("prediction").agg(F.count("*").alias("n_rows"))
    return counts.select(
        class_to_sentiment("prediction").alias("sentiment"),
        "prediction",
        "n_rows",
        (col("n_rows") / F.sum("n_rows").over(Window.partitionBy(lit(0)))).alias(
            "share"
        ),
    ).orderBy(desc("n_rows"), "prediction")


def get_most_played(
    latest_videos: DataFrame, descriptions: DataFrame, count: int = 20
) -> DataFrame:
    """Return the most played videos per sentiment, joining URL and summary only for those rows."""
    top_videos = top_n_per_group(
        latest_videos, ["sentiment"], [desc("play_count"), "video_id"], count
    )
    ranks = broadcast(top_videos.select("result_id", "sentiment", "place"))
    return descriptions.join(ranks, "result_id").select(
        "sentiment", "place", "video_id", "web_video_url", "play_count", "summary"
    )


def aggregate_by_hashtag(latest_videos: DataFrame) -> DataFrame:
    """Compute sentiment counts, distinct authors and total plays per caption hashtag."""
    tagged = latest_videos.withColumn("tag", explode(extract_hashtags("caption")))
    return tagged.groupBy("tag").agg(
        F.count("*").alias("n_videos"),
        *sentiment_counts(),
        count_distinct("author_id").alias("n_authors"),
        F.sum("play_count").alias("total_plays"),
    )


def aggregate_by_author(latest_videos: DataFrame) -> DataFrame:
    """Compute modal sentiment, mean net score, plays and engagement rate per non-null author."""
    interactions = (
        col("comment_count").cast("double") + col("digg_count") + col("share_count")
    )
    return (
        latest_videos.filter(col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(
            F.count("*").alias("n_videos"),
            class_to_sentiment(predicted_class(array(*sentiment_counts()))).alias(
                "main_sentiment"
            ),
            avg(net_score()).alias("mean_net"),
            F.sum("play_count").alias("total_plays"),
            try_divide(F.sum(interactions), F.sum("play_count")).alias("response_rate"),
        )
    )


def aggregate_by_week(latest_videos: DataFrame) -> DataFrame:
    """Compute sentiment shares for each upload week and the preceding calendar week."""
    weekly_counts = (
        latest_videos.filter(col("created_at").isNotNull())
        .groupBy(trunc(col("created_at").cast("date"), "week").alias("week_start"))
        .agg(F.count("*").alias("n_week"), *sentiment_counts())
    )
    shares = weekly_counts.select(
        "week_start",
        explode_rows(
            {
                "sentiment": name,
                "n_videos": col(f"n_{name}"),
                "share": col(f"n_{name}") / col("n_week"),
            }
            for name in SENTIMENTS
        ),
    )
    window = Window.partitionBy("sentiment").orderBy(unix_date("week_start"))
    return shares.withColumn(
        "previous_share", F.max("share").over(window.rangeBetween(-7, -7))
    )


def compute_ensemble_scores(cleaned: DataFrame, scorer: Scorer) -> DataFrame:
    """Average class probabilities across the scorer's networks and measure their agreement."""
    zeros = lit([0.0] * len(CLASSES))
    sums = aggregate(
        "scores", zeros, lambda acc, probs: zip_with(acc, probs, lambda x, y: x + y)
    )
    means = transform(sums, lambda total: total / len(scorer.networks))
    votes = transform("scores", lambda scores: predicted_class(scores))
    ensemble = scorer.score_side_by_side(cleaned).withColumns(
        {"probabilities": means, "answers": votes}
    )
    return with_prediction(ensemble).select(
        "result_id",
        *per_class_columns(),
        "sentiment",
        size(F.filter("answers", lambda vote: vote == col("prediction"))).alias(
            "n_agree"
        ),
        (array_min("answers") == array_max("answers")).alias("unanimous"),
    )


def find_influential_words(
    scored: DataFrame, scorer: Scorer, model_name: str = DEFAULT_NETWORK, count: int = 3
) -> DataFrame:
    """Find the summary words whose removal most lowers each row's predicted class probability.

    ``p_without`` is that probability with the word removed, and ``sentiment_without`` is the
    resulting prediction. Ties at nine decimal places are broken by word.
    """
    network = find_network(scorer.networks, model_name)
    ablations = scorer.vectors.leave_each_word_out(
        scored, network.probabilities, trials="clean"
    )

    def compute_effect(ablation: Column) -> Column:
        p_without = get(ablation.result, "prediction")
        return struct(
            rint(p_without * 1e9).alias("billionths"),
            ablation.word.alias("word"),
            p_without.alias("p_without"),
            predicted_sentiment(ablation.result).alias("sentiment_without"),
        )

    top_effects = F.slice(sort_array(transform("trials", compute_effect)), 1, count)
    return ablations.select("*", posexplode(top_effects).alias("at", "effect")).select(
        "result_id",
        (col("at") + 1).alias("place"),
        "effect.word",
        "sentiment",
        confidence().alias("confidence"),
        "effect.p_without",
        "effect.sentiment_without",
    )


def compare_summary_and_object_sentiment(
    cleaned: DataFrame, scorer: Scorer
) -> DataFrame:
    """Cross-tabulate summary sentiment against object text sentiment."""
    scored = scorer.score(cleaned, of_summary="clean", of_object="object_clean")
    classes = scored.select(predicted_class("of_summary"), predicted_class("of_object"))
    return _cross_tabulate(classes, "summary_sentiment", "object_sentiment", "n_rows")


def count_rescrape_changes(scored: DataFrame) -> DataFrame:
    """Count videos scored more than once, by the sentiment of their first and latest scrape."""
    scrape = struct("scraped_at", "result_id", "prediction")
    videos = scored.groupBy("video_id").agg(
        F.min(scrape).alias("first"),
        F.max(scrape).alias("latest"),
        F.count("*").alias("n_scrapes"),
    )
    classes = videos.filter(col("n_scrapes") > 1).select(
        "first.prediction", "latest.prediction"
    )
    return _cross_tabulate(classes, "first_sentiment", "latest_sentiment", "n_videos")


def _cross_tabulate(
    classes: DataFrame, row_name: str, column_name: str, count_name: str
) -> DataFrame:
    """Cross-tabulate two class index columns into nine rows with the given column names."""
    matrix = classes.toDF("down", "across").agg(
        metrics.confusion_counts("down", "across")
    )
    return matrix.select(
        explode_rows(
            {
                row_name: SENTIMENTS[a],
                column_name: SENTIMENTS[b],
                count_name: metrics.n_in([(a, b)]),
            }
            for a, b in metrics.CELLS
        )
    )
