"""Test reports against hand-computed rows, covering ties, nulls and window boundaries."""

import datetime as dt
import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.embedding import WordVectors
from clipmood.plans import (
    engagement,
    evaluation,
    reviews,
    summaries,
    videos,
    vocabulary,
)
from clipmood.plans.backlog import find_pending_files

COUNTERS_SCHEMA = (
    "play_count long, comment_count long, digg_count long, share_count long"
)
POSITIVE = [0.7, 0.2, 0.1]
NEGATIVE = [0.1, 0.8, 0.1]
NORMAL = [0.2, 0.3, 0.5]


def _assert_rows(df: DataFrame, *expected: tuple) -> None:
    actual = sorted(map(tuple, df.collect()), key=str)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=str)]


@pytest.fixture(scope="module")
def table(spark):
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema).coalesce(2)


@pytest.fixture(scope="module")
def plain_cleaner(table) -> TextCleaner:
    return TextCleaner(table("word string", ("the",)))


@pytest.fixture(scope="module")
def two_axes(table) -> WordVectors:
    rows = ("x", [1.0, 0.0]), ("y", [0.0, 1.0])
    return WordVectors(table("word string, embedding array<float>", *rows))


def test_hashtags_are_counted_once_per_video_ignoring_case(table):
    videos_df = table(
        "caption string, sentiment string, author_id long, play_count long",
        ("#Cat#dog #cat", "positive", 1, 10),
        ("my #CAT", "negative", 1, 5),
        ("#cat", "negative", None, 0),
        (None, "normal", 2, 99),
    )
    _assert_rows(
        videos.aggregate_by_hashtag(videos_df),
        ("cat", 3, 1, 2, 0, 1, 15),
        ("dog", 1, 1, 0, 0, 1, 10),
    )


def test_author_ties_resolve_to_first_class_and_rate_is_null_for_zero_plays(table):
    videos_df = table(
        f"author_id long, sentiment string, probabilities array<double>, {COUNTERS_SCHEMA}",
        (1, "normal", NORMAL, 30, 1, 2, 3),
        (1, "negative", NEGATIVE, 10, 0, 4, 0),
        (2, "positive", POSITIVE, 0, 1, 1, 1),
        (None, "positive", POSITIVE, 5, 1, 1, 1),
    )
    expected = (1, 2, "negative", -0.4, 40, 0.25), (2, 1, "positive", 0.5, 0, None)
    _assert_rows(videos.aggregate_by_author(videos_df), *expected)


def test_weeks_start_on_monday_and_previous_share_is_null_after_gap(table):
    videos_df = table(
        "created_at timestamp_ntz, sentiment string",
        (dt.datetime(2024, 1, 1), "positive"),
        (dt.datetime(2024, 1, 7, 23, 59, 59), "negative"),
        (dt.datetime(2024, 1, 8), "negative"),
        (dt.datetime(2024, 1, 22), "positive"),
        (None, "positive"),
    )
    positive_df = videos.aggregate_by_week(videos_df).filter("sentiment = 'positive'")
    _assert_rows(
        positive_df.withColumn("week_start", dayofmonth("week_start")),
        (1, "positive", 1, 0.5, None),
        (8, "positive", 0, 0.0, 0.5),
        (22, "positive", 1, 1.0, None),
    )


def test_rescrape_changes_compare_first_and_latest_scrapes(table):
    day = dt.datetime(2024, 1, 1)
    scored_df = table(
        "video_id long, result_id long, scraped_at timestamp_ntz, prediction int",
        *[(1, 9, None, 0), (1, 2, day, 2), (1, 3, day, 1)],
        *[(2, 4, day, 2), (2, 5, day, 2), (3, 6, day, 1)],
    )
    changes_df = videos.count_rescrape_changes(scored_df)
    assert changes_df.count() == 9
    expected = ("positive", "negative", 1), ("normal", "normal", 1)
    _assert_rows(changes_df.filter("n_videos > 0"), *expected)


def test_rejection_counts_distinguish_single_from_multiple_reasons(
    table, plain_cleaner
):
    described_df = table(
        f"summary string, object_text string, {COUNTERS_SCHEMA}",
        ("a b c", "a b c", 1, 1, 1, 1),
        ("a b c", "a b c", None, 1, 1, 1),
        (None, "a b c", None, 1, 1, 1),
        ("In the video, the a b", "a b c", 1, 1, 1, 1),
    )
    _assert_rows(
        videos.count_rejection_reasons(described_df, plain_cleaner).filter(
            "n_rows > 0"
        ),
        ("no_play_count", 2, 1, 0.5),
        ("no_summary", 1, 0, 0.25),
        ("short_summary", 1, 1, 0.25),
    )


def test_includes_businesses_without_scored_reviews(table):
    reviews_df = table(
        "business_id long, user_id long", (1, 7), (1, 7), (1, None), (2, 8)
    )
    scored_df = table(
        "business_id long, probabilities array<double>, sentiment string, category int",
        (1, POSITIVE, "positive", 1),
        (1, NEGATIVE, "negative", 0),
    )
    expected = (1, 3, 1, 2, 1, 0.4, 0.5), (2, 1, 1, 0, 0, None, None)
    _assert_rows(reviews.aggregate_by_business(reviews_df, scored_df), *expected)


def test_moving_average_includes_window_bounds_and_tied_timestamps(table):
    start = dt.datetime(2024, 3, 1)
    month = dt.timedelta(days=30)
    scored_df = table(
        "review_id long, business_id long, posted_at timestamp_ntz, probabilities array<double>",
        (1, 1, start, POSITIVE),
        *[(2, 1, start + month, NEGATIVE), (3, 1, start + month, NEGATIVE)],
        (4, 1, start + month + dt.timedelta(microseconds=1), NEGATIVE),
        *[(5, 1, None, POSITIVE), (6, 2, start, NORMAL)],
    )
    means_df = reviews.compute_moving_average(scored_df).select(
        "review_id", "n_window", "mean_p_positive"
    )
    _assert_rows(
        means_df, (1, 1, 0.7), (2, 3, 0.3), (3, 3, 0.3), (4, 3, 0.1), (6, 1, 0.2)
    )


def test_calibration_assigns_full_confidence_to_last_bin(table):
    scored_df = table(
        "model_name string, category int, probabilities array<double>",
        *[
            ("m", 1, [1.0, 0.0, 0.0]),
            ("m", 0, [0.9, 0.1, 0.0]),
            ("m", -1, [0.5, 0.5, 0.0]),
        ],
    )
    _assert_rows(
        evaluation.compute_calibration_bins(scored_df),
        ("m", 9, 2, 0.95, 0.5),
        ("m", 5, 1, 0.5, 0.0),
    )


def test_confident_errors_are_deduplicated_and_break_ties_by_text(table):
    scored_df = table(
        "clean string, category int, probabilities array<double>",
        *[(text, 1, NEGATIVE) for text in "cbb"],
        *[("a", 1, [0.4, 0.6, 0.0]), ("right", 1, POSITIVE), ("d", 0, POSITIVE)],
    )
    _assert_rows(
        evaluation.find_confident_errors(scored_df, count=2),
        ("positive", "negative", 1, "b", 0.8),
        ("positive", "negative", 2, "c", 0.8),
        ("normal", "positive", 1, "d", 0.7),
    )


def test_correlations_use_average_ranks_and_are_null_for_constant_column(table):
    scored_df = table(
        f"probabilities array<double>, {COUNTERS_SCHEMA}",
        ([0.0, 1.0, 0.0], 0, 5, 3, 7),
        ([0.5, 0.5, 0.0], 1, 5, 2, 7),
        ([1.0, 0.0, 0.0], 8, 8, 1, 7),
    )
    _assert_rows(
        engagement.correlate_with_score(scored_df),
        ("play_count", 3, 8 / math.sqrt(2 * 38), 1.0),
        ("comment_count", 3, math.sqrt(0.75), math.sqrt(0.75)),
        ("digg_count", 3, -1.0, -1.0),
        ("share_count", 3, None, None),
    )


def test_similarity_baseline_separates_matching_from_other_videos(
    table, plain_cleaner, two_axes
):
    human_summaries_df = table(
        "summary_id long, web_video_url string, summary_from_human string",
        *[
            (1, "a", "x x x"),
            (2, None, "y y y"),
            (3, "unknown", "x x x"),
            (4, "a", "x"),
        ],
    )
    described_df = table(
        "result_id long, web_video_url string, summary string",
        *[
            (1, "a", "x x x"),
            (2, "a", "q q q"),
            (3, None, "x x x y y y y"),
            (4, "a", None),
        ],
    )
    _assert_rows(
        summaries.compute_similarity_baseline(
            human_summaries_df, described_df, plain_cleaner, two_axes
        ),
        (1, 2, 1, 0.5, 0.6),
        (2, 1, 2, 0.8, 0.0),
        (3, 0, 3, None, 1.6 / 3),
    )


def test_unmatched_urls_suggest_first_candidate_match(table):
    human_summaries_df = table(
        "web_video_url string", *zip(["v/a", "V/A ", "V/A ", "v/a?x=1", "v/z", None])
    )
    described_df = table("web_video_url string", ("v/a",), ("v/a#top",))
    expected = (
        ("V/A ", 2, "v/a"),
        ("v/a?x=1", 1, "v/a"),
        ("v/z", 1, None),
        (None, 1, None),
    )
    _assert_rows(
        summaries.find_unmatched_urls(human_summaries_df, described_df), *expected
    )


def test_pending_files_are_new_or_lack_complete_description(table):
    listed_df = table("file_name string", *zip(["new", "new", "done", "gone", None]))
    described_df = table(
        "file_name string, summary string, object_text string",
        *[
            ("done", None, None),
            ("done", "", ""),
            ("half", "s", None),
            ("half", None, "o"),
        ],
    )
    files_df = table(
        "file_name string, content binary", ("new", b"1234"), ("half", None)
    )
    expected = (
        ("new", "new", 0, 4),
        ("gone", "new", 0, None),
        ("half", "retry", 2, None),
    )
    _assert_rows(find_pending_files(listed_df, described_df, files_df), *expected)


def test_distinctive_words_use_document_frequency_and_break_ties_by_word(table):
    corpus_df = table(
        "clean string, category int", ("b a a c", 1), ("a b c", 1), ("c d", -1)
    )
    _assert_rows(
        vocabulary.find_distinctive_words(corpus_df, count=2, min_rows=2),
        (1, 1, "a", 2, 0, math.log((3 / 4) / (1 / 3))),
        (1, 2, "b", 2, 0, math.log((3 / 4) / (1 / 3))),
    )


def test_vector_coverage_counts_out_of_vocabulary_tokens_words_and_texts(
    table, two_axes
):
    corpus_df = table("clean string", ("x q q",), ("q r s",))
    cleaned_df = table("clean string, object_clean string", ("x y x y", "r r r"))
    _assert_rows(
        vocabulary.compute_vector_coverage(corpus_df, cleaned_df, two_axes),
        ("corpus", 2, 6, 5, 3, 1, 5 / 6),
        ("video_summary", 1, 4, 0, 0, 0, 0.0),
        ("video_object", 1, 3, 3, 1, 1, 1.0),
    )
