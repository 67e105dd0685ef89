"""Test the physical plan properties that determine how the jobs scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from clipmood.plans import corpus, evaluation, reviews, summaries, videos


def _get_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _get_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order."""
    return re.findall(r"^\(\d+\) (\w+)", _get_plan(df), re.MULTILINE)


@pytest.fixture(scope="module")
def scored_videos(inputs, cleaner, scorer) -> DataFrame:
    return videos.score_videos(inputs.table("described_videos"), cleaner, scorer)


def test_scoring_avoids_shuffle_and_cleans_text_once(scored_videos):
    operators = _get_operators(scored_videos.filter("sentiment = 'negative'"))
    assert "Exchange" not in operators and "BatchEvalPython" not in operators
    assert operators.count("ArrowEvalPython") == 2


def test_texts_are_embedded_once_for_vectors_and_scores(inputs, cleaner, scorer):
    input_dfs = inputs.table("human_summaries"), inputs.table("described_videos")
    agreement_df = summaries.compute_sentiment_agreement(*input_dfs, cleaner, scorer)
    assert _get_operators(agreement_df).count("ArrowEvalPython") == 2 * len(input_dfs)


def test_join_lookup_shuffles_rows_once_and_prunes_word_scan_to_text_column(
    joining_inputs,
):
    cleaned_df = joining_inputs.cleaner().clean(
        joining_inputs.table("reviews"), clean="text"
    )
    assert _get_plan(cleaned_df).count("ReadSchema: struct<review_id") == 1
    assert "ReadSchema: struct<text:string" in _get_plan(cleaned_df)
    assert _get_operators(cleaned_df).count("FlatMapCoGroupsInArrow") == 1


def test_unused_columns_are_pruned(inputs, cleaner, scorer):
    scored_df = reviews.score_usable_reviews(inputs.table("reviews"), cleaner, scorer)
    assert "ReadSchema: struct<stars:double,text:string>" in _get_plan(
        reviews.aggregate_by_stars(scored_df)
    )


def test_null_filters_are_pushed_down(inputs, cleaner, scored_videos):
    assert "IsNotNull(clean_comment), In(category" in _get_plan(inputs.corpus(cleaner))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(share_count\)", _get_plan(scored_videos)
    )


def test_corpus_is_partially_deduplicated_before_single_shuffle(inputs, cleaner):
    operators = _get_operators(corpus.build_corpus(inputs.pooled(), cleaner))
    after_union = operators[operators.index("Union") + 1 :]
    assert after_union[:4] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "ArrowEvalPython",
    ]
    assert operators.count("Exchange") == 1


def test_latest_scrape_window_limit_runs_before_shuffle(scored_videos):
    operators = _get_operators(videos.current_rows(scored_videos))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_all_networks_share_one_corpus_scan(inputs, cleaner, scorer):
    scored_df = scorer.score_with_each(inputs.corpus(cleaner))
    for report_fn in (evaluation.tally, evaluation.area_under_curve):
        operators = _get_operators(report_fn(scored_df, scorer.networks))
        assert (operators.count("Scan"), operators.count("ArrowEvalPython")) == (3, 2)


def test_similarity_baseline_avoids_cross_join(inputs, cleaner, scorer):
    input_dfs = inputs.table("human_summaries"), inputs.table("described_videos")
    operators = set(
        _get_operators(
            summaries.compute_similarity_baseline(*input_dfs, cleaner, scorer.vectors)
        )
    )
    assert not operators & {"CartesianProduct", "BroadcastNestedLoopJoin"}
