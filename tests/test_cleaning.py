import math
import random

import pytest
from pyspark.sql.functions import col

from clipmood.functions.labels import stars_to_category, is_training, class_to_sentiment
from clipmood.functions.text import extract_hashtags, remove_phrase, token_count
from clipmood.inputs import Inputs
from tests import by_hand
from tests.made_up import EDGE_CASE_TEXTS


def _clean_texts(inputs: Inputs, texts: list) -> list:
    df = inputs.spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [
        row.clean
        for row in inputs.cleaner().clean(df, clean="text").sort("id").collect()
    ]


def _evaluate(spark, data_type: str, values: list, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_cleaning_steps_run_in_order(either_inputs):
    cases = {
        "Don't STOP!! é 42x good": "stop x good",
        "good dog": None,
        "good cq dog rg bb bbs": None,
        "Dogs running and DOGS": "dog run dog",
        # Stop words are removed before lemmatization; neither step is reapplied to the lemmas.
        "was an mice cat": "a dogs cat",
        "it’s café time": "it s caf time",
        None: None,
    }
    assert _clean_texts(either_inputs, list(cases)) == list(cases.values())


def test_cleaning_matches_reference_on_random_texts(either_inputs):
    # Synthetic, deliberately garbled text.
    fragments = [
        *" ,'\n\t\0é😀\u212a7",
        "  ",
        "Dogs",
        "the",
        "BBS",
        "good",
        "was",
        "mice",
        "x",
    ]
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ]
    assert _clean_texts(either_inputs, texts) == [by_hand.clean(text) for text in texts]


def test_defaults_to_english_stop_words(spark):
    assert _clean_texts(Inputs(spark), ["The dogs were not running home"]) == [
        "dogs running home"
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("In the video, a cat", " a cat"),
        ("in the video, a cat", "in the video, a cat"),
        ("In the In the video,video,", "In the video,"),
        (None, None),
    ],
)
def test_remove_phrase_is_literal_and_single_pass(spark, text, expected):
    assert _evaluate(
        spark, "string", [text], remove_phrase("value", "In the video,")
    ) == [expected]


def test_maps_stars_to_categories(spark):
    stars = [0.0, 1.0, 2.0, 2.5, 3.0, 4.0, None, math.nan]
    categories = _evaluate(spark, "double", stars, stars_to_category("value"))
    assert categories == [-1, -1, -1, 1, 0, 1, 1, 1]


def test_unknown_class_index_maps_to_null(spark):
    sentiments = _evaluate(
        spark, "double", [0.0, 1.0, 2.0, 3.0, None], class_to_sentiment("value")
    )
    assert sentiments == ["positive", "negative", "normal", None, None]


def test_token_count_includes_duplicates(spark):
    counts = _evaluate(spark, "string", ["a b a", "a", "", None], token_count("value"))
    assert counts == [3, 1, 0, 0]


def test_hashtags_are_distinct_and_lower_case(spark):
    tags = _evaluate(
        spark, "string", ["#a#B x#b #é ##c_1", "none", None], extract_hashtags("value")
    )
    assert tags == [["a", "b", "c_1"], [], None]


def test_train_test_split_is_70_30_regardless_of_partitioning(spark):
    texts_df = spark.range(20_000).select(col("id").cast("string").alias("clean"))
    training = {
        row.clean for row in texts_df.repartition(5).filter(is_training()).collect()
    }
    assert training == {
        str(n) for n in range(20_000) if by_hand.text_hash(str(n)) % 10 < 7
    }
    assert len(training) / 20_000 == pytest.approx(0.7, abs=0.01)


@pytest.mark.parametrize("texts", [[], [None], [""], ["12 34"]])
def test_batch_without_words_cleans_to_nulls(inputs, texts):
    assert _clean_texts(inputs, texts) == [None] * len(texts)
