"""Label encodings for the three classes, and the train/test split.

Each class has a *category* in the labelled data (1, -1, 0), an *index* in the network output
(0, 1, 2) and a *sentiment* name.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, count_if, isnan, md5, substring, when

# The classes in the order of the network outputs.
CATEGORIES = (1, -1, 0)
SENTIMENTS = ("positive", "negative", "normal")
CLASSES = range(len(CATEGORIES))

TRAINING_TENTHS = 7


def recode(column: str | Column, old_values: Iterable, new_values: Iterable) -> Column:
    """Map ``old_values`` to ``new_values`` by position; unmapped values become null."""
    value = col(column) if isinstance(column, str) else column
    result = F
    for old, new in zip(old_values, new_values, strict=True):
        result = result.when(value == old, new)
    return result


def category_to_class(category: str | Column) -> Column:
    return recode(category, CATEGORIES, CLASSES)


def class_to_category(class_index: str | Column) -> Column:
    return recode(class_index, CLASSES, CATEGORIES)


def class_to_sentiment(class_index: str | Column) -> Column:
    return recode(class_index, CLASSES, SENTIMENTS)


def category_to_sentiment(category: str | Column) -> Column:
    return recode(category, CATEGORIES, SENTIMENTS)


def stars_to_category(stars_col: str) -> Column:
    """Map ratings up to 2 to negative, 3 to normal, and all others, including null, to positive."""
    rating = col(stars_col)
    return when(rating <= 2, -1).when(rating == 3, 0).otherwise(1)


def is_rated(stars_col: str) -> Column:
    return col(stars_col).isNotNull() & ~isnan(stars_col)


def text_hash(text_col: str = "clean") -> Column:
    """Return a deterministic 32-bit hash of the text, reproducible in any tool with MD5."""
    return conv(substring(md5(text_col), 1, 8), 16, 10).cast("bigint")


def is_training(text_col: str = "clean") -> Column:
    """Flag about 70% of texts for training. Duplicates share a split, which prevents leakage."""
    return text_hash(text_col) % 10 < TRAINING_TENTHS


def sentiment_counts(sentiment_col: str = "sentiment") -> list[Column]:
    """Return the count aggregates ``n_positive``, ``n_negative`` and ``n_normal``."""
    return [
        count_if(col(sentiment_col) == name).alias(f"n_{name}") for name in SENTIMENTS
    ]
