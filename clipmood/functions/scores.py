"""Expressions over an array of three class probabilities. All return null for a null array."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, get, lit, log, when

from clipmood.functions.labels import SENTIMENTS, class_to_sentiment

MIN_PROBABILITY = 1e-15


def confidence(probabilities: str = "probabilities") -> Column:
    return array_max(probabilities)


def predicted_class(probabilities: str | Column = "probabilities") -> Column:
    """Return the argmax class index, choosing the lowest index on ties."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def predicted_sentiment(probabilities: str | Column = "probabilities") -> Column:
    return class_to_sentiment(predicted_class(probabilities))


def net_score(probabilities: str = "probabilities") -> Column:
    """Return the positive minus the negative probability, in the range [-1, 1]."""
    return get(probabilities, 0) - get(probabilities, 1)


def log_loss(true_class: Column, probabilities: str = "probabilities") -> Column:
    """Return the negative log probability of the true class for each row."""
    probability = get(probabilities, true_class)
    epsilon = lit(MIN_PROBABILITY)
    return -log(when(probability < epsilon, epsilon).otherwise(probability))


def per_class_columns(
    array_col: str = "probabilities", prefix: str = "p"
) -> list[Column]:
    """Expand the array into columns, by default ``p_positive``, ``p_negative`` and ``p_normal``."""
    return [
        get(array_col, i).alias(f"{prefix}_{name}") for i, name in enumerate(SENTIMENTS)
    ]
