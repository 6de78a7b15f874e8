"""Expressions that convert model scores to probabilities and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, exp


def sigmoid(score: Column) -> Column:
    return 1.0 / (1.0 + exp(-score))


def threshold_label(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is strictly above the threshold, otherwise 0."""
    return (probability > float(threshold)).cast("int")


def array_argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first maximum in an array."""
    return (array_position(values, array_max(values)) - 1).cast("int")
