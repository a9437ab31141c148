"""Expressions over an array of class probabilities. None uses a lambda, so all stay in generated code."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_position,
    array_remove,
    get,
    greatest,
    lit,
    log,
    size,
    when,
)

from lotlens.functions.values import as_column, null_to_false

# The smallest probability that cross-entropy takes the logarithm of.
PROBABILITY_FLOOR = 1e-7


def has_valid_probabilities(probs: Column | str) -> Column:
    """Whether there are two or more values, all from 0 to 1."""
    # Searching for a value that is not there gives null exactly when the array holds a null.
    has_no_null = array_contains(probs, lit(-1).cast("float")).isNotNull()
    return null_to_false(
        (size(probs) >= 2)
        & (array_min(probs) >= 0)
        & (array_max(probs) <= 1)
        & has_no_null
    )


def is_valid_label(label: Column | str, probs: Column | str) -> Column:
    """Whether the label is a zero-based index into the probabilities."""
    return null_to_false(as_column(label).between(0, size(probs) - 1))


def confidence(probs: Column | str) -> Column:
    """The largest probability, as a double."""
    return array_max(probs).cast("double")


def predicted_class(probs: Column | str) -> Column:
    """The zero-based index of the first largest probability."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def margin(probs: Column | str) -> Column:
    """The lead of the largest probability over the runner-up; zero on a tie."""
    others = array_remove(probs, array_max(probs))
    lead = confidence(probs) - array_max(others).cast("double")
    return when(size(others) == size(probs) - 1, lead).otherwise(0.0)


def cross_entropy(probs: Column | str, label: Column | str) -> Column:
    """Minus the logarithm of the label's probability. A label the model does not know costs the most."""
    return -log(greatest(get(probs, label).cast("double"), lit(PROBABILITY_FLOOR)))
