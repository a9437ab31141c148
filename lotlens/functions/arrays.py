"""Helpers for Spark's higher-order array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element in array functions."""
    return transform(array(value), lambda bound: func(bound))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array. Doubling the stride at each step keeps the cost at O(n log n)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    def prefix_scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, add_shifted
        )

    return bind_once(numbers, prefix_scan)
