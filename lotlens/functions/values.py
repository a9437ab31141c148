"""Column expressions for value cleaning, hashing, and sums that default to zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    nullif,
    trim,
    when,
    xxhash64,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null. One comparison covers both, as Spark orders NaN above infinity."""
    return when(F.abs(number) < math.inf, as_column(number))


def null_to_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return the exact sum of the non-null monetary amounts, or zero if there are none."""
    return total(amount).cast("decimal(28,2)")


def exact_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as decimals to avoid overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(18,0)"
    )


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, as a string, to shuffle in their place. Null and NaN count as values."""
    # Spark's hash functions skip nulls, so hash a null indicator for each column as well.
    hash_inputs = [*columns, *(isnull(column) for column in columns)]
    return concat_ws(
        ":", *(F.hex(xxhash64(lit(salt), *hash_inputs)) for salt in range(2))
    )


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit hash, stable across retries and reruns. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), key)
