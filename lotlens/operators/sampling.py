"""Deterministic splits, samples and shuffles with exact sizes.

``sample`` and ``randomSplit`` give approximate sizes that change with the partitioning. Here rows are ordered by a
seeded hash of their unique ``key`` and selected in that order, so results are reproducible across runs.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from lotlens.functions.values import seeded_hash
from lotlens.operators.joins import lookup_join
from lotlens.operators.ranking import (
    top_k_per_group,
    add_row_numbers,
    add_running_total,
)
from lotlens.session import collect_bounded

SEED = 42
TEST_SHARE = Fraction(1, 5)
MAX_STRATA = 1_000_000
_BUCKET_BITS = 12


def _random_order(key: str, seed: int, salt: str) -> list[Column]:
    return [seeded_hash(key, seed, salt), col(key)]


def _add_random_rank(
    df: DataFrame, group_by: list[str], order_by: list[Column]
) -> DataFrame:
    """Add ``running``, each row's one-based random rank within its group, and ``group_total``, the group size.

    Hashes are uniformly distributed, so their leading bits split any group into even buckets without sampling it.
    """
    return add_running_total(
        df, lit(1), order_by, group_by, run=shiftright(order_by[0], 64 - _BUCKET_BITS)
    )


def _count_class_rows(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(count("*").alias("class_rows"))


def _allocate_test_quotas(df: DataFrame, label: str, test_share: Fraction) -> DataFrame:
    """Allocate ``ceil(test_share * N)`` test rows across the classes using the largest remainder method."""
    class_sizes = dict(
        collect_bounded(_count_class_rows(df, label), MAX_STRATA, "classes")
    )
    n_rows = sum(class_sizes.values())
    n_test = ceil(test_share * n_rows)
    class_names = sorted(
        class_sizes, key=lambda name: (-(class_sizes[name] * n_test % n_rows), name)
    )
    quotas = np.array(
        [class_sizes[name] * n_test // n_rows for name in class_names], np.int64
    )
    quotas[: n_test - quotas.sum()] += 1
    schema = StructType([df.schema[label], StructField("class_test_rows", LongType())])
    return df.sparkSession.createDataFrame(
        pa.table([class_names, quotas], schema.names), schema
    )


def split_by_class(
    df: DataFrame,
    label: str,
    key: str,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), stratified by class, and ``class_test_rows``."""
    ranked = _add_random_rank(df, [label], _random_order(key, seed, "split"))
    with_quotas = lookup_join(
        ranked, _allocate_test_quotas(df, label, test_share), [label], spread_by=[key]
    )
    split = when(col("running") <= col("class_test_rows"), "test").otherwise("train")
    return with_quotas.select(*df.columns, "class_test_rows", split.alias("split"))


def compute_split_thresholds(
    df: DataFrame,
    label: str,
    key: str,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Return each class's threshold: the largest sort key that :func:`split_by_class` assigns to the test set."""
    test_rows = split_by_class(
        df.select(label, key), label, key, test_share, seed
    ).filter(col("split") == "test")
    return test_rows.groupBy(label).agg(
        F.max(struct(*_random_order(key, seed, "split"))).alias("last_ticket")
    )


def apply_split(
    df: DataFrame, thresholds: DataFrame, label: str, key: str, seed: int = SEED
) -> DataFrame:
    """Add ``split`` using :func:`compute_split_thresholds`. The check is per row, so large rows need no shuffle."""
    is_test = struct(*_random_order(key, seed, "split")) <= col("last_ticket")
    with_thresholds = lookup_join(df, thresholds, [label], "left", spread_by=[key])
    return with_thresholds.select(
        *df.columns, when(is_test, "test").otherwise("train").alias("split")
    )


def assign_stratified_folds(
    df: DataFrame, label: str, key: str, n_folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``n_folds - 1``.

    Rows are assigned round-robin, one shuffled class after another, so folds are balanced per class and overall.
    """
    numbered = add_row_numbers(df, [label, *_random_order(key, seed, "folds")])
    return numbered.select(
        *df.columns, ((col("place") - 1) % n_folds).cast("int").alias("fold")
    )


def draw_per_class(
    df: DataFrame, label: str, key: str, max_rows: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample ``max_rows`` rows per class, or all rows of a smaller class, numbered in the ``draw`` column."""
    return top_k_per_group(
        df, [label], _random_order(key, seed, "class sample"), max_rows, name="draw"
    )


def with_class_rows(
    df: DataFrame, population: DataFrame, label: str, key: str
) -> DataFrame:
    """Add ``class_rows``, the size of each row's class in the population."""
    return lookup_join(
        df, _count_class_rows(population, label), [label], spread_by=[key]
    )


def sample_n(df: DataFrame, key: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows, or all if there are fewer, numbered in ``draw``. Each task emits only its local top ``n``."""
    order_by = _random_order(key, seed, "sample")
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("draw", row_number().over(Window.orderBy(*order_by)))
    )


def shuffle_batches(
    df: DataFrame, key: str, batch_size: int = 32, seed: int = SEED
) -> DataFrame:
    """Add ``seq`` (zero-based position in a global random order), ``batch`` and ``batch_rows`` (that batch's size)."""
    seq = col("running") - 1
    batch = call_function("div", seq, lit(batch_size))
    batch_rows = least(lit(batch_size), col("group_total") - batch * batch_size).cast(
        "int"
    )
    return _add_random_rank(df, [], _random_order(key, seed, "batches")).select(
        seq.alias("seq"),
        batch.alias("batch"),
        batch_rows.alias("batch_rows"),
        *df.columns,
    )
