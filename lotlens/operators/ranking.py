"""Ranking and running totals that scale to groups of any size.

A plain window function processes each group in a single task. Here each group is split into ordered buckets that are
processed independently, and only one summary row per bucket goes through a group-wide window to compute its offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from lotlens.operators.joins import join_group_stats
from lotlens.session import materialize

Columns = Sequence[Column | str]


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hash_col: str | None = None,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key, using partial aggregation before the shuffle.

    Rows are shuffled on the keys and their hash. Keeping the hash as ``hash_col`` lets a later join reuse the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by))
    # This aggregate sorts by its keys. Ids often share a prefix, so a leading hash avoids most string comparisons.
    grouped = df.groupBy(xxhash64(*keys).alias(hash_col or "_hash"), *keys)
    return (
        grouped.agg(latest_row.alias("_row"))
        .select("*", "_row.*")
        .select(*df.columns, *filter(None, [hash_col]))
    )


def top_k_per_group(
    df: DataFrame, group_by: Columns, order_by: Columns, k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(col(name) <= k)


def add_row_numbers(
    df: DataFrame, order_by: Columns, group_by: Sequence[str] = (), name: str = "place"
) -> DataFrame:
    """Add one-based row numbers within each group, ordered by ``order_by``, using a single distributed sort.

    The sorted rows are materialized before counting, because Spark resamples the range boundaries on each evaluation.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    bucketed = materialize(
        sorted_df.withColumns(
            {
                "_set": _group_key(group_by),
                "_run": spark_partition_id(),
                "_row": monotonically_increasing_id(),
            }
        )
    )
    if _is_single_partition(bucketed):
        first_row_id = (
            F.min("_row").over(Window.partitionBy("_set")) if group_by else lit(0)
        )
        return bucketed.select(
            *df.columns, (col("_row") - first_row_id + 1).alias(name)
        )
    bucket_sizes = bucketed.groupBy("_set", "_run").agg(
        count("*").alias("_amount"), F.min("_row").alias("_first")
    )
    offsets = bucket_sizes.select(
        "_set", "_run", (_sum_preceding_buckets() - col("_first") + 1).alias("_shift")
    )
    with_offsets = join_group_stats(
        bucketed, offsets, ["_set", "_run"], spread_by=["_row"]
    )
    return with_offsets.select(*df.columns, (col("_row") + col("_shift")).alias(name))


def add_running_total(
    df: DataFrame,
    amount: Column,
    order_by: Columns,
    group_by: Sequence[str] = (),
    run: Column | None = None,
) -> DataFrame:
    """Add ``running``, the group's cumulative sum of ``amount`` including the current row, and ``group_total``.

    ``run`` is a bucketing expression that must be non-decreasing in ``order_by`` and should split each group evenly.
    If it is omitted, the buckets come from a materialized range partitioning.
    """

    def cumulative_sum(key: str) -> Column:
        return F.sum(amount).over(
            Window.partitionBy(key)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    group_window = Window.partitionBy("_set")
    if run is not None:
        bucketed = df.withColumns({"_set": _group_key(group_by), "_run": run})
    else:
        partitioned = df.repartitionByRange(*group_by, *order_by)
        bucketed = materialize(
            partitioned.withColumns(
                {"_set": _group_key(group_by), "_run": spark_partition_id()}
            )
        )
        if _is_single_partition(bucketed):
            totals = {
                "running": cumulative_sum("_set"),
                "group_total": F.sum(amount).over(group_window),
            }
            return bucketed.withColumns(totals).drop("_set", "_run")
    bucket_key = struct("_set", "_run").alias("_piece")
    bucket_sums = bucketed.groupBy("_set", "_run").agg(F.sum(amount).alias("_amount"))
    offsets = bucket_sums.select(
        bucket_key,
        _sum_preceding_buckets().alias("_before"),
        F.sum("_amount").over(group_window).alias("group_total"),
    )
    running = col("_before") + cumulative_sum("_piece")
    return (
        bucketed.select("*", bucket_key)
        .join(offsets, "_piece")
        .select(*df.columns, running.alias("running"), "group_total")
    )


def _is_single_partition(df: DataFrame) -> bool:
    """Return whether the data was small enough for adaptive execution to coalesce it into at most one partition."""
    return df.rdd.getNumPartitions() <= 1


def _group_key(group_by: Sequence[str]) -> Column:
    """Return a struct of the grouping columns, or a constant if the whole table is a single group."""
    return struct(*group_by) if group_by else lit(0)


def _sum_preceding_buckets() -> Column:
    preceding_window = (
        Window.partitionBy("_set")
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_amount").over(preceding_window), lit(0))
