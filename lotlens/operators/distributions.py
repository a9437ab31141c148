"""Distributions of numeric columns: quantiles, histograms and density curves. Nulls are ignored throughout."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from lotlens.operators.joins import join_group_stats
from lotlens.operators.ranking import add_running_total

# Beyond this many bandwidths a Gaussian underflows to zero in double precision.
_GAUSSIAN_CUTOFF = 39


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    times: str | None = None,
) -> DataFrame:
    """Return one quantile column per named probability ``p``, linearly interpolated at 0-based index ``p * (n - 1)``.

    Spark's ``percentile`` holds all distinct values of a group in one task. Here they are counted and ranked across
    tasks, and only the two values around each position reach the final aggregation. ``times`` names an optional
    frequency weight column.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.sum(times or lit(1)).alias("_n"))
    )
    ranked = add_running_total(counts, col("_n"), [column], by)

    def value_at(index: Column) -> Column:
        return F.max(
            when(
                index.between(col("running") - col("_n"), col("running") - 1),
                col(column),
            )
        )

    def quantile(probability: float) -> Column:
        position = (col("group_total") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    return ranked.groupBy(*by).agg(
        *(
            quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def approx_quantiles(
    df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    by: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one row per group and percentile, using mergeable sketches with a rank error of about ``n / accuracy``."""
    estimates = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = (
        df.filter(col(column).isNotNull())
        .groupBy(*by)
        .agg(count("*").alias("n"), estimates.alias(column))
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percentile"), column)
    return groups.select(*by, "n", inline(pairs)).select(*by, "percentile", "n", column)


def with_range(
    df: DataFrame, column: str, by: Sequence[str] = (), spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``lo`` and ``hi``, the min and max of ``column`` within the row's group, or over the whole table."""
    bounds = df.groupBy(*by).agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    if by:
        return join_group_stats(df, bounds, by, spread_by)
    return df.withColumns(
        {
            name: lit(bound).cast("double")
            for name, bound in bounds.first().asDict().items()
        }
    )


def count_bins(
    df: DataFrame, column: str, n_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins between ``lo`` and ``hi``. The last bin includes its upper bound."""
    position = floor(
        try_divide(n_bins * (col(column) - col("lo")), col("hi") - col("lo"))
    )
    index = least(coalesce(position, lit(0)), lit(n_bins - 1)).cast("int")
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*by, "lo", "hi", index.alias("bin"))
        .agg(count("*").alias("n"))
    )


def fill_bins(
    counts: DataFrame,
    n_bins: int,
    by: Sequence[str] = (),
    count_cols: Sequence[str] = ("n",),
) -> DataFrame:
    """Densify :func:`count_bins` output to one row per group and bin, with ``bin_start`` and zeros for empty bins."""
    counts_by_bin = map_from_entries(collect_list(struct("bin", struct(*count_cols))))
    grid = counts.groupBy(*by, "lo", "hi").agg(counts_by_bin.alias("_bins"))
    return grid.withColumn("bin", explode(sequence(lit(0), lit(n_bins - 1)))).select(
        *by,
        "bin",
        (col("lo") + col("bin") * (col("hi") - col("lo")) / n_bins).alias("bin_start"),
        *(
            coalesce(col("_bins")[col("bin")][name], lit(0)).alias(name)
            for name in count_cols
        ),
    )


def histogram(
    df: DataFrame, column: str, by: Sequence[str], key: str, n_bins: int = 50
) -> DataFrame:
    """Compute each group's histogram over its own range. ``key`` identifies rows within a group."""
    return fill_bins(
        count_bins(with_range(df, column, by, [key]), column, n_bins, by), n_bins, by
    )


def kernel_density(
    df: DataFrame, column: str, by: Sequence[str], key: str, n_points: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at evenly spaced points of its range, with Scott's bandwidth.

    Groups whose values are all equal are omitted. Each value contributes only to grid points within the kernel
    cutoff, and contributions are partially aggregated before the shuffle.
    """
    non_null_df = df.filter(col(column).isNotNull())
    lo = col("lo")
    hi = col("hi")
    bandwidth = col("bandwidth")
    point = col("point")
    group_stats = non_null_df.groupBy(*by).agg(
        count("*").alias("n"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
        (stddev_samp(column) * F.pow(count("*"), -0.2)).alias("bandwidth"),
    )
    joined_df = join_group_stats(non_null_df, group_stats, by, [key]).filter(
        (hi > lo) & (bandwidth > 0)
    )

    def clamped_grid_position(offset: int) -> Column:
        position = (col(column) + offset * bandwidth - lo) / (hi - lo) * (n_points - 1)
        return greatest(lit(0.0), least(position, lit(n_points - 1.0)))

    x = lo + point * (hi - lo) / (n_points - 1)
    distance = (x - col(column)) / bandwidth
    points_in_range = sequence(
        floor(clamped_grid_position(-_GAUSSIAN_CUTOFF)),
        ceil(clamped_grid_position(_GAUSSIAN_CUTOFF)),
    )
    group_keys = [*by, "n", "lo", "hi", "bandwidth"]
    kernel_sums = (
        joined_df.withColumn("point", explode(points_in_range))
        .groupBy(*group_keys, "point")
        .agg(F.sum(exp(-distance * distance / 2)).alias("mass"))
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("point", "mass"))).alias("mass"))
    )
    mean_mass = coalesce(col("mass")[point], lit(0.0)) / col("n")
    return kernel_sums.withColumn(
        "point", explode(sequence(lit(0), lit(n_points - 1)))
    ).select(
        *by,
        "point",
        x.alias("x"),
        (mean_mass / (bandwidth * math.sqrt(2 * math.pi))).alias("density"),
    )
