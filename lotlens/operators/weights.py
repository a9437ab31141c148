"""Validation and correction of scale readings. Inputs may contain replayed rows: each record is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, try_divide, when

from lotlens.functions.values import finite_or_null, null_to_false, total
from lotlens.operators.archive import prefilter_referenced_files
from lotlens.operators.distributions import (
    count_bins,
    exact_quantiles,
    fill_bins,
    with_range,
)
from lotlens.operators.joins import lookup_join, join_group_stats, union_by_name
from lotlens.operators.records import deduplicate_records, fix_negative_values
from lotlens.session import materialize


def is_valid_weight(weight: Column | str = "weight") -> Column:
    """Return whether the weight is finite and positive."""
    return null_to_false(finite_or_null(weight) > 0)


def flag_anomalies(
    records: DataFrame, group_col: str = "fruit_type", iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return the records whose weight is ``missing``, ``non_positive``, or ``low`` or ``high`` by Tukey's fences."""
    readings = deduplicate_records(
        records.filter(is_valid_weight()), group_col, "weight"
    )
    quartiles = exact_quantiles(
        readings, "weight", {"q1": 0.25, "q3": 0.75}, [group_col]
    )
    weight = col("weight")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    reason = (
        when(weight.isNull(), "missing")
        .when(weight <= 0, "non_positive")
        .when(weight < col("q1") - margin, "low")
        .when(weight > col("q3") + margin, "high")
    )
    with_quartiles = join_group_stats(
        records.withColumn("weight", finite_or_null("weight")),
        quartiles,
        [group_col],
        spread_by=["record_id"],
    )
    return (
        with_quartiles.select(*records.columns, reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def attach_photos(records: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``content``, the bytes of the file at each record's ``photo_path``.

    Unreferenced photos are filtered out at read time, and the rest are shuffled once. Records without a photo bypass
    the shuffle, and adaptive execution splits the skewed partitions caused by many records sharing a photo.
    """
    photos = prefilter_referenced_files(files, records).select(
        col("path").alias("photo_path"), "content"
    )
    with_photos = records.dropna(subset="photo_path").join(
        photos.hint("merge"), "photo_path", "left"
    )
    return union_by_name([records.filter(col("photo_path").isNull()), with_photos])


def histogram_by_type(records: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of finite weights, overall and per fruit type, using the same bins."""
    readings = records.select(
        "record_id", "fruit_type", finite_or_null("weight").alias("weight")
    ).dropna(subset="weight")
    counts = count_bins(
        with_range(readings, "weight").distinct(), "weight", bins, ["fruit_type"]
    )
    bin_cols = ["lo", "hi", "bin"]
    counts_by_scope = counts.groupingSets(
        [bin_cols, [*bin_cols, "fruit_type"]], *bin_cols, "fruit_type"
    ).agg(
        when(grouping("fruit_type") == 1, "all").otherwise("type").alias("scope"),
        F.sum("n").alias("n"),
    )
    return fill_bins(counts_by_scope, bins, ["scope", "fruit_type"])


def observed_vs_expected(
    observed: DataFrame, baseline: DataFrame, column: str = "weight", bins: int = 50
) -> DataFrame:
    """Return each bin's observed count, expected count under the baseline distribution, and chi-square term."""
    datasets = {"observed": observed, "baseline": baseline}
    values = union_by_name(
        df.select(lit(name).alias("set"), finite_or_null(column).alias("value"))
        for name, df in datasets.items()
    )
    counts = count_bins(with_range(values, "value"), "value", bins, ["set"])
    pivoted = counts.groupBy("lo", "hi", "bin").agg(
        *(total(when(col("set") == name, col("n"))).alias(name) for name in datasets)
    )
    histogram_window = Window.partitionBy("lo", "hi")
    with_totals = pivoted.withColumns(
        {f"n_{name}": F.sum(name).over(histogram_window) for name in datasets}
    )
    expected = try_divide(
        col("baseline").cast("double") * col("n_observed"), col("n_baseline")
    )
    return fill_bins(
        with_totals, bins, ["n_observed", "n_baseline"], list(datasets)
    ).select(
        "bin",
        "bin_start",
        *datasets,
        expected.alias("expected"),
        try_divide(F.pow(col("observed") - expected, 2), expected).alias("chi_square"),
    )


def estimate_scale_bias(records: DataFrame) -> DataFrame:
    """Fit a least-squares regression of each scale's readings on the median weight of the fruit type.

    An unbiased scale has a gain near 1 and an offset near 0. All readings of one fruit type on one scale have the
    same x value, so the line is fitted from their sums.
    """
    valid_records = deduplicate_records(
        records.filter(is_valid_weight()), "scale_code", "fruit_type", "weight"
    ).dropna()
    weight_counts = materialize(
        valid_records.groupBy("scale_code", "fruit_type", "weight").agg(
            count("*").alias("n")
        )
    )
    medians = exact_quantiles(
        weight_counts, "weight", {"typical": 0.5}, ["fruit_type"], times="n"
    )
    n, x, y_sum, x_mean = map(col, ("n", "typical", "grams", "centre"))
    weight_sums = weight_counts.groupBy("scale_code", "fruit_type").agg(
        F.sum(n).alias("n"), F.sum(n * col("weight")).alias("grams")
    )
    scale_window = Window.partitionBy("scale_code")
    points = lookup_join(weight_sums, medians, ["fruit_type"], spread_by=["scale_code"])
    points = points.withColumn(
        "centre", F.sum(n * x).over(scale_window) / F.sum(n).over(scale_window)
    )
    slope = try_divide(F.sum((x - x_mean) * y_sum), F.sum(n * F.pow(x - x_mean, 2)))
    gain = when(F.min(x) < F.max(x), slope)
    offset = F.sum(y_sum) / F.sum(n) - gain * F.max(x_mean)
    return points.groupBy("scale_code").agg(
        F.sum(n).alias("n"), gain.alias("gain"), offset.alias("offset_grams")
    )


def correct_scale(
    records: DataFrame, condition: Column, offset: float, gain: float
) -> DataFrame:
    """Replace ``weight`` with ``reading`` and ``corrected``, fixing signs and, where ``condition`` holds, scale bias.

    A reading of zero means that nothing was weighed, so it is left unchanged.
    """
    readings = records.withColumn(
        "reading", finite_or_null("weight")
    ).withColumnRenamed("weight", "corrected")
    abs_weight = col("corrected")
    is_biased = null_to_false(condition & (col("reading") != 0))
    return fix_negative_values(readings, "corrected").withColumns(
        {
            "corrected": when(is_biased, (abs_weight - offset) / gain).otherwise(
                abs_weight
            ),
            "scale_fixed": is_biased,
        }
    )
