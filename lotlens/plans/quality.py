"""Jobs that profile the trade records and run data-quality checks on them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from lotlens.operators import profiling, records, weights
from lotlens.operators.distributions import approx_quantiles
from lotlens.operators.joins import union_by_name
from lotlens.session import materialize
from lotlens.sources.folders import read_photo_files
from lotlens.sources.output import Output
from lotlens.sources.tables import (
    SCHEMAS,
    SourceTables,
    has_table,
    read_table,
    table_path,
)


def _read_trade_records(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "trade_records")


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and columns of every source table, to reconcile a data delivery with its expected counts."""
    table_names = (name for name in SCHEMAS if has_table(spark, source, name))
    shapes = {
        name: profiling.get_table_shape(spark.read.parquet(table_path(source, name)))
        for name in table_names
    }
    return union_by_name(
        shape.select(lit(name).alias("table_name"), "*")
        for name, shape in shapes.items()
    )


def identifier_patterns(spark: SparkSession, source: str) -> DataFrame:
    """List the item id format patterns and their frequencies."""
    return profiling.count_identifier_patterns(
        _read_trade_records(spark, source), "item_id"
    )


def column_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column's null count, minimum and maximum, to size the columns of a SQL schema."""
    return profiling.profile_columns(_read_trade_records(spark, source))


def date_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the date ranges with no purchases, and those with no sales."""
    return profiling.find_date_gaps(
        _read_trade_records(spark, source), ["purchase_date", "sale_date"]
    )


def duplicate_records(spark: SparkSession, source: str) -> DataFrame:
    """Report the items with duplicate records, distinguishing replays from conflicting versions."""
    return records.find_duplicates(_read_trade_records(spark, source))


def audit_trade_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the issues that remain after cleaning: missing values, invalid amounts and dates, and unknown names.

    Writes ``findings`` with the invalid values, to be corrected before loading.
    """
    items = records.get_current_records(
        _read_trade_records(spark, source), records.TRADE_COLUMNS
    )
    findings = records.find_invalid_fields(items, SourceTables(spark, source))
    return Output(spark, output).table("findings", findings).drop("value")


def daily_tonnage(spark: SparkSession, source: str) -> DataFrame:
    """Sum the tonnes delivered per day, using only the latest record for each item."""
    return records.tonnage_by_day(
        records.get_current_records(
            _read_trade_records(spark, source), ["sale_date", "weight"]
        )
    )


def weight_histogram(spark: SparkSession, source: str, *, bins: int = 50) -> DataFrame:
    """Compute histograms of the raw weights, overall and per fruit type, using shared bins."""
    return weights.histogram_by_type(_read_trade_records(spark, source), bins)


def weight_vs_baseline(
    spark: SparkSession, source: str, *, bins: int = 50
) -> DataFrame:
    """Compare the histogram of the new, cleaned weights with the expected counts from the warehouse baseline."""
    observed = materialize(
        records.get_current_records(
            _read_trade_records(spark, source), ["weight"]
        ).select("weight")
    )
    return weights.observed_vs_expected(
        observed, read_table(spark, source, "product_facts"), bins=bins
    )


def approx_weight_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each fruit type's weight percentiles in one pass, for anomaly thresholds on very large tables."""
    readings = _read_trade_records(spark, source).filter(weights.is_valid_weight())
    return approx_quantiles(readings, "weight", [1, 25, 50, 75, 99], ["fruit_type"])


def weight_review(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag the weights that are missing or anomalous for their fruit type, for manual review against the photo.

    Writes ``weight_review`` with each photo's content, and returns it with the photo's size in bytes instead.
    """
    readings = _read_trade_records(spark, source).select(
        "record_id", "item_id", "fruit_type", "weight", "photo_path"
    )
    anomalies = weights.attach_photos(
        materialize(weights.flag_anomalies(readings)), read_photo_files(spark, source)
    )
    review = Output(spark, output).table("weight_review", anomalies)
    photo_bytes = octet_length("content").cast("long").alias("photo_bytes")
    return review.select(
        "record_id",
        "item_id",
        "fruit_type",
        "weight",
        "reason",
        "photo_path",
        photo_bytes,
    )


def scale_bias_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Detect miscalibrated scales by fitting each scale's gain and offset against the median weight per fruit type."""
    return weights.estimate_scale_bias(_read_trade_records(spark, source))


def correct_scale_readings(
    spark: SparkSession,
    source: str,
    *,
    scale: str = "B07",
    offset: float = -35.0,
    gain: float = 0.94
) -> DataFrame:
    """Make negative readings positive and correct the bias of a miscalibrated scale, flagging each correction."""
    readings = records.deduplicate_records(
        _read_trade_records(spark, source), "scale_code", "weight"
    )
    corrected = weights.correct_scale(
        readings, col("scale_code") == scale, offset, gain
    )
    return corrected.select(
        "record_id", "scale_code", "reading", "corrected", "sign_fixed", "scale_fixed"
    )
