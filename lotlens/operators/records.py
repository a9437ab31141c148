"""Clean and deduplicate the wide table of raw trade records into one current record per item."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    struct,
    when,
)

from lotlens.functions.values import (
    fingerprint,
    finite_or_null,
    null_to_false,
    trim_to_null,
    total,
)
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import get_latest_per_key
from lotlens.operators.star import (
    DIMENSIONS,
    ITEM_JOIN_KEYS,
    Tables,
    is_sold,
    with_item_hash,
)

NAME_COLUMNS = ("fruit_type", "brand", "supplier", "store")
TRADE_COLUMNS = (*NAME_COLUMNS, "weight", "purchase_date", "cost", "sale_date", "price")
RECORD_ORDER = ("received_at", "record_id")
GRAMS_PER_TONNE = 1_000_000


def deduplicate_records(records: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns with one row per record. Replayed rows are exact duplicates, including ``record_id``."""
    return records.select("record_id", *columns).distinct()


def fix_negative_values(df: DataFrame, column: str) -> DataFrame:
    """Replace the column with its absolute value (null if not finite) and flag negative inputs in ``sign_fixed``."""
    value = finite_or_null(column)
    return df.withColumns(
        {column: F.abs(value), "sign_fixed": null_to_false(value < 0)}
    )


def get_identified_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows that have an ``item_id``, with ``RECORD_ORDER`` and the given columns. Ids and names are trimmed."""
    selected_cols = (
        trim_to_null(name).alias(name) if name in NAME_COLUMNS else name
        for name in columns
    )
    return records.select(
        trim_to_null("item_id").alias("item_id"), *RECORD_ORDER, *selected_cols
    ).dropna(subset="item_id")


def get_current_records(
    records: DataFrame, columns: Sequence[str], joinable: bool = False
) -> DataFrame:
    """Return the given columns of each item's latest record, with names trimmed and negative weights made positive.

    Nulls are not filled from older records. Request only the columns needed, as they are all shuffled. A
    ``joinable`` result can be joined on ``ITEM_JOIN_KEYS`` without another shuffle.
    """
    current = get_latest_per_key(
        get_identified_records(records, columns),
        ["item_id"],
        RECORD_ORDER,
        ITEM_JOIN_KEYS[0] if joinable else None,
    )
    return fix_negative_values(current, "weight") if "weight" in columns else current


def clean_records(records: DataFrame) -> DataFrame:
    """Build the cleaned wide table: :func:`get_current_records` with all trade columns and the photo path."""
    return get_current_records(records, [*TRADE_COLUMNS, "photo_path"]).drop(
        "received_at"
    )


def get_unidentified_records(records: DataFrame) -> DataFrame:
    """Return the rows that cleaning drops because their ``item_id`` is null or blank."""
    return records.filter(trim_to_null("item_id").isNull()).withColumn(
        "reason", lit("no_id")
    )


def cleaning_report(
    records: DataFrame, cleaned: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return one row reconciling the input row count with the kept, superseded or duplicate, and quarantined counts."""
    counts = union_by_name(
        [
            records.agg(
                count("*").alias("n_read"),
                count(trim_to_null("item_id")).alias("n_identified"),
            ),
            cleaned.agg(count("*").alias("n_kept")),
            quarantined.agg(count("*").alias("n_quarantined")),
        ]
    )
    return counts.agg(
        F.sum("n_read").alias("n_read"),
        F.sum("n_kept").alias("n_kept"),
        (F.sum("n_identified") - F.sum("n_kept")).alias("n_superseded_or_repeated"),
        F.sum("n_quarantined").alias("n_quarantined"),
    )


def find_duplicates(records: DataFrame) -> DataFrame:
    """Find items with multiple rows, with their row, record and content version counts and the surviving record id.

    Aggregation runs in stages (by record, version, then item), so no stage needs all of an item's rows in one task.
    """
    identified = records.withColumn("item_id", trim_to_null("item_id")).dropna(
        subset="item_id"
    )
    versions = identified.groupBy(
        fingerprint("item_id", *TRADE_COLUMNS), "item_id"
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("record_id").alias("n_records"),
        F.max(struct(*RECORD_ORDER)).alias("newest"),
    )
    items = (
        with_item_hash(versions)
        .groupBy(*ITEM_JOIN_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_records").alias("n_records"),
            count("*").alias("n_versions"),
            F.max("newest")["record_id"].alias("survivor_id"),
        )
    )
    return items.filter(col("n_rows") > 1).drop("item_hash")


def find_invalid_fields(items: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per cleaned item and invalid ``field``, with its ``problem`` and its ``value`` as a string.

    The problem is ``missing``, ``non_positive``, ``before_purchase`` or ``unknown_name``. Sale fields are required only
    for sold items. For an unknown name, ``suggestion`` is the dimension's first case-insensitive match in sort order.
    """
    checks = {
        name: when(col(name) <= 0, "non_positive")
        for name in ("weight", "cost", "price")
    }
    checks["sale_date"] = when(
        col("sale_date") < col("purchase_date"), "before_purchase"
    )
    for dim in DIMENSIONS:
        known_col, lower_col, suggestion_col = (
            f"{dim.column}_{suffix}" for suffix in ("known", "lowered", "like")
        )
        names = tables[dim.table].select(col("name").alias(dim.column)).distinct()
        suggestions = names.groupBy(lower(dim.column).alias(lower_col)).agg(
            F.min(dim.column).alias(suggestion_col)
        )
        items = lookup_join(
            items,
            names.withColumn(known_col, lit(True)),
            [dim.column],
            "left",
            ["item_id"],
            costly=True,
        )
        items = items.withColumn(lower_col, lower(dim.column))
        items = lookup_join(
            items, suggestions, [lower_col], "left", ["item_id"], costly=True
        )
        checks[dim.column] = when(
            col(dim.column).isNotNull() & col(known_col).isNull(), "unknown_name"
        )

    def validate_field(name: str) -> Column:
        null_string = lit(None).cast("string")
        is_required = is_sold() if name in ("store", "sale_date", "price") else True
        problem = when(col(name).isNull() & is_required, "missing").otherwise(
            checks.get(name, null_string)
        )
        suggestion = col(f"{name}_like") if name in NAME_COLUMNS else null_string
        value = col(name).cast("string")
        struct_fields = {
            "field": lit(name),
            "problem": problem,
            "suggestion": suggestion,
            "value": value,
        }
        return struct(*(expr.alias(alias) for alias, expr in struct_fields.items()))

    results = items.select(
        "item_id", "record_id", inline(array(*map(validate_field, TRADE_COLUMNS)))
    )
    return results.dropna(subset="problem").select(
        "item_id", "field", "record_id", "problem", "suggestion", "value"
    )


def get_complete_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the items whose current record has no nulls in the given columns."""
    return get_current_records(records, columns).select("item_id", *columns).dropna()


def tonnage_by_day(
    items: DataFrame,
    date_col: str = "sale_date",
    units_per_tonne: int = GRAMS_PER_TONNE,
) -> DataFrame:
    """Return the item count, weighed item count and total tonnes for each date that has items."""
    return (
        items.filter(col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(
            count("*").alias("n_items"),
            count("weight").alias("n_weighed"),
            (total("weight") / units_per_tonne).alias("tonnes"),
        )
    )
