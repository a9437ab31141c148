"""The warehouse's star schema: four dimension tables of names, and three fact tables keyed by item id."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
    xxhash64,
)

from lotlens.functions.values import null_to_false, trim_to_null
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import add_row_numbers

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension table of ``(key, name)`` whose names come from ``column`` of the wide table."""

    name: str
    table: str
    key: str
    column: str


TYPE = Dimension("type", "fruit_types", "type_id", "fruit_type")
BRAND = Dimension("brand", "fruit_brands", "brand_id", "brand")
SUPPLIER = Dimension("supplier", "fruit_suppliers", "supplier_id", "supplier")
STORE = Dimension("store", "fruit_stores", "store_id", "store")
DIMENSIONS = (TYPE, BRAND, SUPPLIER, STORE)

PRODUCTS = "product_facts"
PURCHASES = "purchase_facts"
SALES = "sale_facts"
FACTS = {
    PRODUCTS: ("weight", "type_id", "brand_id"),
    PURCHASES: ("purchase_date", "cost", "supplier_id"),
    SALES: ("sale_date", "price", "store_id"),
}
FACT_COLUMNS = tuple(column for columns in FACTS.values() for column in columns)
PRIMARY_KEYS = {
    **dict.fromkeys(FACTS, "item_id"),
    **{dim.table: dim.key for dim in DIMENSIONS},
}
# Fact table join keys. Item ids share a prefix and are slow to sort; a leading hash avoids most string comparisons.
ITEM_JOIN_KEYS = ["item_hash", "item_id"]


class KeyConstraintError(ValueError):
    """Raised when a table violates a primary or foreign key constraint."""


def with_item_hash(items: DataFrame) -> DataFrame:
    """Add ``item_hash``, the hash of ``item_id``, so the table can be joined on ``ITEM_JOIN_KEYS``."""
    return items.withColumn("item_hash", xxhash64("item_id"))


def is_sold() -> Column:
    """Return whether an item in the wide table has any non-null sale field."""
    return (
        col("sale_date").isNotNull()
        | col("price").isNotNull()
        | col("store").isNotNull()
    )


def with_facts(items: DataFrame, *facts: DataFrame) -> DataFrame:
    """Left join each fact table by item; its columns are null for unmatched items."""
    joined = with_item_hash(items)
    for fact in facts:
        joined = joined.join(with_item_hash(fact), ITEM_JOIN_KEYS, "left")
    return joined.drop("item_hash")


def union_dimensions(tables: Tables) -> DataFrame:
    """Union the four dimensions into one table of ``(dimension, name, id)``."""
    return union_by_name(
        tables[dim.table].select(
            lit(dim.name).alias("dimension"), "name", col(dim.key).alias("id")
        )
        for dim in DIMENSIONS
    )


def split_dimensions(members: DataFrame) -> dict[str, DataFrame]:
    """Split the members into one table per dimension. Inverse of :func:`union_dimensions`."""
    return {
        dim.table: members.filter(col("dimension") == dim.name).select(
            col("id").alias(dim.key), "name"
        )
        for dim in DIMENSIONS
    }


def build_dimensions(wide_df: DataFrame, order_col: str) -> DataFrame:
    """Assign zero-based surrogate keys to each dimension's names, ordered by each name's minimum ``order_col``."""
    numbered = add_row_numbers(
        _find_first_occurrences(wide_df, order_col),
        ["first_seen", "name"],
        ["dimension"],
    )
    return numbered.select("dimension", "name", (col("place") - 1).alias("id"))


def add_new_members(
    members: DataFrame, wide_df: DataFrame, order_col: str
) -> DataFrame:
    """Append new names with ids that continue from each dimension's maximum, and flag them with ``is_new``."""
    new_names = _find_first_occurrences(wide_df, order_col).join(
        members, ["dimension", "name"], "left_anti"
    )
    # Safe to broadcast: one row per dimension, so four at most.
    max_ids = broadcast(members.groupBy("dimension").agg(F.max("id").alias("last_id")))
    numbered = add_row_numbers(new_names, ["first_seen", "name"], ["dimension"]).join(
        max_ids, "dimension", "left"
    )
    new_members = numbered.select(
        "dimension", "name", (coalesce("last_id", lit(-1)) + col("place")).alias("id")
    )
    return members.withColumn("is_new", lit(False)).unionByName(
        new_members.withColumn("is_new", lit(True))
    )


def _find_first_occurrences(wide_df: DataFrame, order_col: str) -> DataFrame:
    names = wide_df.select(
        order_col, *(trim_to_null(dim.column).alias(dim.name) for dim in DIMENSIONS)
    )
    occurrences = names.unpivot(order_col, None, "dimension", "name").dropna(
        subset="name"
    )
    return occurrences.groupBy("dimension", "name").agg(
        F.min(order_col).alias("first_seen")
    )


def _join_dimension(df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Left join a dimension. If it is too large to broadcast, skewed or null keys are spread out by ``item_id``."""
    return lookup_join(
        df,
        dim_df,
        [key],
        "left",
        spread_by=["item_id"] if "item_id" in df.columns else (),
        costly=True,
    )


def with_dimension_names(
    df: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add the name for each dimension's id; null for a null or unknown id."""
    for dim in dimensions:
        df = _join_dimension(
            df, tables[dim.table].withColumnRenamed("name", dim.column), dim.key
        )
    return df


def encode_items(wide_df: DataFrame, tables: Tables) -> DataFrame:
    """Replace dimension names with ids, and add ``in_<fact>`` flags for the fact tables each item belongs in.

    Every item is a product and a purchase. It is a sale only if at least one sale field is non-null.
    """
    for dim in DIMENSIONS:
        wide_df = _join_dimension(
            wide_df, tables[dim.table].withColumnRenamed("name", dim.column), dim.column
        )
    fact_flags = {PRODUCTS: lit(True), PURCHASES: lit(True), SALES: is_sold()}
    join_keys = (name for name in ITEM_JOIN_KEYS if name in wide_df.columns)
    return wide_df.select(
        *join_keys,
        *FACT_COLUMNS,
        *(flag.alias(f"in_{fact}") for fact, flag in fact_flags.items()),
    )


def split_facts(items: DataFrame) -> dict[str, DataFrame]:
    """Split items with the output schema of :func:`encode_items` into the three fact tables."""
    return {
        fact: items.filter(f"in_{fact}").select("item_id", *columns)
        for fact, columns in FACTS.items()
    }


def combine_facts(tables: Tables) -> DataFrame:
    """Invert :func:`split_facts`. Equivalent to a three-way full outer join, but with a single shuffle."""
    fact_rows = union_by_name(
        tables[fact].withColumn(f"in_{fact}", lit(True)) for fact in FACTS
    )
    return (
        with_item_hash(fact_rows)
        .groupBy(*ITEM_JOIN_KEYS)
        .agg(
            *(F.max(column).alias(column) for column in FACT_COLUMNS),
            *(null_to_false(F.max(f"in_{fact}")).alias(f"in_{fact}") for fact in FACTS),
        )
    )


def upsert_items(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert items from :func:`encode_items` into those from :func:`combine_facts`, replacing matched rows in full.

    ``action`` is ``kept``, ``updated`` or ``inserted``. Both inputs must have the ``ITEM_JOIN_KEYS`` columns.
    """
    row = struct(*(name for name in incoming.columns if name not in ITEM_JOIN_KEYS))
    old = existing.select(*ITEM_JOIN_KEYS, row.alias("old"))
    new = incoming.select(*ITEM_JOIN_KEYS, row.alias("new"))
    action = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = old.join(new, ITEM_JOIN_KEYS, "full").withColumn(
        "row", coalesce("new", "old")
    )
    return merged.select("item_id", "row.*", action.alias("action"))


def flag_foreign_key_violations(
    fact: DataFrame, tables: Tables, products: DataFrame | None = None
) -> DataFrame:
    """Add ``reason``: the row's first foreign key violation, or null if it has none. Null ids are not violations.

    If ``products`` is given, ``item_id`` is also checked against it.
    """
    dims_by_key = {
        dim.key: tables[dim.table] for dim in DIMENSIONS if dim.key in fact.columns
    }
    joined, foreign_keys = fact, list(dims_by_key)
    if products is not None:
        joined = with_facts(
            fact, products.select("item_id", lit(True).alias("_has_item_id"))
        )
        foreign_keys.insert(0, "item_id")
    for key, dim_df in dims_by_key.items():
        joined = _join_dimension(
            joined, dim_df.select(key, lit(True).alias(f"_has_{key}")), key
        )
    reasons = (
        when(col(key).isNotNull() & col(f"_has_{key}").isNull(), f"unknown_{key}")
        for key in foreign_keys
    )
    return joined.select(*fact.columns, coalesce(*reasons).alias("reason"))


def validate_keys(tables: Tables, foreign: bool = False) -> None:
    """Raise :class:`KeyConstraintError` on null or duplicate primary keys or, with ``foreign``, unknown dimension ids.

    Primary and foreign keys are checked in a single pass over each table.
    """

    def select_keys(name: str, df: DataFrame) -> DataFrame:
        checked = (
            flag_foreign_key_violations(df, tables)
            if foreign and name in FACTS
            else df.withColumn("reason", lit(None))
        )
        primary_key = col(PRIMARY_KEYS[name]).cast("string")
        return checked.select(
            lit(name).alias("table"), primary_key.alias("key"), "reason"
        )

    pk_reason = when(col("key").isNull() | (F.count("*") > 1), "null_or_repeated_key")
    fk_reasons = (f"unknown_{dim.key}" for dim in DIMENSIONS)
    reason = coalesce(
        pk_reason, *(when(bool_or(col("reason") == code), code) for code in fk_reasons)
    ).alias("reason")
    key_checks = (
        union_by_name(select_keys(name, df) for name, df in tables.items())
        .groupBy("table", "key")
        .agg(reason)
    )
    # Safe to collect: one row per table and violation type.
    violations = (
        key_checks.dropna(subset="reason").groupBy("table", "reason").count().collect()
    )
    if violations:
        raise KeyConstraintError(
            "; ".join(
                f"{table}: {count} x {reason}"
                for table, reason, count in sorted(violations)
            )
        )


def denormalize_items(tables: Tables) -> DataFrame:
    """Join each product to its purchase and sale, if any, and replace dimension ids with names."""
    sales = tables[SALES].withColumn("sold", lit(True))
    items = with_facts(tables[PRODUCTS], tables[PURCHASES], sales)
    return with_dimension_names(items, tables, DIMENSIONS).select(
        "item_id",
        *(dim.column for dim in DIMENSIONS),
        *("weight", "purchase_date", "cost", "sale_date", "price"),
        null_to_false(col("sold")).alias("sold"),
    )
