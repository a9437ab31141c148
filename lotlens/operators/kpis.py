"""Business queries and dashboard KPIs over the star schema.

Each query joins only the fact tables it needs, and aggregates by id before joining dimensions to keep the joins small.
"""

import datetime
from collections import ChainMap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    date_format,
    desc,
    grouping,
    grouping_id,
    inline,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from lotlens.functions.values import finite_or_null, sum_money, total
from lotlens.operators import star
from lotlens.operators.joins import union_by_name
from lotlens.operators.ranking import top_k_per_group
from lotlens.operators.star import (
    DIMENSIONS,
    PRODUCTS,
    PURCHASES,
    SALES,
    STORE,
    TYPE,
    Tables,
)

GRAMS_PER_KILO = 1000


def _join_sales_with_facts(tables: Tables, *facts: str) -> DataFrame:
    return star.with_facts(tables[SALES], *(tables[fact] for fact in facts))


def _margin() -> Column:
    return col("price") - col("cost")


def sales_in_range(
    tables: Tables, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the sales from ``start`` to ``end`` inclusive, with their store and fruit type."""
    sales = _join_sales_with_facts(tables, PRODUCTS).filter(
        col("sale_date").between(start, end)
    )
    return star.with_dimension_names(sales, tables, [STORE, TYPE]).select(
        "item_id", "sale_date", "price", "store", "fruit_type"
    )


def best_sellers(tables: Tables) -> DataFrame:
    """Return the best-selling fruit type by each of ``units``, ``grams`` and ``revenue``, breaking ties by name."""
    measures = {
        "units": count("*"),
        "grams": total(finite_or_null("weight")),
        "revenue": sum_money("price"),
    }
    type_totals = (
        _join_sales_with_facts(tables, PRODUCTS)
        .groupBy("type_id")
        .agg(*(measures[name].alias(name) for name in measures))
    )

    def select_best_seller(measure: str) -> Column:
        row = struct(
            lit(measure).alias("measure"),
            "fruit_type",
            col(measure).cast("double").alias("total"),
        )
        return min_by(row, struct(-col(measure), "fruit_type"))

    with_names = star.with_dimension_names(type_totals, tables, [TYPE]).dropna(
        subset="fruit_type"
    )
    return with_names.agg(
        array_compact(array(*map(select_best_seller, measures))).alias("winners")
    ).select(inline("winners"))


def sales_breakdowns(tables: Tables) -> DataFrame:
    """Aggregate sales by day and by each dimension. Unknown dimension members are grouped under a null member."""
    keys = ["sale_date", *(dimension.key for dimension in DIMENSIONS)]
    breakdown = when(grouping("sale_date") == 0, "day")
    for dimension in DIMENSIONS:
        breakdown = breakdown.when(grouping(dimension.key) == 0, dimension.name)
    totals_by_id = (
        _join_sales_with_facts(tables, PRODUCTS, PURCHASES)
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            breakdown.alias("dimension"),
            count("*").alias("units"),
            F.sum(finite_or_null("weight")).alias("grams"),
            F.sum("cost").alias("cost"),
            F.sum("price").alias("revenue"),
            F.sum(_margin()).alias("margin"),
        )
    )
    with_names = totals_by_id.withColumn("id", coalesce(*keys[1:])).join(
        star.union_dimensions(tables), ["dimension", "id"], "left"
    )
    member = coalesce("name", col("sale_date").cast("string"))
    return with_names.groupBy(
        col("dimension").alias("breakdown"), member.alias("member")
    ).agg(
        F.sum("units").alias("units"),
        (total("grams") / GRAMS_PER_KILO).alias("kilos"),
        *(sum_money(name).alias(name) for name in ("cost", "revenue", "margin")),
    )


def top_by_revenue(tables: Tables, k: int = 3) -> DataFrame:
    """Return the top ``k`` individual sales, days and members of each dimension by revenue."""
    priced_sales = tables[SALES].filter(col("price").isNotNull())
    top_sales = (
        priced_sales.orderBy(desc("price"), "item_id")
        .limit(k)
        .select(
            lit("sale").alias("grain"),
            col("item_id").alias("member"),
            col("price").alias("revenue"),
        )
    )
    group_revenue = sales_breakdowns(ChainMap({SALES: priced_sales}, tables)).select(
        col("breakdown").alias("grain"), "member", "revenue"
    )
    ranked = top_k_per_group(
        top_sales.unionByName(group_revenue.dropna()),
        ["grain"],
        [desc("revenue"), "member"],
        k,
    )
    return ranked.select("grain", "place", "member", "revenue")


def summary_kpis(tables: Tables) -> DataFrame:
    """Return one row of totals for products, purchases and sales."""
    product_totals = tables[PRODUCTS].agg(
        count("*").alias("n_products"), F.sum(finite_or_null("weight")).alias("grams")
    )
    purchases = tables[PURCHASES].select("item_id", "cost", lit(True).alias("bought"))
    sales = tables[SALES].select("item_id", "price", lit(True).alias("sold"))
    transaction_totals = (
        star.with_item_hash(purchases)
        .join(star.with_item_hash(sales), star.ITEM_JOIN_KEYS, "full")
        .agg(
            count("bought").alias("n_purchases"),
            count("sold").alias("n_sales"),
            count_if(col("sold").isNull()).alias("n_unsold"),
            F.sum("cost").alias("cost"),
            F.sum("price").alias("revenue"),
            F.sum(_margin()).alias("margin"),
        )
    )
    return union_by_name([product_totals, transaction_totals]).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_products", "n_purchases", "n_sales", "n_unsold")
        ),
        (total("grams") / GRAMS_PER_KILO).alias("kilos"),
        *(sum_money(name).alias(name) for name in ("cost", "revenue", "margin")),
    )


def sales_rollup(tables: Tables) -> DataFrame:
    """Roll up sales into a grand total (``depth`` 0) and nested totals by month (1), fruit type (2) and store (3)."""
    monthly_totals = (
        _join_sales_with_facts(tables, PRODUCTS, PURCHASES)
        .groupBy(trunc("sale_date", "month").alias("month"), "type_id", "store_id")
        .agg(
            count("*").alias("units"),
            F.sum("price").alias("revenue"),
            F.sum(_margin()).alias("margin"),
        )
    )
    rollup_cols = ["sale_month", "fruit_type", "store"]
    with_names = star.with_dimension_names(
        monthly_totals, tables, [TYPE, STORE]
    ).withColumn("sale_month", date_format("month", "yyyy-MM"))
    rollup = with_names.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
        sum_money("margin").alias("margin"),
    )
    return rollup.select("depth", *rollup_cols, "units", "revenue", "margin")


def daily_inventory_flow(tables: Tables) -> DataFrame:
    """Aggregate purchases and sales by fruit type and day, with a running stock balance."""
    purchases = tables[PURCHASES].withColumns(
        {"trade_date": col("purchase_date"), "n_bought": lit(1)}
    )
    sales = tables[SALES].withColumns(
        {"trade_date": col("sale_date"), "n_sold": lit(1), "revenue": col("price")}
    )
    transactions = union_by_name([purchases, sales]).filter(
        col("trade_date").isNotNull()
    )
    aggs = [
        *(total(name).alias(name) for name in ("n_bought", "n_sold")),
        *(sum_money(name).alias(name) for name in ("cost", "revenue")),
    ]
    totals_by_id = (
        star.with_facts(transactions, tables[PRODUCTS])
        .groupBy("type_id", "trade_date")
        .agg(*aggs)
    )
    daily_totals = (
        star.with_dimension_names(totals_by_id, tables, [TYPE])
        .groupBy("fruit_type", "trade_date")
        .agg(*aggs)
    )
    # Each fruit type has one row per day here, so the number of days bounds the window partition size.
    cumulative_window = (
        Window.partitionBy("fruit_type")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_totals.withColumn(
        "stock", F.sum(col("n_bought") - col("n_sold")).over(cumulative_window)
    )
