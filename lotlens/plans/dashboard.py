"""Jobs that compute business metrics from the warehouse and feed the dashboard."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.operators import kpis, star
from lotlens.session import materialize
from lotlens.sources.output import Output
from lotlens.sources.tables import SourceTables, read_months


def star_view(spark: SparkSession, source: str) -> DataFrame:
    """Return a denormalised view of each product's purchase and sale, with dimension ids resolved to names."""
    return star.denormalize_items(SourceTables(spark, source))


def best_selling_type(spark: SparkSession, source: str) -> DataFrame:
    """Return the best-selling fruit type by units, by weight and by revenue."""
    return kpis.best_sellers(SourceTables(spark, source))


def top_sales(spark: SparkSession, source: str, *, k: int = 3) -> DataFrame:
    """List the top ``k`` individual sales, days, fruit types, brands, suppliers and stores by revenue."""
    return kpis.top_by_revenue(SourceTables(spark, source), k)


def sales_between(
    spark: SparkSession,
    source: str,
    *,
    start: str = "2024-03-15",
    end: str = "2024-04-15",
) -> DataFrame:
    """List the sales in an inclusive date range, with their fruit type and store."""
    start_date = datetime.date.fromisoformat(start)
    end_date = datetime.date.fromisoformat(end)
    tables = SourceTables(spark, source)
    tables[star.SALES] = read_months(spark, source, star.SALES, start_date, end_date)
    return kpis.sales_in_range(tables, start_date, end_date)


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Compute the dashboard's summary KPIs for purchases, products and sales."""
    return kpis.summary_kpis(SourceTables(spark, source))


def kpi_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up sales by month, fruit type and store for dashboard drill-down."""
    return kpis.sales_rollup(SourceTables(spark, source))


def daily_purchases_and_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate purchases and sales by day and fruit type, with the running stock balance."""
    return kpis.daily_inventory_flow(SourceTables(spark, source))


def refresh_dashboard(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str = "dashboard",
) -> DataFrame:
    """Publish the sales aggregates for the dashboard's charts, overwriting the existing tables.

    The SQL tables are ``sales_by_day``, ``_type``, ``_brand``, ``_supplier`` and ``_store`` in ``database``.
    """
    aggregates = materialize(kpis.sales_breakdowns(SourceTables(spark, source)))
    breakdowns = ["day", *(dimension.name for dimension in star.DIMENSIONS)]
    tables = {
        f"sales_by_{name}": aggregates.filter(col("breakdown") == name).drop(
            "breakdown"
        )
        for name in breakdowns
    }
    Output(spark, output).publish(database, tables)
    return aggregates
