"""Jobs that build, load and update the star schema.

The jobs are idempotent: each leaves its input unchanged and overwrites its own tables, so it is safe to rerun.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from lotlens.functions.values import total
from lotlens.operators import documents, records, star
from lotlens.operators.joins import union_by_name
from lotlens.plans.ingestion import parse_and_materialize
from lotlens.session import materialize, run_concurrently
from lotlens.sources.csv_files import read_csv
from lotlens.sources.folders import read_documents
from lotlens.sources.output import Output
from lotlens.sources.tables import SCHEMAS, SourceTables, read_table


def _select_item_columns(items: DataFrame, *extra_cols: str) -> DataFrame:
    return items.select(
        "item_id",
        *star.FACT_COLUMNS,
        col(f"in_{star.SALES}").alias("sold"),
        *extra_cols,
    )


def etl_json_to_star(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build a new star schema from raw JSON and export it for loading into a database.

    Writes the seven tables as CSV, plus ``rejected_documents``. Returns the items read back from the fact tables.
    """
    out = Output(spark, output)
    parsed = parse_and_materialize(read_documents(spark, source))
    items = materialize(
        documents.get_latest_items(
            documents.accepted_documents(parsed).drop("source_file")
        )
    )
    members = out.tables(
        {
            "dimension_members": star.build_dimensions(items, "doc_id"),
            "rejected_documents": documents.rejected_documents(parsed),
        }
    )["dimension_members"]
    dimensions = star.split_dimensions(members)
    written = out.csvs(
        dimensions | star.split_facts(star.encode_items(items, dimensions))
    )
    star.validate_keys(written, foreign=True)
    return _select_item_columns(star.combine_facts(written))


def load_warehouse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str = "warehouse",
) -> DataFrame:
    """Export the seven tables as CSV and load the files into ``database`` using :func:`load_exports`."""
    out = Output(spark, output).apart_from(source)
    out.csvs({name: read_table(spark, source, name) for name in star.PRIMARY_KEYS})
    return load_exports(spark, out.location, out.location, database=database)


def load_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    database: str = "warehouse",
) -> DataFrame:
    """Load the seven CSV exports into SQL tables in ``database``, enforcing key constraints.

    A primary key violation aborts the load before anything is published. Rows that violate a foreign key are written
    to ``rejected_rows``, as are purchases and sales of rejected products. Returns row counts per table.
    """
    out = Output(spark, output)
    exports = {
        name: read_csv(spark, f"{source}/{name}.csv", SCHEMAS[name])
        for name in star.PRIMARY_KEYS
    }
    star.validate_keys(exports)

    def filter_valid_rows(df: DataFrame) -> DataFrame:
        return df.filter(col("reason").isNull()).drop("reason")

    flagged_facts = {
        star.PRODUCTS: materialize(
            star.flag_foreign_key_violations(exports[star.PRODUCTS], exports)
        )
    }
    trades = {
        name: star.flag_foreign_key_violations(
            exports[name], exports, filter_valid_rows(flagged_facts[star.PRODUCTS])
        )
        for name in (star.PURCHASES, star.SALES)
    }
    flagged_facts |= zip(
        trades,
        run_concurrently(spark, *(partial(materialize, df) for df in trades.values())),
    )
    violations = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in flagged_facts.items()
    ).dropna(subset="reason")
    loaded, rejected = run_concurrently(
        spark,
        partial(
            out.publish,
            database,
            exports
            | {name: filter_valid_rows(df) for name, df in flagged_facts.items()},
        ),
        partial(out.table, "rejected_rows", violations),
    )
    # The materialized facts have the same rows as their CSV files and are faster to count.
    read_counts = _count_table_rows(exports | flagged_facts, "n_read")
    counts = union_by_name(
        [
            read_counts,
            _count_table_rows(loaded, "n_loaded"),
            rejected.select("table_name", lit(1).alias("n_rejected")),
        ]
    )
    return counts.groupBy("table_name").agg(
        *(total(name).alias(name) for name in counts.columns[1:])
    )


def _count_table_rows(tables: star.Tables, count_col: str) -> DataFrame:
    return union_by_name(
        df.agg(lit(name).alias("table_name"), count("*").alias(count_col))
        for name, df in tables.items()
    )


def _build_extended_members(spark: SparkSession, source: str) -> DataFrame:
    members = star.union_dimensions(SourceTables(spark, source))
    return materialize(
        star.add_new_members(
            members, read_table(spark, source, "trade_records"), "record_id"
        )
    )


def extend_dimensions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add new dimension members from the trade records, preserving existing surrogate keys.

    Writes the four extended dimensions and returns their members, with new ones flagged.
    """
    out = Output(spark, output).apart_from(source)
    members = _build_extended_members(spark, source)
    out.tables(star.split_dimensions(members))
    return members


def upsert_warehouse(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected trade records into a copy of the warehouse.

    Writes the seven merged tables and ``rejected_records``. Returns each item with its merge action.
    """
    out = Output(spark, output).apart_from(source)
    raw_records = read_table(spark, source, "trade_records")
    dimensions = out.tables(
        star.split_dimensions(_build_extended_members(spark, source))
    )
    incoming = star.encode_items(
        records.get_current_records(raw_records, records.TRADE_COLUMNS, joinable=True),
        dimensions,
    )
    merged = materialize(
        star.upsert_items(star.combine_facts(SourceTables(spark, source)), incoming)
    )
    written = out.tables(
        star.split_facts(merged)
        | {"rejected_records": records.get_unidentified_records(raw_records)}
    )
    star.validate_keys({fact: written[fact] for fact in star.FACTS})
    return _select_item_columns(merged, "action")
