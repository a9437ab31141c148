"""Input table schemas and readers. Each table is stored in the source directory as ``<name>.parquet``."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotlens.sources.storage import exists

SCHEMAS = {
    "trade_docs": "doc_id bigint, source_file string, received_at timestamp_ntz, body string",
    "trade_records": (
        "record_id bigint, received_at timestamp_ntz, item_id string, fruit_type string, brand string, "
        "supplier string, store string, weight double, scale_code string, purchase_date date, cost decimal(18,2), "
        "sale_date date, price decimal(18,2), photo_path string, remark string"
    ),
    "product_facts": "item_id string, weight double, type_id bigint, brand_id bigint",
    "purchase_facts": "item_id string, purchase_date date, cost decimal(18,2), supplier_id bigint",
    "sale_facts": "item_id string, sale_date date, price decimal(18,2), store_id bigint",
    "fruit_types": "type_id bigint, name string",
    "fruit_brands": "brand_id bigint, name string",
    "fruit_suppliers": "supplier_id bigint, name string",
    "fruit_stores": "store_id bigint, name string",
    "photo_files": "path string, modified_at timestamp_ntz, content binary",
    "photo_scores": (
        "score_id bigint, model_tag string, path string, scored_at timestamp_ntz, label int, probs array<float>"
    ),
    "network_weights": "tensor string, shape array<int>, weights array<float>",
}
# Maps each month-partitioned table to (date column, partition column). The partition value is the month's first day.
MONTH_PARTITIONED_TABLES = {
    "purchase_facts": ("purchase_date", "purchase_month"),
    "sale_facts": ("sale_date", "sale_month"),
}


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path in a source or output directory. The path may be a single file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the table exists in the source directory."""
    return exists(spark, table_path(source, name))


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _drop_partition_column(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name)), name
    )


def read_months(
    spark: SparkSession,
    source: str,
    name: str,
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Read one of ``MONTH_PARTITIONED_TABLES``, pruning to the months from ``start`` to ``end`` if partitioned."""
    df, (_, month_col) = (
        spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name)),
        MONTH_PARTITIONED_TABLES[name],
    )
    if month_col in df.columns:
        df = df.filter(col(month_col).between(start.replace(day=1), end))
    return _drop_partition_column(df, name)


def _drop_partition_column(df: DataFrame, name: str) -> DataFrame:
    return (
        df.drop(MONTH_PARTITIONED_TABLES[name][1])
        if name in MONTH_PARTITIONED_TABLES
        else df
    )


def stream_table(
    spark: SparkSession, source: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a plain path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(table_path(source, "{" + name + "}"))


class SourceTables(dict[str, DataFrame]):
    """Source tables keyed by name. Tables are loaded lazily, so unused ones need not exist."""

    def __init__(self, spark: SparkSession, source: str):
        super().__init__()
        self.spark, self.source = spark, source

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, read_table(self.spark, self.source, name))
