"""Read and write tables in a job's output directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from lotlens.session import new_scratch_path, preferring, run_concurrently
from lotlens.sources.csv_files import read_csv, write_csv
from lotlens.sources.storage import is_complete, qualify_path
from lotlens.sources.tables import MONTH_PARTITIONED_TABLES, table_path

# Parquet's defaults suit small values. Small row groups also help readers, which may load a whole group at once.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.row.count.limit": "256",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
_LEGACY_PARQUET_CONF = {"spark.sql.parquet.writeLegacyFormat": "true"}


class Output:
    """An output directory of named tables, defaulting to a new scratch path in the cluster's shared directory.

    Each write overwrites only the named table, so reruns never duplicate rows. The layout matches a source directory,
    so one job's output can be the next job's source. Write methods return the table read back from storage.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = qualify_path(spark, location or new_scratch_path(spark))

    def apart_from(self, source: str) -> "Output":
        """Validate that the output location differs from ``source``, for jobs that would overwrite their inputs."""
        if self.location == qualify_path(self.spark, source):
            raise ValueError(
                f"the output folder must differ from the source folder {source}"
            )
        return self

    def path(self, name: str) -> str:
        """Return the path of a non-Parquet artifact in the output directory."""
        return f"{self.location}/{name}"

    def has_table(self, name: str) -> bool:
        """Return whether the Parquet table was fully written by this run or an earlier one."""
        return is_complete(self.spark, table_path(self.location, name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the output directory."""
        return self.spark.read.parquet(table_path(self.location, name))

    def table(
        self, name: str, df: DataFrame, partition_col: str | None = None, **options: str
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by ``partition_col``."""
        path = table_path(self.location, name)
        df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy=partition_col
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def bulky_table(
        self, name: str, df: DataFrame, partition_col: str | None = None
    ) -> DataFrame:
        """Write a Parquet table with options tuned for large rows, such as images or long vectors."""
        return self.table(name, df, partition_col, **_LARGE_ROW_WRITE_OPTIONS)

    def png_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a large-row table of uncompressed PNGs, whose filtered scanlines benefit from a higher zstd level."""
        return self.table(
            name,
            df,
            **_LARGE_ROW_WRITE_OPTIONS | {"parquet.compression.codec.zstd.level": "6"},
        )

    def vector_table(
        self,
        name: str,
        df: DataFrame,
        vector_col: str = "vector",
        few_values: bool = False,
    ) -> DataFrame:
        """Write a large-row table whose ``vector_col`` holds long arrays with a non-nullable element type.

        Per-element overhead dominates the write cost, so element statistics are disabled and arrays use Parquet's
        legacy two-level list encoding, which does not wrap each element in a group. Set ``few_values`` to enable
        dictionary encoding for low-cardinality elements.
        """
        element_options = {
            f"parquet.{kind}.statistics.enabled#{vector_col}.array": "false"
            for kind in ("column", "size")
        }
        element_options[f"parquet.enable.dictionary#{vector_col}.array"] = str(
            few_values
        ).lower()
        with preferring(self.spark, _LEGACY_PARQUET_CONF):
            return self.table(name, df, **_LARGE_ROW_WRITE_OPTIONS, **element_options)

    def tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple Parquet tables concurrently."""
        return self._each(self.table, tables)

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table as a directory of CSV files."""
        path = self.path(f"{name}.csv")
        write_csv(df, path, mode="overwrite")
        return read_csv(self.spark, path, df.schema)

    def csvs(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write multiple CSV tables concurrently."""
        return self._each(self.csv, tables)

    def publish(
        self, database: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write Parquet tables and register them in the session catalog as ``<database>.<name>`` for SQL queries.

        Purchases and sales are partitioned by month so that date range queries can prune partitions.
        """

        def save_table(name: str, df: DataFrame) -> DataFrame:
            path = table_path(self.location, name)
            output_df = df
            partition_col = None
            if name in MONTH_PARTITIONED_TABLES:
                date_col, partition_col = MONTH_PARTITIONED_TABLES[name]
                output_df = df.withColumn(partition_col, trunc(date_col, "month")).hint(
                    "rebalance", partition_col
                )
            output_df.write.saveAsTable(
                f"{database}.{name}", "parquet", "overwrite", partition_col, path=path
            )
            return (
                self.spark.read.schema(output_df.schema)
                .parquet(path)
                .select(*df.columns)
            )

        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": database, "location": self.location},
        )
        return self._each(save_table, tables)

    def _each(self, write_fn, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        written = run_concurrently(
            self.spark, *(partial(write_fn, name, df) for name, df in tables.items())
        )
        return dict(zip(tables, written))
