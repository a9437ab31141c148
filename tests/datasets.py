"""Helpers for building test datasets."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lotlens.sources.tables import SCHEMAS, table_path

NULLABLE_COLUMNS = {
    "trade_docs": ["body"],
    "trade_records": [
        "item_id",
        "fruit_type",
        "store",
        "weight",
        "scale_code",
        "sale_date",
        "price",
        "photo_path",
    ],
    "product_facts": ["weight", "type_id", "brand_id"],
    "purchase_facts": ["purchase_date", "cost", "supplier_id"],
    "sale_facts": ["sale_date", "price", "store_id"],
    "photo_files": ["content"],
    "photo_scores": ["label", "probs"],
}


def write_skewed_tables(source: str, base_dir: Path) -> str:
    """Copy the tables, setting each nullable column to one hot value in about a third of rows and null in about 5%."""
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        # Rows with the same value in the first column are duplicates and must remain identical.
        keys, key_indices = np.unique(table.column(0).to_numpy(), return_inverse=True)
        for column in NULLABLE_COLUMNS.get(name, []):
            draws = rng.random(len(keys))[key_indices]
            values = pc.if_else(
                draws < 1 / 3, table[column].drop_null()[1], table[column]
            )
            table = table.set_column(
                table.column_names.index(column),
                column,
                pc.if_else(draws > 0.95, None, values),
            )
        table_dir = Path(table_path(str(base_dir), name))
        table_dir.mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(base_dir)


def write_empty_tables(source: str, base_dir: Path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(source, name))
        pq.write_table(
            table if name == "network_weights" else table.slice(0, 0),
            table_path(str(base_dir), name),
        )
    return str(base_dir)


def append_rows(spark, base_dir, name: str, rows: list[dict]) -> str:
    """Append rows to a table as a single file. Missing columns default to null."""
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(1).write.parquet(
        table_path(str(base_dir), name), "append"
    )
    return str(base_dir)


def read_output_table(spark, base_dir, name: str):
    """Read a Parquet table written by a job."""
    return spark.read.parquet(table_path(str(base_dir), name))


def read_array_element_metadata(base_dir, name: str, column: str):
    """Return the Parquet schema and one column chunk's metadata for the elements of an array column."""
    footers = map(
        pq.read_metadata, pq.ParquetDataset(table_path(str(base_dir), name)).files
    )
    footer = next(footer for footer in footers if footer.num_rows)
    column_index = next(
        i
        for i in range(footer.num_columns)
        if footer.schema.column(i).path.startswith(f"{column}.")
    )
    return footer.schema.column(column_index), footer.row_group(0).column(column_index)


# Also runs a test on the ``rough`` and ``empty`` datasets, even when tests marked ``thorough`` are excluded.
parametrize_sources = pytest.mark.parametrize(
    "source", ["small", "rough", "empty"], indirect=True
)
