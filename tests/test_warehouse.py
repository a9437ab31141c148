"""Tests for the outputs and rerun behaviour of the cleaning, warehouse and dashboard jobs."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from lotlens.operators import star
from lotlens.plans import dashboard, ingestion, quality, warehouse
from lotlens.sources.csv_files import read_csv, write_csv
from lotlens.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.datasets import append_rows, read_output_table


def test_cleaning_report_counts_reconcile(spark, small, output):
    cleaned_df = ingestion.clean_trade_records(spark, small, output)
    n_read, n_cleaned, n_superseded, n_quarantined = read_output_table(
        spark, output, "cleaning_report"
    ).first()
    assert (
        n_read
        == n_cleaned + n_superseded + n_quarantined
        == read_output_table(spark, small, "trade_records").count()
    )
    assert (n_cleaned, n_quarantined) == (
        cleaned_df.count(),
        read_output_table(spark, output, "rejected_records").count(),
    )
    assert n_superseded and n_quarantined


def test_weight_review_includes_photo_content(spark, small, output):
    quality.weight_review(spark, small, output)
    content_by_path = dict(
        read_output_table(spark, small, "photo_files")
        .select("path", "content")
        .collect()
    )
    rows = read_output_table(spark, output, "weight_review").collect()
    assert any(row.content for row in rows) and all(
        row.content == content_by_path.get(row.photo_path) for row in rows
    )


def test_json_documents_round_trip_through_star_schema(spark, small, tmp_path):
    export_dir = str(tmp_path / "exports")
    warehouse_dir = str(tmp_path / "loaded")
    warehouse.etl_json_to_star(spark, small, export_dir)
    warehouse.etl_json_to_star(spark, small, export_dir)
    counts = warehouse.load_exports(
        spark, export_dir, warehouse_dir, database="from_json"
    ).collect()
    assert len(counts) == 7 and all(row.n_loaded == row.n_read > 0 for row in counts)
    restored_df = dashboard.star_view(spark, warehouse_dir).drop("sold")
    received_at_by_id = dict(
        read_output_table(spark, small, "trade_docs")
        .select("doc_id", "received_at")
        .collect()
    )
    valid_df = (
        ingestion.ingest_json_sources(spark, small)
        .filter("status = 'ok'")
        .selectExpr("* EXCEPT (weight)", "abs(weight) weight")
    )
    latest_by_item = {
        row.item_id: row
        for row in sorted(
            valid_df.collect(),
            key=lambda row: (received_at_by_id[row.doc_id], row.doc_id),
        )
    }
    assert_same_rows(
        restored_df.collect(),
        [
            [row[name] for name in restored_df.columns]
            for row in latest_by_item.values()
        ],
    )


def test_load_preserves_values_and_accounts_for_every_row(spark, rough, output):
    warehouse.load_warehouse(spark, rough, output)
    warehouse.load_warehouse(spark, rough, output)
    rejected_rows = read_output_table(spark, output, "rejected_rows").collect()
    assert {"unknown_item_id", "unknown_type_id", "unknown_store_id"} <= {
        row.reason for row in rejected_rows
    }
    for name in star.PRIMARY_KEYS:
        loaded_df = spark.sql(f"SELECT * FROM warehouse.{name}").drop(
            "purchase_month", "sale_month"
        )
        table_rejects = [
            [row[column] for column in loaded_df.columns]
            for row in rejected_rows
            if row.table_name == name
        ]
        assert_same_rows(
            loaded_df.collect() + table_rejects,
            read_output_table(spark, rough, name).collect(),
            0,
        )


def test_duplicate_primary_key_aborts_load(spark, tiny, tmp_path):
    export_dir = str(tmp_path / "exports")
    warehouse.etl_json_to_star(spark, tiny, export_dir)
    sales_path = f"{export_dir}/sale_facts.csv"
    write_csv(
        read_csv(spark, sales_path, SCHEMAS["sale_facts"]).limit(1),
        sales_path,
        "append",
    )
    with pytest.raises(star.KeyConstraintError, match="sale_facts: 1 x"):
        warehouse.load_exports(spark, export_dir, database="never_made")
    assert not spark.catalog.databaseExists("never_made")


def test_orphaned_foreign_key_fails_validation(spark, small):
    with pytest.raises(star.KeyConstraintError, match="unknown_store_id"):
        star.validate_keys(
            {name: read_output_table(spark, small, name) for name in star.PRIMARY_KEYS},
            foreign=True,
        )


def test_upsert_is_idempotent(spark, tiny, tmp_path):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    warehouse.upsert_warehouse(spark, tiny, first_output)
    read_output_table(spark, tiny, "trade_records").write.parquet(
        f"{first_output}/trade_records.parquet"
    )
    assert {
        row.action
        for row in warehouse.upsert_warehouse(
            spark, first_output, second_output
        ).collect()
    } == {"kept", "updated"}
    for name in star.PRIMARY_KEYS:
        assert_same_rows(
            read_output_table(spark, second_output, name).collect(),
            read_output_table(spark, first_output, name).collect(),
            0,
        )
    assert warehouse.extend_dimensions(spark, first_output).filter("is_new").isEmpty()


def test_correction_can_delete_sale_fact(spark, tmp_path, output):
    source = tmp_path / "source"
    sale = {"item_id": "x", "sale_date": date(2024, 1, 2), "price": Decimal("1.00")}
    for name in star.PRIMARY_KEYS:
        append_rows(
            spark,
            source,
            name,
            [sale, sale | {"item_id": "y"}] if name == star.SALES else [],
        )
    record = {
        "record_id": 1,
        "received_at": datetime(2024, 7, 1),
        "item_id": " x",
        "brand": "New ",
        "store": " ",
    }
    append_rows(spark, source, "trade_records", [record])
    merged_df = warehouse.upsert_warehouse(spark, str(source), output).select(
        "item_id", "brand_id", "sold", "action"
    )
    assert_same_rows(
        merged_df.collect(), [("x", 0, False, "updated"), ("y", None, True, "kept")]
    )
    assert [
        row.item_id for row in read_output_table(spark, output, star.SALES).collect()
    ] == ["y"]


def test_upsert_rejects_same_source_and_output_path(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        warehouse.upsert_warehouse(spark, str(tmp_path), f"file://{tmp_path}/")


def test_dashboard_refresh_overwrites_aggregates(spark, small, tiny, output):
    dashboard.refresh_dashboard(spark, small, output)
    dashboard.refresh_dashboard(spark, tiny, output)
    for dimension in ("day", "type", "brand", "supplier", "store"):
        (units,) = spark.sql(
            f"SELECT sum(units) FROM dashboard.sales_by_{dimension}"
        ).first()
        assert units == read_output_table(spark, tiny, star.SALES).count()
