"""Physical plan tests for the relational jobs: pruning, predicate pushdown, and no Python UDFs or cross joins."""

import contextlib
import io
import re

import pytest

from lotlens.operators import archive, records, star, weights
from lotlens.plans import catalog, dashboard, quality, scores, warehouse
from lotlens.sources.tables import SourceTables, read_table


def explain_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_scanned_columns(df) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: (.*)", explain_plan(df))
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "job",
    [
        quality.duplicate_records,
        quality.daily_tonnage,
        quality.weight_histogram,
        dashboard.star_view,
        dashboard.top_sales,
        dashboard.kpi_summary,
        scores.confusion_matrix,
        scores.confidence_density,
        scores.threshold_sweep,
        catalog.stratified_split,
        catalog.shuffled_batches,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny, job):
    assert not re.search(
        "EvalPython|InArrow|InPandas|CartesianProduct|NestedLoopJoin",
        explain_plan(job(spark, tiny)),
    )


def test_unused_columns_are_pruned(spark, tiny):
    assert get_scanned_columns(quality.date_gaps(spark, tiny)) == {
        "purchase_date",
        "sale_date",
    }
    assert get_scanned_columns(scores.threshold_sweep(spark, tiny)) == {
        "model_tag",
        "label",
        "probs",
    }
    assert get_scanned_columns(catalog.select_exemplars(spark, tiny)) == {"path"}
    assert "remark" not in get_scanned_columns(quality.duplicate_records(spark, tiny))


def test_path_filters_are_pushed_down_as_in_lists_or_folder_ranges(
    spark, tiny, monkeypatch
):
    files_df = read_table(spark, tiny, "photo_files")
    paths_df = files_df.select("path").orderBy("path").limit(25)
    filtered_df = archive.with_content(paths_df, files_df)
    monkeypatch.setattr(archive, "_MAX_FILTER_PATHS", 24)
    joined_df = archive.with_content(paths_df, files_df)
    assert "In(path" in explain_plan(filtered_df) and "In(path" not in explain_plan(
        joined_df
    )
    assert "GreaterThanOrEqual(path" in explain_plan(joined_df)
    assert (
        sorted(filtered_df.collect())
        == sorted(joined_df.collect())
        == sorted(files_df.collect())[:25]
    )


def test_date_range_filter_is_pushed_down(spark, tiny):
    assert "GreaterThanOrEqual(sale_date,2024-03-15)" in explain_plan(
        dashboard.sales_between(spark, tiny)
    )


@pytest.mark.parametrize(
    "job", [scores.confident_errors, catalog.sample_per_class, catalog.select_exemplars]
)
def test_top_n_limit_is_applied_before_shuffle(spark, tiny, job):
    assert re.search(r"row_number\(\), \d+, Partial", explain_plan(job(spark, tiny)))


def test_latest_records_are_partially_aggregated_before_shuffle(spark, tiny):
    assert "partial_max_by" in explain_plan(quality.daily_tonnage(spark, tiny))


def test_date_range_filter_prunes_sale_month_partitions(spark, tiny, output):
    warehouse.load_warehouse(spark, tiny, output)
    sales_df = dashboard.sales_between(spark, output)
    assert re.search(
        r"PartitionFilters: .*sale_month#\d+ >= 2024-03-01", explain_plan(sales_df)
    )
    in_range = "sale_date BETWEEN '2024-03-15' AND '2024-04-15'"
    assert (
        sales_df.count()
        == read_table(spark, output, "sale_facts").where(in_range).count()
        > 0
    )


def test_upsert_shuffles_records_once(spark, tiny):
    tables = SourceTables(spark, tiny)
    current_df = records.get_current_records(
        tables["trade_records"], records.TRADE_COLUMNS, joinable=True
    )
    merged_df = star.upsert_items(
        star.combine_facts(tables), star.encode_items(current_df, tables)
    )
    assert explain_plan(merged_df).count("hashpartitioning") == 2


def test_photos_are_prefiltered_and_shuffled_once(spark, small, as_if_large):
    files_df = read_table(spark, small, "photo_files")
    paths_df = files_df.selectExpr("path AS photo_path").where(
        "crc32(photo_path) % 20 = 0"
    )
    assert (
        paths_df.count()
        == archive.prefilter_referenced_files(files_df, paths_df).count()
        < files_df.count() / 10
    )
    nodes = re.findall(
        r"^\(\d+\) (\w+).*\n(.*content#.*)",
        explain_plan(weights.attach_photos(paths_df, files_df)),
        re.MULTILINE,
    )
    assert [name for name, _ in nodes if "Join" in name or "Exchange" in name] == [
        "Exchange"
    ]
    assert "LeftSemi" in explain_plan(
        archive.prefilter_referenced_files(files_df, paths_df)
    )
    assert not re.search(
        r"Exchange\n.*content#",
        explain_plan(archive.prefilter_referenced_files(files_df, paths_df)),
    )
