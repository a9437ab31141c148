"""Tests that each job with a reference SQL query matches it on regular, skewed and empty tables."""

import pytest

from lotlens.plans import (
    catalog,
    catalog_sql,
    dashboard,
    dashboard_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    warehouse,
    warehouse_sql,
)
from lotlens.streaming import jobs as streams
from lotlens.streaming import jobs_sql as streams_sql
from tests.comparing import assert_matches_sql

MODULES = [
    (ingestion, ingestion_sql),
    (quality, quality_sql),
    (warehouse, warehouse_sql),
    (dashboard, dashboard_sql),
    (scores, scores_sql),
    (catalog, catalog_sql),
    (streams, streams_sql),
]
SQL_CASES = [
    pytest.param(getattr(job_module, name.lower()), sql, id=name.lower())
    for job_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name[0].isupper() and hasattr(job_module, name.lower())
]
REPRESENTATIVE_JOBS = (
    "training_extract",
    "weight_review",
    "upsert_warehouse",
    "star_view",
    "tune_and_route",
    "duplicate_photos",
    "stream_store_tonnage",
)


@pytest.mark.parametrize(("job", "sql"), SQL_CASES)
def test_job_matches_reference_sql(spark, source, job, sql):
    assert_matches_sql(job(spark, source), sql, source)


@pytest.mark.parametrize("kind", ["rough", "empty"])
@pytest.mark.parametrize(
    ("job", "sql"), [case for case in SQL_CASES if case.id in REPRESENTATIVE_JOBS]
)
def test_large_input_plans_handle_skewed_keys_and_empty_tables(
    spark, request, as_if_large, job, sql, kind
):
    source = request.getfixturevalue(kind)
    assert_matches_sql(job(spark, source), sql, source)
