"""Tests for strict parsing of depot JSON documents. The invalid documents are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from lotlens.operators import documents
from lotlens.plans import ingestion
from lotlens.sources.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.datasets import read_output_table

STATUSES = {
    "malformed": [
        None,
        "",
        "null",
        '"text"',
        '[{"item_id": "a"}]',
        '{"item_id": "a"',
        '{"item_id": "a"} and more',
        '{"item_id": "a"}]',
        '{"item_id": "a"},1]',
        '{"item_id": "a"}{"item_id": "b"}',
        '{"item_id": "a"},{"item_id": "b"}',
        '{"item_id": "a", "item_id": "a"}',
        '{"item_id": "a", "x": 1, "\\u0078": 2}',
        '{"item_id": "a", "x": {"k": 1, "k": 2}, "x": 3}',
        '{"item_id": "a", "x": {"k": 1, "k": 2,}}',
        '{"item_id": "a",}',
        "{'item_id': 'a'}",
        '{"item_id": "a", "weight": NaN}',
        '{"item_id": "a", "weight": 01}',
        '{"item_id": "line\nbreak"}',
    ],
    "bad_field": [
        '{"item_id": 7}',
        '{"brand": ["x"]}',
        '{"item_id": "a", "store": {"name": "x"}}',
        '{"item_id": "a", "weight": "12"}',
        '{"item_id": "a", "weight": true}',
        '{"item_id": "a", "weight": 1e999}',
        '{"item_id": "a", "cost": 9999999999999999.995}',
        '{"item_id": "a", "price": 1e16}',
        '{"item_id": "a", "sale_date": "2023-02-29"}',
        '{"item_id": "a", "sale_date": "2024-2-9"}',
        '{"item_id": "a", "sale_date": " 2024-02-09"}',
        '{"item_id": "a", "sale_date": "2024-02-09\\n"}',
        '{"item_id": "a", "sale_date": "0000-01-01"}',
        '{"item_id": "a", "purchase_date": ""}',
        '{"item_id": "a", "purchase_date": 20240209}',
    ],
    "no_id": [
        "{}",
        '{"item_id": null, "weight": 1}',
        '{"item_id": "  "}',
        '{"Item_ID": "a"}',
        '{"x": {"item_id": "a"}}',
    ],
    "ok": [
        ' {\n"item_id" : "a" }\r\n',
        '{"item_id": "\\t"}',
        '{"item_id":"a","extra":{"k":1,"k":2}}',
        '{"x": [{"k": "}\\"$1", "k": {"k": 1, "k": 1}}], "y": "{", "item_id": "a"}',
        '{"item_id": "a", "Weight": "x", "weight": null, "": []}',
    ],
}


def make_documents_df(spark, bodies):
    rows = [
        (doc_id, "north/a.json", datetime(2024, 11, 1), body)
        for doc_id, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, SCHEMAS["trade_docs"])


def test_parse_documents_assigns_statuses(spark):
    cases = [(body, status) for status, bodies in STATUSES.items() for body in bodies]
    rows = (
        documents.parse_documents(make_documents_df(spark, [body for body, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(body, row.status) for (body, _), row in zip(cases, rows)] == cases
    assert all(
        row[field] is None
        for row in rows
        if row.status != "ok"
        for field in documents.FIELDS
    )


def test_parse_documents_normalizes_and_casts_values(spark):
    bodies = [
        '{"item_id": " \\u00f1\\"1 ", "brand": " ", "weight": -2, '
        '"cost": 1.005, "price": -2.675e0, "sale_date": "2024-02-29"}',
        '{"item_id": "b", "weight": 1.5E2, "cost": 9999999999999999.994, "price": 0.00499999999999999999}',
        '{"item_id": "c", "cost": 4.99999999999999999e-3, "price": 9.99999999999999999e15}',
        '{"x": {"cost": 1, "cost": 2}, "item_id": "d", "brand": "{", "cost": 1005e-3, "price": 1e-999999999}',
    ]
    parsed_df = documents.parse_documents(make_documents_df(spark, bodies))
    expected = [
        ('ñ"1', None, -2.0, Decimal("1.01"), Decimal("-2.68"), date(2024, 2, 29)),
        ("b", None, 150.0, Decimal("9999999999999999.99"), Decimal("0.00"), None),
        ("c", None, None, Decimal("0.00"), Decimal("9999999999999999.99"), None),
        ("d", "{", None, Decimal("1.01"), Decimal("0.00"), None),
    ]
    assert_same_rows(
        parsed_df.select(
            "item_id", "brand", "weight", "cost", "price", "sale_date"
        ).collect(),
        expected,
    )


def test_profile_fields_counts_empty_objects_and_skips_malformed_documents(spark):
    bodies = [
        '{"a.b": "1", "n": {"x": 1, "x": 2}}',
        '{"a.b": 1, "": null}',
        '{"l": [], "t": false}',
        "{}",
        "{",
        "[]",
    ]
    fields = [
        ("a.b", "string"),
        ("a.b", "number"),
        ("n", "object"),
        ("", "null"),
        ("l", "array"),
        ("t", "boolean"),
    ]
    expected = [("north", *field, 1, 0.25) for field in fields]
    assert_same_rows(
        documents.profile_fields(make_documents_df(spark, bodies)).collect(), expected
    )


def test_json_ingestion_is_idempotent(spark, small, output):
    ingestion.ingest_json_sources(spark, small, output)
    result_df = ingestion.ingest_json_sources(spark, small, output)
    wide_df = read_output_table(spark, output, "wide_documents")
    rejected_df = read_output_table(spark, output, "rejected_documents")
    assert_same_rows(
        wide_df.drop("received_at").collect(),
        result_df.filter("status = 'ok'").drop("status").collect(),
    )
    expected_df = read_output_table(spark, small, "trade_docs").join(
        result_df.filter("status <> 'ok'").select("doc_id", "status"), "doc_id"
    )
    assert_same_rows(rejected_df.collect(), expected_df.collect())
