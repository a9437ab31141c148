"""Test the reports on a small sample dataset against hand-calculated expected results."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from lotlens.operators.archive import ExemplarRules
from lotlens.plans import catalog, dashboard, quality, scores
from lotlens.sources.tables import table_path
from tests.comparing import assert_same_rows
from tests.datasets import append_rows


def march_date(day):
    return day and date(2024, 3, day)


def to_decimal(amount):
    return None if amount is None else Decimal(amount)


def make_trade_record(
    record_id, hour, item_id, fruit_type, weight, scale_id, purchase_day, sale_day
):
    store, price = ("North", to_decimal(2)) if sale_day else (None, None)
    trade = march_date(purchase_day), to_decimal(1), march_date(sale_day), price
    return (
        record_id,
        datetime(2024, 3, 20, hour),
        item_id,
        fruit_type,
        "Sun",
        "Ana",
        store,
        weight,
        scale_id,
        *trade,
        None,
        None,
    )


def score(score_id, path, label, probs):
    return score_id, "m", path, datetime(2024, 3, 1), label, probs


TABLES = {
    "trade_records": [
        make_trade_record(1, 1, "A-1", "Fig", 100.0, "B01", 1, 2),
        make_trade_record(1, 1, "A-1", "Fig", 100.0, "B01", 1, 2),
        make_trade_record(2, 2, " A-1", "Fig", 200.0, "B07", 1, 5),
        make_trade_record(3, 1, "B-2", "Pear", 300.0, "B01", 2, 5),
        make_trade_record(4, 1, "C-3", "Pear", 500.0, "B07", 6, None),
        make_trade_record(5, 1, "ñ7", "PEAR", -100.0, "B07", 6, 2),
        (
            *make_trade_record(6, 1, None, None, math.nan, "B01", None, None)[:-2],
            "archive/Fig/gone.png",
            "hi",
        ),
    ],
    "product_facts": [
        ("a", 1000.0, 0, 0),
        ("b", 200.0, 1, 0),
        ("c", 300.0, 1, 0),
        ("d", math.nan, 0, 0),
    ],
    "purchase_facts": [
        (item, march_date(14), to_decimal(cost), 0)
        for item, cost in zip("abcd", [1, 2, None, 4])
    ],
    "sale_facts": [
        ("a", march_date(14), to_decimal(5), 0),
        ("b", march_date(15), to_decimal(3), 0),
        ("c", march_date(15), to_decimal(2), 9),
        ("x", None, to_decimal(-1), 0),
    ],
    "fruit_types": [(0, "Fig"), (1, "Pear")],
    "fruit_brands": [(0, "Sun")],
    "fruit_suppliers": [(0, "Ana")],
    "fruit_stores": [(0, "North")],
    "photo_files": [
        (path, datetime(2024, 3, 1), content)
        for path, content in {
            "archive/Fig/10.png": b"one",
            "archive/Fig/2.PNG": b"two",
            "archive/Pear/red/1.jpg": b"one",
            "archive/Pear/red/2.jpg": b"",
            "archive/Pear/total/1.jpg": b"",
            "archive/Pear/loose.png": None,
            "archive/Pear/notes.txt": b"one",
            "new/3.jpeg": b"one",
        }.items()
    ],
    "photo_scores": [
        score(1, "a", 0, [1.0, 0.0]),
        score(2, "b", 1, [0.5, 0.5]),
        score(3, "c", 1, [0.0, 0.75, 0.25]),
        score(4, "d", 0, [0.25, 0.75]),
        score(5, "e", None, None),
        score(6, "f", 0, [2.0, 0.0]),
    ],
}
# KDE bandwidth for the confidences 1, 0.5, 0.75 and 0.75, and the density at both endpoints (0.5 and 1).
BANDWIDTH = math.sqrt(1 / 24) * 4**-0.2
END_DENSITY = sum(
    math.exp(-((distance / BANDWIDTH) ** 2) / 2) for distance in (0, 0.25, 0.25, 0.5)
) / (4 * BANDWIDTH * math.sqrt(2 * math.pi))


def make_case(job, expected, where="true", **options):
    return pytest.param(job, options, where, expected, id=job.__name__)


CASES = [
    make_case(
        quality.identifier_patterns,
        [
            ("A-9", 4, 3, "A-1"),
            (" A-9", 1, 1, " A-1"),
            ("A9", 1, 1, "ñ7"),
            (None, 1, 0, None),
        ],
    ),
    make_case(
        quality.column_ranges,
        [
            ("weight", 7, 0, -100.0, 500.0, None, None, None, None),
            ("sale_date", 7, 2, None, None, march_date(2), march_date(5), None, None),
            ("item_id", 7, 1, None, None, None, None, 2, 4),
        ],
        "column_name IN ('weight', 'sale_date', 'item_id')",
    ),
    make_case(
        quality.date_gaps,
        [
            ("purchase_date", march_date(3), march_date(5), 3),
            ("sale_date", march_date(3), march_date(4), 2),
        ],
    ),
    make_case(quality.duplicate_records, [("A-1", 3, 2, 2, 2)]),
    make_case(
        quality.audit_trade_records,
        [
            ("ñ7", "fruit_type", 5, "unknown_name", "Pear"),
            ("ñ7", "sale_date", 5, "before_purchase", None),
        ],
    ),
    make_case(
        quality.daily_tonnage,
        [(march_date(2), 1, 1, 0.0001), (march_date(5), 2, 2, 0.0005)],
    ),
    make_case(
        quality.weight_histogram,
        [
            ("all", None, 0, -100.0, 2),
            ("all", None, 1, 200.0, 3),
            ("type", "Pear", 0, -100.0, 0),
            ("type", "Pear", 1, 200.0, 2),
        ],
        "scope = 'all' OR fruit_type = 'Pear'",
        bins=2,
    ),
    make_case(
        quality.weight_vs_baseline,
        [(0, 100.0, 4, 2, 8 / 3, 2 / 3), (1, 550.0, 0, 1, 4 / 3, 4 / 3)],
        bins=2,
    ),
    make_case(
        quality.scale_bias_estimate, [("B01", 2, 0.8, -20.0), ("B07", 2, 1.2, 20.0)]
    ),
    make_case(
        quality.correct_scale_readings,
        [
            (1, "B01", 100.0, 100.0, False, False),
            (5, "B07", -100.0, 40.0, True, True),
            (6, "B01", None, None, False, False),
        ],
        "record_id IN (1, 5, 6)",
        offset=20.0,
        gain=2.0,
    ),
    make_case(
        dashboard.best_selling_type,
        [("units", "Pear", 2.0), ("grams", "Fig", 1000.0), ("revenue", "Fig", 5.0)],
    ),
    make_case(
        dashboard.top_sales,
        [
            ("sale", 1, "a", 5),
            ("day", 1, "2024-03-14", 5),
            ("type", 1, "Fig", 5),
            ("brand", 1, "Sun", 10),
            ("supplier", 1, "Ana", 10),
            ("store", 1, "North", 7),
        ],
        k=1,
    ),
    make_case(
        dashboard.sales_between,
        [
            ("b", march_date(15), 3, "North", "Pear"),
            ("c", march_date(15), 2, None, "Pear"),
        ],
    ),
    make_case(dashboard.kpi_summary, [(4, 4, 4, 1, 1.5, 7, 9, 5)]),
    make_case(
        dashboard.kpi_rollup,
        [
            (
                depth,
                month,
                fruit_type,
                store,
                units,
                to_decimal(revenue),
                to_decimal(margin),
            )
            for depth, month, fruit_type, store, units, revenue, margin in [
                (0, None, None, None, 4, 9, 5),
                (1, "2024-03", None, None, 3, 10, 5),
                (1, None, None, None, 1, -1, 0),
                (2, "2024-03", "Fig", None, 1, 5, 4),
                (2, "2024-03", "Pear", None, 2, 5, 1),
                (2, None, None, None, 1, -1, 0),
                (3, "2024-03", "Fig", "North", 1, 5, 4),
                (3, "2024-03", "Pear", "North", 1, 3, 1),
                (3, "2024-03", "Pear", None, 1, 2, 0),
                (3, None, None, "North", 1, -1, 0),
            ]
        ],
    ),
    make_case(
        dashboard.daily_purchases_and_sales,
        [
            ("Fig", march_date(14), 2, 1, 5, 5, 1),
            ("Pear", march_date(14), 2, 0, 2, 0, 2),
            ("Pear", march_date(15), 0, 2, 0, 5, 0),
        ],
    ),
    make_case(
        catalog.class_counts,
        [("Pear", 4, 4 / 7, 1), ("Fig", 2, 2 / 7, 2), ("desconocido", 1, 1 / 7, 3)],
    ),
    make_case(
        catalog.class_hierarchy,
        [
            ("archive/Fig/10.png", "Fig", "Fig", "10.png"),
            ("archive/Fig/2.PNG", "Fig", "Fig", "2.PNG"),
            ("archive/Pear/red/1.jpg", "Pear", "red", "1.jpg"),
            ("archive/Pear/red/2.jpg", "Pear", "red", "2.jpg"),
        ],
    ),
    make_case(
        catalog.select_exemplars,
        [
            ("archive/Fig/10.png", "Fig", "Fig", "first"),
            ("archive/Pear/red/2.jpg", "Pear", "red", "last"),
        ],
        rules=ExemplarRules(take_last=["red"], count=1),
    ),
    make_case(
        catalog.duplicate_photos,
        [
            (path, "archive/Fig/10.png", 3, 2)
            for path in ("archive/Fig/10.png", "archive/Pear/red/1.jpg", "new/3.jpeg")
        ],
    ),
    make_case(
        catalog.photo_record_reconciliation,
        [("Fig", 2, 1, 2, 1), ("Pear", 4, 0, 4, 0), ("desconocido", 1, 0, 1, 0)],
    ),
    make_case(
        scores.preview_predictions,
        [(4, "m", "d", 0, 2), (5, "m", "e", None, None)],
        "score_id > 3",
    ),
    make_case(
        scores.top_classes,
        [
            (2, 0, 0.5, 1, 0.5, None, None, 0.0, False),
            (3, 1, 0.75, 2, 0.25, 0, 0.0, 0.5, True),
        ],
        "score_id IN (2, 3, 5, 6)",
    ),
    make_case(
        scores.doubtful_predictions,
        [
            (2, "m", "b", 0.5, 0.0, True, True),
            (3, "m", "c", 0.75, 0.5, True, False),
            (4, "m", "d", 0.75, 0.5, True, False),
        ],
    ),
    make_case(
        scores.accuracy_and_loss, [("m", 4, 0.5, math.log(32 / 3) / 4, 0.75, 0.75)]
    ),
    make_case(
        scores.confidence_histograms,
        [
            ("m", "confidence", 0, 0.5, 1),
            ("m", "confidence", 1, 0.75, 3),
            ("m", "margin", 0, 0.0, 1),
            ("m", "margin", 1, 0.5, 3),
        ],
        bins=2,
    ),
    make_case(
        scores.confidence_density,
        [
            ("m", "confidence", 0, 0.5, END_DENSITY),
            ("m", "confidence", 1, 1.0, END_DENSITY),
        ],
        "measure = 'confidence'",
        points=2,
    ),
    make_case(
        scores.confident_errors,
        [("m", 1, 4, "d", 0, 1, 0.75), ("m", 2, 2, "b", 1, 0, 0.5)],
    ),
    make_case(
        scores.confidence_ranking,
        [
            (1, "m", True, 1.0, 1),
            (3, "m", True, 0.75, 2),
            (4, "m", False, 0.75, 1),
            (2, "m", False, 0.5, 2),
        ],
    ),
    make_case(
        scores.cross_validate_threshold,
        [
            ("m", 0, 2, 250 / 499, 2, 2, 1, 50.0, 0.0),
            ("m", 1, 3, 375 / 499, 1, 0, 0, None, 100.0),
            ("m", 2, 3, 375 / 499, 1, 0, 0, None, 100.0),
        ],
    ),
]


@pytest.fixture(scope="module")
def handful(spark, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("handful")
    for name, rows in TABLES.items():
        append_rows(spark, source_dir, name, rows)
    return str(source_dir)


@pytest.mark.parametrize(("job", "options", "where", "expected"), CASES)
def test_report(spark, handful, job, options, where, expected):
    assert_same_rows(job(spark, handful, **options).filter(where).collect(), expected)


def test_table_shapes_reflect_raw_source_files(spark, tmp_path):
    raw_df = spark.range(3).selectExpr("string(id) AS item_id", "id AS surprise")
    raw_df.write.parquet(table_path(str(tmp_path), "sale_facts"))
    assert quality.table_shapes(spark, str(tmp_path)).collect() == [
        ("sale_facts", 3, 2)
    ]


def test_thresholds_can_be_tuned_on_another_source(spark, handful, tmp_path):
    source = append_rows(
        spark, tmp_path, "photo_scores", [score(1, "z", 0, [0.875, 0.125])]
    )
    assert scores.tune_and_route(spark, source, tune_on=handful).first()[-2:] == (
        250 / 499,
        "automatic",
    )


def test_audit_writes_invalid_values_to_findings(spark, tmp_path, output):
    for name in ("fruit_types", "fruit_brands", "fruit_suppliers", "fruit_stores"):
        append_rows(spark, tmp_path, name, [(0, "Ñame"), (1, "ÑAME")])
    string_fields = {
        "item_id": "a",
        "fruit_type": "ñame",
        "brand": "Name",
        "supplier": " Ñame ",
    }
    numeric_fields = {"record_id": 1, "weight": 0.0, "price": to_decimal(-2)}
    source = append_rows(
        spark, tmp_path, "trade_records", [string_fields | numeric_fields]
    )
    quality.audit_trade_records(spark, source, output)
    findings = spark.read.parquet(table_path(output, "findings")).collect()
    assert {row.field: row[3:] for row in findings} == {
        "fruit_type": ("unknown_name", "ÑAME", "ñame"),
        "brand": ("unknown_name", None, "Name"),
        "weight": ("non_positive", None, "0.0"),
        "price": ("non_positive", None, "-2.00"),
        **dict.fromkeys(
            ["purchase_date", "cost", "store", "sale_date"], ("missing", None, None)
        ),
    }
