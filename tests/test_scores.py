"""Tests for the score jobs on worked examples and edge cases, and for inference with the saved network."""

from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from lotlens.plans import scores, scores_sql
from lotlens.streaming.jobs import stream_photo_scoring
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.datasets import append_rows, read_output_table
from tests.photos import photos_of, probabilities_of

EXAMPLE_SCORES = [
    (0, [0.999, 0.0007, 0.0003]),
    (1, [0.0005, 0.9985, 0.001]),
    (2, [0.05, 0.05, 0.9]),
    (0, [0.7, 0.2, 0.1]),
    (1, [0.9992, 0.0005, 0.0003]),
    (2, [0.25, 0.39, 0.36]),
    (1, [0.5, 0.45, 0.05]),
    (1, [0.1, 0.6, 0.3]),
]
MODELS = {
    "worked": EXAMPLE_SCORES,
    "all right": [(0, [0.5, 0.5]), (0, [0.5, 0.5])],
    "all wrong": [(1, [1.0, 0.0]), (2, [0.0, 0.0, 0.0])],
    "unlabelled": [(None, [0.1, 0.9]), (-1, [0.999, 0.001]), (2, [0.2, 0.8])],
    "unusable": [
        (0, None),
        (0, []),
        (0, [1.0]),
        (0, [0.5, None]),
        (0, [0.5, np.nan]),
        (0, [1.5, 0.0]),
        (0, [-0.1, 0.2]),
    ],
}


@pytest.fixture(scope="module")
def odd_scores(spark, tmp_path_factory):
    cases = [(tag, *case) for tag, rows in MODELS.items() for case in rows]
    rows = [
        {
            "score_id": score_id,
            "model_tag": tag,
            "path": "p",
            "scored_at": datetime(2024, 1, 1),
            "label": label,
            "probs": probs,
        }
        for score_id, (tag, label, probs) in enumerate(cases, 1)
    ]
    folder = append_rows(spark, tmp_path_factory.mktemp("scores"), "photo_scores", rows)
    return append_rows(
        spark,
        folder,
        "fruit_types",
        [{"type_id": 0, "name": "kiwi"}, {"type_id": 1, "name": "Pear"}],
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in vars(scores_sql)
        if name[0].isupper() and hasattr(scores, name.lower())
    ],
)
def test_edge_case_scores_match_reference_sql(spark, odd_scores, name):
    assert_matches_sql(
        getattr(scores, name.lower())(spark, odd_scores),
        getattr(scores_sql, name),
        odd_scores,
    )


def test_metrics_match_worked_example(spark, odd_scores):
    def run_example(job):
        return job(spark, odd_scores).filter("model_tag = 'worked'")

    assert [
        row.n for row in sorted(run_example(scores.confusion_matrix).collect())
    ] == [2, 0, 0, 2, 2, 0, 0, 1, 1]
    f1 = dict(run_example(scores.classification_report).select("line", "f1").collect())
    assert [f1["accuracy"], f1["macro"], f1["weighted"]] == pytest.approx(
        [0.625, 0.634921, 0.619048], abs=1e-6
    )
    best_threshold_df = (
        run_example(scores.threshold_sweep)
        .filter("is_best")
        .select("step", "hit_rate", "error_rate")
    )
    assert_same_rows(best_threshold_df.collect(), [(250, 1.0, 1 / 3)])
    summary = run_example(scores.routing_summary).first()
    assert (
        summary.n_automatic,
        summary.n_automatic_errors,
        summary.review_percent,
    ) == (3, 1, 62.5)


def test_routing_writes_each_row_exactly_once(spark, small, output):
    routes = dict(
        scores.tune_and_route(spark, small, output)
        .select("score_id", "route")
        .collect()
    )
    for table, route in (("accepted", "automatic"), ("review_queue", "review")):
        assert sorted(
            row.score_id for row in read_output_table(spark, output, table).collect()
        ) == sorted(score_id for score_id in routes if routes[score_id] == route)
    assert [
        read_output_table(spark, output, table).count()
        for table in ("thresholds", "threshold_curves")
    ] == [3, 1500]
    assert_same_rows(
        read_output_table(spark, output, "routing_report").collect(),
        scores.best_threshold_report(spark, small).collect(),
    )


def expected_decisions(source) -> dict[str, tuple]:
    decisions = {
        path: (
            int(probs.argmax()),
            probs.max(),
            probs.tolist(),
            "automatic" if probs.max() >= 0.998 else "review",
        )
        for path, probs in probabilities_of(source).items()
    }
    return dict.fromkeys(photos_of(source), (None, None, None, "review")) | decisions


def test_stream_photo_scoring(spark, source, output):
    days = {
        row.path: row.modified_at.date()
        for row in read_output_table(spark, source, "photo_files").collect()
    }
    counts = Counter(
        (days[path], decision[0], decision[-1])
        for path, decision in expected_decisions(source).items()
    )
    expected = {
        (day, label, counts[day, label, "automatic"], counts[day, label, "review"])
        for day, label, _ in counts
    }
    for _ in range(2):
        assert_same_rows(
            stream_photo_scoring(spark, source, output, files_per_batch=2).collect(),
            expected,
        )
    predictions = spark.read.parquet(f"{output}/predictions").collect()
    assert sorted(row.path for row in predictions) == sorted(photos_of(source))
