"""Tests for the size, class balance and reproducibility of splits and samples."""

import math
from collections import Counter

import pytest

from lotlens.operators import sampling
from lotlens.plans import catalog
from tests.comparing import assert_same_rows
from tests.datasets import parametrize_sources
from tests.photos import class_of, photos_of


def load_photo_labels(source) -> dict[str, str]:
    return {path: class_of(path) for path in photos_of(source) if class_of(path)}


@parametrize_sources
def test_stratified_split(spark, source):
    result_df = catalog.stratified_split(spark, source)
    rows = result_df.collect()
    class_sizes = Counter(load_photo_labels(source).values())
    n_test = math.ceil(class_sizes.total() / 5)
    quotas = Counter(
        {name: n * n_test // class_sizes.total() for name, n in class_sizes.items()}
    )
    by_remainder = sorted(
        class_sizes,
        key=lambda name: (-(class_sizes[name] * n_test % class_sizes.total()), name),
    )
    quotas.update(by_remainder[: n_test - quotas.total()])
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (path, name, quotas[name])
            for path, name in load_photo_labels(source).items()
        ],
    )
    assert Counter(row.class_name for row in rows if row.split == "test") == quotas
    photos_df = result_df.select("path", "class_name")
    threshold_split_df = sampling.apply_split(
        photos_df,
        sampling.compute_split_thresholds(photos_df, "class_name", "path"),
        "class_name",
        "path",
    )
    assert_same_rows(
        threshold_split_df.collect(), result_df.drop("class_test_rows").collect()
    )


def test_split_breaks_remainder_ties_by_class_name(spark):
    df = spark.createDataFrame(
        list(enumerate(["a", "Z", "Ñ", "b", "c", "d"])), "key int, name string"
    )
    rows = sampling.split_by_class(df, "name", "key").collect()
    assert {row.name for row in rows if row.split == "test"} == {"Z", "a"}


def test_stratified_folds(spark, source):
    rows = catalog.stratified_folds(spark, source).collect()
    class_sizes = Counter(load_photo_labels(source).values())
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (path, name, class_sizes[name])
            for path, name in load_photo_labels(source).items()
        ],
    )
    for group_rows in [
        rows,
        *([row for row in rows if row.class_name == name] for name in class_sizes),
    ]:
        fold_sizes = [sum(row.fold == fold for row in group_rows) for fold in range(3)]
        assert max(fold_sizes) - min(fold_sizes) <= 1 and sum(fold_sizes) == len(
            group_rows
        )


def test_sample_per_class(spark, source):
    rows = catalog.sample_per_class(spark, source, cap=25).collect()
    class_sizes = Counter(load_photo_labels(source).values())
    expected = [
        (name, i + 1, n) for name, n in class_sizes.items() for i in range(min(n, 25))
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert len(
        {
            row.path
            for row in rows
            if load_photo_labels(source)[row.path] == row.class_name
        }
    ) == len(rows)


@pytest.mark.parametrize("n", [100, 1000])
def test_sample_photos(spark, source, n):
    rows = catalog.sample_photos(spark, source, n=n).collect()
    labels = load_photo_labels(source)
    assert sorted(row[:2] for row in rows) == [
        (i + 1, len(labels)) for i in range(min(n, len(labels)))
    ]
    assert len({row.path for row in rows if labels[row.path] == row.class_name}) == len(
        rows
    )


def test_shuffled_batches(spark, source):
    rows = sorted(catalog.shuffled_batches(spark, source).collect())
    labels = load_photo_labels(source)
    batch_sizes = Counter(seq // 32 for seq in range(len(labels)))
    assert [row[:3] for row in rows] == [
        (seq, seq // 32, batch_sizes[seq // 32]) for seq in range(len(labels))
    ]
    assert dict(row[3:] for row in rows) == labels
    assert not labels or len({row.class_name for row in rows[:32]}) > 6


@pytest.mark.parametrize(
    "job",
    [
        catalog.stratified_split,
        catalog.stratified_folds,
        catalog.sample_per_class,
        catalog.sample_photos,
        catalog.shuffled_batches,
    ],
)
def test_sampling_depends_on_seed_not_data_layout(spark, small, rough, job):
    baseline_rows = sorted(job(spark, small).collect())
    assert (
        baseline_rows
        == sorted(job(spark, rough).collect())
        != sorted(job(spark, small, seed=1).collect())
    )
