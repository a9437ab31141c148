"""Tests for training on the supplied photos: held-out accuracy, model persistence, resuming and data leakage."""

from functools import partial

import numpy as np
import pytest
from lotlens.models.features import pixel_features
from lotlens.operators import images
from lotlens.plans import catalog
from tests import photos
from tests.comparing import assert_same_rows
from tests.datasets import read_output_table
from tests.photos import load_readable_images


def held_out_accuracy(rows) -> float:
    return np.mean(
        [row.predicted == row.class_name for row in rows if row.split == "test"]
    )


def assert_matches_split(spark, source, rows):
    split_rows = (
        catalog.stratified_split(spark, source).drop("class_test_rows").collect()
    )
    readable_images = load_readable_images(source)
    assert_same_rows(
        [(row.path, row.class_name, row.split) for row in rows],
        [row for row in split_rows if row.path in readable_images],
    )


def test_large_photo_is_downsampled_to_model_input_size(spark):
    image = np.random.default_rng(0).integers(256, size=(50, 70, 3))
    files_df = spark.createDataFrame([(photos.encode_png(image),)], "content binary")
    model_inputs = images.prepare_model_inputs(files_df, 8).toArrow()
    assert len(model_inputs["rgb"][0].as_py()) == 8 * 8 * 3 * 4
    assert np.array_equal(
        pixel_features(8).matrix(model_inputs),
        pixel_features(8).matrix(files_df.toArrow()),
    )


def make_fast_and_slow_params(fast_cases: dict, slow_cases: dict):
    cases = [(case, ()) for case in fast_cases.items()] + [
        (case, pytest.mark.thorough) for case in slow_cases.items()
    ]
    return [
        pytest.param(partial(job, **options), id=job.__name__, marks=marks)
        for (job, options), marks in cases
    ]
