"""Tests for the models on synthetic data with known results."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col
from lotlens.models import tensors
from lotlens.models.features import vector_features
from lotlens.models.svm import KernelMachine, fit_kernel_svm
from lotlens.sources.output import Output


def make_features_df(spark, x, labels=None):
    labels = np.zeros(len(x)) if labels is None else labels
    columns = {"key": np.arange(len(x)), "label": labels.astype(np.int32), "x": list(x)}
    return spark.createDataFrame(pa.table(columns)).repartition(4, "key")


def make_rings(n_samples: int, seed: int):
    rng = np.random.default_rng(seed)
    labels = rng.integers(3, size=n_samples)
    angles = rng.random(n_samples) * 2 * np.pi
    radii = labels + 0.5 + rng.normal(0, 0.1, n_samples)
    return np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]), labels


def accuracy(predictions_df) -> float:
    return predictions_df.agg(
        avg((col("prediction") == col("label")).cast("int"))
    ).first()[0]


def test_sum_over_tasks_with_tree_aggregation(spark, monkeypatch):
    for name, value in (("_COLLECT_BYTES", 1), ("_FAN_IN", 2), ("_BLOCK_VALUES", 4)):
        monkeypatch.setattr(tensors, name, value)

    def summarize(batches):
        for batch in batches:
            yield {
                "grid": batch["id"].to_numpy().sum() * np.arange(15.0).reshape(3, 5),
                "n": np.array(len(batch)),
            }

    sums = tensors.sum_over_tasks(spark.range(100, numPartitions=7), summarize, 128, 7)
    assert sums["n"] == 100 and np.array_equal(
        sums["grid"], 4950 * np.arange(15.0).reshape(3, 5)
    )


def test_kernel_svm_classifies_concentric_rings(spark, output):
    x, labels = make_rings(3000, 0)
    features = vector_features("x", 2)
    model = fit_kernel_svm(make_features_df(spark, x, labels), features, 3, "key")
    assert model.gamma == pytest.approx(1 / (2 * x.var()))
    reloaded = KernelMachine.from_table(
        Output(spark, output).table("svm", model.to_table(spark))
    )
    assert (
        accuracy(
            reloaded.predict(make_features_df(spark, *make_rings(500, 1)), features)
        )
        > 0.99
    )


def make_binned_features(width: int):
    return replace(vector_features("x", width, np.uint8), binned=True)
