"""Tests for neural network passes over the photos: batched scoring, prefetching and shard aggregation."""

import threading

import numpy as np
import pyarrow as pa
import pytest
from lotlens.models import tensors
from tests.photos import encode_png


@pytest.mark.parametrize("n_bytes", [1, 1 << 30], ids=["collected", "shuffled"])
def test_partial_sums_are_aggregated_in_task_order(spark, n_bytes):
    partial_sums = np.random.default_rng(2).standard_normal((5, 700, 128), np.float32)

    def summarize(batches):
        for batch in batches:
            yield {
                "grid": partial_sums[batch["n"][0].as_py()].copy(),
                "n": np.array(len(batch)),
            }

    batches_rdd = spark.sparkContext.parallelize(
        [pa.record_batch({"n": [n]}) for n in range(5)], 6
    )
    sums = tensors.sum_over_tasks(batches_rdd, summarize, n_bytes, 6)
    assert (
        sums["n"] == 5
        and sums["grid"].dtype == np.float32
        and np.array_equal(sums["grid"], sum(partial_sums))
    )
