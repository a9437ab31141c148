"""Serialize named arrays as table rows so that Spark can sum them across tasks and store them."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from lotlens.session import with_shuffle_cleanup

Tensors = Mapping[str, np.ndarray]

_BLOCKS = pa.schema(
    {
        "tensor": pa.string(),
        "shape": pa.list_(pa.int64()),
        "dtype": pa.string(),
        "start": pa.int64(),
        "data": pa.binary(),
    }
)
_BLOCK_VALUES = 1 << 19
_PIECE_VALUES = 1 << 15
_COLLECT_BYTES = 64 << 20
_FAN_IN = 32


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within the maximum number of passes."""


def sum_over_tasks(
    dataset: DataFrame | RDD,
    summarize: Callable[[Iterator[pa.RecordBatch]], Iterable[Tensors]],
    n_bytes: int,
    n_tasks: int,
) -> dict[str, np.ndarray]:
    """Sum the tensors that ``summarize`` yields over the dataset, using at most ``n_tasks`` tasks.

    Each task first computes a partial sum of about ``n_bytes``, regardless of row count. While the partial sums
    are too large to collect to the driver, they are merged block by block in a shuffle-based tree aggregation.

    Loops that run many short jobs should pass an RDD of batches. This avoids query planning, sorting and row
    conversion, and adds the partial sums in task order, so floating-point rounding does not depend on task placement.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Tensors:
        sums = {}
        for terms in summarize(batches):
            for name, term in terms.items():
                if name in sums:
                    sums[name] += term
                else:
                    sums[name] = term
        return sums

    def sum_blocks(group: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(data.as_buffer(), group["dtype"][0].as_py())
            for data in group["data"]
        )
        return group.slice(0, 1).set_column(
            group.column_names.index("data"), "data", pa.array([total.tobytes()])
        )

    n_tasks = max(n_tasks, 1)
    if isinstance(dataset, RDD):
        rdd = (
            dataset.coalesce(n_tasks)
            if dataset.getNumPartitions() > n_tasks
            else dataset
        )
        return _sum_partition_tensors(
            rdd.mapPartitions(lambda batches: [sum_partition(batches)]), n_bytes
        )
    blocks = dataset.coalesce(n_tasks).mapInArrow(
        lambda batches: _to_blocks(sum_partition(batches)), from_arrow_schema(_BLOCKS)
    )
    blocks = blocks.withColumn("task", spark_partition_id())
    while n_tasks > 1 and n_tasks * n_bytes > _COLLECT_BYTES:
        merged = blocks.withColumn("task", (col("task") / _FAN_IN).cast("int"))
        blocks = with_shuffle_cleanup(
            merged.groupBy("tensor", "start", "task").applyInArrow(
                sum_blocks, merged.schema
            )
        )
        n_tasks = math.ceil(n_tasks / _FAN_IN)
    return tensors_from_table(blocks)


def tensors_to_table(spark: SparkSession, tensors: Tensors) -> DataFrame:
    """Serialize the tensors to a DataFrame with one row per block of values."""
    return spark.createDataFrame(pa.Table.from_batches(_to_blocks(tensors), _BLOCKS))


def tensors_from_table(blocks: DataFrame) -> dict[str, np.ndarray]:
    """Deserialize the output of :func:`tensors_to_table`, summing blocks with the same tensor and offset."""
    tensors = {}
    table = blocks.toArrow()
    for row, data in zip(table.drop_columns("data").to_pylist(), table["data"]):
        if row["tensor"] not in tensors:
            tensors[row["tensor"]] = np.zeros(row["shape"], row["dtype"])
        values = np.frombuffer(data.as_buffer(), row["dtype"])
        tensors[row["tensor"]].reshape(-1)[
            row["start"] : row["start"] + len(values)
        ] += values
    return tensors


def _sum_partition_tensors(partial_sums: RDD, n_bytes: int) -> dict[str, np.ndarray]:
    """Sum tensors across partitions. If too large to collect, repartition by offset and sum on the executors."""

    def split_tensors(task_index: int, partition: Iterable[Tensors]) -> Iterator[tuple]:
        (tensors,) = partition
        for name, tensor in tensors.items():
            values = np.ravel(tensor)
            for start in range(0, max(len(values), 1), _PIECE_VALUES):
                yield (start, name, np.shape(tensor)), (
                    task_index,
                    values[start : start + _PIECE_VALUES],
                )

    def sum_chunks(chunks: Iterable[tuple]) -> Iterable[tuple]:
        chunk_sums = {}
        for key, (_, values) in sorted(chunks, key=lambda chunk: chunk[1][0]):
            chunk_sums[key] = chunk_sums.get(key, 0) + values
        return chunk_sums.items()

    chunks, n_tasks = (
        partial_sums.mapPartitionsWithIndex(split_tensors),
        partial_sums.getNumPartitions(),
    )
    if n_tasks > 1 and n_tasks * n_bytes > _COLLECT_BYTES:
        chunks = chunks.partitionBy(n_tasks, lambda key: key[0] // _PIECE_VALUES)
        chunk_sums = chunks.mapPartitions(sum_chunks).collect()
    else:
        chunk_sums = sum_chunks(chunks.collect())
    chunks.cleanShuffleDependencies()
    totals = {}
    for (start, name, shape), values in chunk_sums:
        if name not in totals:
            totals[name] = np.empty(shape, values.dtype)
        totals[name].reshape(-1)[start : start + len(values)] = values
    return totals


def _to_blocks(tensors: Tensors) -> Iterator[pa.RecordBatch]:
    for name, tensor in tensors.items():
        values = np.ravel(tensor)
        for start in range(0, max(len(values), 1), _BLOCK_VALUES):
            row = (
                name,
                np.shape(tensor),
                values.dtype.str,
                start,
                values[start : start + _BLOCK_VALUES].tobytes(),
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCKS)
