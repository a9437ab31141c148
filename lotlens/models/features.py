"""Feature extractors that convert Arrow batches into model input matrices.

Pixel vectors are far larger than their source photos, so models take an extractor instead of a stored vector column:
the vectors are only materialized inside a task, one chunk at a time.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotlens.functions import pixels
from lotlens.functions.trees import BINS
from lotlens.operators.images import DECODED_COLUMNS, iter_batch_images

_CHUNK_VALUES = 1 << 25
_CHUNK_ROWS = 4096


@dataclass(frozen=True)
class Features:
    """A feature extractor: ``matrix`` converts a batch with ``columns`` into a new array of ``width`` values per row.

    ``binned`` marks the values as one-byte bin indices for tree histograms. ``resized_to`` marks them as a decoded
    photo's :func:`pixel_features` at that size, and therefore a linear function of the original pixels.
    """

    columns: tuple[str, ...]
    width: int
    matrix: Callable[[pa.RecordBatch | pa.Table], np.ndarray]
    binned: bool = False
    resized_to: int | None = None

    def chunks(
        self, batches: Iterable[pa.RecordBatch], max_rows: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield batch slices with their feature matrices, sized to fit in memory regardless of feature width."""
        chunk_size = max_rows or min(
            max(_CHUNK_VALUES // max(self.width, 1), 1), _CHUNK_ROWS
        )
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                yield chunk, self.matrix(chunk)


def vector_features(column: str, width: int, dtype: type = np.float32) -> Features:
    """Build an extractor for the first ``width`` values of an array column. All arrays must have the same length."""

    def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        values = pc.list_flatten(batch[column]).to_numpy()
        return values.reshape(len(batch), len(values) // len(batch))[:, :width].astype(
            dtype
        )

    return Features((column,), width, to_matrix)


def packed_bin_features(column: str, width: int) -> Features:
    """Build an extractor for bin indices packed into a binary column, one byte per feature."""

    def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        packed = bytearray().join(batch[column].to_numpy(zero_copy_only=False))
        return np.frombuffer(packed, np.uint8).reshape(len(batch), width)

    return Features((column,), width, to_matrix, binned=True)


def image_features(
    vectorize: Callable[[np.ndarray], np.ndarray], width: int, dtype: type = np.float32
) -> Features:
    """Build an extractor that applies ``vectorize`` to each decoded image, then flattens and zero-pads to ``width``."""

    def to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        matrix = np.empty((len(batch), width), dtype)
        for row, image in zip(matrix, iter_batch_images(batch)):
            values = vectorize(image).ravel()
            row[: len(values)], row[len(values) :] = values, 0
        return matrix

    return Features(DECODED_COLUMNS, width, to_matrix)


def pixel_features(size: int) -> Features:
    """Build an extractor for the pixel values of each image, resized to ``size`` by ``size`` and scaled to [0, 1]."""
    return replace(
        image_features(
            lambda image: pixels.resize_and_normalize(image, size), 3 * size * size
        ),
        resized_to=size,
    )


def binned_pixel_features(size: int) -> Features:
    """Build an extractor for :func:`pixel_features` quantized to equal-width bin indices, which suffice for trees."""
    features = image_features(
        lambda image: pixels.resize_bilinear(image, size, 256 // BINS),
        3 * size * size,
        np.uint8,
    )
    return replace(features, binned=True)


def transform(
    df: DataFrame,
    features: Features,
    func: Callable[..., np.ndarray],
    output_ddl: str,
    keep_feature_cols: bool = False,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the array column defined by ``output_ddl``, computed by ``func`` from the feature matrix and ``extra_cols``.

    The feature columns are dropped unless ``keep_feature_cols`` is set.
    """
    passthrough_fields = [
        field
        for field in df.schema
        if keep_feature_cols or field.name not in features.columns
    ]
    (output_field,) = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_field.dataType)
    names = [field.name for field in passthrough_fields]

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, matrix in features.chunks(batches):
            result = func(matrix, *(chunk[name].to_numpy() for name in extra_cols))
            offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
            arrays = pa.ListArray.from_arrays(
                offsets,
                pa.array(result.ravel(), arrow_type.value_type),
                type=arrow_type,
            )
            yield pa.record_batch(
                [*(chunk[name] for name in names), arrays],
                names=[*names, output_field.name],
            )

    return df.mapInArrow(
        apply_to_batches, StructType([*passthrough_fields, output_field])
    )
