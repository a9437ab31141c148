"""Image decoding, resizing and feature extraction for photo DataFrames.

Each input row has either ``content`` (the encoded file bytes) or ``height``, ``width`` and ``rgb``, as produced by
:func:`decode_images` and :func:`prepare_model_inputs`. Each operator decodes and processes images in a single pass
and passes the other columns through.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    avg,
    col,
    concat,
    greatest,
    inline,
    lit,
    startswith,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lotlens.functions import pixels, png

# Image side lengths for model inputs and palette extraction, and the number of quantisation levels per channel.
MODEL_SIZE = 128
PALETTE_SIZE = 256
PALETTE_LEVELS = 32

DECODED_COLUMNS = ("height", "width", "rgb")
CHANNELS = ("red", "green", "blue")
_DECODED_SCHEMA = "height int, width int, rgb binary"
_VECTOR_FIELDS = [
    StructField("vector", ArrayType(FloatType(), containsNull=False)),
    *(
        StructField(name, DoubleType())
        for name in ("total", "sum_squares", "weighted_total")
    ),
]
_BATCH_BYTES = 8 << 20
_PHOTOS_PER_GROUP = 16


def iter_batch_images(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[np.ndarray | ValueError]:
    """Yield the decoded image for each row, or a ``ValueError`` if it is unreadable."""
    if "content" in batch.column_names:
        for content in batch["content"]:
            try:
                yield pixels.decode(content.as_py())
            except ValueError as error:
                yield error
    else:
        for height, width, rgb in zip(
            batch["height"].to_pylist(), batch["width"].to_pylist(), batch["rgb"]
        ):
            if rgb.is_valid:
                dtype = (
                    np.uint8
                    if rgb.as_buffer().size == 3 * height * width
                    else np.float32
                )
                yield np.frombuffer(rgb.as_buffer(), dtype).reshape(height, width, 3)
            else:
                yield ValueError("no pixels")


def map_images(
    photos: DataFrame,
    transform: Callable[[np.ndarray], Sequence],
    schema: str | list[StructField],
    keep_unreadable: bool = False,
    postprocess: Callable[[np.ndarray], Iterable[Sequence]] | None = None,
) -> DataFrame:
    """Apply ``transform`` to each image, replacing the image columns with the output columns in ``schema``.

    Unreadable photos are dropped unless ``keep_unreadable`` is set, in which case they get null outputs and a message
    in ``error``. Results are emitted in small batches, since a resized image can be far larger than its encoded file.

    Use ``postprocess`` for work that is cheaper in batches. It receives a small stack of the arrays returned by
    ``transform`` and returns the output values for each.
    """
    image_cols = ["content"] if "content" in photos.columns else DECODED_COLUMNS
    passthrough_fields = [
        field for field in photos.schema if field.name not in image_cols
    ]
    new_fields = [
        *(StructType.fromDDL(schema) if isinstance(schema, str) else schema),
        StructField("error", StringType()),
    ]
    names = [field.name for field in passthrough_fields + new_fields]
    types = [to_arrow_type(field.dataType) for field in new_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            results = (
                image if isinstance(image, ValueError) else transform(image)
                for image in iter_batch_images(batch)
            )
            for n_processed, result in enumerate(
                _postprocess_results(results, postprocess) if postprocess else results,
                1,
            ):
                failed = isinstance(result, ValueError)
                rows.append(
                    [*[None] * (len(new_fields) - 1), str(result)]
                    if failed
                    else [*result, None]
                )
                buffered_bytes += sum(map(_estimate_bytes, rows[-1]))
                if buffered_bytes >= _BATCH_BYTES or n_processed == len(batch):
                    passthrough_arrays = [
                        batch[field.name][n_processed - len(rows) : n_processed]
                        for field in passthrough_fields
                    ]
                    yield pa.record_batch(
                        [*passthrough_arrays, *map(pa.array, zip(*rows), types)],
                        names=names,
                    )
                    rows, buffered_bytes = [], 0

    processed = photos.mapInArrow(
        process_batches, StructType(passthrough_fields + new_fields)
    )
    return processed if keep_unreadable else filter_readable(processed)


def _postprocess_results(
    results: Iterator[np.ndarray | ValueError], postprocess: Callable
) -> Iterator[Sequence | ValueError]:
    """Apply ``postprocess`` to the results in mini-batches, passing errors through in their original positions."""
    while mini_batch := list(islice(results, _PHOTOS_PER_GROUP)):
        arrays = [result for result in mini_batch if not isinstance(result, ValueError)]
        values = iter(postprocess(np.stack(arrays)) if arrays else ())
        yield from (
            result if isinstance(result, ValueError) else next(values)
            for result in mini_batch
        )


def _estimate_bytes(value: object) -> int:
    if isinstance(value, tuple):
        return sum(map(_estimate_bytes, value))
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 8)


def filter_readable(photos: DataFrame) -> DataFrame:
    """Return the photos that were decoded successfully."""
    return photos.where(col("error").isNull()).drop("error")


def filter_unreadable(photos: DataFrame) -> DataFrame:
    """Return the path and failure reason for each photo that could not be decoded."""
    return photos.where(col("error").isNotNull()).select(
        "path", col("error").alias("reason")
    )


def _as_row(image: np.ndarray) -> tuple[int, int, bytes]:
    return image.shape[0], image.shape[1], image.tobytes()


def decode_images(photos: DataFrame) -> DataFrame:
    """Decode to ``rgb`` bytes in row-major order; ``status`` is ``png``, ``jpeg`` or ``unreadable``."""
    with_format = photos.withColumn(
        "status",
        when(startswith("content", lit(png.SIGNATURE)), "png").otherwise("jpeg"),
    )
    decoded = map_images(with_format, _as_row, _DECODED_SCHEMA, keep_unreadable=True)
    return decoded.withColumn(
        "status", when(col("error").isNull(), col("status")).otherwise("unreadable")
    )


def prepare_model_inputs(photos: DataFrame, size: int = MODEL_SIZE) -> DataFrame:
    """Decode photos for repeated use by a model, capping each at the byte size of the model input.

    Large photos are resized bilinearly and stored as floats, so resizing them again is a no-op. Small photos keep
    their original pixels. Unreadable photos are kept, with an ``error``.
    """

    def downsample_if_large(image: np.ndarray) -> tuple:
        return _as_row(
            pixels.resize_bilinear(image, size)
            if image.size > 4 * 3 * size * size
            else image
        )

    return map_images(
        photos, downsample_if_large, _DECODED_SCHEMA, keep_unreadable=True
    )


def resize_images(
    photos: DataFrame, size: int, method: str, as_png: bool = False
) -> DataFrame:
    """Resize to a square using ``nearest``, ``bilinear`` or ``bicubic`` resampling, recording the original size.

    ``diagonal``, the channel values along the main diagonal, is a fingerprint that is cheap to read back. With
    ``as_png``, each image is stored losslessly as PNG ``content`` instead of ``height``, ``width`` and ``rgb``.
    """
    resize = {
        "nearest": pixels.resize_nearest,
        "bilinear": lambda image, size: np.rint(
            pixels.resize_bilinear(image, size)
        ).astype(np.uint8),
        "bicubic": pixels.resize_bicubic,
    }[method]

    def resize_and_serialize(image: np.ndarray) -> tuple:
        resized = resize(image, size)
        serialized = [png.encode_png(resized)] if as_png else _as_row(resized)
        return (
            *image.shape[:2],
            resized.diagonal().T.astype(np.int32).ravel(),
            *serialized,
        )

    image_schema = "content binary" if as_png else _DECODED_SCHEMA
    return map_images(
        photos,
        resize_and_serialize,
        f"source_height int, source_width int, diagonal array<int>, {image_schema}",
    )


def _as_vector(channel_values: np.ndarray) -> tuple[np.ndarray, float, float, float]:
    """Flatten and scale channel values from 0-255 to 0-1, returning the vector and its double-precision checksums."""
    values = np.divide(channel_values.ravel(), 255, dtype=np.float64)
    return (
        values.astype(np.float32),
        values.sum(),
        values @ values,
        values @ np.arange(1.0, len(values) + 1),
    )


def flatten_images(photos: DataFrame, size: int = MODEL_SIZE) -> DataFrame:
    """Build model inputs by resizing each photo, scaling it to 0-1 and flattening it by row, column and channel.

    ``total``, ``sum_squares`` and ``weighted_total`` (weighted by one-based position) are checksums of ``vector``.
    """
    return map_images(
        photos,
        lambda image: _as_vector(pixels.resize_bilinear(image, size)),
        _VECTOR_FIELDS,
    )


def mean_colors(
    photos: DataFrame, size: int = MODEL_SIZE, keep_unreadable: bool = False
) -> DataFrame:
    """Compute the mean ``red``, ``green`` and ``blue`` of each photo's model input."""
    schema = ", ".join(f"{channel} double" for channel in CHANNELS)
    return map_images(
        photos,
        lambda image: pixels.mean_color(image, size).tolist(),
        schema,
        keep_unreadable,
    )


def subtract_background(colors: DataFrame, sample: DataFrame) -> DataFrame:
    """Add ``corrected``: each mean colour minus the average mean colour of the sample, unclipped."""
    background = sample.agg(
        struct(*(avg(channel).alias(channel) for channel in CHANNELS))
    ).first()[0]
    return colors.withColumn(
        "corrected", array(*(col(name) - lit(background[name]) for name in CHANNELS))
    )


def image_colors(
    photos: DataFrame,
    resize: str | None = None,
    levels: int = 256,
    size: int = PALETTE_SIZE,
) -> DataFrame:
    """Extract each photo's distinct ``colors``, packed as ``r * 65536 + g * 256 + b``, and their pixel ``counts``.

    ``resize`` is ``nearest``, ``bicubic`` or ``None`` (native size). Unreadable photos are kept, with an ``error``.
    """
    count_colors = {
        None: lambda image: pixels.count_colors(pixels.quantize(image, levels)),
        "nearest": lambda image: pixels.count_colors(
            pixels.quantize(image, levels), size
        ),
        "bicubic": lambda image: pixels.count_colors(
            pixels.quantize(pixels.resize_bicubic(image, size), levels)
        ),
    }[resize]
    return map_images(
        photos,
        count_colors,
        "colors array<int>, counts array<int>",
        keep_unreadable=True,
    )


def colors_at_levels(
    photos: DataFrame, levels: Sequence[int], size: int = PALETTE_SIZE
) -> DataFrame:
    """Compute :func:`image_colors` with ``nearest`` resizing for each value in ``levels``, decoding each photo once."""

    def count_colors(image: np.ndarray) -> list:
        return list(
            zip(
                *(
                    pixels.count_colors(pixels.quantize(image, n_levels), size)
                    for n_levels in levels
                )
            )
        )

    histograms = map_images(
        photos,
        count_colors,
        "colors array<array<int>>, counts array<array<int>>",
        keep_unreadable=True,
    )
    passthrough_cols = (
        name for name in histograms.columns if name not in ("colors", "counts")
    )
    return histograms.select(
        *passthrough_cols,
        inline(arrays_zip(lit(list(levels)).alias("levels"), "colors", "counts")),
    )


def mask_palette(
    photos: DataFrame,
    palette: Sequence[int],
    levels: int = PALETTE_LEVELS,
    size: int = PALETTE_SIZE,
) -> DataFrame:
    """Resize by nearest neighbour and set the ``n_masked`` pixels whose quantised colour is in the palette to black."""
    in_palette = pixels.make_palette_matcher(palette, levels)

    def apply_mask(image: np.ndarray) -> tuple:
        # Masking and nearest-neighbour resizing commute, so mask at whichever size has fewer pixels.
        image = (
            pixels.resize_nearest(image, size)
            if image.size > 3 * size * size
            else image
        )
        mask = in_palette(image)
        n_masked = np.count_nonzero(pixels.resize_nearest(mask, size))
        return n_masked, *_as_row(pixels.resize_nearest(image * ~mask[..., None], size))

    return map_images(photos, apply_mask, f"n_masked int, {_DECODED_SCHEMA}")


def make_palette_filter(
    palette: Sequence[int],
    keep_matches: bool = True,
    levels: int = PALETTE_LEVELS,
    size: int = MODEL_SIZE,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that resizes, quantises and flattens an image, keeping pixels in (or not in) the palette."""
    in_palette = pixels.make_palette_matcher(palette, levels)

    def filter_pixels(image: np.ndarray) -> np.ndarray:
        quantized = pixels.quantize(
            pixels.resize_bilinear(image, size), levels
        ).reshape(-1, 3)
        return quantized.compress(in_palette(quantized) == keep_matches, axis=0).ravel()

    return filter_pixels


def palette_pixels(
    photos: DataFrame,
    palette: Sequence[int],
    keep_matches: bool = True,
    levels: int = PALETTE_LEVELS,
) -> DataFrame:
    """Build each photo's variable-length ``vector`` of the ``n_kept`` pixels selected by :func:`make_palette_filter`.

    The output includes checksums. If no pixels are selected, the vector holds a single black pixel.
    """
    filter_pixels = make_palette_filter(palette, keep_matches, levels)

    def extract_vector(image: np.ndarray) -> tuple:
        channel_values = filter_pixels(image)
        return len(channel_values) // 3, *_as_vector(
            channel_values if len(channel_values) else np.zeros(3)
        )

    return map_images(
        photos, extract_vector, [StructField("n_kept", IntegerType()), *_VECTOR_FIELDS]
    )


def max_palette_vector_length(
    photos: DataFrame,
    palette: Sequence[int],
    keep_matches: bool = True,
    levels: int = PALETTE_LEVELS,
) -> int:
    """Return the maximum :func:`palette_pixels` vector length. Recomputing the vectors is cheaper than storing them."""
    filter_pixels = make_palette_filter(palette, keep_matches, levels)
    lengths = map_images(
        photos, lambda image: [len(filter_pixels(image))], "length int"
    )
    return lengths.agg(greatest(F.max("length"), lit(3))).first()[0]


def pad_vectors(df: DataFrame, length: int, column: str = "vector") -> DataFrame:
    """Append zeros to every vector that is shorter than ``length``."""
    zero = lit(0).cast(df.schema[column].dataType.elementType)
    return df.withColumn(
        column, concat(column, array_repeat(zero, length - F.size(column)))
    )
