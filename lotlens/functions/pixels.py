"""Executor-side image operations on ``(height, width, 3)`` uint8 arrays. Resizing ignores the aspect ratio."""

import struct
import zlib
from collections.abc import Callable, Sequence

import numpy as np

from lotlens.functions import jpeg, png
from lotlens.functions.caching import cached


def decode(content: bytes | None) -> np.ndarray:
    """Decode a PNG or JPEG to RGB pixels, detecting the format by signature. Raise ``ValueError`` on failure."""
    if not content:
        raise ValueError("no content" if content is None else "empty file")
    try:
        if content.startswith(png.SIGNATURE):
            return png.decode_png(content)
        if content.startswith(jpeg.SIGNATURE):
            return jpeg.decode_jpeg(content)
    except (LookupError, ArithmeticError, struct.error, zlib.error) as error:
        raise ValueError("damaged image") from error
    raise ValueError("neither PNG nor JPEG")


def resize_nearest(image: np.ndarray, size: int) -> np.ndarray:
    """Resize with nearest-neighbour sampling at pixel centres, which introduces no new colours."""
    return image.take(_nearest_indices(image.shape[1], size), axis=1).take(
        _nearest_indices(image.shape[0], size), axis=0
    )


def resize_bilinear(
    image: np.ndarray, size: int, divisor: int = 1, pool: int = 1
) -> np.ndarray:
    """Resize with bilinear interpolation, without antialiasing.

    The float output is divided by ``divisor`` and average-pooled over ``pool`` x ``pool`` blocks.
    """
    for _ in range(2):
        image = _resample(image.swapaxes(0, 1), size, _linear_weights, pool)
    return image if divisor == 1 else np.divide(image, divisor, out=image)


def resize_bicubic(image: np.ndarray, size: int) -> np.ndarray:
    """Resize width, then height, with antialiased cubic convolution (Keys, 1981), rounding to uint8 after each pass."""
    for _ in range(2):
        values = _resample(image.swapaxes(0, 1), size, _cubic_weights)
        values += 0.5
        image = values.clip(0, 255, out=values).astype(np.uint8)
    return image


def resize_and_normalize(image: np.ndarray, size: int, pool: int = 1) -> np.ndarray:
    """Resize bilinearly and scale to floats in [0, 1], the input format for every model."""
    return resize_bilinear(image, size, 255, pool)


def bilinear_matrix(length: int, size: int) -> np.ndarray:
    """Return the ``(size, length)`` weight matrix that :func:`resize_bilinear` applies along one axis."""
    return _linear_weights(length, size).astype(np.float32)


def mean_color(image: np.ndarray, size: int) -> np.ndarray:
    """Compute the channel means of :func:`resize_and_normalize` in float64, as a weighted sum of the source pixels."""
    (rows, y_weights), (columns, x_weights) = (
        _axis_weights(length, size, _linear_weights) for length in image.shape[:2]
    )
    column_sums = np.tensordot(
        y_weights.sum(axis=0, dtype=np.float64), image[rows][:, columns], 1
    )
    return x_weights.sum(axis=0, dtype=np.float64) @ column_sums / (255 * size * size)


def quantize(image: np.ndarray, levels: int) -> np.ndarray:
    """Round each channel down to a multiple of ``256 // levels``."""
    step = 256 // levels
    return image.astype(np.uint8, copy=False) // step * step


def pack_rgb(image: np.ndarray, base: int = 256) -> np.ndarray:
    """Pack each pixel into one integer: ``red * base**2 + green * base + blue``."""
    return (image[..., 0].astype(np.int32) * base + image[..., 1]) * base + image[
        ..., 2
    ]


def count_colors(
    image: np.ndarray, nearest_size: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct packed colours and their pixel counts, optionally after a nearest-neighbour resize."""
    if nearest_size is None:
        colors, counts = np.unique(pack_rgb(image), return_counts=True)
    else:
        # The resize only repeats rows and columns, so weight each source pixel by its repeat count.
        (rows, y_counts), (columns, x_counts) = (
            _nearest_index_counts(length, nearest_size) for length in image.shape[:2]
        )
        colors, color_indices = np.unique(
            pack_rgb(image[rows][:, columns]).ravel(), return_inverse=True
        )
        counts = np.bincount(color_indices, np.outer(y_counts, x_counts).ravel())
    return colors, counts.astype(np.int32)


def make_palette_matcher(
    palette: Sequence[int], levels: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns a boolean mask of the pixels whose quantised colour is in the palette."""
    step = 256 // levels
    base = 255 // step + 1
    channels = np.asarray(palette, np.int32)[:, None] >> [16, 8, 0] & 255
    in_palette = np.zeros(base**3, bool)
    in_palette[pack_rgb(channels // step, base)] = True
    return lambda image: in_palette.take(pack_rgb(image // step, base))


def _nearest_indices(length: int, size: int) -> np.ndarray:
    return (2 * np.arange(size) + 1) * length // (2 * size)


@cached
def _nearest_index_counts(length: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_nearest_indices(length, size), return_counts=True)


def _pixel_centers(length: int, size: int) -> np.ndarray:
    return (np.arange(size)[:, None] + 0.5) * length / size - 0.5


def _linear_weights(length: int, size: int) -> np.ndarray:
    return np.maximum(
        1 - abs(_pixel_centers(length, size).clip(0, length - 1) - np.arange(length)), 0
    )


def _cubic_weights(length: int, size: int, a: float = -0.5) -> np.ndarray:
    x = abs(_pixel_centers(length, size) - np.arange(length)) / max(length / size, 1)
    weights = np.select(
        [x < 1, x < 2],
        [(a + 2) * x**3 - (a + 3) * x**2 + 1, a * (x**3 - 5 * x**2 + 8 * x - 4)],
    )
    return weights / weights.sum(axis=1, keepdims=True)


@cached
def _axis_weights(
    length: int, size: int, kernel: Callable, pool: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices with non-zero weight along an axis, and their weights for each output position."""
    weights = kernel(length, size).reshape(-1, pool, length).mean(axis=1)
    indices = np.flatnonzero(weights.any(axis=0))
    return indices, np.ascontiguousarray(weights[:, indices], np.float32)


def _resample(
    image: np.ndarray, size: int, kernel: Callable, pool: int = 1
) -> np.ndarray:
    """Resample the first axis with one matrix product."""
    indices, weights = _axis_weights(len(image), size, kernel, pool)
    rows = (
        image.take(indices, axis=0)
        .astype(np.float32, copy=False)
        .reshape(len(indices), -1)
    )
    return (weights @ rows).reshape(-1, *image.shape[1:])
