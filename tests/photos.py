"""Test image helpers and slow reference implementations used to verify the photo jobs."""

import math
import struct
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow.parquet as pq

from lotlens.functions.pixels import decode
from lotlens.plans.catalog_sql import SELECT_EXEMPLARS
from lotlens.sources.tables import table_path
from tests.comparing import run_sql

COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def png_chunk(kind: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + kind
        + data
        + struct.pack(">I", zlib.crc32(kind + data))
    )


def encode_png(samples, filters=(0,), palette=None) -> bytes:
    """Encode samples as an 8-bit PNG, cycling through the given filter types row by row."""
    samples = np.asarray(samples, int)
    height, width, channels = samples.shape
    padded = np.pad(samples, ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y in range(height):
        data.append(filter_type := filters[y % len(filters)])
        for x, channel in np.ndindex(width, channels):
            left, up, upper_left = (
                padded[y + 1, x, channel],
                padded[y, x + 1, channel],
                padded[y, x, channel],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda value: abs(left + up - upper_left - value),
            )
            data.append(
                (
                    samples[y, x, channel]
                    - (0, left, up, (left + up) // 2, paeth)[filter_type]
                )
                % 256
            )
    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        8,
        COLOR_TYPES[channels] if palette is None else 3,
        0,
        0,
        0,
    )
    palette_chunk = (
        b""
        if palette is None
        else png_chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
    )
    compressed = zlib.compress(data)
    data_chunks = png_chunk(b"IDAT", compressed[:5]) + png_chunk(
        b"IDAT", compressed[5:]
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + png_chunk(b"IHDR", header)
        + palette_chunk
        + data_chunks
        + png_chunk(b"IEND", b"")
    )


def class_of(path: str) -> str | None:
    folders = path.split("/")[:-1]
    return folders[folders.index("archive") + 1] if "archive" in folders[:-1] else None


@cache
def photos_of(source: str) -> dict[str, np.ndarray | None]:
    """Return decoded images keyed by path, with None for unreadable photos."""
    images = {}
    for row in pq.read_table(table_path(source, "photo_files")).to_pylist():
        if row["path"].lower().endswith((".png", ".jpg", ".jpeg")):
            try:
                images[row["path"]] = decode(row["content"])
            except ValueError:
                images[row["path"]] = None
    return images


def load_readable_images(source: str, filed: bool = False) -> dict[str, np.ndarray]:
    photos = photos_of(source).items()
    return {
        path: image
        for path, image in photos
        if image is not None and (not filed or class_of(path) is not None)
    }


def load_exemplars(source: str) -> dict[str, tuple[str, str]]:
    return {
        path: (name, subclass)
        for path, name, subclass, _ in sorted(run_sql(SELECT_EXEMPLARS, source)[1])
    }


def bilinear(image: np.ndarray, size: int = 128) -> np.ndarray:
    for _ in range(2):
        coords = np.clip(
            (np.arange(size) + 0.5) * len(image) / size - 0.5, 0, len(image) - 1
        )
        weight = (coords - np.floor(coords))[:, None, None]
        image = (
            image[np.floor(coords).astype(int)] * (1 - weight)
            + image[np.ceil(coords).astype(int)] * weight
        ).swapaxes(0, 1)
    return image


def nearest(image: np.ndarray, size: int = 256) -> np.ndarray:
    rows, columns = (
        [math.floor((i + 0.5) * length / size) for i in range(size)]
        for length in image.shape[:2]
    )
    return image[rows][:, columns]


@cache
def cubic_weights(length: int, size: int) -> np.ndarray:
    def kernel(x: float) -> float:
        return (
            1.5 * x**3 - 2.5 * x**2 + 1
            if x <= 1
            else -0.5 * x**3 + 2.5 * x**2 - 4 * x + 2 if x < 2 else 0
        )

    kernel_scale = max(length / size, 1)
    centres = ((i + 0.5) * length / size - 0.5 for i in range(size))
    weights = np.array(
        [
            [kernel(abs(j - centre) / kernel_scale) for j in range(length)]
            for centre in centres
        ]
    )
    return weights / weights.sum(axis=1)[:, None]


def bicubic(image: np.ndarray, size: int = 256) -> np.ndarray:
    horizontal_pass = np.floor(
        np.tensordot(cubic_weights(image.shape[1], size), image, (1, 1)) + 0.5
    ).clip(0, 255)
    return np.floor(
        np.tensordot(cubic_weights(image.shape[0], size), horizontal_pass, (1, 1)) + 0.5
    ).clip(0, 255)


def pack_colors(image: np.ndarray, step: int = 1) -> np.ndarray:
    return (image // step * step).astype(int) @ [65536, 256, 1]


def count_quantised_colors(image: np.ndarray) -> Counter:
    return Counter(
        dict(
            zip(
                *(
                    part.tolist()
                    for part in np.unique(
                        pack_colors(nearest(image), 8), return_counts=True
                    )
                )
            )
        )
    )


@cache
def mean_colors_of(source: str) -> dict[str, np.ndarray]:
    return {
        path: bilinear(image).sum(axis=(0, 1)) / (255 * 128 * 128)
        for path, image in load_readable_images(source).items()
    }


@cache
def probabilities_of(source: str) -> dict[str, np.ndarray]:
    """Return class probabilities for each readable photo using the source's CNN weights."""
    tensors = pq.read_table(table_path(source, "network_weights")).to_pylist()
    weights = {
        row["tensor"]: np.reshape(row["weights"], row["shape"]) for row in tensors
    }

    def predict_probabilities(features: np.ndarray) -> np.ndarray:
        for layer in ("conv1", "conv2"):
            out_size, kernel = len(features) - 2, weights[f"{layer}_kernel"]
            features = sum(
                features[y : y + out_size, x : x + out_size] @ kernel[y, x]
                for y, x in np.ndindex(3, 3)
            )
            features = np.maximum(features + weights[f"{layer}_bias"], 0)[
                : out_size // 2 * 2, : out_size // 2 * 2
            ]
            features = features.reshape(out_size // 2, 2, out_size // 2, 2, -1).max(
                axis=(1, 3)
            )
        exp_logits = np.exp(
            features.mean(axis=(0, 1)) @ weights["head_kernel"] + weights["head_bias"]
        )
        return exp_logits / exp_logits.sum()

    return {
        path: predict_probabilities(bilinear(image) / 255)
        for path, image in load_readable_images(source).items()
    }
