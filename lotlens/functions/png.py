"""Decode and encode PNG files as RGB pixels, per the W3C PNG specification. Corrupt files raise ``ValueError``."""

import struct
import zlib

import numpy as np

from lotlens.functions.caching import cached

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel for each colour type: greyscale, RGB, indexed, greyscale with alpha, RGB with alpha.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_RGB, _INDEXED = 2, 3
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4
# First row, first column, row step and column step of the seven passes of an interlaced image.
_ADAM7 = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)


def decode_png(content: bytes) -> np.ndarray:
    """Decode to a ``(height, width, 3)`` uint8 array. Alpha is dropped, and 16-bit samples keep their high byte."""
    chunks = _read_chunks(content)
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if not width or not height or bit_depth not in (1, 2, 4, 8, 16):
        raise ValueError("invalid header")
    channels = _CHANNELS[color_type]
    data = zlib.decompress(chunks[b"IDAT"])
    offset = 0
    if height * width * channels * bit_depth > 8 * len(data):
        raise ValueError("too few pixels")
    samples = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, column_step in _ADAM7 if interlaced else ((0, 0, 1, 1),):
        subimage = samples[top::row_step, left::column_step]
        if subimage.size:
            rows = len(subimage)
            row_samples = subimage.shape[1] * channels
            scanlines = np.frombuffer(
                data, np.uint8, rows * (1 + (row_samples * bit_depth + 7) // 8), offset
            )
            packed = _unfilter(
                scanlines.reshape(rows, -1), max(1, channels * bit_depth // 8)
            )
            subimage[...] = _unpack_samples(packed, bit_depth)[:, :row_samples].reshape(
                subimage.shape
            )
            offset += scanlines.size
    if color_type == _INDEXED:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[samples[..., 0]]
    if bit_depth < 8:
        samples *= 255 // (2**bit_depth - 1)
    return (
        np.ascontiguousarray(samples[..., :3])
        if channels >= 3
        else samples[..., :1].repeat(3, axis=2)
    )


def encode_png(image: np.ndarray) -> bytes:
    """Encode a uint8 RGB image as a lossless, uncompressed PNG for storage in a compressed table.

    Each row is stored as its difference from the row above (the Up filter), which compresses far better than raw
    pixels. Compression is left to the table's codec, which is faster than PNG's.
    """
    height, width = image.shape[:2]
    residuals = np.diff(image.reshape(height, -1), axis=0, prepend=np.uint8(0))
    chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0),
        b"IDAT": zlib.compress(np.insert(residuals, 0, _UP, axis=1).tobytes(), level=0),
        b"IEND": b"",
    }
    parts = [SIGNATURE]
    for chunk_type, data in chunks.items():
        parts += (
            len(data).to_bytes(4),
            chunk_type,
            data,
            zlib.crc32(data, zlib.crc32(chunk_type)).to_bytes(4),
        )
    return b"".join(parts)


def _read_chunks(content: bytes) -> dict[bytes, bytes]:
    """Return the concatenated data for each critical chunk type."""
    chunks, position = {}, len(SIGNATURE)
    while b"IEND" not in chunks:
        end = position + 8 + int.from_bytes(content[position : position + 4])
        if end + 4 > len(content):
            raise ValueError("cut short")
        chunk_type, data = (
            content[position + 4 : position + 8],
            content[position + 8 : end],
        )
        if chunk_type[:1].isupper():
            if zlib.crc32(data, zlib.crc32(chunk_type)) != int.from_bytes(
                content[end : end + 4]
            ):
                raise ValueError("wrong checksum")
            chunks.setdefault(chunk_type, []).append(data)
        position = end + 4
    return {chunk_type: b"".join(data) for chunk_type, data in chunks.items()}


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the filter specified by the first byte of each scanline."""
    filter_types = scanlines[:, 0]
    residuals = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel)
    max_filter_type = filter_types.max()
    if max_filter_type > _PAETH:
        raise ValueError("unknown row filter")
    if max_filter_type >= _AVERAGE:
        return _unfilter_diagonals(filter_types, residuals).reshape(len(scanlines), -1)
    pixels = residuals.copy()
    if max_filter_type:
        pixels[filter_types == _SUB] = residuals[filter_types == _SUB].cumsum(
            axis=1, dtype=np.uint8
        )
        for row in np.flatnonzero(filter_types[1:] == _UP).tolist():
            pixels[row + 1] += pixels[row]
    return pixels.reshape(len(scanlines), -1)


def _unfilter_diagonals(filter_types: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Unfilter a whole anti-diagonal at a time, since a pixel depends only on those to its left and above it."""
    height, width, bytes_per_pixel = residuals.shape
    padded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.int32)
    padded[1:, 1:] = residuals
    # Delta-encode unfiltered rows so they can be handled as Sub-filtered rows.
    padded[1:][filter_types == 0, 1:] = np.diff(padded[1:][filter_types == 0], axis=1)
    flat = padded.reshape(-1, bytes_per_pixel)
    predictor_table = _build_predictor_table()
    table_offsets = (
        np.maximum(filter_types, _SUB).astype(np.int32)[:, None] - _SUB
    ) * 511 * 511 + 255 * 512
    upper_lefts = flat
    ups = flat[1:]
    lefts = flat[width + 1 :]
    pixels = flat[width + 2 :]
    for diagonal in range(height + width - 1):
        first_row = max(0, diagonal - width + 1)
        last_row = min(diagonal, height - 1)
        cells = slice(
            diagonal + first_row * width, diagonal + last_row * width + 1, width
        )
        upper_left = upper_lefts[cells].copy()
        index = (
            (lefts[cells] - upper_left) * 511
            + (ups[cells] - upper_left)
            + table_offsets[first_row : last_row + 1]
        )
        pixels[cells] = (pixels[cells] + upper_left + predictor_table.take(index)) & 255
    return padded[1:, 1:].astype(np.uint8)


@cached
def _build_predictor_table() -> np.ndarray:
    """Precompute Sub, Up, Average and Paeth predictions by left and upper pixel, all relative to the upper-left one."""
    left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
    paeth_fallback = np.where(abs(left) <= abs(left + up), up, 0)
    paeth = np.where(
        abs(up) <= np.minimum(abs(left), abs(left + up)), left, paeth_fallback
    )
    return np.array([left, up, (left + up) >> 1, paeth], np.int32)


def _unpack_samples(packed: np.ndarray, bit_depth: int) -> np.ndarray:
    """Unpack scanlines to one byte per sample."""
    if bit_depth >= 8:
        return packed[:, :: bit_depth // 8]
    shifts = np.arange(8 - bit_depth, -1, -bit_depth, dtype=np.uint8)
    return (packed[..., None] >> shifts).reshape(len(packed), -1) & (2**bit_depth - 1)
