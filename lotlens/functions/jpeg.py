"""Decode JPEG files to RGB pixels, following ITU-T T.81 and JFIF. Corrupt files raise ``ValueError``.

Supports the formats cameras and phones write: 8-bit Huffman coding, sequential or progressive, greyscale or colour.
"""

import re
import struct
from dataclasses import dataclass
from itertools import product

import numpy as np

from lotlens.functions.caching import cached

SIGNATURE = b"\xff\xd8\xff"

# Marker codes.
_SOF_MARKERS = (0xC0, 0xC1, 0xC2)
_HUFFMAN = 0xC4
_END = 0xD9
_SCAN = 0xDA
_QUANTISERS = 0xDB
_RESTART_INTERVAL = 0xDD
# Rows are Y, Cb and Cr; columns are red, green and blue.
_YCC_TO_RGB = np.array(
    [[1.0, 1.0, 1.0], [0.0, -0.344136, 1.772], [1.402, -0.714136, 0.0]]
)


def _build_inverse_dct_matrix() -> np.ndarray:
    """Build the matrix that maps 64 DCT coefficients in zigzag order to the 64 samples of a block."""
    basis = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
    basis[0] /= np.sqrt(2)
    zigzag = sorted(
        product(range(8), repeat=2),
        key=lambda cell: (sum(cell), cell[1 - sum(cell) % 2]),
    )
    return np.array(
        [np.outer(basis[row], basis[column]).ravel() for row, column in zigzag]
    )


_INVERSE_DCT = _build_inverse_dct_matrix()

# (bits consumed, zero run length, value size, value). The value is 0 if it must be read separately from the lookup.
_HuffmanEntry = tuple[int, int, int, int]


@dataclass
class _Component:
    down: int
    across: int
    quantiser: int
    blocks: np.ndarray | None = None
    scanned: bool = False


class _BitReader:
    """Reader for the entropy-coded data between two restart markers. ``ahead`` is the 16-bit lookahead at each bit."""

    def __init__(self, stuffed_bytes: bytes):
        data = np.frombuffer(
            stuffed_bytes.replace(b"\xff\x00", b"\xff") + bytes(3), np.uint8
        ).astype(np.uint32)
        windows = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        self.ahead = (
            (windows[:, None] >> np.arange(8, 0, -1, dtype=np.uint32))
            .astype(np.uint16)
            .ravel()
            .data
        )
        self.size = 8 * (len(data) - 3)
        self.position = 0
        self.empty_blocks = 0

    def take(self, n_bits: int) -> int:
        self.position += n_bits
        return self.ahead[self.position - n_bits] >> (16 - n_bits)

    def signed(self, n_bits: int) -> int:
        return _extend_sign(self.take(n_bits), n_bits)

    def coefficient(self, table: list[_HuffmanEntry]) -> tuple[int, int, int]:
        """Read the next coefficient and return its zero run length, size in bits and signed value."""
        length, zero_run, size, value = table[self.ahead[self.position]]
        self.position += length
        return zero_run, size, value or self.signed(size)


def _extend_sign(bits: int, n_bits: int) -> int:
    return bits if 2 * bits >= 1 << n_bits else bits + 1 - (1 << n_bits)


def decode_jpeg(content: bytes) -> np.ndarray:
    """Decode to a ``(height, width, 3)`` uint8 array using double precision. Chroma is upsampled by replication."""
    quant_tables, huffman_tables, channels, size, restart_interval = (
        {},
        {},
        {},
        (0, 0),
        0,
    )
    for marker, body, scan_data in _iter_segments(content):
        if marker == _QUANTISERS:
            while body:
                quant_tables[body[0] & 15] = quant_table = np.frombuffer(
                    body, ">u2" if body[0] >> 4 else "u1", 64, 1
                )
                body = body[1 + quant_table.nbytes :]
        elif marker == _HUFFMAN:
            while body:
                end = 17 + sum(body[1:17])
                huffman_tables[body[0]], body = (
                    _build_huffman_table(body[1:17], body[17:end]),
                    body[end:],
                )
        elif marker == _RESTART_INTERVAL:
            restart_interval = int.from_bytes(body)
        elif marker == _SCAN:
            _decode_scan(
                body, scan_data, channels, size, huffman_tables, restart_interval
            )
        elif marker >> 4 == 0xC:
            if marker not in _SOF_MARKERS or body[0] != 8 or body[5] not in (1, 3):
                raise ValueError("unsupported kind of JPEG")
            size = struct.unpack_from(">HH", body, 1)
            if not 0 < size[0] * size[1] <= 512 * len(content):
                raise ValueError("too few pixels")
            channels = {
                chan_id: _Component(f & 15, f >> 4, q)
                for chan_id, f, q in struct.iter_unpack("BBB", body[6:])
            }
            rows, columns = _block_grid_shape(size, channels, 1, 1)
            for channel in channels.values():
                channel.blocks = np.zeros(
                    (rows * channel.down, columns * channel.across, 64), np.int32
                )
    if not channels or not all(channel.scanned for channel in channels.values()):
        raise ValueError("cut short")
    planes = np.dstack(
        [
            _reconstruct_samples(channel, quant_tables, channels, size)
            for channel in channels.values()
        ]
    )
    if len(channels) == 1:
        return planes.repeat(3, axis=2)
    return (
        planes
        if bytes(channels) == b"RGB"
        else _round_to_uint8((planes - [0.0, 128.0, 128.0]) @ _YCC_TO_RGB)
    )


def _iter_segments(content: bytes):
    """Yield ``(marker, parameters, entropy-coded data)`` for each segment before the end-of-image marker."""
    find_marker = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]").search
    match = find_marker(content, 2)
    while match and match[0][1] != _END:
        marker, start = match[0][1], match.end()
        end = start + int.from_bytes(content[start : start + 2])
        if match := find_marker(content, end):
            yield marker, content[start + 2 : end], content[end : match.start()]
    if not match:
        raise ValueError("cut short")


@cached
def _build_huffman_table(counts: bytes, symbols: bytes) -> list[_HuffmanEntry]:
    """Build a table indexed by the next 16 bits, so that most coefficients are decoded in a single lookup."""
    table = []
    lengths = (length for length, count in enumerate(counts, 1) for _ in range(count))
    for length, (zero_run, size) in zip(
        lengths, (divmod(symbol, 16) for symbol in symbols)
    ):
        if 0 < size <= min(16 - length, 7):
            for bits in range(1 << size):
                table += [(length + size, zero_run, size, _extend_sign(bits, size))] * (
                    1 << (16 - length - size)
                )
        else:
            table += [(length, zero_run, size, 0)] * (1 << (16 - length))
        if len(table) > 1 << 16:
            raise ValueError("damaged image")
    return table


def _max_sampling_factors(channels: dict[int, _Component]) -> tuple[int, int]:
    return max(c.down for c in channels.values()), max(
        c.across for c in channels.values()
    )


def _block_grid_shape(
    size: tuple[int, int], channels: dict[int, _Component], v_samp: int, h_samp: int
) -> list[int]:
    """Return the number of block rows and columns that cover the image at the given sampling factors."""
    return [
        -(-pixels * samp // (8 * max_samp))
        for pixels, samp, max_samp in zip(
            size, (v_samp, h_samp), _max_sampling_factors(channels)
        )
    ]


def _decode_scan(
    header: bytes,
    scan_data: bytes,
    channels: dict[int, _Component],
    size,
    tables,
    interval: int,
) -> None:
    scan_channels = [
        (chan_id, channels[chan_id], selector)
        for chan_id, selector in struct.iter_unpack("BB", header[1:-3])
    ]
    band_start = header[-3]
    band_end = header[-2]
    refining = header[-1] >> 4
    shift = header[-1] & 15
    single = scan_channels[0][1] if len(scan_channels) == 1 else None
    rows, columns = _block_grid_shape(
        size, channels, *((single.down, single.across) if single else (1, 1))
    )
    restart_segments = iter(re.split(rb"\xff[\xd0-\xd7]", scan_data))
    mcu_layout = []
    for chan_id, channel, selector in scan_channels:
        channel.scanned = True
        (v_samp, h_samp), stride = (
            (1, 1) if single else (channel.down, channel.across)
        ), channel.blocks.shape[1]
        for y, x in product(range(v_samp), range(h_samp)):
            mcu_layout.append(
                (
                    chan_id,
                    channel.blocks.ravel().data,
                    selector,
                    v_samp * stride,
                    h_samp,
                    y * stride + x,
                )
            )
    read_band = _refine_band if refining else _decode_band
    for mcu_index, (row, column) in enumerate(product(range(rows), range(columns))):
        if mcu_index % (interval or rows * columns) == 0:
            bits = _BitReader(next(restart_segments, b""))
            dc_predictors = dict.fromkeys(channels, 0)
        for chan_id, values, selector, row_step, column_step, offset in mcu_layout:
            block = 64 * (row * row_step + column * column_step + offset)
            if band_start == 0 and refining:
                values[block] |= bits.take(1) << shift
            elif band_start == 0:
                dc_predictors[chan_id] += bits.coefficient(tables[selector >> 4])[2]
                values[block] = dc_predictors[chan_id] << shift
            if band_end > 0:
                read_band(
                    bits,
                    tables[16 | selector & 15],
                    values,
                    block + (band_start or 1),
                    block + band_end,
                    shift,
                )
        if bits.position > bits.size:
            raise ValueError("cut short")


def _decode_band(
    bits: _BitReader,
    table: list[_HuffmanEntry],
    values: memoryview,
    index: int,
    last: int,
    shift: int,
) -> None:
    """Decode a block's coefficients from ``index`` to ``last``. This is the hot path, so bit reads are inlined."""
    if bits.empty_blocks:
        bits.empty_blocks -= 1
        return
    lookahead, position = bits.ahead, bits.position
    while index <= last:
        length, zero_run, size, value = table[lookahead[position]]
        position += length
        if not value:
            if size:
                value = _extend_sign(lookahead[position] >> (16 - size), size)
                position = position + size
            elif zero_run == 15:
                index += 16
                continue
            else:
                bits.empty_blocks, position = (1 << zero_run) - 1 + (
                    lookahead[position] >> (16 - zero_run)
                ), position + zero_run
                break
        index += zero_run
        values[index] = value << shift
        index += 1
    bits.position = position


def _refine_band(
    bits: _BitReader,
    table: list[_HuffmanEntry],
    values: memoryview,
    index: int,
    last: int,
    shift: int,
) -> None:
    """Refine a block's coefficients from ``index`` to ``last`` by one bit (successive approximation)."""

    def skip_zeros_and_refine(index: int, zero_run: int) -> int:
        while index <= last and (values[index] or zero_run):
            if not values[index]:
                zero_run -= 1
            elif bits.take(1):
                values[index] += (1 if values[index] > 0 else -1) << shift
            index += 1
        return index

    while index <= last and not bits.empty_blocks:
        zero_run, size, value = bits.coefficient(table)
        if size == 0 and zero_run < 15:
            bits.empty_blocks = (1 << zero_run) + bits.take(zero_run)
            break
        index = skip_zeros_and_refine(index, zero_run)
        if value:
            values[index] = value << shift
        index += 1
    if bits.empty_blocks:
        bits.empty_blocks -= 1
        skip_zeros_and_refine(index, 64)


def _reconstruct_samples(
    channel: _Component,
    quant_tables,
    channels: dict[int, _Component],
    size: tuple[int, int],
) -> np.ndarray:
    rows, columns, _ = channel.blocks.shape
    blocks = _round_to_uint8(
        (channel.blocks * quant_tables[channel.quantiser]) @ _INVERSE_DCT + 128
    )
    plane = (
        blocks.reshape(rows, columns, 8, 8)
        .swapaxes(1, 2)
        .reshape(8 * rows, 8 * columns)
    )
    max_v_samp, max_h_samp = _max_sampling_factors(channels)
    h_upsampled = plane.take(np.arange(size[1]) * channel.across // max_h_samp, axis=1)
    return h_upsampled.take(np.arange(size[0]) * channel.down // max_v_samp, axis=0)


def _round_to_uint8(values: np.ndarray) -> np.ndarray:
    """Round and clip to [0, 255], overwriting ``values``. The epsilon rounds halves up despite floating-point error."""
    values += 0.5 + 1e-9
    return values.clip(0, 255, out=values).astype(np.uint8)
