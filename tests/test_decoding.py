"""Test the image decoders against a reference encoder and the JDK's codecs."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lotlens.functions.pixels import decode
from lotlens.sources.tables import read_table
from tests.photos import encode_png

pixel_arrays = arrays(
    np.uint8, st.tuples(st.integers(1, 7), st.integers(1, 7), st.integers(1, 4))
)
row_filters = st.lists(st.integers(0, 4), min_size=1, max_size=5)


def make_test_image(height: int, width: int) -> np.ndarray:
    y, x = np.mgrid[:height, :width]
    gradient = np.dstack([40 + 3 * x, 200 - 3 * y, 128 + 60 * np.sin((x + y) / 9)])
    return (
        (gradient + np.random.default_rng(0).normal(0, 12, (height, width, 1)))
        .clip(0, 255)
        .astype(np.uint8)
    )


def jdk_read(spark, content: bytes):
    return spark._jvm.javax.imageio.ImageIO.read(
        spark._jvm.java.io.ByteArrayInputStream(content)
    )


def jdk_pixels(spark, content: bytes) -> np.ndarray:
    image = jdk_read(spark, content)
    data = np.frombuffer(image.getRaster().getDataBuffer().getData(), np.uint8)
    return data.reshape(image.getHeight(), image.getWidth(), -1)[..., ::-1].astype(int)


def jdk_write(spark, image, format_name: str, progressive: bool) -> bytes:
    imageio = spark._jvm.javax.imageio
    writer = imageio.ImageIO.getImageWritersByFormatName(format_name).next()
    buffer = spark._jvm.java.io.ByteArrayOutputStream()
    options = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    options.setProgressiveMode(int(progressive))
    stream = imageio.ImageIO.createImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, imageio.IIOImage(image, None, None), options)
    stream.close()
    return bytes(buffer.toByteArray())


@given(pixel_arrays, row_filters)
@settings(deadline=None, database=None)
def test_png_round_trip_with_every_filter_and_color_type(values, filters):
    expected = (
        values[..., :3] if values.shape[2] >= 3 else values[..., :1].repeat(3, axis=2)
    )
    assert np.array_equal(decode(encode_png(values, filters)), expected)


def test_indexed_png_decodes_to_palette_colors():
    palette = [[0, 7, 8], [128, 255, 1]]
    assert decode(encode_png([[[1], [0]]], (4,), palette)).tolist() == [palette[::-1]]


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (17, 23)])
def test_decodes_interlaced_png(spark, shape):
    interlaced = jdk_write(
        spark,
        jdk_read(spark, encode_png(make_test_image(*shape))),
        "png",
        progressive=True,
    )
    assert interlaced[28] == 1
    assert np.array_equal(decode(interlaced), make_test_image(*shape))


@pytest.mark.parametrize(
    ("image_type", "depth"), [("TYPE_BYTE_BINARY", 1), ("TYPE_USHORT_GRAY", 16)]
)
def test_decodes_1_bit_and_16_bit_png(spark, image_type, depth):
    image_class = spark._jvm.java.awt.image.BufferedImage
    image = image_class(11, 3, getattr(image_class, image_type))
    values = np.random.default_rng(1).integers(0, 2**depth, (3, 11))
    for (y, x), value in np.ndenumerate(values):
        image.getRaster().setSample(x, y, 0, int(value))
    content = jdk_write(spark, image, "png", progressive=False)
    assert content[24] == depth
    assert np.array_equal(
        decode(content)[..., 1], values * 255 if depth == 1 else values >> 8
    )


@pytest.mark.parametrize("shape", [(1, 1), (16, 16), (37, 51)])
@pytest.mark.parametrize("channels", [1, 3])
def test_sequential_and_progressive_jpeg_match_jdk(spark, shape, channels):
    image = jdk_read(spark, encode_png(make_test_image(*shape)[..., :channels]))
    sequential, progressive = (
        jdk_write(spark, image, "jpeg", mode) for mode in (False, True)
    )
    assert b"\xff\xc2" in progressive
    assert np.array_equal(decode(sequential), decode(progressive))
    # The JDK interpolates subsampled chroma, whereas our decoder replicates the samples.
    assert abs(decode(sequential) - jdk_pixels(spark, sequential)).max() <= (
        1 if channels == 1 else 12
    )


def test_restart_markers_reset_decoder(spark):
    tile = jdk_write(
        spark,
        jdk_read(spark, encode_png(make_test_image(16, 16))),
        "jpeg",
        progressive=False,
    )
    frame_offset = tile.index(b"\xff\xc0")
    scan_offset = tile.index(b"\xff\xda")
    data_offset = (
        scan_offset + 2 + int.from_bytes(tile[scan_offset + 2 : scan_offset + 4])
    )
    # Build a JPEG with two copies of the encoded tile side by side and a restart interval of one tile.
    headers = (
        tile[: frame_offset + 7]
        + (32).to_bytes(2)
        + tile[frame_offset + 9 : scan_offset]
        + b"\xff\xdd\x00\x04\x00\x01"
    )
    tiled_jpeg = headers + tile[scan_offset:-2] + b"\xff\xd0" + tile[data_offset:]
    assert np.array_equal(decode(tiled_jpeg), np.hstack([decode(tile)] * 2))


def test_sample_jpegs_match_jdk(spark, small):
    contents = [
        row.content
        for row in read_table(spark, small, "photo_files").collect()
        if row.content
    ]
    jpegs = [
        content
        for content in contents
        if content[:2] == b"\xff\xd8" and content[-2:] == b"\xff\xd9"
    ]
    assert jpegs
    for content in jpegs:
        difference = abs(decode(content) - jdk_pixels(spark, content))
        assert difference.max() <= 3 and difference.mean() < 0.1


def test_rejects_truncated_files_and_handles_corrupt_bytes(spark):
    png = encode_png(make_test_image(9, 9), (4, 1))
    rng = np.random.default_rng(2)
    for content in (
        png,
        *(
            jdk_write(spark, jdk_read(spark, png), "jpeg", mode)
            for mode in (False, True)
        ),
    ):
        assert np.array_equal(decode(content + b"trailing"), decode(content))
        for length in range(len(content)):
            with pytest.raises(ValueError):
                decode(content[:length])
            # Corrupt one byte: decoding may return any image or raise ValueError, but must not raise anything else.
            try:
                assert (
                    decode(
                        content[:length] + rng.bytes(1) + content[length + 1 :]
                    ).shape[2]
                    == 3
                )
            except ValueError:
                pass


@pytest.mark.parametrize(
    ("content", "reason"),
    [(None, "no content"), (b"", "empty"), (b"GIF89a", "neither")],
)
def test_invalid_content_raises_descriptive_error(content, reason):
    with pytest.raises(ValueError, match=reason):
        decode(content)
