"""Tests for the decoding, vector and mean-colour jobs against NumPy reference implementations."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from lotlens.operators import images
from lotlens.plans import imaging
from lotlens.sources.output import Output
from tests import photos
from tests.comparing import assert_same_rows
from tests.datasets import (
    append_rows,
    parametrize_sources,
    read_output_table,
    read_array_element_metadata,
)
from tests.photos import class_of, mean_colors_of, photos_of, load_readable_images


def test_decode_photos(spark, source, output):
    rows = imaging.decode_photos(spark, source, output).collect()
    expected = photos_of(source)
    assert sorted(row.path for row in rows) == sorted(expected)
    for row in rows:
        image = expected[row.path]
        assert (row.status == "unreadable") == (image is None)
        assert (row.height, row.width, row.rgb) == (
            (None,) * 3 if image is None else (*image.shape[:2], image.tobytes())
        )
    reasons = dict(read_output_table(spark, output, "unreadable_photos").collect())
    assert set(reasons) == set(expected) - set(load_readable_images(source)) and all(
        reasons.values()
    )


def test_format_is_detected_from_content_not_extension(spark, small):
    statuses = {
        (row.path[-3:].lower(), row.status)
        for row in imaging.decode_photos(spark, small).collect()
    }
    assert {
        ("jpg", "png"),
        ("jpg", "jpeg"),
        ("png", "png"),
        ("png", "unreadable"),
    } <= statuses


def test_photo_vectors(spark, source, output):
    vectors = {
        path: photos.bilinear(image).ravel() / 255
        for path, image in load_readable_images(source).items()
    }
    expected = [
        (path, len(v), v.sum(), v @ v, v @ np.arange(1, len(v) + 1))
        for path, v in vectors.items()
    ]
    assert_same_rows(
        imaging.photo_vectors(spark, source, output).collect(), expected, 1e-11
    )
    for row in read_output_table(spark, output, "photo_vectors").take(5):
        assert np.allclose(row.vector, vectors[row.path], rtol=0, atol=1e-7)


def test_resize_photos_bicubic(spark, source, output):
    originals = load_readable_images(source)
    rows = imaging.resize_photos_bicubic(spark, source, output).collect()
    rgb_by_path = dict(
        images.decode_images(read_output_table(spark, output, "resized_photos"))
        .select("path", "rgb")
        .collect()
    )
    assert sorted(row.path for row in rows) == sorted(originals)
    for row in rows:
        resized = np.frombuffer(rgb_by_path[row.path], np.uint8).reshape(256, 256, 3)
        assert (row.source_height, row.source_width) == originals[row.path].shape[:2]
        assert abs(resized - photos.bicubic(originals[row.path])).max() <= 2
        assert row.diagonal == [value for i in range(256) for value in resized[i, i]]


def test_resized_photos_are_compressed_losslessly(spark, tmp_path, output):
    rng = np.random.default_rng(1)
    shapes = [(1, 1), (300, 2), *[(24, 30)] * 10]
    originals = [
        100 + rng.integers(-4, 5, (*shape, 3)).cumsum(axis=1) for shape in shapes
    ]
    files = [
        {"path": f"{n}.png", "content": photos.encode_png(image)}
        for n, image in enumerate(originals)
    ]
    source = append_rows(spark, tmp_path, "photo_files", files)
    imaging.resize_photos_bicubic(spark, source, output)
    resized_df = images.resize_images(
        read_output_table(spark, source, "photo_files"), 256, "bicubic"
    )
    raw_df = Output(spark, output).bulky_table(
        "plain", resized_df.select("path", *images.DECODED_COLUMNS)
    )
    decoded_df = images.decode_images(
        read_output_table(spark, output, "resized_photos")
    ).select(raw_df.columns)
    assert raw_df.count() == len(files) and sorted(decoded_df.collect()) == sorted(
        raw_df.collect()
    )
    compressed_size, raw_size = (
        sum(
            file.stat().st_size
            for file in Path(output, f"{name}.parquet").glob("*.parquet")
        )
        for name in ("resized_photos", "plain")
    )
    assert 0 < compressed_size < 0.8 * raw_size


@pytest.mark.parametrize("method", ["nearest", "bilinear", "bicubic"])
def test_resize_images_downsamples_and_upsamples(spark, method):
    image = np.random.default_rng(0).integers(0, 256, (23, 3, 3), np.uint8)
    files_df = spark.createDataFrame(
        [("a", photos.encode_png(image)), ("b", None)], "path string, content binary"
    )
    (row,) = images.resize_images(files_df, 8, method).collect()
    assert (
        abs(
            np.frombuffer(row.rgb, np.uint8).reshape(8, 8, 3)
            - 1.0 * getattr(photos, method)(image, 8)
        ).max()
        <= 1
    )


@parametrize_sources
def test_corrected_color_features(spark, source, output):
    rows = imaging.corrected_color_features(spark, source, output, cap=20).collect()
    colors = {
        path: color for path, color in mean_colors_of(source).items() if class_of(path)
    }
    assert_same_rows(
        [row[:5] for row in rows],
        [(path, class_of(path), *color) for path, color in colors.items()],
    )
    sample = [row.path for row in rows if row.in_sample]
    assert Counter(map(class_of, sample)) == {
        name: min(n, 20) for name, n in Counter(map(class_of, colors)).items()
    }
    background = sum(colors[path] for path in sample) / max(len(sample), 1)
    assert all(
        np.allclose(row.corrected, colors[row.path] - background) for row in rows
    )
    labelled_df = (
        read_output_table(spark, output, "color_features")
        .drop("class_name")
        .join(read_output_table(spark, output, "labels"), "label")
    )
    columns = ("path", "class_name", "corrected")
    assert_same_rows(
        labelled_df.select(*columns).collect(),
        [[row[name] for name in columns] for row in rows],
        0,
    )


def find_five_nearest(color, candidates):
    return sorted(
        (float(np.sqrt(np.sum((color - other) ** 2))), path)
        for path, other in candidates.items()
    )[:5]


def test_knn_classify(spark, source):
    colors, expected = mean_colors_of(source), []
    labelled_colors = {path: color for path, color in colors.items() if class_of(path)}
    for path in colors.keys() - labelled_colors.keys():
        neighbors = find_five_nearest(colors[path], labelled_colors)
        votes = Counter(class_of(neighbor) for _, neighbor in neighbors)
        expected.append(
            (
                path,
                *min(votes.items(), key=lambda pair: (-pair[1], pair[0])),
                neighbors[0][0],
            )
        )
    assert_same_rows(imaging.knn_classify(spark, source).collect(), expected)


def test_photo_neighbors(spark, source):
    colors = mean_colors_of(source)
    expected = [
        (path, rank, neighbor, distance)
        for path, color in colors.items()
        for rank, (distance, neighbor) in enumerate(
            find_five_nearest(color, {p: c for p, c in colors.items() if p != path}), 1
        )
    ]
    assert_same_rows(imaging.approx_photo_neighbors(spark, source).collect(), expected)


def test_vectors_use_legacy_parquet_lists_without_statistics(spark, tmp_path, output):
    image = np.random.default_rng(0).integers(256, size=(5, 4, 3))
    source = append_rows(
        spark,
        tmp_path,
        "photo_files",
        [{"path": "a.png", "content": photos.encode_png(image)}],
    )
    imaging.photo_vectors(spark, source, output)
    column, chunk = read_array_element_metadata(output, "photo_vectors", "vector")
    assert column.path == "vector.array" and not chunk.is_stats_set
    (vector,) = pq.read_table(f"{output}/photo_vectors.parquet")["vector"].to_pylist()
    assert np.allclose(vector, photos.bilinear(image).ravel() / 255, rtol=0, atol=1e-7)
