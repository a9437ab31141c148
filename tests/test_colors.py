"""Test the palette jobs against reference implementations that use Python sets."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lotlens.functions.pixels import resize_bicubic
from lotlens.operators import palettes
from lotlens.plans import colors
from tests import photos
from tests.comparing import assert_same_rows
from tests.datasets import (
    append_rows,
    parametrize_sources,
    read_output_table,
    read_array_element_metadata,
)
from tests.photos import (
    class_of,
    load_exemplars,
    pack_colors,
    photos_of,
    count_quantised_colors,
    load_readable_images,
)


def color_set(image) -> set[int]:
    return set(np.unique(pack_colors(image)).tolist())


def intersect_all(sets) -> set[int]:
    sets = list(map(set, sets))
    return set.intersection(*sets) if sets else set()


def count_exemplar_colors(source) -> dict[str, Counter]:
    images = load_readable_images(source)
    return {
        path: count_quantised_colors(images[path])
        for path in load_exemplars(source)
        if path in images
    }


def expected_background_palette(source) -> set[int]:
    return intersect_all(count_exemplar_colors(source).values())


def folder_colors(source, resize=lambda image: image) -> dict[tuple, list[set]]:
    images = load_readable_images(source)
    folders = defaultdict(list)
    for path, folder in load_exemplars(source).items():
        folders[folder] += [color_set(resize(images[path]))] if path in images else []
    return folders


def expected_class_palettes(folders) -> tuple[dict[str, set], dict[str, set]]:
    class_colors = defaultdict(set)
    for (name, _), sets in folders.items():
        class_colors[name] |= intersect_all(sets)
    return class_colors, {
        name: palette.difference(*(v for k, v in class_colors.items() if k != name))
        for name, palette in class_colors.items()
    }


def test_photo_colors(spark, source):
    expected = [
        (path, *pair)
        for path, image in load_readable_images(source).items()
        for pair in count_quantised_colors(image).items()
    ]
    assert_same_rows(colors.photo_colors(spark, source).collect(), expected)


def test_background_palette(spark, source, output):
    counts = count_exemplar_colors(source)
    palette = sorted(expected_background_palette(source))
    coverage = [
        sum(histogram[color] for color in palette) / 65536
        for histogram in counts.values()
    ] or [0]
    coverage_stats = np.mean(coverage), np.percentile(coverage, 95)
    expected = (
        len(counts),
        len(palette),
        palette,
        100 * len(palette) / 32768,
        *coverage_stats,
    )
    assert_same_rows(
        colors.background_palette(spark, source, output).collect(), [expected]
    )
    assert (
        sorted(
            row.color
            for row in read_output_table(spark, output, "background_palette").collect()
        )
        == palette
    )
    unreadable = {
        row.path
        for row in read_output_table(spark, output, "unreadable_exemplars").collect()
    }
    assert unreadable == load_exemplars(source).keys() - counts.keys()


def test_intersection_trace(spark, source):
    counts = count_exemplar_colors(source)
    histograms = list(counts.values())
    expected = [
        (step, path, len(counts[path]), len(intersect_all(histograms[:step])))
        for step, path in enumerate(counts, 1)
    ]
    assert_same_rows(colors.intersection_trace(spark, source).collect(), expected)


@parametrize_sources
def test_palette_coverage(spark, source):
    palette = expected_background_palette(source)
    expected = []
    for path, image in load_readable_images(source).items():
        counts = count_quantised_colors(image)
        expected.append(
            (
                path,
                len(counts),
                len(palette & set(counts)),
                sum(counts[c] for c in palette) / 65536,
            )
        )
    assert_same_rows(colors.palette_coverage(spark, source).collect(), expected)


def test_saved_palette_applies_to_another_dataset(spark, small, tiny, output):
    colors.background_palette(spark, small, output)
    palette = expected_background_palette(small)
    expected = [
        (path, len(palette & set(count_quantised_colors(image))))
        for path, image in load_readable_images(tiny).items()
    ]
    coverage_df = colors.palette_coverage(spark, tiny, palette=output)
    assert_same_rows(coverage_df.select("path", "n_palette_colors").collect(), expected)


def test_mask_background(spark, source, output):
    palette = list(expected_background_palette(source))
    expected = []
    for path, image in load_readable_images(source).items():
        resized = photos.nearest(image)
        mask = np.isin(pack_colors(resized, 8), palette)
        resized[mask] = 0
        expected.append(
            (path, int(mask.sum()), hashlib.md5(resized.tobytes()).hexdigest())
        )
    assert_same_rows(colors.mask_background(spark, source, output).collect(), expected)
    assert all(
        hashlib.md5(row.rgb).hexdigest() == row.digest
        for row in read_output_table(spark, output, "masked_photos").take(5)
    )


def test_palette_pixel_vectors(spark, source, output):
    palette = list(expected_background_palette(source))
    vectors = {}
    for path, image in load_readable_images(source, filed=True).items():
        quantised = photos.bilinear(image) // 8 * 8
        vectors[path] = (
            quantised[np.isin(pack_colors(quantised), palette)].ravel() / 255
        )
    max_length = max([3, *map(len, vectors.values())])
    expected = [
        (
            path,
            class_of(path),
            len(v) // 3,
            max_length,
            v.sum(),
            v @ np.arange(1, len(v) + 1),
        )
        for path, v in vectors.items()
    ]
    assert_same_rows(
        colors.palette_pixel_vectors(spark, source, output).collect(), expected, 1e-11
    )
    for row in read_output_table(spark, output, "palette_vectors").take(5):
        assert np.allclose(
            row.vector,
            np.pad(vectors[row.path], (0, max_length - len(vectors[row.path]))),
        )


def test_subclass_and_class_palettes(spark, source):
    folders = folder_colors(source)
    expected = [
        (*folder, len(sets), sorted(intersect_all(sets)), not intersect_all(sets))
        for folder, sets in folders.items()
    ]
    assert_same_rows(colors.subclass_palettes(spark, source).collect(), expected)
    assert_same_rows(
        colors.empty_subclasses(spark, source).collect(),
        [row[:3] for row in expected if row[-1]],
    )
    class_colors, exclusive_colors = expected_class_palettes(folders)
    expected = [
        (
            name,
            len(class_colors[name]),
            len(exclusive_colors[name]),
            sorted(class_colors[name]),
            sorted(exclusive_colors[name]),
        )
        for name in class_colors
    ]
    assert_same_rows(colors.class_palettes(spark, source).collect(), expected)
    nonempty_classes = [name for name in class_colors if class_colors[name]]
    expected = [
        (a, b, len(class_colors[a] & class_colors[b]) if a != b else 0)
        for a in nonempty_classes
        for b in nonempty_classes
    ]
    assert_same_rows(colors.palette_overlap(spark, source).collect(), expected)


def test_signature_detection(spark, source, output):
    class_colors, exclusive_colors = expected_class_palettes(folder_colors(source))
    matches_by_path = {
        path: (
            []
            if image is None
            else [
                name
                for name in sorted(exclusive_colors)
                if exclusive_colors[name] & color_set(image)
            ]
        )
        for path, image in photos_of(source).items()
        if class_of(path)
    }
    expected = [
        (path, class_of(path), matches, len(matches))
        for path, matches in matches_by_path.items()
    ]
    assert_same_rows(
        colors.color_signature_detection(spark, source, output).collect(), expected
    )

    detector_df = spark.read.csv(f"{output}/detector.csv", header=True)
    columns = sorted(n for n in class_colors if class_colors[n])
    assert detector_df.columns == ["file_name", "class_name", *columns]
    flags = [
        (
            p.split("/")[-1],
            class_of(p),
            *(str(int(name in matches)) for name in columns),
        )
        for p, matches in matches_by_path.items()
    ]
    assert_same_rows(detector_df.collect(), flags)

    single_matches = [
        (path, name, matches[0], matches == [name])
        for path, name, matches, n in expected
        if n == 1
    ]
    assert_same_rows(
        colors.single_match_photos(spark, source).collect(), single_matches
    )
    counts_by_class = defaultdict(lambda: np.zeros(5, int))
    for _, name, matches, n in expected:
        counts_by_class[name] += [1, n == 0, n == 1, n > 1, matches == [name]]
    summary = [(name, *counts.tolist()) for name, counts in counts_by_class.items()]
    assert_same_rows(colors.single_match_summary(spark, source).collect(), summary)


def test_resampled_palettes(spark, source):
    folders = folder_colors(source, lambda image: resize_bicubic(image, 256))
    sets = [image_colors for folder in folders.values() for image_colors in folder]
    common_colors = sorted(intersect_all(sets))
    expected = [
        (
            len(sets),
            len(common_colors),
            common_colors,
            100 * len(common_colors) / 256**3,
        )
    ]
    assert_same_rows(colors.resampled_common_colors(spark, source).collect(), expected)
    class_colors, exclusive_colors = expected_class_palettes(folders)
    rows = colors.resampled_class_palettes(spark, source).collect()
    assert sorted(row.class_name for row in rows) == sorted(class_colors)
    for name, _, _, palette, exclusive_palette, overlaps in rows:
        assert (palette, exclusive_palette) == (
            sorted(class_colors[name]),
            sorted(exclusive_colors[name]),
        )
        assert dict(overlaps) == {
            k: len(v & class_colors[name])
            for k, v in class_colors.items()
            if k != name and v & class_colors[name]
        }


def test_approx_class_color_counts(spark, source):
    pixels_by_class = defaultdict(list)
    for path, image in load_readable_images(source, filed=True).items():
        pixels_by_class[class_of(path)].append(image.reshape(-1, 3))
    rows = colors.approx_class_color_counts(spark, source).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, levels)
        for name in sorted(pixels_by_class)
        for levels in (16, 32, 64, 256)
    ]
    for row in rows:
        pixels = np.concatenate(pixels_by_class[row.class_name])
        exact_count = len(np.unique(pack_colors(pixels, 256 // row.levels)))
        assert (row.n_photos, row.n_pixels) == (
            len(pixels_by_class[row.class_name]),
            len(pixels),
        )
        assert abs(row.n_colors - exact_count) <= max(0.03 * exact_count, 1)


@pytest.fixture
def worked_example(spark):
    rows = [
        ("1", "A", "A1", [1, 2, 3, 9], [1, 1, 1, 1], None),
        ("2", "A", "A1", [1, 2, 3], [2, 1, 1], None),
        ("3", "A", "A2", [1, 4], [1, 3], None),
        ("4", "B", "A1", [1, 3, 5], [1, 1, 2], None),
        ("5", "B", "A1", None, None, "cut short"),
    ]
    schema = "path string, class_name string, subclass string, colors array<int>, counts array<int>, error string"
    return spark.createDataFrame(rows, schema)


def test_palette_operators_match_worked_example(worked_example):
    palette = palettes.find_common_colors(worked_example)
    assert_same_rows(
        palettes.summarize_coverage(
            palettes.compute_coverage(worked_example, palette)
        ).collect(),
        [(0.3125, 0.4625)],
    )
    assert [
        row.n_common
        for row in sorted(
            palettes.count_cumulative_common_colors(worked_example).collect()
        )
    ] == [4, 3, 1, 1]
    exclusive_df = palettes.find_exclusive_colors(
        palettes.build_class_palettes(worked_example)
    )
    assert_same_rows(exclusive_df.collect(), [("A", 2), ("A", 4), ("B", 5)])


def test_unreadable_photo_yields_empty_palette_unless_skipped(worked_example):
    assert palettes.find_common_colors(worked_example).count() == 1
    assert (
        palettes.find_common_colors(worked_example, skip_unreadable=False).count() == 0
    )


def test_detector_columns_handle_name_collisions_and_special_characters(
    spark, tmp_path, output
):
    names = ["Kiwi", "class_name", "kiwi", "v1.`2`"]
    files = [
        {"path": f"archive/{name}/a.png", "content": photos.encode_png([[[i]]])}
        for i, name in enumerate(names)
    ]
    detections_df = colors.color_signature_detection(
        spark, append_rows(spark, tmp_path, "photo_files", files), output
    )
    assert_same_rows(
        detections_df.select("class_name", "matches").collect(),
        [(name, [name]) for name in names],
    )
    assert len(spark.read.csv(f"{output}/detector.csv", header=True).columns) == 6


def test_compare_background_levels(spark, tiny, output):
    images = load_readable_images(tiny)
    expected = []
    coverage = {}
    for levels in (16, 32, 64):
        packed_colors = {
            path: pack_colors(photos.nearest(image), 256 // levels)
            for path, image in images.items()
        }
        palette = intersect_all(
            np.unique(packed_colors[path]).tolist()
            for path in load_exemplars(tiny)
            if path in images
        )
        coverage[levels] = {
            path: np.isin(pixels, list(palette)).mean()
            for path, pixels in packed_colors.items()
        }
        for name in {class_of(path) for path in load_readable_images(tiny, filed=True)}:
            class_coverage = [
                fraction
                for path, fraction in coverage[levels].items()
                if class_of(path) == name
            ]
            metrics = (
                100 * len(palette) / levels**3,
                np.mean(class_coverage),
                np.percentile(class_coverage, 95),
            )
            expected.append((levels, name, len(class_coverage), len(palette), *metrics))
    assert_same_rows(
        colors.compare_background_levels(spark, tiny, output).collect(), expected
    )
    masked_df = colors.mask_background(spark, tiny, palette=f"{output}/levels-16")
    assert {row.path: row.n_masked / 65536 for row in masked_df.collect()} == coverage[
        16
    ]


def test_palette_vectors_are_dictionary_encoded(spark, tiny, output):
    colors.palette_pixel_vectors(spark, tiny, output)
    column, chunk = read_array_element_metadata(output, "palette_vectors", "vector")
    assert (
        column.path == "vector.array"
        and chunk.has_dictionary_page
        and "PLAIN" not in chunk.encodings
    )
