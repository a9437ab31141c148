"""Jobs that learn palettes from the exemplar photos and apply them to the whole archive.

The background palette is the set of quantised colours common to all exemplars, which should correspond to the tray.
A class's signature is the set of exact colours exclusive to its palette. Jobs that apply the background palette
recompute it, unless ``palette`` points to the output folder of an earlier :func:`background_palette` run, in which
case they use the saved palette and its quantisation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    md5,
    size,
    sort_array,
    struct,
    when,
)

from lotlens.functions import paths
from lotlens.operators import archive, images, palettes
from lotlens.operators.archive import ExemplarRules
from lotlens.operators.images import PALETTE_LEVELS
from lotlens.operators.joins import lookup_join
from lotlens.plans.catalog import EXEMPLAR_RULES
from lotlens.plans.imaging import select_all_photos, select_labeled_photos
from lotlens.session import collect_bounded, materialize
from lotlens.sources.folders import read_photo_files
from lotlens.sources.output import Output

_MAX_DETECTOR_COLUMNS = 10_000


class BackgroundPalette(NamedTuple):
    """The background palette as a list, used by tasks to filter pixels. Holds at most ``levels**3`` colours."""

    colors: list[int]
    levels: int


def _load_exemplars(files: DataFrame, rules: ExemplarRules) -> DataFrame:
    exemplars = archive.choose_exemplars(
        archive.folder_hierarchy(files.select("path")), rules
    ).drop("chosen_by")
    return archive.with_content(exemplars, select_all_photos(files))


def _extract_exemplar_colors(
    files: DataFrame, rules: ExemplarRules, resize: str | None = None, levels: int = 256
) -> DataFrame:
    return materialize(
        images.image_colors(_load_exemplars(files, rules), resize, levels)
    )


def _quantise_exemplars(
    files: DataFrame, rules: ExemplarRules, levels: int = PALETTE_LEVELS
) -> DataFrame:
    return _extract_exemplar_colors(files, rules, "nearest", levels)


def _build_palette_tables(palette: DataFrame, levels: int) -> dict[str, DataFrame]:
    levels_df = palette.sparkSession.range(1).select(lit(levels).alias("levels"))
    return {"background_palette": palette, "palette_levels": levels_df}


def _load_or_learn_palette(
    files: DataFrame, rules: ExemplarRules, palette_path: str | None
) -> tuple[DataFrame, int]:
    if not palette_path:
        return (
            palettes.find_common_colors(_quantise_exemplars(files, rules)),
            PALETTE_LEVELS,
        )
    folder = Output(files.sparkSession, palette_path)
    levels = (
        folder.read("palette_levels").first().levels
        if folder.has_table("palette_levels")
        else PALETTE_LEVELS
    )
    return folder.read("background_palette").distinct(), levels


def get_background_palette(
    files: DataFrame, rules: ExemplarRules, palette_path: str | None
) -> BackgroundPalette:
    """Collect the palette saved at ``palette_path``, or one learned from the exemplars if no path is given."""
    palette, levels = _load_or_learn_palette(files, rules, palette_path)
    return BackgroundPalette(
        [
            row.color
            for row in collect_bounded(palette, levels**3, "background colours")
        ],
        levels,
    )


def photo_colors(
    spark: SparkSession, source: str, *, levels: int = PALETTE_LEVELS
) -> DataFrame:
    """List each readable photo's quantised colours with their pixel counts."""
    return palettes.explode_colors(
        images.image_colors(
            select_all_photos(read_photo_files(spark, source)), "nearest", levels
        )
    )


def approx_class_color_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct colour count per class at several quantisation levels, to help choose one."""
    photos = images.image_colors(
        select_labeled_photos(read_photo_files(spark, source)).drop("path")
    )
    return palettes.estimate_color_counts(photos, "class_name", [16, 32, 64, 256])


def background_palette(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    levels: int = PALETTE_LEVELS,
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Learn the background palette and measure its coverage of the exemplars.

    Writes ``background_palette``, its ``palette_levels`` and ``unreadable_exemplars``.
    """
    exemplars = _quantise_exemplars(read_photo_files(spark, source), rules, levels)
    tables = _build_palette_tables(palettes.find_common_colors(exemplars), levels)
    written = Output(spark, output).tables(
        tables | {"unreadable_exemplars": images.filter_unreadable(exemplars)}
    )
    palette = written["background_palette"]
    coverage = palettes.summarize_coverage(
        palettes.compute_coverage(exemplars, palette)
    ).select(struct("*"))
    summary = palettes.summarize_palette(palette, exemplars, levels)
    return summary.withColumn("covered", coverage.scalar()).select(
        *summary.columns, "covered.*"
    )


def compare_background_levels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    levels: Sequence[int] = (16, 32, 64),
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Learn the background palette at several quantisation levels and measure each palette's coverage per class.

    Writes each palette to a ``levels-<n>`` subfolder, which other jobs accept as their ``palette``.
    """
    files = read_photo_files(spark, source)
    out = Output(spark, output)
    levels = sorted(set(levels))
    exemplars = materialize(
        images.colors_at_levels(_load_exemplars(files, rules), levels)
    )
    palette = materialize(palettes.find_common_colors(exemplars, ["levels"]))
    for n_levels in levels:
        colors = palette.filter(col("levels") == n_levels).select("color")
        Output(spark, out.path(f"levels-{n_levels}")).tables(
            _build_palette_tables(colors, n_levels)
        )
    group_cols = ["levels", "class_name"]
    coverage = palettes.compute_coverage(
        images.colors_at_levels(select_labeled_photos(files), levels),
        palette,
        group_cols,
    )
    summary = palettes.summarize_coverage(
        coverage, group_cols, count("*").alias("n_photos")
    )
    with_palette_size = lookup_join(
        summary, palette.groupBy("levels").count(), ["levels"], "left"
    )
    n_colors = coalesce("count", lit(0)).cast("int")
    percent = (100.0 * n_colors / F.pow("levels", 3)).alias("percent_of_bins")
    return with_palette_size.select(
        *group_cols,
        "n_photos",
        n_colors.alias("n_colors"),
        percent,
        "mean_coverage",
        "p95_coverage",
    )


def intersection_trace(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Track the background palette's size as each exemplar is intersected, to find photos that eliminate its colours."""
    return palettes.count_cumulative_common_colors(
        _quantise_exemplars(read_photo_files(spark, source), rules)
    )


def palette_coverage(
    spark: SparkSession,
    source: str,
    *,
    palette: str | None = None,
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Measure how much of every readable photo the background palette would mask."""
    files = read_photo_files(spark, source)
    colors, levels = _load_or_learn_palette(files, rules, palette)
    return palettes.compute_coverage(
        images.image_colors(select_all_photos(files), "nearest", levels), colors
    )


def mask_background(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    palette: str | None = None,
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Set background pixels to black in every readable photo to isolate the fruit.

    Writes the images to ``masked_photos`` and returns each image's masked pixel count and MD5 digest.
    """
    files = read_photo_files(spark, source)
    masked = images.mask_palette(
        select_all_photos(files), *get_background_palette(files, rules, palette)
    )
    written = Output(spark, output).bulky_table(
        "masked_photos", masked.withColumn("digest", md5("rgb"))
    )
    return written.select("path", "n_masked", "digest")


def palette_pixel_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    palette: str | None = None,
    rules: ExemplarRules = EXEMPLAR_RULES,
    keep: bool = True,
) -> DataFrame:
    """Extract each labelled photo's background pixels (foreground if ``keep`` is false), padded to a common length.

    Writes the vectors to ``palette_vectors`` and returns their lengths and checksums.
    """
    files = read_photo_files(spark, source)
    photos, (colors, levels) = select_labeled_photos(files), get_background_palette(
        files, rules, palette
    )
    max_length = images.max_palette_vector_length(photos, colors, keep, levels)
    vectors = images.pad_vectors(
        images.palette_pixels(photos, colors, keep, levels), max_length
    )
    with_length = vectors.withColumn("n_values", size("vector"))
    written = Output(spark, output).vector_table(
        "palette_vectors", with_length, few_values=True
    )
    return written.select(
        "path", "class_name", "n_kept", "n_values", "total", "weighted_total"
    )


def subclass_palettes(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Find the exact colours that all exemplars of a subclass share, and the subclasses that share none."""
    return palettes.list_subclass_palettes(
        _extract_exemplar_colors(read_photo_files(spark, source), rules)
    )


def empty_subclasses(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """List the subclasses whose exemplars share no exact colour. These need better exemplars."""
    return palettes.find_folders_without_palette(
        _extract_exemplar_colors(read_photo_files(spark, source), rules)
    )


def class_palettes(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Build each class's palette and find the colours that are exclusive to it."""
    exemplars = _extract_exemplar_colors(read_photo_files(spark, source), rules)
    return palettes.list_class_palettes(
        palettes.build_class_palettes(exemplars), exemplars
    )


def palette_overlap(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Count the palette colours shared by each pair of classes."""
    return palettes.build_overlap_matrix(
        palettes.build_class_palettes(
            _extract_exemplar_colors(read_photo_files(spark, source), rules)
        )
    )


def resampled_common_colors(
    spark: SparkSession,
    source: str,
    *,
    rules: ExemplarRules = EXEMPLAR_RULES,
    skip_unreadable: bool = True,
) -> DataFrame:
    """Find the exact colours common to all exemplars after a bicubic resize, and their share of the colour space.

    Resampling blends neighbouring pixels, so this shows how few common colours remain without quantisation.
    """
    exemplars = _extract_exemplar_colors(
        read_photo_files(spark, source), rules, "bicubic"
    )
    palette = palettes.find_common_colors(exemplars, skip_unreadable=skip_unreadable)
    return palettes.summarize_palette(palette, exemplars, 256).withColumnRenamed(
        "percent_of_bins", "percent_of_colors"
    )


def resampled_class_palettes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Build class palettes and exclusive colours from the exemplars after a bicubic resize.

    Writes ``subclass_palettes``, ``class_palettes`` and the full ``palette_overlap`` matrix. Returns one row per
    class, with ``overlaps`` listing the classes it shares colours with.
    """
    exemplars = _extract_exemplar_colors(
        read_photo_files(spark, source), rules, "bicubic"
    )
    class_colors = materialize(palettes.build_class_palettes(exemplars))
    _, class_summary, overlap_matrix = (
        Output(spark, output)
        .tables(
            {
                "subclass_palettes": palettes.list_subclass_palettes(exemplars),
                "class_palettes": palettes.list_class_palettes(class_colors, exemplars),
                "palette_overlap": palettes.build_overlap_matrix(class_colors),
            }
        )
        .values()
    )
    overlap_entry = when(
        col("n_shared") > 0, struct(col("class_b").alias("class_name"), "n_shared")
    )
    overlaps_by_class = overlap_matrix.groupBy(col("class_a").alias("class_name")).agg(
        collect_list(overlap_entry).alias("overlaps")
    )
    return class_summary.join(overlaps_by_class, "class_name", "left").withColumn(
        "overlaps", sort_array(coalesce("overlaps", array()))
    )


def _detect_class_signatures(files: DataFrame, class_colors: DataFrame) -> DataFrame:
    return palettes.detect_signatures(
        images.image_colors(select_labeled_photos(files)),
        palettes.find_exclusive_colors(class_colors),
    )


def _disambiguate_headers(names: Sequence[str]) -> list[str]:
    """Append underscores to duplicate names, ignoring case, as Spark rejects column names that differ only in case."""
    headers = {}
    for name in names:
        while name.lower() in headers:
            name += "_"
        headers[name.lower()] = name
    return list(headers.values())


def color_signature_detection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: ExemplarRules = EXEMPLAR_RULES,
) -> DataFrame:
    """Flag the classes whose signature colours appear in each labelled photo.

    Writes ``detector.csv``, with a 0/1 column for each class that has a palette.
    """
    files = read_photo_files(spark, source)
    class_colors = materialize(
        palettes.build_class_palettes(_extract_exemplar_colors(files, rules))
    )
    detections = materialize(_detect_class_signatures(files, class_colors))
    class_rows = collect_bounded(
        class_colors.select("class_name").distinct(),
        _MAX_DETECTOR_COLUMNS,
        "classes with a palette",
    )
    classes = sorted(row.class_name for row in class_rows)
    flags = (array_contains("matches", name).cast("int") for name in classes)
    table = detections.select(paths.file_name("path"), "class_name", *flags)
    Output(spark, output).csv(
        "detector",
        table.toDF(*_disambiguate_headers(["file_name", "class_name", *classes])),
    )
    return detections


def single_match_photos(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """List the labelled photos that match exactly one class's colour signature, and whether the match is correct."""
    files = read_photo_files(spark, source)
    single_matches = _detect_class_signatures(
        files, palettes.build_class_palettes(_extract_exemplar_colors(files, rules))
    ).filter(palettes.is_single_match())
    matched_class = col("matches")[0]
    return single_matches.select(
        "path",
        "class_name",
        matched_class.alias("matched"),
        (matched_class == col("class_name")).alias("correct"),
    )


def single_match_summary(
    spark: SparkSession, source: str, *, rules: ExemplarRules = EXEMPLAR_RULES
) -> DataFrame:
    """Evaluate the colour signatures: per class, count the photos with exactly one match and how many are correct."""
    files = read_photo_files(spark, source)
    return palettes.summarize_matches(
        _detect_class_signatures(
            files, palettes.build_class_palettes(_extract_exemplar_colors(files, rules))
        )
    )
