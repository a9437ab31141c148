"""Set operations on colour palettes.

``photos`` is the output of :func:`lotlens.operators.images.image_colors`. A palette is a table with one row per group
and ``color``, so intersections and differences run as distributed aggregations that can spill to disk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from lotlens.functions.values import total
from lotlens.operators.archive import FOLDER
from lotlens.operators.images import filter_readable
from lotlens.operators.joins import lookup_join, union_by_name
from lotlens.operators.ranking import add_row_numbers


def explode_colors(photos: DataFrame) -> DataFrame:
    """Return one row per readable photo and ``color``, with its pixel count in ``n_pixels``."""
    color_counts = arrays_zip(
        col("colors").alias("color"), col("counts").alias("n_pixels")
    )
    return (
        filter_readable(photos)
        .select("*", inline(color_counts))
        .drop("colors", "counts")
    )


def _collect_sorted_colors(color: Column | str = "color") -> Column:
    """Collect a group's colours into a sorted array, whose length is bounded by the size of the colour space."""
    return sort_array(collect_list(color))


def find_common_colors(
    photos: DataFrame, by: Sequence[str] = (), skip_unreadable: bool = True
) -> DataFrame:
    """Return the colours found in every photo of a group. Unreadable photos are skipped or treated as having none."""
    group_sizes = (
        (filter_readable(photos) if skip_unreadable else photos)
        .groupBy(*by)
        .agg(count("*").alias("n_photos"))
    )
    photos_per_color = (
        explode_colors(photos).groupBy(*by, "color").agg(count("*").alias("n_photos"))
    )
    if not by:
        return photos_per_color.filter(col("n_photos") == group_sizes.scalar()).select(
            "color"
        )
    return lookup_join(
        photos_per_color,
        group_sizes,
        [*by, "n_photos"],
        "left_semi",
        spread_by=["color"],
    ).select(*by, "color")


def summarize_palette(palette: DataFrame, photos: DataFrame, levels: int) -> DataFrame:
    """Return one row with the readable photo count, palette colours and their percentage of ``levels ** 3`` bins."""
    return palette.agg(
        count("*").cast("int").alias("n_colors"),
        _collect_sorted_colors().alias("colors"),
    ).select(
        filter_readable(photos).agg(count("*")).scalar().alias("n_photos"),
        "n_colors",
        "colors",
        (100.0 * col("n_colors") / levels**3).alias("percent_of_bins"),
    )


def compute_coverage(
    photos: DataFrame, palette: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the number of colours and the fraction of pixels that are in the palette for each readable photo.

    ``by`` lists additional photo columns to keep. Those also in ``palette`` act as join keys to select a palette.
    """
    join_keys = [name for name in (*by, "color") if name in palette.columns]
    palette_lookup = palette.select(*join_keys, lit(True).alias("listed"))
    flagged_colors = lookup_join(
        explode_colors(photos),
        palette_lookup,
        join_keys,
        "left",
        spread_by=["path"],
        costly=True,
    )
    return flagged_colors.groupBy(*by, "path").agg(
        count("*").cast("int").alias("n_colors"),
        count("listed").cast("int").alias("n_palette_colors"),
        (total(when(col("listed"), col("n_pixels"))) / F.sum("n_pixels")).alias(
            "coverage"
        ),
    )


def summarize_coverage(
    coverage: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate :func:`compute_coverage` output into its mean and exact p95 (zero if empty), plus any ``extra_aggs``.

    Photos of the same size have at most one distinct coverage value per pixel, which bounds the percentile's state.
    """
    metrics = {
        "mean_coverage": avg("coverage"),
        "p95_coverage": percentile("coverage", 0.95),
    }
    aggs = (coalesce(metric, lit(0.0)).alias(name) for name, metric in metrics.items())
    return coverage.groupBy(*by).agg(*aggs, *extra_aggs)


def count_cumulative_common_colors(photos: DataFrame) -> DataFrame:
    """Compute ``n_common``, the number of colours shared by all readable photos up to each ``step``, in path order.

    Instead of intersecting iteratively, this finds the first step at which each of the first photo's colours is absent.
    """
    numbered_photos = add_row_numbers(
        filter_readable(photos).select("path", "colors"), ["path"], name="step"
    )
    step = col("step")
    # Each occurrence marks the colour as present at its step and adds a placeholder at the next to detect gaps.
    presence_markers = array(
        *(
            struct((step + offset).alias("step"), lit(not offset).alias("present"))
            for offset in (0, 1)
        )
    )
    color_intervals = (
        numbered_photos.select("step", explode("colors").alias("color"))
        .select("color", inline(presence_markers))
        .groupBy("color", "step")
        .agg(bool_or("present").alias("present"))
        .groupBy("color")
        .agg(
            F.min(step).alias("first_seen"),
            F.min(when(~col("present"), step)).alias("lost_at"),
        )
    )
    # The collected array has at most one entry per colour in the first photo.
    first_gap_counts = (
        color_intervals.filter(col("first_seen") == 1)
        .groupBy("lost_at")
        .count()
        .agg(collect_list(struct("*")))
    )
    later_gaps = F.filter("losses", lambda gap: gap["lost_at"] > step)
    n_common = aggregate(
        later_gaps, lit(0), lambda acc, gap: acc + gap["count"].cast("int")
    )
    return numbered_photos.withColumn("losses", first_gap_counts.scalar()).select(
        "step", "path", size("colors").alias("n_colors"), n_common.alias("n_common")
    )


def list_subclass_palettes(photos: DataFrame) -> DataFrame:
    """Return one row per folder with the colours common to its readable photos and an ``is_empty`` flag."""
    combined = union_by_name(
        [
            find_common_colors(photos, FOLDER),
            photos.select(*FOLDER, col("error").isNull().alias("readable")),
        ]
    )
    folder_palettes = combined.groupBy(*FOLDER).agg(
        count_if("readable").alias("n_photos"), _collect_sorted_colors().alias("colors")
    )
    return folder_palettes.withColumn("is_empty", size("colors") == 0)


def find_folders_without_palette(photos: DataFrame) -> DataFrame:
    """Return the folders whose readable photos share no colour, with their readable photo counts."""
    return list_subclass_palettes(photos).filter("is_empty").select(*FOLDER, "n_photos")


def build_class_palettes(photos: DataFrame) -> DataFrame:
    """Build each class's palette as the union of the common colours of each of its subclasses."""
    return find_common_colors(photos, FOLDER).select("class_name", "color").distinct()


def find_exclusive_colors(palettes: DataFrame) -> DataFrame:
    """Return the colours that appear in exactly one class's palette."""
    classes_per_color = palettes.groupBy("color").agg(
        count("*").alias("n_classes"), F.min("class_name").alias("class_name")
    )
    return classes_per_color.filter(col("n_classes") == 1).select("class_name", "color")


def list_class_palettes(palettes: DataFrame, photos: DataFrame) -> DataFrame:
    """Return one row per class in ``photos`` with its palette and exclusive colours, either of which may be empty."""
    exclusive_colors = find_exclusive_colors(palettes).withColumnRenamed(
        "color", "exclusive"
    )
    class_palettes = (
        union_by_name([palettes, exclusive_colors, photos.select("class_name")])
        .groupBy("class_name")
        .agg(
            _collect_sorted_colors().alias("colors"),
            _collect_sorted_colors("exclusive").alias("exclusive_colors"),
        )
    )
    size_cols = size("colors").alias("n_colors"), size("exclusive_colors").alias(
        "n_exclusive"
    )
    return class_palettes.select("class_name", *size_cols, "colors", "exclusive_colors")


def build_overlap_matrix(palettes: DataFrame) -> DataFrame:
    """Count the colours shared by each pair of classes with a palette, in long format with zeros on the diagonal.

    Colours are pre-aggregated by the set of classes that contain them, so pairs are generated per set, not per colour.
    """
    class_set = sort_array(collect_set("class_name")).alias("owners")
    class_set_counts = (
        palettes.groupBy("color")
        .agg(class_set)
        .groupBy("owners")
        .agg(count("*").alias("n"))
    )
    zero_counts = palettes.agg(class_set, lit(0).alias("n"))
    class_pairs = (
        class_set_counts.unionByName(zero_counts)
        .withColumn("class_a", explode("owners"))
        .withColumn("class_b", explode("owners"))
    )
    off_diagonal = when(col("class_a") != col("class_b"), col("n"))
    return class_pairs.groupBy("class_a", "class_b").agg(
        total(off_diagonal).alias("n_shared")
    )


def detect_signatures(photos: DataFrame, exclusive_colors: DataFrame) -> DataFrame:
    """Return ``matches`` for every photo, readable or not: the classes with an exclusive colour in that photo."""
    photo_colors = photos.select(
        "path", "class_name", posexplode_outer("colors").alias("position", "color")
    )
    class_lookup = exclusive_colors.withColumnRenamed("class_name", "owner")
    joined = lookup_join(
        photo_colors, class_lookup, ["color"], "left", spread_by=["path"], costly=True
    )
    # Keep each photo's first row as well as its matches, so unmatched photos still appear in the output.
    filtered = joined.filter(
        col("owner").isNotNull() | (coalesce("position", lit(0)) == 0)
    )
    photo_matches = filtered.groupBy("path", "class_name").agg(
        sort_array(collect_set("owner")).alias("matches")
    )
    return photo_matches.withColumn("n_matches", size("matches"))


def is_single_match() -> Column:
    """Check whether :func:`detect_signatures` matched exactly one class, correct or not."""
    return col("n_matches") == 1


def summarize_matches(photo_matches: DataFrame) -> DataFrame:
    """Count the photos per class that match zero, one or several classes, and those that match only their own."""
    return photo_matches.groupBy("class_name").agg(
        count("*").alias("n_photos"),
        count_if(col("n_matches") == 0).alias("n_none"),
        count_if(is_single_match()).alias("n_single"),
        count_if(col("n_matches") > 1).alias("n_several"),
        count_if(is_single_match() & (get("matches", 0) == col("class_name"))).alias(
            "n_single_right"
        ),
    )


def estimate_color_counts(
    photos: DataFrame, by: str, levels: Sequence[int]
) -> DataFrame:
    """Estimate distinct colours per group with HyperLogLog for each value in ``levels``, which must be powers of two.

    The sketches have a fixed size and a standard error under 1%.
    """

    def estimate_cardinality(n_levels: int) -> Column:
        quantized = col("color").bitwiseAND((256 - 256 // n_levels) * 0x010101)
        return struct(
            lit(n_levels).alias("levels"),
            hll_sketch_estimate(hll_sketch_agg(quantized, 14)).alias("n_colors"),
        )

    group_stats = (
        explode_colors(photos.withColumn("first_color", get("colors", 0)))
        .groupBy(by)
        .agg(
            count_if(col("color") == col("first_color")).alias("n_photos"),
            F.sum("n_pixels").alias("n_pixels"),
            array(*map(estimate_cardinality, levels)).alias("estimates"),
        )
    )
    return group_stats.select("*", inline("estimates")).select(
        by, "levels", "n_photos", "n_pixels", "n_colors"
    )
