"""Jobs that decode photos and convert them to model inputs and mean colour features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lotlens.functions import paths
from lotlens.functions.values import null_to_false
from lotlens.operators import archive, images, neighbors, sampling
from lotlens.operators.images import CHANNELS
from lotlens.operators.joins import lookup_join
from lotlens.operators.labels import encode_labels, build_label_table
from lotlens.session import materialize, ensure_parallelism
from lotlens.sources.folders import read_photo_files
from lotlens.sources.output import Output


def select_all_photos(files: DataFrame) -> DataFrame:
    """Select the path and content of every photo, partitioned for parallel decoding."""
    return ensure_parallelism(
        archive.filter_photos(files).select("path", "content"), "path"
    )


def select_labeled_photos(files: DataFrame) -> DataFrame:
    """Return the photos from :func:`select_all_photos` that are in a class folder, with their class."""
    return archive.filter_photos_in_class_folders(select_all_photos(files))


def decode_photos(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode every photo to RGB pixels. Unreadable files are reported without failing the job.

    Writes ``decoded_photos`` and ``unreadable_photos``.
    """
    out = Output(spark, output)
    decoded = out.bulky_table(
        "decoded_photos",
        images.decode_images(select_all_photos(read_photo_files(spark, source))),
    )
    out.table("unreadable_photos", images.filter_unreadable(decoded))
    return decoded.select("path", "status", *images.DECODED_COLUMNS)


def photo_vectors(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = images.MODEL_SIZE
) -> DataFrame:
    """Convert every readable photo to a model input: resized, scaled to 0-1 and flattened.

    Writes the full vectors to ``photo_vectors`` and returns their lengths and checksums.
    """
    vectors = images.flatten_images(
        select_all_photos(read_photo_files(spark, source)), size
    )
    written = Output(spark, output).vector_table(
        "photo_vectors", vectors.withColumn("n_values", F.size("vector"))
    )
    return written.select("path", "n_values", "total", "sum_squares", "weighted_total")


def resize_photos_bicubic(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    size: int = images.PALETTE_SIZE
) -> DataFrame:
    """Resize every readable photo to a fixed size with bicubic resampling.

    Writes the images to ``resized_photos`` and returns each image's main diagonal as a fingerprint. Images are stored
    as lossless PNG bytes in ``content``, which every image operator can read.
    """
    resized = images.resize_images(
        select_all_photos(read_photo_files(spark, source)), size, "bicubic", as_png=True
    )
    written = Output(spark, output).png_table("resized_photos", resized)
    return written.select("path", "source_height", "source_width", "diagonal")


def corrected_color_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    cap: int = 100,
    seed: int = sampling.SEED
) -> DataFrame:
    """Compute each labelled photo's mean colour and subtract a background estimated from a class-balanced sample.

    Writes ``color_features`` and their ``labels``.
    """
    out = Output(spark, output)
    colors = materialize(
        images.mean_colors(select_labeled_photos(read_photo_files(spark, source)))
    )
    sample = sampling.draw_per_class(colors, "class_name", "path", cap, seed)
    with_sample_flag = lookup_join(
        colors, sample.select("path", lit(True).alias("in_sample")), ["path"], "left"
    )
    features = images.subtract_background(
        with_sample_flag.withColumn("in_sample", null_to_false(col("in_sample"))),
        sample,
    )
    labels = out.table("labels", build_label_table(colors, "class_name"))
    return out.table(
        "color_features", encode_labels(features, labels, "class_name", "path")
    ).drop("label")


def knn_classify(spark: SparkSession, source: str, *, k: int = 5) -> DataFrame:
    """Classify each unlabelled photo by majority vote of its ``k`` nearest labelled neighbours in mean colour."""
    colors = materialize(
        images.mean_colors(select_all_photos(read_photo_files(spark, source)))
    )
    unlabeled = colors.filter(~paths.is_in_class_folder("path"))
    labeled = archive.filter_photos_in_class_folders(colors)
    return neighbors.predict_by_majority_vote(
        unlabeled, labeled, CHANNELS, "path", "class_name", k
    ).drop(*CHANNELS)


def approx_photo_neighbors(
    spark: SparkSession, source: str, *, k: int = 5
) -> DataFrame:
    """Find each photo's ``k`` nearest neighbours in mean colour. Exact search is cheap enough in three dimensions."""
    colors = materialize(
        images.mean_colors(select_all_photos(read_photo_files(spark, source)))
    )
    return neighbors.nearest_neighbors_excluding_self(colors, CHANNELS, "path", k)
